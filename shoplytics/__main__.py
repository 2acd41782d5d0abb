"""Run one job from the command line.

    python -m shoplytics JOB FOLDER [--out PATH] [--show N] [--master local[8]]

FOLDER holds the raw tables as ``<name>.parquet``. Without ``--out`` the first
rows of the result are printed; with it the result is written as Parquet.
``python -m shoplytics --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from shoplytics.plans import action_reports, ad_reports, batch_report, shopper_reports, stream_jobs, table_jobs, text_reports
from shoplytics.session import build_session

MODULES = [table_jobs, action_reports, ad_reports, shopper_reports, stream_jobs, text_reports, batch_report]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found.setdefault(attr[len("run_"):], getattr(module, attr))
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(f"shoplytics-{args.job}", master=args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
