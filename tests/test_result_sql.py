"""Every job with a DuckDB statement of its result agrees with it, on the
regular tables and on the copy full of nulls, repeats and repeated keys."""

import importlib
from importlib import resources

import pytest

from shoplytics.plans import result_sql
from tests.compare import assert_same_rows, data_folder

PLAN_MODULES = ["action_reports", "ad_reports", "shopper_reports", "stream_jobs", "table_jobs", "text_reports"]
NAMES = sorted(p.name[:-4] for p in resources.files("shoplytics.plans").joinpath("sql").iterdir()
               if p.name.endswith(".sql"))


def job(name):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"shoplytics.plans.{module}")
        if hasattr(mod, f"run_{name}"):
            return getattr(mod, f"run_{name}")
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_sql(spark, name, scale):
    folder = data_folder(scale)
    assert_same_rows(job(name)(spark, folder), folder, result_sql(name))
