"""Secrets in texts: credentials that show by their own form, and weak ones that show by what stands beside them.

A user name, a random-looking string and an address say little alone. Where
they stand together they are one credential in several parts. Such parts are
collected as intervals, and joined when they lie close together in one scope.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Secrets that are reported wherever they stand, in the order in which equal starts are listed.
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")

#: Parts that mean nothing alone: who, with what, and where.
IDENTIFIER = re.compile(r"""(?i:(?:user(?:_?name|_?id)?|login|account|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.ASCII)
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{16,}=*(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"""(?i:(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://)[^\s"'<>]{3,}|(?i:(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?)[\w.:-]{3,}""", re.ASCII)
SCOPE_END = re.compile(r"\n[ \t\r]*\n")
#: Most code points between two parts of one credential, unless a caller sets another limit or none.
REACH = 300

Span = tuple[int, int, int]


def plain_secrets(text: str) -> list[Span]:
    """Spans ``(start, kind, end)`` of all secrets that show by their own form."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6] if "=" in text or ":" in text else []
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def linked_parts(text: str, known: list[Span], reach: int | None = REACH) -> list[Span]:
    """Weak parts of credentials that lie within ``reach`` of a complementary part in the same scope.

    Without ``reach`` the scope alone decides.

    An identifier needs a key and a key needs an identifier. An endpoint needs
    both. Known secrets count as keys, and access ids as identifiers. Scopes end
    at blank lines.
    """
    who = [(s, e, (s, 3, e)) for s, e in (m.span() for m in IDENTIFIER.finditer(text))] if "=" in text or ":" in text else []
    who += [(s, e, None) for s, kind, e in known if kind == 1]
    if not who:
        return []
    taken = sorted([(s, e) for s, _, e in known] + [(s, e) for s, e, _ in who])
    begins, reached = [s for s, _ in taken], [0, *accumulate((e for _, e in taken), max)]
    what = [(s, e, None) for s, kind, e in known if kind != 1]
    what += [(m.start(), m.end(), (m.start(), 4, m.end())) for m in KEY.finditer(text)
             if reached[bisect_left(begins, m.end())] <= m.start()]
    ends = [m.start() for m in SCOPE_END.finditer(text)]
    found = set()
    pairs = _near(sorted(who, key=_start), sorted(what, key=_start), ends, reach)
    for a, b in pairs:
        found.update(x[2] for x in (a, b) if x[2])
    if pairs:
        where = [(m.start(), m.end(), (m.start(), 5, m.end())) for m in ENDPOINT.finditer(text)]
        whole = sorted({a for a, _ in pairs}, key=_start)
        found.update(b[2] for _, b in _near(whole, where, ends, reach))
    return sorted(found)


def _start(part: tuple) -> int:
    return part[0]


def _near(left: list, right: list, ends: list[int], reach: int | None) -> list[tuple]:
    """Each part with the nearest one of the other list on either side, if in reach and in the same scope."""
    pairs = set()
    for one, other, turned in ((left, right, False), (right, left, True)):
        starts = [p[0] for p in other]
        for a in one:
            i = bisect_left(starts, a[0])
            for b in other[max(0, i - 1):i + 1]:
                gap = max(a[0], b[0]) - min(a[1], b[1])
                if (reach is None or gap <= reach) and bisect_left(ends, a[0]) == bisect_left(ends, b[0]):
                    pairs.add((b, a) if turned else (a, b))
    return list(pairs)


def secret_spans(text: str | None, reach: int | None = REACH) -> tuple[list[Span], list[Span]]:
    """The plain secrets of a text, and all of its secrets."""
    if not text:
        return [], []
    plain = plain_secrets(text)
    return plain, sorted(plain + linked_parts(text, plain, reach))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch], reach: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, spans = [], [], []
        for text in batch.column(1):
            plain, every = secret_spans(text.as_py(), reach)
            kinds = [kind for _, kind, _ in plain]
            counts.append([kinds.count(k) for k in range(3)])
            digests.append(hashlib.sha256(_listed(plain).encode()).hexdigest())
            spans.append(_listed(every))
        columns = [pa.array(c, pa.int64()) for c in zip(*counts)] if counts else [pa.array([], pa.int64())] * 3
        yield pa.record_batch([batch.column(0), *columns, pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                              ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(docs: DataFrame, reach: int | None = REACH) -> DataFrame:
    """Find the secrets of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns per
    row ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex`` (secrets by kind that
    show by their own form); ``base_sha256`` (digest of their list) and ``spans``
    (the list of all secrets, linked parts included), each as ``kind:start:end``
    in code points, end exclusive, by start. Parts of one credential are linked over
    at most ``reach`` code points, or over their whole scope if it is None.

    Null and empty texts have none. Repeated rows are scanned each. An empty
    table gives an empty result.
    """
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(lambda batches: _scan(batches, reach), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, "
                               "n_hex long, base_sha256 string, spans string"))


def redact(text: str | None, mark: str = "[secret]", reach: int | None = REACH) -> str | None:
    """The text with every secret replaced by ``mark``; overlapping ones by one."""
    spans, parts, at = secret_spans(text, reach)[1], [], 0
    if not spans:
        return text
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark; other columns and all rows stay as they are."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn("text", redacted(F.col("text").cast("string")))
