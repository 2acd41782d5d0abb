"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the whole text does. Here
each text is encoded once. Its tokens and its sections are both intervals of
the text, and a sorted interval join gives every token to a section.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.textbytes import SLICE_BYTES, text_slices

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space runs from this length on are encoded by themselves; the split pattern can't take very long ones.
LONG_SPACE = 10_000
#: Who gets a token that lies in several sections.
RULES = ("first", "last", "most")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a ``.tiktoken`` rank file's content, and each token's bytes."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(tokens.values()) + 1, np.int64)
    sizes[list(tokens.values())] = [len(t) for t in tokens]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={}), sizes


def token_sizes(ranks: bytes, text: str) -> np.ndarray:
    """The bytes of each token of ``text``, in order."""
    encoder, sizes = encoding(ranks)
    parts, start = [], 0
    for space in regex.finditer(rf"\s{{{LONG_SPACE},}}", text):
        end = space.end() - (space.end() < len(text))
        parts.append(encoder.encode_to_numpy(text[start:space.start()], disallowed_special=()))
        step = range(space.start(), end, LONG_SPACE)
        parts += [encoder.encode_to_numpy(text[s:min(s + LONG_SPACE, end)], disallowed_special=()) for s in step]
        start = end
    parts.append(encoder.encode_to_numpy(text[start:], disallowed_special=()))
    return sizes[np.concatenate(parts).astype(np.int64)]


def allocate(ends: np.ndarray, starts: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and which tokens lie in several.

    Tokens lie back to back and end at ``ends``; sections begin at ``starts``,
    the first at 0, and each reaches to the next. With ``most``, a token goes to
    the section that has most of its bytes, and to the earlier one of equals.
    """
    begins = np.concatenate(([0], ends[:-1]))
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    crossing = first != last
    if rule == "first":
        return first, crossing
    if rule == "last":
        return last, crossing
    chosen = first.copy()
    for i in np.flatnonzero(crossing):
        edges = np.clip(np.append(starts[first[i]:last[i] + 1], ends[i]), begins[i], ends[i])
        chosen[i] = first[i] + int(np.diff(edges).argmax())
    return chosen, crossing


def _count(ranks: bytes, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1), SLICE_BYTES):
                owners, columns = [], []
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    octets = data[a:b]
                    breaks = np.flatnonzero(octets == 10) + 1
                    starts = np.concatenate(([0], breaks[breaks < len(octets)])).astype(np.int64)
                    chars = np.concatenate(([0], np.cumsum((octets & 0xC0) != 0x80)))
                    owner = crossing = np.zeros(0, np.int64)
                    if len(octets):
                        ends = np.cumsum(token_sizes(ranks, octets.tobytes().decode("utf-8", "replace")))
                        owner, crossing = allocate(ends, starts, rule)
                    owners += [i] * len(starts)
                    columns.append(np.stack([np.arange(len(starts)), chars[starts], chars[np.append(starts[1:], len(octets))],
                                             np.bincount(owner, minlength=len(starts)),
                                             np.bincount(owner[crossing] if len(owner) else owner, minlength=len(starts))]))
                columns = np.concatenate(columns, axis=1)
                yield pa.record_batch([batch.column(0).slice(row, len(bounds) - 1).take(pa.array(owners, pa.int64())),
                                       *map(pa.array, columns)],
                                      ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"])
    return run


def section_tokens(docs: DataFrame, ranks: bytes, rule: str = "most") -> DataFrame:
    """Count the tokens of every line of every document, as parts of the whole text's encoding.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``ranks`` is
    the content of a ``.tiktoken`` rank file. A section is a line with its line
    break. Returns one row per section: ``doc_id``, ``section`` (from 0),
    ``start`` and ``end`` (code points, end exclusive), ``n_tokens`` and
    ``n_crossing`` (those of its tokens that reach into another section). The
    ``rule`` says who gets such a token: the ``first`` or ``last`` section that it
    touches, or the one with ``most`` of its bytes. Each token is counted once,
    so a document's sections add up to its tokens.

    A null or empty text has one empty section. Repeated rows are counted each.
    An empty table gives an empty result.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(_count(ranks, rule), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, section long, "
                                             "start long, end long, n_tokens long, n_crossing long"))
