"""Phrases whose words stand together more often than chance would have it.

Phrases are mined length by length from a relation of occurrences, sorted by piece
of text and position. Each step keeps the occurrences of frequent phrases, merges
the relation with itself where one occurrence follows the other in the same piece,
and counts the phrases of one more word that this makes. Since every part of a
frequent phrase is frequent, nothing else can become one.

The relation is stored in blocks, each a run of pieces. A block lists its distinct
phrases and holds a number of one of them for each position, so the merge is a look
at neighbours, and the counts of a block meet those of others already added up.
Blocks are merged one at a time, so a task's memory follows a block and not the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplytics.llm.tables import written

#: Bytes of text in a block; it ends where a piece does.
BLOCK_BYTES = 8 << 20
#: Positions and distinct phrases in one row of a block.
ENTRIES = 1024
_KINDS = np.zeros(256, np.uint8)           # 0: part of a word
_KINDS[[0x20, 0x09]] = 1                   # between words
_KINDS[[*b".,;:!?", *range(10, 14)]] = 2   # between pieces
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of all texts, in runs of about ``BLOCK_BYTES`` that end between pieces."""
    line_end, nothing = pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary())
    data = np.frombuffer(pc.binary_join_element_wise(texts.cast(pa.large_binary()), line_end, nothing).buffers()[2], np.uint8)
    start = 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data):
            breaks = np.flatnonzero(_KINDS[data[end:end + BLOCK_BYTES]] == 2)
            if len(breaks):
                end += int(breaks[0])
                break
            end += BLOCK_BYTES
        yield data[start:end]
        start = end


def _counted(codes: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(codes, minlength=n + 1)[1:]


def _words(data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a block, and the number of one at each position: from 1, and 0 between pieces."""
    kinds = _KINDS[data]
    inside = np.concatenate(([False], kinds == 0, [False]))
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    letters = _LOWER[data[inside[1:-1]]]
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()
    piece = np.cumsum(kinds == 2, dtype=np.int32)[starts]
    place = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    codes = np.zeros(int(place[-1]) + 1 if len(place) else 0, np.int32)
    codes[place] = words.indices.to_numpy() + 1
    return words.dictionary, codes


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in batch.column(0).unique():
            for data in _blocks(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                words, codes = _words(data)
                yield _stored(block, lang.as_py(), codes, words=words.cast(pa.binary()))
                block += 1


def _stored(block: int, lang: str, codes: np.ndarray, **phrases: pa.Array) -> pa.RecordBatch:
    """A block as rows of ``ENTRIES`` positions and as many distinct phrases, each from number ``first`` on."""
    n = len(next(iter(phrases.values())))
    starts = np.arange(0, max(len(codes), n, 1), ENTRIES)
    rows = len(starts)

    def cut(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.minimum([*starts, len(values)], len(values)), pa.int32()), values)

    lists = {name: cut(values) for name, values in ({"codes": pa.array(codes)} | phrases | {"counts": pa.array(_counted(codes, n))}).items()}
    return pa.record_batch([pa.array([block] * rows), pa.array([lang] * rows), pa.array(starts), *lists.values()], ["block", "lang", "first", *lists])


def _extended(block: pa.Table, known: pa.Table) -> pa.Table:
    """Merge a block's occurrences of frequent phrases with those one position later."""
    block = block.sort_by("first").combine_chunks()
    codes = block["codes"].combine_chunks().flatten().to_numpy() if len(block) else np.zeros(0, np.int32)
    numbers, ids = known["number"].to_numpy(), known["id"].to_numpy()
    frequent = np.zeros(int(codes.max(initial=0)) + 1, np.int64)
    frequent[numbers] = np.arange(1, len(numbers) + 1)
    kept = frequent[codes]
    meet = np.flatnonzero((kept[:-1] > 0) & (kept[1:] > 0))
    pairs, found = np.unique(kept[meet] * (len(numbers) + 1) + kept[meet + 1], return_inverse=True)
    codes = np.zeros(len(codes), np.int32)
    codes[meet] = found + 1
    heads, tails = np.divmod(pairs, len(numbers) + 1)
    return pa.Table.from_batches([_stored(block["block"][0].as_py(), block["lang"][0].as_py(), codes,
                                          heads=pa.array(ids[heads - 1], pa.int64()), tails=pa.array(ids[tails - 1], pa.int64()))])


def _entries(blocks: DataFrame, *keys: str) -> DataFrame:
    """One row for each distinct phrase of each block."""
    return (blocks.select("block", "lang", "first", F.posexplode(F.arrays_zip(*keys, "counts")).alias("place", "of"))
            .select("block", "lang", (F.col("first") + F.col("place") + 1).alias("number"), *[f"of.{k}" for k in keys], F.col("of.counts").cast("long").alias("n")))


def _frequent(entries: DataFrame, keys: list[str], least: int) -> tuple[DataFrame, DataFrame]:
    """The phrases that occur at least ``least`` times, each with an ``id``, and where they stand in the lists of blocks.

    Both are stored as one table: a phrase is spelled in its first row only.
    """
    phrase = Window.partitionBy(*keys)
    places = (entries.withColumn("own", F.monotonically_increasing_id())
              .withColumns({"id": F.min("own").over(phrase), "n": F.sum("n").over(phrase)}).where(F.col("n") >= least))
    first = F.col("own") == F.col("id")
    places = written(places.select("block", "number", "id", *[F.when(first, F.col(k)).alias(k) for k in (*keys, "n")]), "phrase-places", "zstd")
    return places.where("n is not null").select("id", *keys, "n"), places.select("block", "number", "id")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, overlap: int = 50) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times in their language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. Words are what
    blanks and tabs separate, with A-Z in lower case; a phrase lies within a piece,
    which ends at ``. , ; : ! ?`` and at line breaks. Returns ``lang`` (``und``
    for null), ``phrase``, ``a`` (its occurrences, overlapping ones included),
    ``l`` and ``r`` (those of its parts when it is cut), ``n`` (all words of the
    language) and ``score``, a million times a * a / (l * r), rounded down. The cut
    is the one with the lowest score, and of equal ones the first.

    A phrase is left out if a longer one that holds it has at least ``overlap`` percent
    of its occurrences. Null and empty texts have no words, repeated rows count
    each, and an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = written(texts.mapInArrow(_occurrences, "block long, lang string, first long, codes array<int>, words array<binary>, counts array<long>"), "phrase-blocks", "zstd")
    totals = blocks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("lang").agg(F.sum("n").alias("words"))
    entries, keys = _entries(blocks, "words"), ["lang", "words"]
    frequent, places = _frequent(entries, keys, least)
    # What is known of each frequent phrase: its words, and how often its beginnings and its ends of 1, 2 ... words occur.
    known = frequent.select("id", "lang", F.array(F.col("words").cast("string")).alias("words"), F.array("n").alias("firsts"), F.array("n").alias("lasts"), "n")
    lengths = []
    for length in range(2, longest + 1):
        blocks = (blocks.where("size(codes) > 0").select("block", "lang", "first", "codes").groupBy("block")
                  .cogroup(places.groupBy("block")).applyInArrow(_extended, "block long, lang string, first long, codes array<int>, heads array<long>, tails array<long>, counts array<long>"))
        blocks = written(blocks, "phrase-blocks", "zstd")
        entries, keys = _entries(blocks, "heads", "tails"), ["heads", "tails"]
        frequent, places = _frequent(entries, keys, least)
        head = known.select(F.col("id").alias("heads"), "lang", F.col("words").alias("begin"), "firsts")
        tail = known.select(F.col("id").alias("tails"), F.element_at("words", -1).alias("end"), "lasts")
        known = written(frequent.join(head, "heads").join(tail, "tails").select(
            "id", "heads", "tails", "lang", F.concat("begin", F.array("end")).alias("words"),
            F.concat("firsts", F.array("n")).alias("firsts"), F.concat("lasts", F.array("n")).alias("lasts"), "n"), "phrases")
        lengths.append(known)
    found = None
    for phrases, longer in zip(lengths, [*lengths[1:], None]):
        if longer is not None:
            holders = longer.select(F.explode(F.array("heads", "tails")).alias("id"), F.col("n").alias("within"))
            phrases = phrases.join(holders.groupBy("id").agg(F.max("within").alias("within")), "id", "left")
            phrases = phrases.where(F.col("within").isNull() | (F.col("within") * 100 < F.col("n") * overlap))
        phrases = phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), _weakest_cut().alias("cut"))
        found = phrases if found is None else found.unionByName(phrases)
    return (found.join(totals, "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"))


def _weakest_cut() -> Column:
    """The cut with the lowest score; decimals hold the products of 64-bit counts."""
    def cut(first: Column, i: Column) -> Column:
        last = F.element_at("lasts", (F.size("lasts") - 1 - i).cast("int"))
        a, l, r = (c.cast("decimal(15,0)") for c in (F.col("n"), first, last))
        product = (a * a).cast("decimal(30,0)") * F.lit(1_000_000).cast("decimal(7,0)")
        score = F.call_function("div", product, (l * r).cast("decimal(30,0)"))
        return F.struct(score.alias("score"), i.alias("place"), first.alias("l"), last.alias("r"))
    return F.array_min(F.transform(F.slice("firsts", 1, F.size("firsts") - 1), cut))


def top_phrases(phrases: DataFrame, most: int) -> DataFrame:
    """The ``most`` best phrases of each language by score, then by occurrences, then by their text, as ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
