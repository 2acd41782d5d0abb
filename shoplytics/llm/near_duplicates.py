"""Near-duplicate documents by one-permutation MinHash with optimal densification.

Each text becomes the set of its word shingles. One hash sorts a set into
``BINS`` bins and keeps the smallest value of each; an empty bin borrows from
the first filled one in a fixed random order of its own, so every bin agrees
between two sets with a chance equal to their similarity. ``ROWS`` bins make a
band. Sets that share a band meet in its bucket and are first compared with a
few centres of the bucket, so pairs grow with the number of sets and not with
the square of a bucket. Where that leaves a bucket in several groups, an exact
join on the rarest shingles of its sets finds the links between them, such as
those of two similar pages among thousands that share a template. Every pair is
confirmed on full sets.

Texts with the same set form one class and enter the search once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.components import components
from shoplytics.llm.tables import written
from shoplytics.llm.textbytes import SPACED_WORDS, list_array, mix, text_slices, word_hashes

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
#: Sets compared with one copy of a centre's text.
GROUP = 500
#: Counters that tell rare shingles from common ones.
SLOTS = 1 << 20

_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_EDGES = (np.arange(BINS, dtype=np.float64) * (2.0 ** 64 / BINS)).astype(np.uint64)
_BORROW = np.random.default_rng(11).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``words`` words; of all its words if it has fewer."""
    for _, data, bounds in text_slices(column):
        hashes, first = word_hashes(data, bounds, SPACED_WORDS)
        runs = hashes
        for k in range(1, words):
            runs = mix(runs[:len(hashes) - k] + _SPREAD) + hashes[k:] if len(hashes) > k else hashes[:0]
        runs = mix(runs)
        for begin, end in zip(first[:-1], first[1:]):
            if end - begin >= words:
                yield np.unique(runs[begin:end - words + 1])
            elif end > begin:
                yield mix(np.array([_fold(hashes[begin:end])], np.uint64))
            else:
                yield hashes[:0]


def _fold(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * 0x9E3779B97F4A7C15 + h) % (1 << 64)
    return total


def band_values(shingles: np.ndarray) -> np.ndarray:
    """One value per band of a non-empty sorted set."""
    first = np.searchsorted(shingles, _EDGES)
    filled = first < np.append(first[1:], len(shingles))
    lows = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        lows[empty] = lows[_BORROW[empty, filled[_BORROW[empty]].argmax(axis=1)]]
    bands = np.arange(BANDS, dtype=np.uint64)
    for part in lows.reshape(BANDS, ROWS).T:
        bands = mix(bands + part * _SPREAD)
    return bands.view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                keys.append((int(mix(s).sum()), int(mix(s ^ _SPREAD).sum())))
                if len(s):
                    bands.append(band_values(s))
            sizes = np.array(sizes, np.int64)
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                                   list_array(values, np.where(sizes > 0, BANDS, 0)), batch.column(2)],
                                  ["doc_id", "n_shingles", "key_a", "key_b", "bands", "text_hash"])
    return run


def _confirm(words: int, percent: int):
    """Compare each text with its centre's; rows come sorted, a centre's own text before those of its group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, centres = None, []
        for batch in batches:
            links = []
            for centre, part, doc, s in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                            batch.column(2).to_pylist(), shingle_sets(batch.column(3), words)):
                if group != (centre, part):
                    group, centres = (centre, part), []
                if doc == centre:
                    centres.append(s)
                    continue
                for c in centres:
                    if percent * max(len(c), len(s)) > 100 * min(len(c), len(s)):
                        continue
                    common = len(c) + len(s) - len(np.union1d(c, s))
                    if 100 * common >= percent * (len(c) + len(s) - common):
                        links.append((doc, centre))
                        break
            a, b = zip(*links) if links else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those ``pairs(a, centre)`` whose full shingle sets are similar enough, as links ``(a, b)``.

    Texts travel once per pair. A centre with many partners is split into
    groups of about ``GROUP``, each with its own copy of the centre's text.
    """
    groups = pairs.groupBy("centre").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    members = pairs.join(groups, "centre").select(
        F.col("a").alias("doc_id"), "centre", F.pmod(F.xxhash64("a"), F.col("parts")).alias("part"))
    centres = groups.select(F.col("centre").alias("doc_id"), "centre",
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    rows = (members.unionByName(centres).join(texts, "doc_id")
            .select("centre", "part", "doc_id", "text")
            .repartition("centre", "part")
            .sortWithinPartitions("centre", "part", F.col("doc_id") != F.col("centre")))
    return rows.mapInArrow(_confirm(words, percent), "a long, b long")


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _count(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for s in shingle_sets(batch.column(0), words):
                counts[_slots(s)] += 1
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["slot", "n"])
    return run


def shingle_counts(nodes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """In how many sets of all ``nodes`` the shingles of each ``slot`` occur."""
    return (texts.join(nodes.select(F.col("node").alias("doc_id")), "doc_id").select("text")
            .mapInArrow(_count(words), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")))


def _rarest(words: int, percent: int, shared: int, common: np.ndarray):
    """The rarest shingles of each set: so many that two similar sets have ``shared`` of them in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, counts, rare = [], [], [np.zeros(0, np.uint64)]
            for s in shingle_sets(batch.column(2), words):
                rare.append(s[np.argsort(common[_slots(s)], kind="stable")[:len(s) * (100 - percent) // 100 + shared]])
                sizes.append(len(s))
                counts.append(len(rare[-1]))
            row = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts).astype(np.int64)
            yield pa.record_batch([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                                   pa.array(np.concatenate(rare).view(np.int64)), pa.array(np.array(sizes, np.int64)[row]), pa.array(place)],
                                  ["node", "component", "shingle", "size", "place"])
    return run


def pairs_by_rare_shingles(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs ``(a, centre)`` of ``nodes(node, component)`` in different components that can be similar.

    The shingles of all sets are put in one order, rare ones first. Two sets of
    sizes m and n that are similar have at least ``percent * (m + n) / (100 +
    percent)`` shingles in common, so the first of these stand near the front of
    both.
    """
    shared = 2 if percent >= 67 else 1
    counts = shingle_counts(nodes, texts, words).where("n > 1").toArrow()
    common = np.zeros(SLOTS, np.uint8)
    common[counts["slot"].to_numpy()] = np.minimum(255, 8 * np.log2(counts["n"].to_numpy()))
    rare = written(nodes.join(texts.withColumnRenamed("doc_id", "node"), "node").select("node", "component", "text")
                   .mapInArrow(_rarest(words, percent, shared, common), "node long, component long, shingle long, size long, place long"),
                   "rare-shingles")
    rest = f"{100 + percent} * (size - place + {shared - 1})"
    small = rare.where(f"{2 * percent} * size <= {rest}").selectExpr(
        "shingle", "node as a", "component as a_component", "size as a_size", f"{rest} as a_rest")
    large = rare.selectExpr("shingle", "node as centre", "component", "size", f"{rest} as rest")
    return (small.join(large, "shingle")
            .where("a_component <> component and (a_size < size or a_size = size and a < centre)")
            .where(f"{percent} * (a_size + size) <= least(a_rest, rest)")
            .groupBy("a", "centre").count().where(F.col("count") >= shared).select("a", "centre"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links), ``text_hash`` (tells
    apart rows without a doc_id) and ``kept`` (true for the document that stands
    for its group).

    Words are what stands between ASCII white space, with A-Z in lower case. A
    text of fewer than ``words`` words is one shingle. Null and empty texts have
    no shingles, link with nothing and are kept. Rows that share a doc_id count
    as one document and are kept or dropped together. Rows without a doc_id get
    the component of their text; they are kept if no other document has it. An
    empty table gives an empty result.

    Two similar sets share some band but for a chance of three in a million.
    In its bucket both are compared with the smallest document and two random
    ones; members of a bucket that this leaves in different groups are then
    compared with all sets that share enough of their rarest shingles.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = written(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _signatures(words), "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, text_hash long"), "signatures")
    key = ["key_a", "key_b", "n_shingles"]
    classes = written(signed.where("n_shingles > 0").groupBy(*key)
                      .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")), "classes")
    named = classes.where("node is not null")
    seats = named.select("node", F.explode("bands").alias("band"))
    centres = (seats.groupBy("band")
               .agg(F.min("node").alias("low"), F.max("node").alias("high"),
                    F.min(F.col("node").bitwiseXOR(F.col("band"))).alias("x"),
                    F.max(F.col("node").bitwiseXOR(F.col("band"))).alias("y"))
               .where("low < high")
               .select("band", "low", F.col("x").bitwiseXOR(F.col("band")).alias("x"),
                       F.col("y").bitwiseXOR(F.col("band")).alias("y")))
    meetings = written(seats.join(centres, "band").select("node", "low", "x", "y").distinct(), "meetings")
    sizes = named.groupBy("node").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))

    def fitting(pairs: DataFrame) -> DataFrame:
        """Pairs that can be similar by the sizes of their sets."""
        other = sizes.select(F.col("node").alias("centre"), F.col("least").alias("c_least"), F.col("most").alias("c_most"))
        return (pairs.join(sizes.withColumnRenamed("node", "a"), "a").join(other, "centre")
                .where(f"100 * most >= {percent} * c_least and 100 * c_most >= {percent} * least")
                .select("a", "centre"))

    first = fitting(meetings.select(F.col("node").alias("a"), F.col("low").alias("centre")).where("a <> centre").distinct())
    links = written(confirmed(first, texts, words, percent), "links")
    heads = links.groupBy("a").agg(F.min("b").alias("head"))
    drawn = (meetings.select(F.col("node").alias("a"), "low", F.explode(F.array("x", "y")).alias("centre"))
             .where("a <> centre and centre <> low")
             .select(F.least("a", "centre").alias("centre"), F.greatest("a", "centre").alias("a")).distinct()
             .join(heads, "a", "left")
             .join(heads.select(F.col("a").alias("centre"), F.col("head").alias("other")), "centre", "left")
             .where("coalesce(head, a) <> coalesce(other, centre)").select("a", "centre"))
    more = written(confirmed(fitting(drawn), texts, words, percent), "links")
    found = components(links.unionByName(more))
    grouped = meetings.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Among three members or fewer, the centres have met everyone.
    split = (grouped.groupBy("low", "x", "y")
             .agg(F.count("*").alias("members"), F.min("component").alias("least"), F.max("component").alias("most"))
             .where("members > 3 and least < most"))
    apart = written(grouped.join(split, ["low", "x", "y"], "left_semi").select("node", "component").distinct(), "apart")
    if not apart.isEmpty():
        missed = written(confirmed(pairs_by_rare_shingles(apart, texts, words, percent), texts, words, percent), "links")
        if not missed.isEmpty():
            found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(missed))
    placed = classes.join(found, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    return (signed.select("doc_id", "text_hash", *key).join(placed, key, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_hash")
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))
