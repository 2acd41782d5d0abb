"""Finding benchmark passages in documents with a distributed positional inverted index.

The index holds postings ``(term, document, position)``. A window of ten item
words can only occur where nearly all words and pairs of neighbours are known
from the benchmark, so only those places are stored. Each window is looked up by
its rarest term: a posting of that term at ``position`` proposes that the item
lies ``position - offset`` words into the document. The postings of the
neighbouring terms, shifted by their own offsets, are then intersected on that
alignment. The same proposals are followed word by word to find windows with a
few other words put in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplytics.llm.tables import written
from shoplytics.llm.textbytes import LETTER_WORDS, list_array, text_slices, word_hashes

#: Bits of the filters that say which hashed terms and pairs of terms the benchmark has; two filters per window length.
FILTER_BITS = 1 << 20


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_slices(batch.column(1)):
            hashes, first = word_hashes(data, bounds, LETTER_WORDS)
            yield pa.record_batch([batch.column(0).slice(row, len(bounds) - 1), list_array(hashes.view(np.int64), np.diff(first))],
                                  ["item", "terms"])


def _known(filter_bytes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (filter_bytes[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1


def _places(hashes: np.ndarray, ends: np.ndarray, filters: dict[int, tuple[np.ndarray, np.ndarray]], window: int, gap: int) -> np.ndarray:
    """Which words belong to a window that could lie there, with up to ``gap`` words put in; ``ends`` is where each word's text ends."""
    kept = np.zeros(len(hashes), bool)
    at = np.arange(len(hashes))
    pairs = (hashes[:-1] >> np.uint64(20)) ^ hashes[1:]
    for length, (terms, neighbours) in filters.items():
        room = _room(length, window, gap)
        known = _known(terms, hashes)
        n_known = np.concatenate(([0], np.cumsum(known, dtype=np.int64)))
        n_pairs = np.concatenate(([0], np.cumsum(_known(neighbours, pairs), dtype=np.int64)))
        last = np.minimum(at + length + room, ends)
        fits = (n_known[last] - n_known[at] >= length) & (n_pairs[last - 1] - n_pairs[at] >= length - 1 - room)
        cover = np.bincount(at[fits], minlength=len(at) + 1) - np.bincount(last[fits], minlength=len(at) + 1)
        kept |= (np.cumsum(cover)[:-1] > 0) & (known == 1)
    return kept


def _room(length: int, window: int, gap: int) -> int:
    """How many words may be put into a window of ``length`` words; short ones get a smaller share."""
    return length * gap // window


def _postings(filters: dict[int, tuple[np.ndarray, np.ndarray]], window: int, gap: int):
    """Per document its number of words, and the positions and terms of the places in which a window could lie."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(2)):
                hashes, first = word_hashes(data, bounds, LETTER_WORDS)
                counts = np.diff(first)
                at = np.flatnonzero(_places(hashes, np.repeat(first[1:], counts), filters, window, gap))
                positions = at - np.repeat(first[:-1], counts)[at]
                found = np.diff(np.searchsorted(at, first))
                yield pa.record_batch([*(c.slice(row, len(counts)) for c in batch.columns[:2]), pa.array(counts),
                                       list_array(positions.astype(np.int32), found),
                                       list_array(hashes[at].view(np.int64), found)],
                                      ["doc_id", "text_hash", "n_words", "positions", "terms"])
    return run


def _filters(items: DataFrame, window: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The hashed terms and neighbours of all windows, by window length. The driver gets at most ``FILTER_BITS`` bits for each."""
    terms, others = F.col("terms"), F.size("terms") - 1
    pairs = F.zip_with(F.slice(terms, 1, others), F.slice(terms, 2, others), lambda a, b: F.shiftright(a, 20).bitwiseXOR(b))
    bit = F.col("value").bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int")
    words = (items.select(F.least(F.size("terms"), F.lit(window)).alias("length"), F.posexplode(F.array(terms, pairs)).alias("kind", "values"))
             .select("length", "kind", F.explode("values").alias("value"))
             .select("length", "kind", F.shiftright(bit, 5).alias("word"),
                     F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(31))).alias("bits"))
             .groupBy("length", "kind", "word").agg(F.bit_or("bits").alias("bits")).toPandas())
    filters = {}
    for length, part in words.groupby("length"):
        known = np.zeros((2, FILTER_BITS // 32), np.uint32)
        known[part["kind"], part["word"]] = part["bits"].to_numpy().astype(np.uint32)
        filters[int(length)] = (known[0].view(np.uint8), known[1].view(np.uint8))
    return filters


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, gap: int = 2) -> DataFrame:
    """Find where windows of ``window`` consecutive benchmark words occur in documents, exactly and nearly.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``n_items`` and ``items_sha256`` (number and digest of the items found),
    ``contaminated``, ``text_hash`` (tells apart rows that share a doc_id) and
    ``n_near`` (items with a window whose words occur in order with at most
    ``gap`` other words among them, exact occurrences included).

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case. An item of fewer words is one window; one without words
    has none. Null and empty texts have no words. Items without an id mark
    words but aren't counted or named. Repeated rows get the same answer each.
    Without documents the result is empty; without items nothing is hit.
    """
    named = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = written(named.mapInArrow(_words, "item string, terms array<long>").where("size(terms) > 0").distinct()
                    .withColumn("entry", F.xxhash64("item", "terms")), "benchmark")
    text = F.col("text").cast("string")
    index = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
                    .mapInArrow(_postings(_filters(items, window), window, gap),
                                "doc_id long, text_hash long, n_words long, positions array<int>, terms array<long>"), "postings")
    doc = F.xxhash64("doc_id", "text_hash")
    postings = (index.where("size(terms) > 0").select(doc.alias("doc"), "text_hash", F.explode(F.arrays_zip("positions", "terms")).alias("p"))
                .select("doc", "text_hash", F.col("p.positions").alias("position"), F.col("p.terms").alias("term")))
    anchors = _anchors(items, postings.groupBy("term").count(), window)
    aligned = (postings.join(anchors, "term")
               .select("doc", "text_hash", "entry", "item", "length", (F.col("position") - F.col("offset")).alias("shift"), "near")
               .select("doc", "text_hash", "entry", "item", "length", "shift", F.explode("near").alias("n"))
               .select("doc", "text_hash", "entry", "item", "length", (F.col("shift") + F.col("n.offset")).alias("position"),
                       F.col("n.offset").alias("offset"), F.col("n.term").alias("term")).distinct())
    met = aligned.join(postings.distinct(), ["doc", "text_hash", "position", "term"], "left_semi")
    line = ["doc", "text_hash", "entry", F.col("position") - F.col("offset")]
    runs = met.withColumn("run", F.col("offset") - F.row_number().over(Window.partitionBy(*line).orderBy("offset")))
    hits = written(runs.withColumn("met", F.count("*").over(Window.partitionBy(*line, "run"))).where("met >= length")
                   .select("doc", "text_hash", "position", "item").distinct(), "hits")
    near = (_near_matches(index.where("size(terms) > 0").withColumn("doc", doc), anchors, window, gap) if gap
            else hits.select("doc", "text_hash", "item").distinct())
    n_near = near.groupBy("doc", "text_hash").agg(F.count("item").alias("n_near"))
    n_hit = hits.select("doc", "text_hash", "position").distinct().groupBy("doc", "text_hash").agg(F.count("*").alias("n_hit"))
    found = hits.select("doc", "text_hash", "item").distinct().groupBy("doc", "text_hash").agg(F.sort_array(F.collect_list("item")).alias("items"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (index.select("doc_id", "text_hash", "n_words", doc.alias("doc"))
            .join(n_hit, ["doc", "text_hash"], "left").join(found, ["doc", "text_hash"], "left")
            .join(n_near, ["doc", "text_hash"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"), "text_hash", F.coalesce("n_near", F.lit(0)).alias("n_near")))


def _near_matches(index: DataFrame, anchors: DataFrame, window: int, gap: int) -> DataFrame:
    """Documents and the items of which a window's words follow each other with at most ``gap`` others among them.

    Every posting takes along those around it, as far as a window reaches. From
    each place of the first word, the next place of every further word is taken,
    which gives the shortest stretch that begins there.
    """
    reach = window + gap - 1
    every = F.arrays_zip("positions", "terms")
    around = F.transform(every, lambda p, i: F.struct(p["terms"].alias("term"), F.slice(
        every, F.greatest(i + 1 - reach, F.lit(1)), F.lit(2 * reach + 1)).alias("around")))
    proposed = index.select("doc", "text_hash", F.explode(around).alias("p")).select("doc", "text_hash", "p.*").join(anchors, "term")

    def places(term: Column, after: Column) -> Column:
        return F.transform(F.filter("around", lambda p: (p["terms"] == term) & (p["positions"] > after)), lambda p: p["positions"])

    def end(start: Column) -> Column:
        return F.aggregate(F.slice("near", 2, F.col("length") - 1), start, lambda at, word: F.array_min(places(word["term"], at)))

    room = F.floor(F.col("length") * gap / window)
    starts = places(F.col("near")[0]["term"], F.lit(-1))
    return (proposed.where(F.exists(starts, lambda start: end(start) - start < F.col("length") + room))
            .select("doc", "text_hash", "item").distinct())


def _anchors(items: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """The rarest term of every window, with the terms of the window in order.

    Windows with a term that no posting has can't occur and get no anchor.
    """
    length = F.least(F.size("terms"), F.lit(window))
    words = (items.select("entry", "item", "terms", length.alias("length"), F.posexplode("terms").alias("offset", "term"))
             .join(frequencies, "term", "left"))
    spans = F.sequence(F.greatest(F.lit(0), F.col("offset") - F.col("length") + 1),
                       F.least(F.col("offset"), F.size("terms") - F.col("length")))
    return (words.withColumn("start", F.explode(spans))
            .groupBy("entry", "start").agg(
                F.min("length").alias("length"), F.min("item").alias("item"), F.count("count").alias("known"),
                F.min(F.struct("count", "offset", "term")).alias("rarest"),
                F.sort_array(F.collect_list(F.struct("offset", "term"))).alias("near"))
            .where("known = length")
            .select("entry", "item", "length", "near", "rarest.offset", "rarest.term"))
