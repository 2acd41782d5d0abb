"""Operators look at all of their input, in pieces that keep a task small. All texts are made up."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoplytics.llm import main_text, near_duplicates, piece_encoding
from shoplytics.llm.jobs import tokenizer_file


def test_rare_shingles_are_told_by_all_sets(spark):
    texts = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"))
    counts = near_duplicates.shingle_counts(texts.select(F.col("doc_id").alias("node")), texts, 2)
    assert [r.n for r in counts.collect()] == [50_000]


def test_a_block_is_judged_by_all_its_words():
    start = "one two three four five six seven eight nine ten eleven twelve "
    a, b = (main_text.inputs([(0, start + end, 0.0)])[0] for end in ("subscribe " * 30, "newspaper " * 30))
    assert not np.array_equal(a, b)
    assert np.isclose(a[main_text.PATH_BITS:-3].sum(), 1.2) and np.isclose(b[main_text.PATH_BITS:-3].sum(), 1.2)


def test_encoding_many_texts_takes_little_memory():
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("abcdehnorst"), draw.integers(2, 9))) for _ in range(5000)]
    texts = [" ".join(draw.choice(words, 300)) for _ in range(2500)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    run = piece_encoding._encode(tokenizer_file("piece_bpe_32k.model"), 0.1, 0)
    assert sum(len(b) for b in run(iter([batch.slice(0, 10)]))) == 10
    tracemalloc.start()
    try:
        assert sum(len(b) for b in run(iter([batch]))) == len(texts)
        peak = tracemalloc.get_traced_memory()[1] >> 20
    finally:
        tracemalloc.stop()
    print("MB", peak)
    assert peak < 150
