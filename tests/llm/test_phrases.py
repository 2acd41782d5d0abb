"""Phrases against counts of all runs of words. All texts are made up."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoplytics.llm import phrases
from shoplytics.llm.phrases import mine_phrases, top_phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
COLUMNS = "doc_id long, lang string, text string, block string, id string, n string, words string"


def by_counting(rows, longest, least, overlap):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= overlap * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.add((lang, " ".join(p), a, f[p[:k]], f[p[k:]], total[lang], score))
    return found


def texts(count, seed=0):
    draw = np.random.default_rng(seed)
    words = [*"abcdefgh", "É", "日本", "New", "york"]
    return [" ".join(w + draw.choice(["", "", "", "", ",", " \t", ".\n", "\x0b"]) for w in draw.choice(words, draw.integers(0, 60), p=[0.2, *[0.1] * 7, *[0.025] * 4]))
            for _ in range(count)]


@pytest.mark.parametrize("longest,least,overlap,size", [(3, 10, 50, 8 << 20), (4, 3, 30, 50), (2, 2, 100, 700)])
def test_phrases_match_counts_of_all_runs(spark, monkeypatch, longest, least, overlap, size):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", size)
    rows = [(["en", "de", None, "und"][i % 4], t) for i, t in enumerate(texts(120))]
    rows += [("en", None), (None, ""), ("xx", " \t"), ("en", "a" * 50_000), ("fr", "x x x x x x x x x x x x x x"), *[("en", "new york is new york")] * 6]
    docs = spark.createDataFrame([(i, lang, t, "1", "2", "3", "4") for i, (lang, t) in enumerate(rows)], COLUMNS).repartition(3)
    found = {tuple(r) for r in mine_phrases(docs, longest, least, overlap).collect()}
    assert found and found == by_counting(rows, longest, least, overlap)


def test_scores_of_counts_beyond_64_bits(spark):
    n = 3_000_000_000_000
    row = spark.createDataFrame([([n + 5, n], [n + 7, n], n)], "firsts array<long>, lasts array<long>, n long")
    cut = row.select(phrases._weakest_cut().alias("cut")).first().cut
    assert (cut.score, cut.l, cut.r) == (10**6 * n * n // ((n + 5) * (n + 7)), n + 5, n + 7)


def test_best_phrases_of_each_language(spark):
    rows = [("en", "b a", 5, 9), ("en", "a b", 5, 9), ("en", "é", 6, 9), ("en", "z", 1, 10), ("de", "q", 1, 1)]
    found = top_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 3)
    assert {(r.lang, r["rank"], r.phrase) for r in found.collect()} == {("en", 1, "z"), ("en", 2, "é"), ("en", 3, "a b"), ("de", 1, "q")}


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], COLUMNS)).count() == 0


def test_a_large_block_is_stored_in_short_rows():
    codes = np.arange(1, 5001, dtype=np.int32)
    rows = phrases._stored(7, "en", codes, heads=pa.array(codes), tails=pa.array(codes))
    assert max(rows["codes"].value_lengths().to_pylist()) <= phrases.ENTRIES
    assert rows["codes"].flatten().to_pylist() == rows["heads"].flatten().to_pylist() == codes.tolist()
    assert rows["first"].to_pylist() == list(range(0, 5000, phrases.ENTRIES))
