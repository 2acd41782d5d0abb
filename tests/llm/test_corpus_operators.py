"""Corpus operators against brute-force versions, round trips and held-out texts. All texts and credentials here are made up."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoplytics.llm import languages, main_text, quality_network, secrets_scan, sharding
from shoplytics.llm.components import components
from shoplytics.llm.decontamination import benchmark_hits
from shoplytics.llm.jobs import tokenizer_file
from shoplytics.llm.near_duplicates import near_duplicates
from shoplytics.llm.neighbour_graph import nearest_neighbours
from shoplytics.llm.piece_encoding import decode, encode, encode_documents, segment_alike, vocabulary
from shoplytics.llm.textbytes import text_slices
from shoplytics.llm.token_counts import allocate, section_tokens

DOCS = "doc_id long, text string, n_words string, bands string, component_id string, terms string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD_TEXTS = [None, "", " ", "a", "A", "▁ ▁▁ x", "\n\n", "日本語 😀", "x" * 30_000, " " * 30_000, "one two", "one two"]


def frame(spark, texts, start=0):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(start + i, t, "1", "2", "3", "4") for i, t in enumerate(texts)], DOCS)


def invented(n, seed=0, low=30, high=120):
    draw = np.random.default_rng(seed)
    words = ["".join(draw.choice(list("abdeilmnorstu"), draw.integers(2, 8))) for _ in range(800)]
    return [" ".join(draw.choice(words, draw.integers(low, high))) for _ in range(n)]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def brute_components(texts, k):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} - {()})
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(len(s), find(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, words):
    texts = invented(60)
    for t in list(texts[:25]):
        w = t.split()
        for step in range(1, 4):
            changed = list(w)
            for i in range(0, len(w), max(1, 40 // step)):
                changed[i] = f"new{step}"
            texts.append("  ".join(changed).upper())
    texts += texts[:5] + ODD_TEXTS
    found = by_id(near_duplicates(frame(spark, texts), words=words))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == brute_components(texts, words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_near_duplicates_among_pages_of_one_template(spark):
    template, *own = invented(701, 8, 120, 121)
    own = [" ".join(t.split()[:20]) for t in own]
    for i in range(0, 120, 2):
        own[i + 400] = " ".join(own[i].split()[:5] + own[i + 400].split()[5:])
    texts = [f"{template} {t}" for t in own]
    found = by_id(near_duplicates(frame(spark, texts), words=2))
    wanted = brute_components(texts, 2)
    assert len({c for _, c in wanted}) > 500
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == wanted


def test_near_duplicates_of_rows_without_id(spark):
    rows = [(None, "a b c"), (7, "a b c"), (None, "only here"), (7, "a b c"), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=str) == sorted(
        [(None, 7, False), (7, 7, True), (None, None, True), (7, 7, True), (None, None, True)], key=str)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i + 1, i) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(200, 201), (201, 202), (202, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200, 202: 200}


def test_benchmark_hits_match_a_scan(spark):
    items = invented(12, 5, 8, 40) + ["short one", "", None, "the the the the the the the the the the the the"]
    texts = invented(30, 6)
    for i, item in enumerate(items):
        w = (item or "").split()
        texts += [texts[i] + " " + " ".join(w[:11]).upper() + ", " + texts[i + 1], " ".join(w[:9]) + " break " + " ".join(w[9:])]
    texts += ODD_TEXTS + ["so a short, one", "the " * 15]
    windows = defaultdict(set)
    for n, item in enumerate(items):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (item or "").translate(LOWER))
        for i in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(n))
    wanted = []
    for t in texts:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if names := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= names
        wanted.append((len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = by_id(benchmark_hits(frame(spark, texts), benchmark))
    assert [tuple(rows[i])[1:6] for i in range(len(texts))] == wanted
    assert benchmark_hits(frame(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0
    assert benchmark_hits(frame(spark, texts).limit(0), benchmark).count() == 0


def test_benchmark_windows_with_words_put_in(spark):
    item = "one two three four five six seven eight nine ten eleven"
    w = item.split()
    texts = [item, " ".join(w[:4] + ["x"] + w[4:]), " ".join(w[:3] + ["x"] + w[3:7] + ["y"] + w[7:10]), " ".join(w[:5] + ["x", "y", "z"] + w[5:]),
             " ".join(w[:5] + w[6:]), " ".join(w[:4] + [w[5], w[4]] + w[6:]), "one " + " ".join(w[:2] + ["two"] + w[2:10]), "a b c", "a x b c", None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, "a b c"), (3, None)], "item_id long, text string")
    rows = by_id(benchmark_hits(frame(spark, texts), benchmark))
    assert [rows[i]["n_near"] for i in range(len(texts))] == [1, 1, 1, 0, 0, 0, 1, 1, 0, 0, 0]
    assert [rows[i]["contaminated"] for i in range(len(texts))] == [True] + [False] * 6 + [True] + [False] * 3


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    tree = sharding.shard_tree(8)
    docs = frame(spark, invented(400) + ODD_TEXTS).union(frame(spark, ["again"]))
    rows = sharding.assign_shards(docs, tree, sharding.with_new_region(tree, 8)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert len(rows) == 413 and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    heavy = sharding.Node("all", tuple(sharding.Node(f"r{i}", shard=i, own_weight=w) for i, w in enumerate((1, 3))))
    share = spark.range(20_000).select(sharding.placed(F.col("id"), heavy).alias("s")).agg(F.avg("s")).first()[0]
    assert abs(share - 0.75) < 0.02


def test_piece_encoding_is_plain_without_dropout_and_lossless_with_it(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    sp, v = sentencepiece.SentencePieceProcessor(model_proto=model), vocabulary(model)
    texts = [t or "" for t in ODD_TEXTS + invented(40) + ["  two  spaces\tand\ttabs ", "Ünïcödé ça"]]
    for dropout, seed in ((0.0, 0), (0.3, 1), (0.3, 2), (1.0, 3)):
        for _, data, bounds in text_slices(pa.array(texts)):
            ids, lengths = encode(v, data, bounds, dropout, seed)
            back, ends = decode(v, ids, lengths)
            assert back.tobytes() == data.tobytes() and ends.tolist() == bounds.tolist()
            if not dropout:
                for text, found in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
                    assert "▁" in text or found.tolist() == sp.encode(text)
    docs = frame(spark, ODD_TEXTS + invented(40))
    one, same, other = ({i: r.ids for i, r in by_id(encode_documents(d, model, 0.3, s)).items()}
                        for d, s in ((docs, 1), (docs.repartition(7), 1), (docs, 2)))
    assert one == same != other and one[0] == one[1] == []


def test_merges_are_skipped_anew_at_every_place():
    v = vocabulary(tokenizer_file("piece_bpe_32k.model"))

    def pieces(text, dropout):
        _, data, bounds = next(text_slices(pa.array([text])))
        return encode(v, data, bounds, dropout, 1)[0]

    assert len(pieces("a", 0.0)) == 1
    assert np.mean(pieces(" ".join("a" * 20_000), 0.1) == pieces("a", 0.0)[0]) == pytest.approx(0.9 / 1.1, abs=0.01)
    words = np.split(found := pieces(" ".join(["international"] * 2000), 0.1), np.flatnonzero(np.isin(found, [i for i in range(v.size) if v.spelled[v.bounds[i]:v.bounds[i + 1]][:1].tobytes() == b" "])))
    assert len({tuple(w) for w in words}) > 20


def test_words_that_come_out_alike_are_segmented_as_if_alone():
    v = vocabulary(tokenizer_file("piece_bpe_32k.model"))
    draw = np.random.default_rng(2)
    words = [f"▁{w}" for w in draw.choice(["a", "the", "market", "international", "xqzj", "é"], 3000)]
    codes, lengths = np.array([ord(c) for w in words for c in w]), np.array([len(w) for w in words])
    keys, names = draw.integers(0, 1 << 63, 3000, np.uint64), np.unique(words, return_inverse=True)[1].astype(np.uint64)
    for dropout in (0.1, 0.5, 1.0):
        split = []
        for same in (names, np.arange(3000, dtype=np.uint64)):
            ids, counts, which = segment_alike(v, codes, np.cumsum(lengths) - lengths, lengths, same, keys, dropout)
            each = np.split(ids, np.cumsum(counts)[:-1])
            split.append([each[i].tolist() for i in which])
        assert split[0] == split[1]


def test_section_tokens_add_up_to_the_whole_text(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = ODD_TEXTS + ["one\ntwo  \n\n  three", "a\n" * 50, "é\n日本"]
    for rule in ("first", "last", "most"):
        rows = section_tokens(frame(spark, texts), ranks, rule).collect()
        for i, text in enumerate(texts):
            mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
            assert [r.start for r in mine[1:]] == [r.end for r in mine[:-1]]
            assert (mine[0].start, mine[-1].end) == (0, len(text or ""))
            assert sum(r.n_tokens for r in mine) > 0 or not text
    owners = {rule: allocate(np.array([2, 7, 9]), np.array([0, 3, 4]), rule)[0].tolist() for rule in ("first", "last", "most")}
    assert owners == {"first": [0, 0, 2], "last": [0, 2, 2], "most": [0, 2, 2]}


def test_secrets_by_form_and_by_company(spark):
    plain = "é password: hunter22x, Token='abc' AKIA" + "Q" * 16 + " " + "0a" * 12
    weak = "login: ann\nkey aB3dEfgh1JklmnOpq\nhttps://db.test/x\n\n aB3dEfgh1JklmnOpz"
    rows = by_id(secrets_scan.scan_secrets(frame(spark, [plain, weak, weak.split("\n\n")[1], None, "password=" + "x" * 50_000])))
    spans = "assign:2:21,access:35:55,hex:56:80"
    assert tuple(rows[0])[1:] == (1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert rows[1].spans == "identifier:0:10,key:15:32,endpoint:33:50" and rows[1].n_assign == 0
    assert rows[2].spans == rows[3].spans == "" and rows[4].spans == "assign:0:50009"
    assert secrets_scan.redact(weak).count("[secret]") == 3 and secrets_scan.redact("clean") == "clean"
    kept = secrets_scan.redact_secrets(frame(spark, [plain, None]))
    assert kept.columns == frame(spark, []).columns and by_id(kept)[1].text is None


def test_long_keys_beside_an_access_id():
    key = "aB3" + "dEf9" * 100
    text = "AKIA" + "Q" * 16 + f"\nsession {key} end"
    assert secrets_scan.secret_spans(text)[1] == [(0, 1, 20), (29, 4, 29 + len(key))]
    assert secrets_scan.redact(text) == "[secret]\nsession [secret] end"


def test_quality_network_on_held_out_texts(spark):
    good = invented(600, 3)
    bad = [" ".join(w + "!!" for w in t.upper().split()) for t in good[:300]] + [" ".join(w for w in t.split()[:9] for _ in range(9)) for t in good[300:]]
    docs = frame(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(1200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    net = quality_network.learn_quality(docs, labels)
    scored = by_id(quality_network.score_quality(docs, net))
    tested = [r for r in scored.values() if r.held_out]
    assert len(tested) > 80 and np.mean([r.predicted == (r.doc_id < 600) for r in tested]) > 0.95
    odd = quality_network.score_quality(frame(spark, ODD_TEXTS), net).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
    kept = quality_network.good_documents(docs, net)
    assert kept.schema == docs.schema and kept.count() == sum(r.predicted for r in scored.values())


def test_languages_on_held_out_texts(spark):
    endings = {"en": "ing", "de": "ung", "fr": "eau", "es": "ción"}
    texts, names = [], []
    for n, (name, ending) in enumerate(endings.items()):
        for t in invented(60, 20 + n, 5, 40):
            texts.append(" ".join(w + ending for w in t.split()))
            names.append(name)
    docs = frame(spark, texts).join(spark.createDataFrame(list(enumerate(names)), "doc_id long, lang string"), "doc_id")
    model = languages.learn_languages(docs)
    assert model.families == [["de", "en"], ["es", "fr"]]
    tested = [r for r in languages.identify_languages(docs, model).collect() if r.held_out]
    assert np.mean([r.lang_pred == names[r.doc_id] for r in tested]) > 0.95
    odd = by_id(languages.identify_languages(frame(spark, ODD_TEXTS + ["12 + 3"]), model))
    assert {odd[i].lang_pred for i in (0, 1, 2, 6, 12)} == {"und"} and all(0 <= r.score <= 1 for r in odd.values())
    unlearned = languages.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(docs, unlearned).collect()} == {"und"}


def test_main_text_leaves_the_surroundings_out(spark):
    article = "<h1>A &amp; B</h1><p>First   para <b>bold</b>ly<br>broken</p><p><i>Second<p>Third &lt;x&gt;"
    page = ("<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            f"<div class='sidebar'><p>Side</p></div><article>{article}</article><section class='comments'><p>Nice!</p></section>"
            "<form><p>Mail</p></form><footer>&copy; F</footer>")
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<nav>only</nav>", "x"),
                                   (5, "u", "<p>" * 3000 + "</div>" * 100, "x")], "page_id long, url string, html string, text string")
    model = main_text.learn_blocks(pages)
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages, model).collect()}
    text = "A & B First para boldly broken Second Third <x>"
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("", 0)}


@pytest.mark.parametrize("start", ["<body><p>", "<div>", "<br>", ""])
def test_a_head_without_end_tag_ends_where_the_page_begins(start):
    head = "<html><head><meta charset=utf-8><title>T</title> <style>p{}</style>\n<template><div>Later</div></template><script>a</script>"
    assert [text for _, text, _ in main_text.text_blocks(f"{head}{start}Shown<p>Too")] == ["Shown", "Too"]


def test_nearest_neighbours_against_all_distances(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((900, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, []), (1010, [1.0, 2.0]), (None, [1.0] * 16), rows[0]]
    found = defaultdict(list)
    for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    exact, hits = vectors.astype(np.float64), 0
    assert set(found) == set(range(0, 900, 10))
    for q, near in found.items():
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(900), far)) if i != q][:10]
        near.sort()
        assert [n[0] for n in near] == list(range(1, 11)) and all(s == pytest.approx(far[i], abs=1e-12) for _, i, s in near)
        hits += len(set(best) & {i for _, i, _ in near})
    assert hits / (10 * len(found)) > 0.97
    assert [i for _, i, _ in found[100]] == list(range(101, 111))


def test_pipeline_drops_benchmark_passages_with_a_word_put_in(spark, scratch_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    item = invented(1, 31, 16, 17)[0]
    w = item.split()
    docs = frame(spark, [item, " ".join(w[:8] + ["x"] + w[8:]), "clean text", None])
    folder = os.path.join(scratch_dir, "one-item")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(by_id(pipeline.drop_benchmark(spark, docs, folder))) == [2, 3]


def test_pipeline_keeps_clean_documents_without_id(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(7, "a copied text"), (None, "a copied text"), (None, "only here"), (None, None)], "doc_id long, text string")
    kept = pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(7, "a copied text"), (None, "only here"), (None, None)]


def test_pipeline_keeps_columns_and_clean_documents(spark, scratch_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for n, (name, stage) in enumerate(pipeline.STAGES[:-1]):
        stage(spark, kept, folder).write.parquet(os.path.join(scratch_dir, f"stage{n}"))
        after = spark.read.parquet(os.path.join(scratch_dir, f"stage{n}"))
        assert after.dtypes == docs.dtypes and 0 < after.count() <= kept.count(), name
        kept = after
    assert kept.where("text like '%AKIA%'").count() == 0
    assert kept.where("n_chars <> length(text)").count() == 0
