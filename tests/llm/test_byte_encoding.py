"""Byte-level encoding against the tiktoken library, and round trips."""

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoplytics.llm import byte_encoding
from shoplytics.llm.byte_encoding import Encoder, decode_documents, encode_documents, merge_alone, read_ranks
from shoplytics.llm.jobs import tokenizer_file
from shoplytics.llm.textbytes import ragged
from shoplytics.llm.token_counts import SPLIT

ODD_TEXTS = [None, "", " ", "a", "\n\n  x", "it's we'll 1234 !!?", "日本語 😀", "<|endoftext|>", "x" * 5000, " " * 5000 + "y", "\x1c\x85 z", "one two", "one two"]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks).ids, special_tokens={})


def random_texts(count, longest, letters="abcdeht 's1,\né日"):
    draw = np.random.default_rng(3)
    return ["".join(draw.choice(list(letters), draw.integers(1, longest))) for _ in range(count)]


@pytest.mark.parametrize("longest,letters", [(40, "abcdeht 's1,\né日"), (200, "abethr"), (64, "  \n")])
def test_tokens_are_those_of_the_library(ranks, library, longest, letters):
    texts = random_texts(300, longest, letters)
    ids, lengths = Encoder(read_ranks(ranks)).encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [library.encode_ordinary(t) for t in texts]


def test_long_and_short_matches_merge_alike(ranks):
    v = read_ranks(ranks)
    for text in random_texts(200, byte_encoding.SHORT, "aehtr"):
        data = np.frombuffer(text.encode().ljust(byte_encoding.SHORT, b"\0"), np.uint8)[None]
        together = byte_encoding.merge_together(v, data, np.array([len(text)]))
        assert together[together >= 0].tolist() == merge_alone(v, text.encode())


def test_long_texts_are_cut_only_where_the_pattern_splits(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_encoding, "CHUNK", 7)
    monkeypatch.setattr(byte_encoding, "MOST_KNOWN", 20)
    texts = random_texts(200, 80)
    ids, _ = Encoder(read_ranks(ranks)).encode(texts)
    assert ids.tolist() == [t for text in texts for t in library.encode_ordinary(text)]


def test_odd_documents_are_encoded_and_decoded(spark, ranks, library):
    rows = [(i, t, "1", [2]) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, octets array<int>")
    found = {r.doc_id: r for r in decode_documents(encode_documents(docs, ranks).withColumn("same", F.col("ids")), ranks).collect()}
    for i, text, *_ in rows:
        wanted = library.encode_ordinary(text or "")
        assert (list(found[i].same), found[i].n_tokens, bytes(found[i].octets)) == (wanted, len(wanted), (text or "").encode())
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_bytes_that_are_not_text_are_kept(spark, ranks):
    docs = spark.sql("select 1L doc_id, cast(x'61FF20C3' as string) text")
    assert [bytes(r.octets) for r in decode_documents(encode_documents(docs, ranks), ranks).collect()] == [b"a\xff \xc3"]



def test_many_texts_are_decoded_in_runs(ranks, monkeypatch):
    spelled = []
    monkeypatch.setattr(byte_encoding, "SPELLED", 7)
    monkeypatch.setattr(byte_encoding, "ragged", lambda starts, lengths: spelled.append(len(starts)) or ragged(starts, lengths))
    texts, v = random_texts(50, 80), read_ranks(ranks)
    ids, lengths = Encoder(v).encode(texts)
    spelled.clear()
    data, ends = byte_encoding.spell(v, ids, np.concatenate(([0], np.cumsum(lengths))))
    assert [data[a:b].decode() for a, b in zip(ends[:-1], ends[1:])] == texts
    assert max(spelled) == 7
