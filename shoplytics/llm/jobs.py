"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns its result.

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.byte_encoding import decode_documents
from shoplytics.llm.byte_encoding import encode_documents as encode_bytes
from shoplytics.llm.decontamination import benchmark_hits
from shoplytics.llm.languages import identify_languages, learn_languages
from shoplytics.llm.main_text import extract_main_text, learn_blocks
from shoplytics.llm.merkle_manifest import folded_root, merkle_manifest, path_digest, row_digest
from shoplytics.llm.near_duplicates import near_duplicates
from shoplytics.llm.neighbour_graph import nearest_neighbours
from shoplytics.llm.phrases import mine_phrases, top_phrases
from shoplytics.llm.piece_encoding import encode_documents
from shoplytics.llm.quality_network import learn_quality, score_quality
from shoplytics.llm.secrets_scan import scan_secrets
from shoplytics.llm.sharding import assign_shards, shard_tree, with_new_region
from shoplytics.llm.token_counts import section_tokens


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """The content of a tokenizer file; the largest has under 2 MB, so it travels with the tasks."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def run_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, to see what a corpus will cost and where."""
    return section_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a network trained on the labelled ones."""
    docs = table(spark, folder, "documents")
    return score_quality(docs, learn_quality(docs, table(spark, folder, "labels")))


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into eight shards, and where they would go with a ninth."""
    tree = shard_tree(8)
    return assign_shards(table(spark, folder, "documents"), tree, with_new_region(tree, 8))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(table(spark, folder, "documents"), words=2, percent=80).drop("text_hash")


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as piece ids, with a tenth of the merges skipped."""
    return encode_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = table(spark, folder, "pages")
    return extract_main_text(pages, learn_blocks(pages))


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(table(spark, folder, "documents"))


def run_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_hash")


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on those that name theirs."""
    docs = table(spark, folder, "documents")
    return identify_languages(docs, learn_languages(docs))


def run_byte_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as byte-level token ids and back, as digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_bytes(table(spark, folder, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    decoded = decode_documents(encoded.withColumn("ids_sha256", F.sha2(ids.cast("binary"), 256)), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("octets", 256).alias("decoded_sha256"))


def run_merkle_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document that it belongs to the corpus, tried out on a copy in which some were tampered with."""
    def leaf(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = merkle_manifest(table(spark, folder, "documents"), leaf(F.col("n_chars")), "lang", "doc_id",
                            {"doc_id": F.col("doc_id"), "tampered_leaf": F.when(tampered, leaf(F.col("n_chars") + 1))})
    folded = folded_root(F.coalesce("tampered_leaf", "leaf"), F.col("path"))
    return (found.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def run_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    found = top_phrases(mine_phrases(table(spark, folder, "documents")), 2000)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
