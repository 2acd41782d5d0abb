"""Turn raw documents into encoded training data: judge, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before has kept and ``folder`` holds the tables ``labels`` and ``benchmark``.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.decontamination import benchmark_hits
from shoplytics.llm.jobs import table, tokenizer_file
from shoplytics.llm.near_duplicates import near_duplicates
from shoplytics.llm.piece_encoding import encode_documents
from shoplytics.llm.quality_network import good_documents, learn_quality
from shoplytics.llm.secrets_scan import redact_secrets
from shoplytics.llm.tables import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality."""
    return good_documents(docs, learn_quality(docs, table(spark, folder, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all but the first document of each group of near duplicates; rows without an id are told apart by their text."""
    extra = near_duplicates(docs).where("not kept")
    extra = extra.select(F.col("doc_id").alias("_extra_id"), F.when(F.col("doc_id").isNull(), F.col("text_hash")).alias("_extra_text")).distinct()
    text = F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"]))
    return docs.join(extra, docs["doc_id"].eqNullSafe(extra["_extra_id"]) & text.eqNullSafe(extra["_extra_text"]), "left_anti")


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, also with a few words put in."""
    hits = benchmark_hits(docs, table(spark, folder, "benchmark")).where("contaminated or n_near > 0")
    hits = hits.select(F.col("doc_id").alias("_hit_id"), F.col("text_hash").alias("_hit_text")).distinct()
    same = docs["doc_id"].eqNullSafe(hits["_hit_id"]) & (F.xxhash64(docs["text"]) == hits["_hit_text"])
    return docs.join(hits, same, "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark and count the characters anew; no document goes."""
    redacted = redact_secrets(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document that is left."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark),
    ("secrets", hide_secrets),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the one before."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
