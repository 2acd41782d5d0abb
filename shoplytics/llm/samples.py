"""Bounded samples of labelled texts for training small models on the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplytics.llm.textbytes import text_slices


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_excerpts(docs: DataFrame, labels: DataFrame, per_label: int, pieces: int, size: int) -> pd.DataFrame:
    """Excerpts of at most ``per_label`` documents of each label.

    ``labels`` has ``doc_id`` and ``label``. Documents are drawn by a hash of
    their id, so the same table gives the same sample. Each gives ``pieces`` runs
    of ``size`` bytes spread evenly over its text, or its whole text if it is no
    longer than that. The driver gets at most
    ``labels * per_label * pieces * size`` bytes, as columns ``label`` and ``excerpt``.
    """
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (labels.where("label is not null and doc_id is not null").where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
              .withColumn("rank", rank).where(F.col("rank") <= per_label).select("doc_id", F.col("label").cast("string").alias("label")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpts = []
            for _, data, bounds in text_slices(batch.column(1)):
                for a, b in zip(bounds[:-1], bounds[1:]):
                    if b - a <= pieces * size:
                        excerpts.append(data[a:b].tobytes())
                    else:
                        starts = np.linspace(a, b - size, pieces).astype(np.int64)
                        excerpts.append(b"".join(data[s:s + size].tobytes() for s in starts))
            yield pa.record_batch([batch.column(0), pa.array(excerpts, pa.binary())], ["label", "excerpt"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = texts.mapInArrow(cut, "label string, excerpt binary").toPandas()
    found["excerpt"] = found["excerpt"].map(bytes)
    return found.sort_values(["label", "excerpt"], ignore_index=True)


class Adam:
    """Gradient steps with per-weight sizes, for a list of arrays that are changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float = 0.01) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.means = [np.zeros_like(w) for w in weights]
        self.squares = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for w, g, m, s in zip(self.weights, gradients, self.means, self.squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.999 ** self.steps)) + 1e-8)
