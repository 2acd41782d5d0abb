"""A small byte-level convolutional network that scores the quality of texts.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over the bytes of a chunk, and the strongest answer of each is kept. A
small layer turns these, and how full the chunk is, into one number per chunk,
whose mean over the text gives the probability. Varied text excites many
filters, repeated text few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.samples import Adam, held_out, labelled_excerpts
from shoplytics.llm.textbytes import text_slices

CHUNK, OVERLAP = 512, 32
WIDTH, STRIDE = 8, 4
CODES, FILTERS, HIDDEN = 8, 32, 16
#: Scores from here on count as good.
GOOD = 0.3
_WINDOWS = np.arange(0, CHUNK - WIDTH + 1, STRIDE)[:, None] + np.arange(WIDTH)


@dataclass
class Network:
    codes: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    hidden: np.ndarray
    hidden_shift: np.ndarray
    out: np.ndarray
    out_shift: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())


def chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts as rows of bytes, and how many each text has; short texts are filled with zeros."""
    sizes = np.diff(bounds)
    counts = 1 + np.maximum(0, -(-(sizes - CHUNK) // (CHUNK - OVERLAP)))
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.minimum(number * (CHUNK - OVERLAP), np.maximum(sizes[owner] - CHUNK, 0))
    inside = starts[:, None] + np.arange(CHUNK) < sizes[owner][:, None]
    at = np.where(inside, (bounds[owner] + starts)[:, None] + np.arange(CHUNK), len(data))
    return np.append(data, np.uint8(0))[at], counts


def _pooled(net: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest answer of every filter in each chunk, and where it was given."""
    inputs = net.codes[rows][:, _WINDOWS].reshape(len(rows) * len(_WINDOWS), WIDTH * CODES)
    answers = (inputs @ net.filters).reshape(len(rows), len(_WINDOWS), FILTERS)
    return answers.max(axis=1) + net.shift, answers


def _marks(net: Network, rows: np.ndarray, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    full = np.count_nonzero(rows, axis=1)[:, None] / CHUNK
    inputs = np.hstack((np.maximum(pooled, 0), 1 - full, full < 0.2)).astype(np.float32)
    hidden = np.maximum(inputs @ net.hidden + net.hidden_shift, 0)
    return hidden @ net.out + net.out_shift, hidden, inputs


def scores(net: Network, data: np.ndarray, bounds: np.ndarray, at_once: int = 256) -> np.ndarray:
    """The probability that each text is good."""
    rows, counts = chunks(data, bounds)
    blocks = (rows[i:i + at_once] for i in range(0, len(rows), at_once))
    marks = np.concatenate([_marks(net, block, _pooled(net, block)[0])[0] for block in blocks])
    mean = np.add.reduceat(marks, np.cumsum(counts) - counts) / counts
    return 1 / (1 + np.exp(-mean.astype(np.float64)))


def train(texts: list[bytes], good: np.ndarray, steps: int = 340, batch: int = 48, seed: int = 1) -> Network:
    """Learn all weights from labelled excerpts by ``steps`` gradient steps on the log loss."""
    draw = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    net = Network(start(256, CODES) * 8, start(WIDTH * CODES, FILTERS), np.zeros(FILTERS, np.float32), start(FILTERS + 2, HIDDEN),
                  np.zeros(HIDDEN, np.float32), start(HIDDEN), np.zeros(1, np.float32))
    if not len(texts):
        return net
    optimiser = Adam(net.weights(), 0.004)
    rows, counts = chunks(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    ends = np.cumsum(counts)
    while optimiser.steps < steps:
        order = draw.permutation(len(texts))
        for picked in (order[i:i + batch] for i in range(0, len(order), batch)):
            x = np.concatenate([rows[ends[t] - counts[t]:ends[t]] for t in picked])
            n = counts[picked]
            pooled, answers = _pooled(net, x)
            marks, hidden, inputs = _marks(net, x, pooled)
            p = 1 / (1 + np.exp(-np.add.reduceat(marks, np.cumsum(n) - n) / n))
            d_marks = np.repeat((p - good[picked]) / n / len(picked), n).astype(np.float32)
            d_hidden = np.outer(d_marks, net.out) * (hidden > 0)
            d_pooled = (d_hidden @ net.hidden[:FILTERS].T) * (pooled > 0)
            octets = x[np.arange(len(x))[:, None, None], _WINDOWS[answers.argmax(axis=1)]]
            seen = net.codes[octets].reshape(len(x), FILTERS, WIDTH * CODES)
            d_inputs = (d_pooled[:, :, None] * net.filters.T).reshape(-1, CODES)
            d_codes = np.stack([np.bincount(octets.ravel(), d_inputs[:, c], 256) for c in range(CODES)], axis=1)
            optimiser.step([d_codes.astype(np.float32), np.einsum("nf,nfi->if", d_pooled, seen), d_pooled.sum(axis=0),
                            inputs.T @ d_hidden, d_hidden.sum(axis=0), hidden.T @ d_marks, d_marks.sum(keepdims=True)])
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> Network:
    """Train on excerpts of 2 KB of at most ``per_label`` good and as many bad documents, held-out ones excepted.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are ignored.
    """
    sample = labelled_excerpts(docs, labels.select("doc_id", F.col("quality").alias("label")), per_label, 4, CHUNK)
    return train(list(sample["excerpt"]), (sample["label"] == "1").to_numpy(np.float32))


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 if good).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and the score
    depends on the text alone. Null and empty texts get the score of an empty
    chunk. Repeated rows are scored each. An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_column_scores(net, batch.column(1)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def _column_scores(net: Network, column: pa.Array) -> np.ndarray:
    parts = [scores(net, data, bounds) for _, data, bounds in text_slices(column)]
    return np.concatenate(parts) if parts else np.zeros(0)


def good_documents(docs: DataFrame, net: Network) -> DataFrame:
    """The rows of ``docs`` whose text is good, with all their columns."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.greater_equal(pa.array(_column_scores(net, batch.column(text))), GOOD))

    return docs.mapInArrow(run, docs.schema)
