"""Language identification in two steps: the family first, then the language within it.

Texts become hashed counts of three-byte runs. Linear models tell families
apart, each against the rest. Within a family, one linear support vector
machine for every two languages votes, so close relatives are separated by what
differs between them alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.samples import Adam, held_out, labelled_excerpts
from shoplytics.llm.textbytes import lower, text_slices

RUNS = 4096
#: Families by language code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
}
#: What a text without letters gets.
UNKNOWN = "und"
#: Letters and characters beyond ASCII count as themselves, capitals as small letters, all else as a blank.
_LETTERS = np.array([lower(b) if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.int64)


@dataclass
class LanguageModel:
    """Columns of ``weights`` are first the families, then every two languages of each family."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    shifts: np.ndarray


def run_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Root counts of the hashed three-byte runs of each text, scaled to length one."""
    texts = len(bounds) - 1
    letters = np.concatenate((_LETTERS[data], [32, 32]))
    runs = (letters[:-2] * 7919 + letters[1:-1] * 263 + letters[2:] * 31) % RUNS
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    keep = (letters[:-2] != 32) | (letters[1:-1] != 32)
    counts = np.sqrt(np.bincount((owner * RUNS + runs)[keep], minlength=texts * RUNS).reshape(texts, RUNS).astype(np.float32))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def _machine(x: np.ndarray, right: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """A linear support vector machine: weights and shift that put ``right`` rows above 1 and others below -1."""
    w, b = np.zeros(x.shape[1], np.float32), np.zeros(1, np.float32)
    side = np.where(right, 1, -1).astype(np.float32)
    share = np.where(right, 0.5 / max(right.sum(), 1), 0.5 / max((~right).sum(), 1)).astype(np.float32)
    optimiser = Adam([w, b], 0.1)
    for _ in range(steps):
        pull = -2 * share * side * np.maximum(0, 1 - side * (x @ w + b))
        optimiser.step([x.T @ pull + 1e-5 * w, pull.sum(keepdims=True)])
    return w, b


def train(texts: list[bytes], languages: np.ndarray) -> LanguageModel:
    """Learn from texts and their languages."""
    known = sorted(set(languages))
    listed = [[x for x in known if x in members] for members in FAMILIES.values()]
    families = [f for f in listed if f] + [[x] for x in known if not any(x in m for m in FAMILIES.values())]
    pairs = [p for f in families for p in combinations(f, 2)]
    if not known:
        return LanguageModel([], [], np.zeros((RUNS, 0), np.float32), np.zeros(0, np.float32))
    x = np.concatenate([run_counts(np.frombuffer(t, np.uint8), np.array([0, len(t)])) for t in texts])
    machines = [_machine(x, np.isin(languages, f)) for f in families]
    for a, b in pairs:
        both = np.isin(languages, (a, b))
        machines.append(_machine(x[both], languages[both] == a))
    return LanguageModel(families, pairs, np.stack([w for w, _ in machines], axis=1), np.concatenate([b for _, b in machines]))


def predict(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text and how sure that is, from 0 to 1."""
    margins = run_counts(data, bounds) @ model.weights + model.shifts
    sure = 1 / (1 + np.exp(-3 * margins.astype(np.float64)))
    count = len(model.families)
    family = margins[:, :count].argmax(axis=1)
    names, scores = np.empty(len(margins), object), np.zeros(len(margins))
    for f, members in enumerate(model.families):
        rows = np.flatnonzero(family == f)
        votes = np.zeros((len(rows), len(members)))
        for column, (a, b) in enumerate(model.pairs, count):
            if a in members:
                votes[:, members.index(a)] += sure[rows, column]
                votes[:, members.index(b)] += 1 - sure[rows, column]
        best = votes.argmax(axis=1)
        names[rows] = np.array(members, object)[best]
        scores[rows] = sure[rows, f] * (votes.max(axis=1) / max(len(members) - 1, 1) if len(members) > 1 else 1)
    return names, scores


def learn_languages(docs: DataFrame, per_label: int = 300) -> LanguageModel:
    """Train on excerpts of 2 KB of at most ``per_label`` documents of each language, held-out ones excepted."""
    sample = labelled_excerpts(docs, docs.select("doc_id", F.col("lang").alias("label")), per_label, 4, 512)
    return train(list(sample["excerpt"]), sample["label"].to_numpy(object))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and the answer
    depends on the text alone. Texts that are null or have no letter get ``und``
    with score 0, and so does every text if the model knows no language. Repeated
    rows are answered each. An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1), rows=512):
                names, scores = predict(model, data, bounds) if model.families else ([None] * (len(bounds) - 1), np.zeros(len(bounds) - 1))
                yield pa.record_batch([*(c.slice(row, len(bounds) - 1) for c in (batch.column(0), batch.column(2))),
                                       pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "letters", "name", "sure"])

    text = F.col("text").cast("string")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
             .mapInArrow(run, f"doc_id {kind}, letters boolean, name string, sure double"))
    known = F.col("letters") & F.col("name").isNotNull()
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.when(known, F.col("name")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(known, F.col("sure")).otherwise(0.0).alias("score"))
