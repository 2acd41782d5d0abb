"""Byte-level BPE encoding and decoding.

A text is split by the vocabulary's pattern, and the bytes of every match are
merged by themselves. A segment tree over the match's byte positions keeps the
leftmost pair of the best rank at its root. A merge takes that pair and renews
three leaves, those of the merged token, of the one it took in and of its left
neighbour, with the nodes above them. So a match of n bytes takes n log n steps,
however long it is. Short matches of the same depth go through their trees
together, one merge each per step.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.textbytes import list_array, ragged, text_slices
from shoplytics.llm.token_counts import SPLIT

#: The rank of a pair that makes no token.
NEVER = 1 << 40
#: Matches of up to this many bytes are merged together, longer ones one by one.
SHORT = 64
#: Characters after which a long text is cut at the next place that is a split in any case.
CHUNK = 1 << 20
#: Known matches that a task keeps before it starts anew.
MOST_KNOWN = 1 << 18
#: Tokens that are spelled at a time.
SPELLED = 1 << 16

_SPLIT = regex.compile(SPLIT)
_SURE_SPLIT = regex.compile(r"(?<=\p{L}) (?=\p{L})")


@dataclass(frozen=True, eq=False)
class Ranks:
    """The tables of a rank file."""

    ids: dict[bytes, int]
    pairs: np.ndarray      # sorted left * size + right of all pairs that make a token
    joined: np.ndarray     # the token that each pair makes, which is also its rank
    octets: np.ndarray     # the token of each single byte
    spelled: np.ndarray    # bytes of all tokens, one after the other
    bounds: np.ndarray
    size: int


@lru_cache(maxsize=2)
def read_ranks(content: bytes) -> Ranks:
    """Read the tables from the content of a ``.tiktoken`` file."""
    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    size = max(ids.values()) + 1
    found = sorted((ids[t[:i]] * size + ids[t[i:]], rank) for t, rank in ids.items()
                   for i in range(1, len(t)) if t[:i] in ids and t[i:] in ids)
    pairs, joined = np.array(found, np.int64).reshape(-1, 2).T
    tokens = [b""] * size
    for token, rank in ids.items():
        tokens[rank] = token
    return Ranks(ids, pairs.copy(), joined.copy(), np.array([ids[bytes([b])] for b in range(256)], np.int64),
                 np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]), size)


def pair_ranks(v: Ranks, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The rank of each pair of neighbours."""
    keys = left * v.size + right
    at = np.minimum(np.searchsorted(v.pairs, keys), len(v.pairs) - 1)
    return np.where(v.pairs[at] == keys, v.joined[at], NEVER)


def merge_together(v: Ranks, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Merge the rows of ``data``, bytes padded to a power of two; returns tokens, -1 where there is none."""
    n, width = data.shape
    place = np.arange(width)
    tokens = np.where(place < sizes[:, None], v.octets[data], -1)
    after = np.where(place + 1 < sizes[:, None], place + 1, width)
    before = np.tile(np.append(place - 1, 0), (n, 1))
    tree = np.full((n, 2 * width), NEVER * width)
    ranks = np.where(after[:, :-1] < width, pair_ranks(v, tokens[:, :-1], tokens[:, 1:]), NEVER)
    tree[:, width:-1] = ranks * width + place[:-1]
    level = width
    while level > 1:
        level //= 2
        tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
    rows = np.arange(n)
    while True:
        best = tree[rows, 1]
        rows, best = rows[best < NEVER * width], best[best < NEVER * width]
        if not len(rows):
            return tokens
        token, at = np.divmod(best, width)
        gone = after[rows, at]
        then, left = after[rows, gone], before[rows, at]
        tokens[rows, at], tokens[rows, gone] = token, -1
        after[rows, at], before[rows, then] = then, at
        right_rank = np.where(then < width, pair_ranks(v, token, tokens[rows, np.minimum(then, width - 1)]), NEVER)
        left_rank = np.where(left >= 0, pair_ranks(v, tokens[rows, left], token), NEVER)
        left = np.where(left >= 0, left, gone)
        nodes = np.stack([gone, at, left])
        tree[rows, nodes + width] = np.stack([np.full(len(rows), NEVER), right_rank, left_rank]) * width + nodes
        nodes += width
        for _ in range(width.bit_length() - 1):
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])


def merge_alone(v: Ranks, data: bytes) -> list[int]:
    """The tokens of one match, for long ones."""
    n = len(data)
    width = 1 << (n - 1).bit_length()
    never = NEVER * width
    tokens = v.octets[np.frombuffer(data, np.uint8)]
    leaves = np.full(width, never)
    leaves[:n - 1] = np.minimum(pair_ranks(v, tokens[:-1], tokens[1:]) * width + np.arange(n - 1), never)
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    tree = np.concatenate([[never], *reversed(levels)]).tolist()
    joined, tokens = _joined(v), tokens.tolist()
    after, before = [*range(1, n), -1], list(range(-1, n - 1))

    def renew(place: int, left: int, right: int) -> None:
        rank = joined.get(tokens[left] * v.size + tokens[right]) if left >= 0 and right >= 0 else None
        node, value = place + width, never if rank is None else rank * width + place
        tree[node] = value
        while node > 1:
            value = min(value, tree[node ^ 1])
            node >>= 1
            if tree[node] == value:
                break
            tree[node] = value

    while tree[1] < never:
        token, at = divmod(tree[1], width)
        gone = after[at]
        then = after[gone]
        tokens[at], tokens[gone], after[at] = token, -1, then
        if then >= 0:
            before[then] = at
        renew(gone, -1, -1)
        renew(at, at, then)
        if before[at] >= 0:
            renew(before[at], before[at], at)
    return [t for t in tokens if t >= 0]


@lru_cache(maxsize=2)
def _joined(v: Ranks) -> dict[int, int]:
    return dict(zip(v.pairs.tolist(), v.joined.tolist()))


class Encoder:
    """Encodes the matches of texts, each distinct one once while it is remembered."""

    def __init__(self, ranks: Ranks) -> None:
        self.ranks = ranks
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, one after the other, and their number in each text."""
        parts, lengths = [np.zeros(0, np.int64)], []
        waiting: list[tuple[int, list[str]]] = []
        characters = 0

        def settle() -> None:
            if len(self.known) > MOST_KNOWN:
                self._forget()
            self._learn(list(dict.fromkeys(m for _, matches in waiting for m in matches if m not in self.known)))
            for text, matches in waiting:
                found = np.fromiter(map(self.known.__getitem__, matches), np.int64, len(matches))
                sizes = self.bounds[found + 1] - self.bounds[found]
                parts.append(self.tokens[ragged(self.bounds[found], sizes)])
                lengths[text] += len(parts[-1])
            waiting.clear()

        for text in texts:
            lengths.append(0)
            for chunk in chunks(text):
                waiting.append((len(lengths) - 1, _SPLIT.findall(chunk)))
                characters += len(chunk)
                if characters > CHUNK:
                    settle()
                    characters = 0
        settle()
        return np.concatenate(parts), np.array(lengths, np.int64)

    def _learn(self, matches: list[str]) -> None:
        """Add the tokens of new matches."""
        v = self.ranks
        tokens, lengths = [self.tokens], []
        depths: dict[int, tuple[list[str], list[bytes]]] = {}
        for match in matches:
            octets = match.encode("utf-8", "surrogateescape")
            if octets in v.ids or len(octets) > SHORT:
                found = [v.ids[octets]] if octets in v.ids else merge_alone(v, octets)
                self.known[match] = len(self.known)
                tokens.append(found)
                lengths.append([len(found)])
            else:
                group = depths.setdefault((len(octets) - 1).bit_length(), ([], []))
                group[0].append(match)
                group[1].append(octets)
        for depth, (group, octets) in depths.items():
            data = np.frombuffer(b"".join(o.ljust(1 << depth, b"\0") for o in octets), np.uint8).reshape(len(group), -1)
            merged = merge_together(v, data, np.fromiter(map(len, octets), np.int64, len(group)))
            self.known.update(zip(group, range(len(self.known), len(self.known) + len(group))))
            tokens.append(merged[merged >= 0])
            lengths.append((merged >= 0).sum(1))
        if lengths:
            self.tokens = np.concatenate(tokens)
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(lengths))])


def chunks(text: str) -> Iterator[str]:
    """Cut a long text where a letter, a blank and a letter meet, which the pattern always splits before the blank."""
    start = 0
    while len(text) - start > CHUNK and (cut := _SURE_SPLIT.search(text, start + CHUNK)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode whole texts into the token ids of a byte-level vocabulary.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``ranks`` is the
    content of a ``.tiktoken`` file, which goes along with each task. Returns
    ``doc_id``, ``n_tokens`` and ``ids`` for every row, repeated rows included.
    Special tokens are spelled like other text. Bytes that aren't UTF-8 are kept.

    Null and empty texts have no tokens. An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks))
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                texts = (data[a:b].tobytes().decode("utf-8", "surrogateescape") for a, b in zip(bounds[:-1], bounds[1:]))
                ids, lengths = encoder.encode(texts)
                yield pa.record_batch([batch.column(0).slice(row, len(lengths)), pa.array(lengths), list_array(ids.astype(np.int32), lengths)],
                                      ["doc_id", "n_tokens", "ids"])

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>"))


def spell(v: Ranks, tokens: np.ndarray, bounds: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bytes of all tokens, and where those of each run between ``bounds`` begin; worked out ``SPELLED`` tokens at a time."""
    if len(tokens) and not (0 <= tokens.min() and tokens.max() < v.size):
        raise ValueError("an id is not in the vocabulary")
    data, ends = [], [np.zeros(1, np.int64)]
    for start in range(0, len(tokens), SPELLED):
        some = tokens[start:start + SPELLED].astype(np.int64)
        sizes = v.bounds[some + 1] - v.bounds[some]
        data.append(v.spelled[ragged(v.bounds[some], sizes)].tobytes())
        ends.append(ends[-1][-1] + np.cumsum(sizes))
    return b"".join(data), np.concatenate(ends)[bounds]


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Turn the column ``ids`` into the bytes that it stands for, as column ``octets``; other columns stay.

    Null gives null. Ids that the vocabulary lacks fail the job.
    """
    kept = [f for f in encoded.schema.fields if f.name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = read_ranks(ranks)
        for batch in batches:
            ids, row = batch.column(len(kept)), 0
            tokens = ids.flatten().to_numpy(zero_copy_only=False)
            bounds = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)))
            while row < len(batch):
                end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SPELLED, "right")) - 1)
                data, ends = spell(v, tokens[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
                part = batch.slice(row, end - row)
                octets = [data[a:b] if there else None for a, b, there in zip(ends[:-1], ends[1:], part.column(len(kept)).is_valid().to_pylist())]
                yield pa.record_batch([*part.columns[:len(kept)], pa.array(octets, pa.binary())], [*(f.name for f in kept), "octets"])
                row = end

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "octets binary"])
    return encoded.select(*(f"`{f.name}`" for f in kept), "ids").mapInArrow(run, schema)
