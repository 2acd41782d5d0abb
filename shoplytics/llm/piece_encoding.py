"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A word starts as single characters. The best-ranked merge of two neighbours is
applied until none is left, as byte-pair encoding does; with dropout, a keyed
hash skips some of the candidate merges, drawn anew at every place of every
text. All words of a slice of texts advance together, one merge each per step.
Equal words whose draws agree on every merge that was tried have the same
segmentation, so it is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.textbytes import _powers, list_array, mix, ragged, text_slices

SPACE = 0x2581
#: Stands for a mark U+2581 that the text itself has; it is spelled in bytes, since the vocabulary's mark means a space.
_OWN_MARK = 0x110000
_NEVER = np.iinfo(np.int64).max
#: Bytes of text that are encoded together; a task's memory is a multiple of this.
SLICE_BYTES = 3 << 18


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The tables of a byte-fallback BPE model."""

    chars: np.ndarray      # symbol of each code point; those from ``size`` on are spelled in bytes
    pairs: np.ndarray      # sorted left * size + right of all merges
    merged: np.ndarray     # piece that each pair makes
    ranks: np.ndarray      # order in which pieces are merged
    byte_ids: np.ndarray
    spelled: np.ndarray    # bytes of all pieces, one after the other
    bounds: np.ndarray
    size: int


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """Read the tables from the content of a ``.model`` file."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = sp.get_piece_size()
    pieces = [sp.id_to_piece(i) for i in range(size)]
    ids = {p: i for i, p in enumerate(pieces) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
    if any("▁" in p.lstrip("▁") for p in ids):
        raise ValueError("pieces that span several words are not supported")
    byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    if not all(sp.is_byte(int(i)) for i in byte_ids):
        raise ValueError("the model has no byte fallback")
    chars = np.arange(size, size + _OWN_MARK + 1, dtype=np.int32)
    for p, i in ids.items():
        if len(p) == 1:
            chars[ord(p)] = i
    splits = {ids[p[:k]] * size + ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
    pairs = np.array(sorted(splits), np.int64)
    scores = np.array([sp.get_score(i) for i in range(size)])
    ranks = np.unique(-scores, return_inverse=True)[1]
    spelled = [p.replace("▁", " ").encode() if p in ids else b"" for p in pieces]
    for b, i in enumerate(byte_ids):
        spelled[i] = bytes([b])
    return Vocabulary(chars, pairs, np.array([splits[p] for p in pairs.tolist()], np.int32), ranks.astype(np.int64), byte_ids,
                      np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]), size)


def _merges(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The piece that each two symbols make, or -1."""
    key = left.astype(np.int64) * v.size + right
    at = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
    return np.where((v.pairs[at] == key) & (left < v.size) & (right < v.size), v.merged[at], -1)


def _skipped(keys: np.ndarray, merges: np.ndarray, dropout: np.ndarray | float) -> np.ndarray:
    """Whether the words with these keys skip these merges."""
    return mix(keys + merges * np.uint64(0xD6E8FEB86659FD93)) < (np.minimum(dropout, 1.0) * (2 ** 64 - 2049)).astype(np.uint64)


def segment(v: Vocabulary, symbols: np.ndarray, lengths: np.ndarray, keys: np.ndarray,
            dropout: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge the symbols of many words, each with its own key and dropout.

    Returns all symbols left, word by word; each word's number of them; and
    the merges that were tried: word, place, and whether it was skipped.
    """
    tried = []
    word = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def candidates(at: np.ndarray) -> np.ndarray:
        """What the symbol at each index makes with the next one of its word, if the hash lets it."""
        made = np.full(len(at), -1, np.int32)
        inner = np.flatnonzero((at + 1 < len(word)) & (word[np.minimum(at + 1, len(word) - 1)] == word[at]))
        a = at[inner]
        found = _merges(v, symbols[a], symbols[a + 1])
        real = np.flatnonzero(found >= 0)
        a = a[real]
        merges = (place[a] * 65537 + place[a + 1]).astype(np.uint64)
        skipped = _skipped(keys[word[a]], merges, dropout[word[a]])
        tried.append((word[a], merges, skipped))
        found[real[skipped]] = -1
        made[inner] = found
        return made

    made = candidates(np.arange(len(symbols)))
    done = []
    while len(symbols):
        order = np.where(made >= 0, (v.ranks[made] << 32) + place, _NEVER)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.minimum.reduceat(order, first)
        sizes = np.diff(np.append(first, len(word)))
        over = np.repeat(best == _NEVER, sizes)
        done.append((word[over], place[over], symbols[over]))
        at = np.flatnonzero((order == np.repeat(best, sizes)) & ~over)
        symbols[at] = made[at]
        stay = ~over
        stay[at + 1] = False
        moved = np.cumsum(stay) - 1
        word, place, symbols, made = word[stay], place[stay], symbols[stay], made[stay]
        at = moved[at]
        changed = np.union1d(at, at[(at > 0) & (word[at - 1] == word[at])] - 1) if len(at) else at
        made[changed] = candidates(changed)
    words, places, symbols = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 3
    order = np.argsort((words << 32) + places, kind="stable")
    return symbols[order].astype(np.int64), np.bincount(words, minlength=len(lengths)), tuple(np.concatenate(x) for x in zip(*tried))


def segment_alike(v: Vocabulary, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: np.ndarray, keys: np.ndarray,
                  dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment each word by its own key, but words that come out alike only once.

    ``words`` is equal for equal words. Returns the symbols of all different
    segmentations, each one's number of them, and which one each word has.
    """
    which = np.zeros(len(words), np.int64)
    left, group, symbols, counts, total = np.arange(len(words)), words, [], [], 0
    while True:
        _, one, of, sizes = np.unique(group, return_index=True, return_inverse=True, return_counts=True)
        # Most words skip nothing, so the first try for a word that occurs often skips nothing either.
        rates = np.where((sizes > 1) & (total == 0), 0.0, dropout)
        at = left[one]
        found, n, (word, merges, skipped) = segment(v, v.chars[codes[ragged(starts[at], lengths[at])]], lengths[at], keys[at], rates)
        which[left] = total + of
        symbols.append(found)
        counts.append(n)
        total += len(one)
        if dropout <= 0 or (sizes == 1).all():
            break
        order = np.argsort(word, kind="stable")
        tries = np.bincount(word, minlength=len(one))
        many = np.flatnonzero(sizes[of] > 1)
        runs = tries[of[many]]
        at = order[ragged((np.cumsum(tries) - tries)[of[many]], runs)]
        owner = np.repeat(many, runs)
        own = _skipped(keys[left[owner]], merges[at], dropout)
        differs = np.zeros(len(left), bool)
        differs[owner[own != skipped[at]]] = True
        if not differs.any():
            break
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.where(own, mix(merges[at] + np.uint64(1)), np.uint64(0)))))
        ends = np.cumsum(runs)
        draws = np.zeros(len(left), np.uint64)
        draws[many] = sums[ends] - sums[ends - runs]
        left, group = left[differs], mix(mix(group[differs]) + draws[differs])
    return np.concatenate(symbols), np.concatenate(counts), which


def _in_bytes(v: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the pieces of their bytes."""
    odd = symbols >= v.size
    if not odd.any():
        return symbols, lengths
    codes, which = np.unique(symbols[odd] - v.size, return_inverse=True)
    spelled = [chr(SPACE if c == _OWN_MARK else c).encode("utf-8", "surrogateescape") for c in codes.tolist()]
    sizes = np.array([len(s) for s in spelled])
    runs = np.ones(len(symbols), np.int64)
    runs[odd] = sizes[which]
    out = np.repeat(symbols, runs)
    starts = np.cumsum(sizes) - sizes
    out[np.repeat(odd, runs)] = v.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)[ragged(starts[which], sizes[which])]]
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return out, np.bincount(owner, weights=runs, minlength=len(lengths)).astype(np.int64)


def encode(v: Vocabulary, data: np.ndarray, bounds: np.ndarray, dropout: float = 0.0, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Encode the UTF-8 texts that lie between ``bounds``; returns all ids and each text's number of them.

    A word's key comes from its text, its place there and ``seed``, so the result
    doesn't depend on how texts are grouped.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    if len(codes) < len(data):
        heads = np.concatenate(([0], np.cumsum(_heads(data))))
        bounds = heads[bounds]
    codes[codes == SPACE] = _OWN_MARK
    codes[codes == 32] = SPACE
    full = np.flatnonzero(np.diff(bounds) > 0)
    codes = np.insert(codes, bounds[full], SPACE)
    sizes = np.diff(bounds)
    sizes[full] += 1
    heads = np.cumsum(sizes) - sizes
    space = codes == SPACE
    cut = space & ~np.concatenate(([False], space[:-1]))
    cut[heads[full]] = True
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.append(starts, len(codes)))
    powers, inverse = _powers(1 << max(20, len(codes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * powers[:len(codes)])))
    hashes = mix((sums[starts + lengths] - sums[starts]) * inverse[starts])
    per_text = np.searchsorted(starts, np.append(heads, len(codes)))
    texts = mix((sums[heads + sizes] - sums[heads]) * inverse[heads] + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    text = np.repeat(np.arange(len(heads)), np.diff(per_text))
    keys = mix(texts[text] + (starts - heads[text]).astype(np.uint64))
    ids, counts, which = segment_alike(v, codes, starts, lengths, hashes, keys, dropout)
    ids, counts = _in_bytes(v, ids, counts)
    places = np.cumsum(counts) - counts
    out = ids[ragged(places[which], counts[which])].astype(np.int32)
    ends = np.concatenate(([0], np.cumsum(counts[which])))
    return out, np.diff(ends[per_text])


def _heads(data: np.ndarray) -> np.ndarray:
    """How many code points begin at each byte; bytes that aren't UTF-8 count one each."""
    heads = (data & 0xC0) != 0x80
    text = data.tobytes()
    try:
        text.decode()
    except UnicodeDecodeError:
        sizes = [len(c.encode("utf-8", "surrogateescape")) for c in text.decode("utf-8", "surrogateescape")]
        heads = np.zeros(len(data), bool)
        heads[np.cumsum([0, *sizes[:-1]])] = True
    return heads


def decode(v: Vocabulary, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts that ``encode`` was given, and their bounds."""
    sizes = v.bounds[ids + 1] - v.bounds[ids]
    data = v.spelled[ragged(v.bounds[ids], sizes)]
    ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(lengths)))]
    full = np.diff(ends) > 0
    keep = np.ones(len(data), bool)
    keep[ends[:-1][full]] = False
    return data[keep], ends - np.concatenate(([0], np.cumsum(full)))


def _encode(model: bytes, dropout: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model)
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1), SLICE_BYTES):
                ids, lengths = encode(v, data, bounds, dropout, seed)
                back, ends = decode(v, ids, lengths)
                if not (np.array_equal(back, data) and np.array_equal(ends, bounds)):
                    raise ValueError("a text does not decode to itself")
                yield pa.record_batch([batch.column(0).slice(row, len(lengths)), pa.array(lengths), list_array(ids, lengths)],
                                      ["doc_id", "n_tokens", "ids"])
    return run


def encode_documents(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Encode whole texts into piece ids, with a share of ``dropout`` of the candidate merges skipped.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``model`` is
    the content of a SentencePiece BPE model with byte fallback. Returns
    ``doc_id``, ``n_tokens`` and ``ids`` per row, repeated rows included. The same
    text gets the same ids for the same ``seed``; another seed gives another
    segmentation, and ``dropout`` 0 the plain one. Merges are skipped independently
    at every place where a word occurs.

    Every text is decoded again and compared, so a result that is not lossless
    fails the job. Null and empty texts have no tokens. An empty table gives an
    empty result.
    """
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(_encode(model, dropout, seed),
                        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>"))
