"""Numpy helpers for text columns inside Spark tasks: slices of whole texts, hashed words, ragged runs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACES = b"\t\n\x0b\x0c\r "


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(column: pa.Array, most: int = SLICE_BYTES, rows: int = 1 << 14) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts, of about ``most`` bytes and at most ``rows`` texts.

    Yields the first row of a run, the run's bytes, and where each of its
    texts begins, with the end of the last one. A longer text gets a run of its
    own, so memory follows the longest text and not the batch. Nulls are empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, min(row + rows, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1))
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def byte_values(is_word, fold=None) -> np.ndarray:
    """One random 64-bit value per word byte and 0 for all others; ``fold`` maps a byte to the one it counts as."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    return np.array([values[fold(b) if fold else b] if is_word(b) else 0 for b in range(256)], np.uint64)


def lower(byte: int) -> int:
    """ASCII capitals as small letters."""
    return byte + 32 if 65 <= byte <= 90 else byte


#: Words are what stands between ASCII white space.
SPACED_WORDS = byte_values(lambda b: b not in _SPACES, lower)
#: Words are runs of ASCII letters, digits and characters beyond ASCII.
LETTER_WORDS = byte_values(lambda b: b >= 128 or chr(b).isalnum(), lower)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def word_hashes(data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word with the total at the end."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    coded = values[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = coded != 0
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    starts_here[cuts] = inside[cuts + 1]
    ends_here[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    powers, inverse = _powers(1 << max(20, (n - 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(coded * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, bounds)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of the runs that begin at ``starts``, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Runs of ``values`` as an Arrow list column."""
    bounds = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))
