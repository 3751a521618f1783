"""64-bit hashes of the words of a text, computed on whole arrays.

A word's hash is the sum over its bytes of a random number per byte value times
a power per position, scrambled at the end. It depends on the word alone, so
all executors and runs agree.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# The white space that separates words: space and the controls from tab to return.
SEPARATORS = [0x20, *range(0x09, 0x0E)]
CASED = _BYTES.copy()
CASED[SEPARATORS] = 0
# A-Z count as a-z.
UNCASED = CASED.copy()
UNCASED[ord("A") : ord("Z") + 1] = CASED[ord("a") : ord("z") + 1]

# Bytes hashed at a time, which bounds the memory of very long texts.
CHUNK_BYTES = 1 << 20


def scramble(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int, known: list[np.ndarray] = [np.ones(1, np.uint64)]) -> np.ndarray:
    while len(known[0]) < n:
        old = known[0]
        known[0] = np.concatenate([old, old * (old[-1:] * np.uint64(0x9E3779B97F4A7C15))])
    return known[0]


def _hash_piece(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    gap = (values == 0)[data]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    data = data[starts[0] :]
    starts = starts - starts[0]
    lengths = np.diff(starts, append=len(data))
    offsets = np.arange(len(data)) - np.repeat(starts, lengths)
    return scramble(np.add.reduceat(values[data] * _powers(int(lengths.max()))[offsets], starts))


def word_hashes(text: str | None, values: np.ndarray = UNCASED) -> np.ndarray:
    """Hashes of the words of ``text`` in order; A-Z count as a-z unless
    ``values`` is ``CASED``. A null text has none.

    ``values`` has a number per byte value, 0 for those that separate words.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) <= CHUNK_BYTES:
        return _hash_piece(data, values)
    pieces, at = [], 0
    while at < len(data):
        end = at + CHUNK_BYTES
        while end < len(data) and not (gaps := np.flatnonzero((values == 0)[data[end : end + CHUNK_BYTES]])).size:
            end += CHUNK_BYTES
        end = end + int(gaps[0]) if end < len(data) else len(data)
        pieces.append(_hash_piece(data[at:end], values))
        at = end
    return np.concatenate(pieces)
