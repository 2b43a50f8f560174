"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to 13;
letters A-Z count as a-z.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_LETTERS = _FOLD.copy()  # as above, with every other ASCII sign as a gap too
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_VALUE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a block: byte buffer, word bounds, hashes, and each text's first word."""

    buffer: np.ndarray  # folded bytes, texts parted by one space
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # words bounds[i]:bounds[i + 1] belong to text i
    offset: np.ndarray  # byte where text i starts in the buffer
    total: np.ndarray  # running sum that hashes are taken from

    def head(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes, told apart by ``size``."""
        stop = np.minimum(self.start + size, self.end)
        return mix((self.total[stop - 1] - self.total[self.start - 1]) * _DOWN[self.start] + np.uint64(size))


def split_words(raw: list[bytes], signs: bool = True) -> Words:
    """Find and hash the words of each text in ``raw``; without ``signs``, ASCII signs part words too."""
    global _UP, _DOWN
    buffer = (_FOLD if signs else _LETTERS)[np.frombuffer(b" " + b" ".join(raw) + b" ", dtype=np.uint8)]
    if len(_UP) <= len(buffer):
        size = max(len(buffer) + 1, BLOCK_BYTES * 5 // 4)
        _UP = _powers(_BASE, size)
        _DOWN = _powers(pow(_BASE, -1, 1 << 64), size)
    gap = buffer == 32
    change = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = change[::2], change[1::2]
    total = np.cumsum(_VALUE[buffer] * _UP[: len(buffer)], dtype=np.uint64)
    code = mix((total[end - 1] - total[start - 1]) * _DOWN[start])
    lengths = np.fromiter((len(x) + 1 for x in raw), dtype=np.int64, count=len(raw))
    offset = np.concatenate([[1], 1 + np.cumsum(lengths)])
    return Words(buffer, start, end, code, np.searchsorted(start, offset), offset[:-1], total)


_STEP = np.array([pow(0xA24BAED4963EE407, k + 1, 1 << 64) | 1 for k in range(64)], dtype=np.uint64)


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Distinct hashes of ``size`` successive words, sorted, per text.

    A shorter text has one shingle, its whole word sequence; a text without
    words has none.
    """
    n, h = len(words.hash), words.hash
    if n >= size:
        run = np.zeros(n - size + 1, dtype=np.uint64)
        for k in range(size):
            run += h[k : n - size + 1 + k] * _STEP[k]
        run = mix(run)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            part = np.sort(run[a : b - size + 1])
            keep = np.ones(len(part), dtype=bool)
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            out.append(part[keep])
        elif b > a:
            out.append(mix((h[a:b] * _STEP[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.empty(0, dtype=np.uint64))
    return out
