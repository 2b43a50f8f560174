"""A byte-level BPE vocabulary as a finite-state transducer that emits token counts.

Reading one more byte of a word changes how many tokens the word so far has.
That change depends only on a bounded summary of what was read:

* the longest suffix that may still grow into a longer token, and
* for each place inside that suffix where such a token could start, the token
  that ends there and how many tokens fewer the text up to there has.

These summaries are the states; each transition carries a count.  The last
token of a prefix is the one that, after the last token of the text before it,
survives the merges unchanged, so a transition needs no look at earlier text.
Transitions are compiled when a text first needs them and kept in flat arrays,
which lets numpy advance all words of a block together.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    letters = {b: chr(b) for b in _PRINTABLE}
    spare = iter(range(256, 512))
    return [letters.get(b) or chr(next(spare)) for b in range(256)]


class CountingTransducer:
    """Deterministic transducer over bytes; start state 0; counts summed over transitions."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.letters = byte_letters()
        back = {c: b for b, c in enumerate(self.letters)}
        special = {t["content"] for t in spec["added_tokens"]}
        self.model = Tokenizer.from_str(tokenizer_json).model
        self.tokens = {bytes(back[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.heads = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        # A state: (open suffix, for each token start 0..len(suffix) bytes back: (token before it or b"", counts fewer)).
        start = (b"", ((b"", 0),))
        self.states = [start]
        self.ids = {start: 0}
        self._grow(1 << 16)

    def _grow(self, slots: int) -> None:
        old = getattr(self, "key", None)
        self.key = np.full(slots, -1, dtype=np.int64)
        values = getattr(self, "value", None)
        self.value = np.zeros(slots, dtype=np.int64)
        self.shift = np.uint64(64 - (slots.bit_length() - 1))
        self.used = 0
        if old is not None:
            for k, v in zip(old[old >= 0].tolist(), values[old >= 0].tolist()):
                self._put(k, v)

    def _put(self, key: int, value: int) -> None:
        slot = ((key * 0x9E3779B97F4A7C15) & ((1 << 64) - 1)) >> int(self.shift)
        while self.key[slot] >= 0:
            slot = (slot + 1) % len(self.key)
        self.key[slot], self.value[slot] = key, value
        self.used += 1

    def _survives(self, left: bytes, right: bytes) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when their joined bytes are encoded."""
        got = self.fits.get((left, right))
        if got is None:
            text = "".join(self.letters[b] for b in left + right)
            want = [self.tokens[x] for x in (left, right) if x]
            got = self.fits[left, right] = [t.id for t in self.model.tokenize(text)] == want
        return got

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        suffix, before = self.states[state]
        suffix += bytes([byte])
        n = len(suffix)
        for k in range(n, 0, -1):
            token = suffix[n - k :]
            if token in self.tokens and before[k - 1] is not None and self._survives(before[k - 1][0], token):
                count = 1 - before[k - 1][1]
                break
        else:
            raise ValueError("the vocabulary does not cover every byte")
        k = next((k for k in range(n, 0, -1) if suffix[n - k :] in self.heads), 0)
        chain = [(token, 0)]
        for j in range(1, k + 1):
            useful = suffix[n - j :] in self.heads and before[j - 1] is not None
            chain.append((before[j - 1][0], before[j - 1][1] + count) if useful else None)
        new = (suffix[n - k :], tuple(chain))
        if new not in self.ids:
            self.ids[new] = len(self.states)
            self.states.append(new)
        return self.ids[new], count

    def advance(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next state and emitted count for each (state, byte)."""
        key = state * 256 + byte
        slot = ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)
        odd = np.flatnonzero(self.key[slot] != key)
        while len(odd):
            gone = odd[self.key[slot[odd]] < 0]
            if len(gone):
                for k in np.unique(key[gone]).tolist():
                    to, count = self._compile(k >> 8, k & 255)
                    self._put(k, (to << 8) | (count + 128))
                if self.used * 2 > len(self.key):
                    self._grow(len(self.key) * 4)
                    return self.advance(state, byte)
            else:
                slot[odd] = (slot[odd] + 1) % len(self.key)
            odd = odd[self.key[slot[odd]] != key[odd]]
        value = self.value[slot]
        return value >> 8, (value & 255) - 128
