"""Token counts of whole texts by a compiled byte-level BPE transducer.

A text falls into pretokens (words, numbers, signs, white space) whose bounds
depend on a few neighbouring characters only.  The transducer is back in its
start state at each bound, so the state map of a chunk that starts there is
constant, and composing the maps of successive chunks is a running sum of their
counts.  All pretokens of a block advance together, one byte a step.

Null and empty texts have no tokens.  Strings of added tokens (such as an
end-of-text mark) inside a text count as one token, as the library has them.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.batches import map_texts
from authlens.llm.transducer import CountingTransducer

_SIGN, _LETTER, _NUMBER, _SPACE = 0, 1, 2, 3
# White space as Unicode defines it.
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def _kinds() -> np.ndarray:
    """Kind of every code point."""
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    kinds = np.array([{"L": _LETTER, "N": _NUMBER}.get(x, _SIGN) for x in first], dtype=np.uint8)
    kinds[_WHITE] = _SPACE
    return kinds


def pretoken_starts(points: np.ndarray) -> np.ndarray:
    """Where pretokens start in one text of code points, which ends with two zeros as padding."""
    kind = _kinds()[points]
    n = len(points) - 2
    start = np.ones(n, dtype=bool)
    if n < 2:
        return start
    white = kind == _SPACE
    here, before, after = kind[1:n], kind[: n - 1], white[2 : n + 1]
    after = after | (np.arange(2, n + 1) >= n)  # white space at the end stays in one piece
    both = white[1:n] & white[: n - 1]
    start[1:] = np.where(both, ~after, (here != before) & ~((points[: n - 1] == 32) & ~white[1:n]))
    # English endings after an apostrophe, unless the apostrophe belongs to a run of signs or follows a space.
    quote = np.flatnonzero(points[:n] == 39)
    if len(quote):
        left = np.where(quote > 0, quote - 1, 0)
        free = (quote == 0) | ((kind[left] != _SIGN) & (points[left] != 32))
        a, b = points[quote + 1], points[quote + 2]
        one = np.isin(a, [ord(c) for c in "stmd"])
        two = ((b == ord("e")) & ((a == ord("r")) | (a == ord("v")))) | ((a == ord("l")) & (b == ord("l")))
        size = np.where(free & one, 2, np.where(free & two, 3, 0))
        quote, size = quote[size > 0], size[size > 0]
        start[quote + 1] = False
        ends = quote + size
        start[ends[ends < n]] = True
        # The next pretoken may itself be white space or a sign; its own start is already marked.
    return start


@functools.lru_cache(maxsize=2)
def _machine(tokenizer_json: str) -> tuple[CountingTransducer, re.Pattern | None]:
    added = [re.escape(t["content"]) for t in json.loads(tokenizer_json)["added_tokens"]]
    return CountingTransducer(tokenizer_json), re.compile("|".join(added)) if added else None


def count_tokens(texts: list, tokenizer_json: str) -> np.ndarray:
    """Number of tokens of each text."""
    machine, added = _machine(tokenizer_json)
    total = np.zeros(len(texts), dtype=np.int64)
    parts, owner = [], []
    for i, text in enumerate(texts):
        found = added.split(text) if text and added and added.search(text) else [text or ""]
        total[i] = len(found) - 1
        parts += found
        owner += [i] * len(found)
    starts, buffers, base = [], [], 0
    owners = []
    for i, part in zip(owner, parts):
        if part:
            raw = part.encode("utf-8", "surrogatepass")
            points = np.frombuffer((part + "\0\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            at = np.flatnonzero(pretoken_starts(points))
            if len(raw) > len(part):
                wide = points[:-2]
                width = 1 + (wide > 0x7F).astype(np.int64) + (wide > 0x7FF) + (wide > 0xFFFF)
                at = (np.cumsum(width) - width)[at]
            starts.append(at + base)
            owners.append(np.full(len(at), i))
            buffers.append(raw)
            base += len(raw)
    if not starts:
        return total
    data = np.frombuffer(b"".join(buffers), dtype=np.uint8)
    start, own = np.concatenate(starts), np.concatenate(owners)
    length = np.diff(start, append=base)
    order = np.argsort(-length, kind="stable")
    start, own, length = start[order], own[order], length[order]
    live = np.searchsorted(-length, -np.arange(length[0]), side="left")  # pretokens longer than each step
    state = np.zeros(len(start), dtype=np.int64)
    counts = np.zeros(len(start), dtype=np.int64)
    for step, n in enumerate(live.tolist()):
        state[:n], made = machine.advance(state[:n], data[start[:n] + step].astype(np.int64))
        counts[:n] += made
    np.add.at(total, own, counts)
    return total


def default_tokenizer() -> str:
    """Path of the vocabulary that jobs use unless told otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None) -> str:
    """The tokenizer definition at ``path`` as text; it travels with the job's tasks."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Repeated rows are counted each; null text has 0 bytes and 0 tokens.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    counted = map_texts(
        docs,
        lambda texts: (
            None,
            [
                np.fromiter((len((t or "").encode("utf-8", "surrogatepass")) for t in texts), np.int64, len(texts)),
                count_tokens(texts, spec.value),
            ],
        ),
        "n_bytes long, n_tokens long",
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
