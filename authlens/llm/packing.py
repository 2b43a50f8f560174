"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized, ended by a separator and cut only where they exceed a
sequence.  Best fit places the pieces first; a local search then moves pieces,
or exchanges one or two for one, from the emptiest sequence into others.  Each
step raises the sum of squared fills, so sequences fill up or become empty.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import zlib
from array import array

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from authlens.llm.batches import map_texts
from authlens.llm.tokens import read_tokenizer
from authlens.llm.transducer import byte_letters
from authlens.session import materialize

GROUP_PIECES = 8192
PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern search of the fast encoder gives up on white space much longer than this.
LONG_GAP = 100_000
_GAP = re.compile(r"\s{2,}+")


class Encoder:
    """Token ids of whole texts for a byte-level BPE vocabulary whose ids follow its merge order."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        back = {c: b for b, c in enumerate(byte_letters())}
        self.spec = tokenizer_json
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        vocab = spec["model"]["vocab"]
        merged = [vocab[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        ranks = {bytes(back[c] for c in t): i for t, i in vocab.items() if t not in self.added}
        self.core = tiktoken.Encoding("ranks", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def library(self) -> Tokenizer:
        """The slower encoder, for texts that the fast one cannot split."""
        return Tokenizer.from_str(self.spec)

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of ``text``; strings of added tokens in it become those tokens."""
        if not text:
            return b""
        ids = array("I")
        if len(text) >= LONG_GAP and any(m.end() - m.start() >= LONG_GAP for m in _GAP.finditer(text)):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        for part in self.split_added.split(text) if self.split_added else [text]:
            if part in self.added:
                ids.append(self.added[part])
            else:
                ids.extend(self.core.encode_ordinary(part))
        return ids.tobytes()


_encoder = functools.lru_cache(maxsize=1)(Encoder)


def cut_pieces(texts: list, tokenizer_json: str, size: int, end_id: int) -> tuple[list, list]:
    """Rows and columns ``piece, start, length, ids_crc32`` of each text's pieces."""
    rows, piece, start, length, crc = [], [], [], [], []
    end = np.uint32(end_id).tobytes()
    encode = _encoder(tokenizer_json).encode
    for i, text in enumerate(texts):
        ids = encode(text) + end
        n = len(ids) // 4
        bounds = [0, *range(n % size or size, n + 1, size)]
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            rows.append(i)
            piece.append(k)
            start.append(a)
            length.append(b - a)
            crc.append(zlib.crc32(ids[4 * a : 4 * b]))
    return rows, [piece, start, length, crc]


class _Bins:
    """Open sequences and, per exchange they allow, where to find one.

    A piece of length ``b`` in a bin with ``s`` free places leaves room for
    another of length up to ``b + s``; a free bin has an entry with ``b = 0``.
    """

    def __init__(self, size: int):
        self.size = size
        self.items: list[dict[int, list[int]]] = []
        self.fill: list[int] = []
        self.rooms = [0] * (size + 1)  # per room, the set of lengths b as bits
        self.open = 0  # rooms that have any, as bits
        self.where: dict[tuple[int, int], set[int]] = {}

    def index(self, k: int, add: bool) -> None:
        free = self.size - self.fill[k]
        if not free or not self.fill[k]:
            return
        for b in (0, *self.items[k]):
            at = self.where.setdefault((b + free, b), set())
            at.add(k) if add else at.discard(k)
            if at:
                self.rooms[b + free] |= 1 << b
                self.open |= 1 << (b + free)
            else:
                self.rooms[b + free] &= ~(1 << b)
                if not self.rooms[b + free]:
                    self.open &= ~(1 << (b + free))

    def put(self, k: int, length: int, item: int) -> None:
        self.items[k].setdefault(length, []).append(item)
        self.fill[k] += length

    def take(self, k: int, length: int) -> int:
        own = self.items[k][length]
        item = own.pop()
        if not own:
            del self.items[k][length]
        self.fill[k] -= length
        return item

    def find(self, give: int, fill: int) -> tuple[int, int] | None:
        """A bin and a length ``b < give`` to exchange, so that squared fill grows."""
        top = min(self.size + 1, self.size + give - fill)  # a larger room would leave that bin emptier than this one
        rooms = (self.open >> give) << give & ((1 << max(top, 0)) - 1)
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            fits = self.rooms[room] & ((1 << give) - 1)
            if fits:
                b = (fits & -fits).bit_length() - 1
                return next(iter(self.where[room, b])), b
            rooms &= rooms - 1
        return None


def _improve(bins: _Bins, k: int) -> bool:
    """Move or exchange pieces out of bin ``k`` while that raises squared fill."""
    changed = False
    bins.index(k, False)
    while bins.fill[k]:
        lengths = sorted(bins.items[k], reverse=True)
        offers = [(x,) for x in lengths]
        for i, x in enumerate(lengths):
            offers += [(x, y) for y in lengths[i:] if x + y <= bins.size and (x != y or len(bins.items[k][x]) > 1)]
        for offer in offers:
            found = bins.find(sum(offer), bins.fill[k])
            if found:
                break
        else:
            break
        other, back = found
        bins.index(other, False)
        if back:
            returned = bins.take(other, back)
        for length in offer:
            bins.put(other, length, bins.take(k, length))
        if back:
            bins.put(k, back, returned)
        bins.index(other, True)
        changed = True
    bins.index(k, True)
    return changed


def pack(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset for pieces of 1 to ``size`` tokens."""
    bins = _Bins(size)
    free: list[list[int]] = [[] for _ in range(size + 1)]
    open_bits = 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        fits = open_bits >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            k = free[room].pop()
            if not free[room]:
                open_bits &= ~(1 << room)
        else:
            k = len(bins.fill)
            bins.items.append({})
            bins.fill.append(0)
        bins.put(k, n, i)
        left = size - bins.fill[k]
        if left:
            free[left].append(k)
            open_bits |= 1 << left
    least = -(-sum(lengths) // size)
    used = len(bins.fill)
    for k in range(used):
        bins.index(k, True)
    changed = True
    while changed and used > least:
        changed = False
        heap = [(f, k) for k, f in enumerate(bins.fill) if 0 < f < size]
        heapq.heapify(heap)
        while heap and used > least:
            f, k = heapq.heappop(heap)
            if bins.fill[k] == f and _improve(bins, k):
                changed = True
                used -= not bins.fill[k]
    place, offset = [0] * len(lengths), [0] * len(lengths)
    for k, items in enumerate(bins.items):
        at = 0
        for length, own in items.items():
            for i in own:
                place[i], offset[i] = k, at
                at += length
    return place, offset


def pack_documents(
    docs: DataFrame, size: int = 1024, end_id: int = 2, tokenizer: str | None = None, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` per piece of every document.

    A document is its text's token ids and ``end_id``; null text is empty.  One
    longer than ``size`` is cut into pieces of ``size``, of which the first may
    be shorter.  Pieces are dealt by hash into groups of about ``group_pieces``;
    a group wastes less than one sequence more than a joint packing would.
    Repeated rows are packed each.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    pieces = map_texts(
        docs,
        lambda texts: cut_pieces(texts, spec.value, size, end_id),
        "piece int, start long, length long, ids_crc32 long",
    )
    pieces = materialize(pieces, "token_pieces")
    groups = -(-pieces.count() // group_pieces) or 1

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "piece"], ignore_index=True)
        place, offset = pack(part.length.tolist(), size)
        return part.assign(sequence_id=part.pop("part_no") * (1 << 32) + np.array(place), offset=offset)

    return (
        pieces.withColumn("part_no", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .groupBy("part_no")
        .applyInPandas(solve, f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
                       "length long, ids_crc32 long, sequence_id long, offset long")
    )
