"""Benchmark items that leaked into documents, also where words were edited.

Edit distance is hard to index, Hamming distance is not.  A random walk maps a
word sequence to a longer one: each step copies the current word, then moves on
or stays, as a random bit of that word and step says.  Few edits change few
copies, since two walks fall back into step after an edit.  Sampled copies of a
walk are its key; windows of documents and items whose keys agree in one of
several repetitions are candidates.  Each is confirmed by its exact edit
distance in words.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.batches import map_texts
from authlens.llm.words import mix, split_words

STEPS = 14
SAMPLED = 9
MIN_WORDS = 8
ITEMS_AT_ONCE = 5_000
FILTER_BITS = 20
CHUNK = 1 << 16


def repetitions(recall: float, edits: float, words: int) -> int:
    """Walks needed so that an item of ``words`` words, a share ``edits`` of them changed, is found.

    A window agrees when the words it moves over, about 8, are whole.  Windows
    overlap, so those of an item count as one independent window per full 7 words.
    """
    whole = (1 - edits) ** MIN_WORDS
    return max(1, int(np.ceil(np.log(1 - recall) / np.log(1 - whole) / max(1, words // 7))))


def shortest(texts: list[str]) -> int:
    """Words of the shortest text that is long enough to be searched for."""
    sizes = np.diff(split_words([t.encode("utf-8", "surrogatepass") for t in texts], signs=False).bounds) if texts else np.empty(0)
    return int(min(sizes[sizes >= MIN_WORDS], default=MIN_WORDS))


def walk_keys(words: np.ndarray, start: np.ndarray, repetition: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the walk from each ``start`` and the last place it reads."""
    sampled = np.sort(np.random.Generator(np.random.PCG64(repetition)).permutation(STEPS)[:SAMPLED])
    factor = np.random.Generator(np.random.PCG64(99 + repetition)).integers(1, 1 << 63, STEPS, dtype=np.uint64) | np.uint64(1)
    moves = mix(words + np.uint64(repetition * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    at, key = start.copy(), np.zeros(len(start), dtype=np.uint64)
    for step in range(sampled[-1] + 1):
        if step in sampled:
            key += words[at] * factor[step]
        if step < sampled[-1]:
            at += ((moves[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return key ^ (key >> np.uint64(31)), at


class Items:
    """Benchmark items by the keys of all their windows."""

    def __init__(self, ids: list, texts: list, repeats: int):
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        words = split_words(raw, signs=False) if raw else None
        self.ids, self.words, self.repeats = [], [], repeats
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:]) if raw else ()):
            if b - a >= MIN_WORDS and ids[i] is not None:
                self.ids.append(ids[i])
                self.words.append(words.hash[a:b])
        self.keys, self.places, self.maybe = [], [], []
        for r in range(repeats):
            keys, places = [np.empty(0, dtype=np.uint64)], [np.empty((0, 2), dtype=np.int64)]
            for i, own in enumerate(self.words):
                key, last = walk_keys(np.concatenate([own, np.zeros(STEPS, np.uint64)]), np.arange(len(own)), r)
                inside = np.flatnonzero(last < len(own))
                keys.append(key[inside])
                places.append(np.stack([np.full(len(inside), i), inside], axis=1))
            key, place = np.concatenate(keys), np.concatenate(places)
            order = np.argsort(key, kind="stable")
            self.keys.append(key[order])
            self.places.append(place[order])
            maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
            maybe[(key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
            self.maybe.append(maybe)


def least_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some part of ``text``, and where that part ends."""
    masks: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item.tolist()):
        masks[w] |= 1 << i
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best, end = size, 0
    for j, w in enumerate(text.tolist(), 1):  # a column of the distance table at a time, as bit vectors
        same = masks.get(w, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if score < best:
            best, end = score, j
    return best, end


def find_items(texts: list, items: Items, edits: float) -> tuple[list, list]:
    """Rows and columns ``item_id, edits, n_words`` of the items found in each text."""
    words = split_words([(t or "").encode("utf-8", "surrogatepass") for t in texts], signs=False)
    n = len(words.hash)
    code = np.concatenate([words.hash, np.zeros(STEPS, np.uint64)])
    spots = set()
    for r in range(items.repeats if items.ids else 0):
        for lo in range(0, n, CHUNK):
            start = np.arange(min(CHUNK, n - lo))
            key, _ = walk_keys(code[lo : lo + CHUNK + STEPS], start, r)
            hit = np.flatnonzero(items.maybe[r][(key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
            a, b = (np.searchsorted(items.keys[r], key[hit], side) for side in ("left", "right"))
            for at, x, y in zip((lo + hit[b > a]).tolist(), a[b > a].tolist(), b[b > a].tolist()):
                spots.update((int(i), (at - int(o)) // 4) for i, o in items.places[r][x:y])
    best: dict[tuple[int, int], int] = {}
    for i, near in spots:
        item = items.words[i]
        allowed = int(edits * len(item))
        middle = min(max(near * 4 + len(item) // 2, 0), n - 1)
        row = int(np.searchsorted(words.bounds, middle, "right")) - 1
        for doc in {row, max(row - 1, 0), min(row + 1, len(texts) - 1)}:  # an item may lie at a text's edge
            lo = max(near * 4 - allowed, int(words.bounds[doc]))
            hi = min(near * 4 + 4 + len(item) + allowed, int(words.bounds[doc + 1]))
            if hi - lo >= len(item) - allowed and best.get((doc, i)) != 0:
                found, _ = least_edits(item, words.hash[lo:hi])
                if found <= allowed:
                    best[doc, i] = min(found, best.get((doc, i), found))
    rows = sorted(best)
    return [d for d, _ in rows], [
        [items.ids[i] for _, i in rows],
        [best[k] for k in rows],
        [len(items.words[i]) for _, i in rows],
    ]


def leaked_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.99) -> DataFrame:
    """``doc_id, item_id, edits, n_words``: benchmark items found in documents.

    Words are runs of letters and digits, A-Z as a-z.  An item counts as found
    when at most ``edits`` of its words have to be inserted, dropped or replaced.
    Items of fewer than 8 words, and null texts, match nothing.  The benchmark
    is taken in blocks of about 5,000 items, each searched for in all documents.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (r.item_id, r.text))
        texts = [r.text for r in rows]
        index = Items([r.item_id for r in rows], texts, repetitions(recall, edits, shortest(texts)))
        sent = docs.sparkSession.sparkContext.broadcast(index)
        part = map_texts(
            docs, lambda texts, sent=sent: find_items(texts, sent.value, edits), f"item_id {kind}, edits int, n_words int"
        )
        found = part if found is None else found.unionByName(part)
    return found
