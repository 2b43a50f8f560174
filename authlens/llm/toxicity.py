"""Toxic passages and document scores from a linear-chain conditional random field.

Labels exist per document.  Word forms (a word, or how it starts) that occur in
toxic documents far more often than chance allows mark the tokens to learn
from.  A two-state chain is fitted to those tokens; its forward-backward
marginals say how likely each word is toxic.  A logistic curve fitted on the
labelled documents turns them into the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.batches import map_texts
from authlens.llm.words import Words, mix, split_words

FIT_DOCUMENTS = 2_500
FIT_CHARACTERS = 100_000
FIT_WORDS = 150_000
SLOTS = 1 << 22
AT_ONCE = 100
HEADS = (4, 5, 6, 8)
ROW = 128


@dataclass
class Chain:
    """Fitted weights: one per feature slot, label changes, bias, and the document curve."""

    weight: np.ndarray
    bias: float
    move: np.ndarray  # move[i, j]: score of going from label i to label j
    curve: tuple[float, float] = (0.0, 0.0)


def features(texts: list):
    """Words of ``texts`` (runs of letters and digits) and their feature slots, one column per feature."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    words = split_words(raw, signs=False)
    forms = [words.hash, *(words.head(k) for k in HEADS)]
    return raw, words, np.stack([((f >> np.uint64(13)) & np.uint64(SLOTS - 1)).astype(np.int32) for f in forms], axis=1)


def _scan(m: np.ndarray) -> np.ndarray:
    """Normalised row vectors v[t] = v[t-1] m[t], from v = (1/2, 1/2), for 2 x 2 matrices m[t].

    Rows of ``ROW`` steps are multiplied side by side, their products carried
    over in order, and the steps repeated with the right vector at each row.
    """
    n = len(m)
    rows = -(-n // ROW)
    m = np.concatenate([m, np.broadcast_to(np.eye(2), (rows * ROW - n, 2, 2))]).reshape(rows, ROW, 2, 2)
    whole = np.broadcast_to(np.eye(2), (rows, 2, 2))
    for t in range(ROW):
        whole = np.einsum("rij,rjk->rik", whole, m[:, t])
        whole = whole / whole.sum((1, 2), keepdims=True)
    enter = np.empty((rows, 2))
    a = b = 0.5
    for r, ((p, q), (s, u)) in enumerate(whole.tolist()):
        enter[r] = a, b
        a, b = a * p + b * s, a * q + b * u
        a, b = a / (a + b), b / (a + b)
    out = np.empty((rows, ROW, 2))
    for t in range(ROW):
        enter = np.einsum("ri,rij->rj", enter, m[:, t])
        enter = enter / enter.sum(1, keepdims=True)
        out[:, t] = enter
    return out.reshape(-1, 2)[:n]


def marginals(lean: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward: chance that each word is toxic.

    ``lean``: each word's score for toxic over clean; ``first``: words that
    start a text.  Also returns the forward and backward vectors.
    """
    if not len(lean):
        return lean, np.zeros((0, 2)), np.zeros((0, 2))
    emit = np.ones((len(lean), 1, 2))
    emit[:, 0, 1] = np.exp(np.clip(lean, -30, 30))
    step = np.exp(move)[None] * emit
    step[first] = emit[first]  # no label before the first word
    forward = _scan(step)
    back = np.concatenate([np.ones((1, 2, 2)), step[:0:-1].transpose(0, 2, 1)])
    backward = _scan(back)[::-1]
    both = forward * backward
    return both[:, 1] / both.sum(1), forward, backward


def word_chances(texts: list, chain: Chain):
    """Raw texts, their words, and each word's chance of being toxic."""
    raw, words, slots = features(texts)
    first = words.bounds[:-1][np.diff(words.bounds) > 0]
    lean = chain.weight[slots].sum(1) + chain.bias
    return raw, words, marginals(lean, first, chain.move)[0]


def _marked(slots: np.ndarray, own: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Feature slots that toxic documents hold far more often than chance allows."""
    seen = np.unique((slots.astype(np.int64) * len(toxic) + own[:, None]).ravel())
    names, slot = np.unique(seen // len(toxic), return_inverse=True)
    bad, every = np.bincount(slot, toxic[seen % len(toxic)]), np.bincount(slot)
    base, rate = max(toxic.mean(), 1e-6), bad / every
    inside = np.clip(rate, 1e-9, 1 - 1e-9)
    gain = every * (inside * np.log(inside / base) + (1 - inside) * np.log((1 - inside) / (1 - base + 1e-9)))
    return names[(gain > 18) & (rate > 0.8)]


def _spread(among: np.ndarray, limit: int) -> np.ndarray:
    """About ``limit`` of the places marked in ``among``, as stretches of 32 chosen by a hash over all."""
    stretch = mix(np.arange(len(among), dtype=np.uint64) // np.uint64(32) + np.uint64(1))
    return among & (stretch / 2.0**64 <= limit / max(among.sum(), 1))


def fit_chain(texts: list, toxic: np.ndarray, rounds: int = 80, fit_words: int = FIT_WORDS) -> Chain:
    """Fit the chain on tokens marked by the labels of their documents."""
    chain = Chain(np.zeros(SLOTS, dtype=np.float32), -4.0, np.zeros((2, 2)))
    if not len(texts) or toxic.min() == toxic.max():
        rate = float(toxic.mean()) if len(texts) else 0.0
        chain.curve = (np.log((rate + 1e-3) / (1 - rate + 1e-3)), 0.0)
        return chain
    parts = [texts[i : i + AT_ONCE] for i in range(0, len(texts), AT_ONCE)]
    found = [(np.diff(words.bounds), slots) for _, words, slots in map(features, parts)]
    sizes, slots = (np.concatenate(x) for x in zip(*found))
    own = np.repeat(np.arange(len(texts)), sizes)
    label = (np.isin(slots, _marked(slots, own, toxic)).any(1) & (toxic[own] == 1)).astype(int)
    # Learn from the words around marked ones and from clean documents, about fit_words of each.
    marks = np.concatenate([[0], np.cumsum(label)])
    at = np.arange(len(own))
    near = marks[np.minimum(at + 9, len(own))] > marks[np.maximum(at - 8, 0)]
    clean = toxic[own] == 0
    use = _spread(near & ~clean, fit_words) | _spread(clean, fit_words)
    first = np.flatnonzero((np.diff(own[use], prepend=-1) != 0) | (np.diff(at[use], prepend=-2) != 1))
    label = label[use]
    names, slots = np.unique(slots[use], return_inverse=True)
    slots = slots.reshape(len(label), -1)
    weight = np.zeros(len(names))
    inner = np.setdiff1d(np.arange(len(label)), first)
    pace, bias_pace, move_pace = np.full(len(names), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[inner - 1], label[inner]), 1)
    for _ in range(rounds):
        lean = weight[slots].sum(1) + chain.bias
        chance, forward, backward = marginals(lean, first, chain.move)
        slope = label - chance
        grad = np.bincount(slots.ravel(), np.repeat(slope, slots.shape[1]), len(names)) - 0.05 * weight
        pair = forward[inner - 1][:, :, None] * np.exp(chain.move) * backward[inner][:, None, :]
        pair[:, :, 1] *= np.exp(np.clip(lean[inner], -30, 30))[:, None]
        move_grad = seen - (pair / pair.sum((1, 2), keepdims=True)).sum(0) - 0.05 * chain.move
        pace += grad**2
        bias_pace += slope.sum() ** 2
        move_pace += move_grad**2
        weight += 0.5 * grad / np.sqrt(pace)
        chain.bias += 0.5 * slope.sum() / np.sqrt(bias_pace)
        chain.move += 0.2 * move_grad / np.sqrt(move_pace)
    chain.weight[names] = weight
    ends = np.cumsum(sizes)
    told = (toxic == 0) | (marks[ends] > marks[ends - sizes])
    scores = np.concatenate([evidence(*word_chances(part, chain)[1:]) for part in parts])
    chain.curve = _fit_curve(scores[told], toxic[told])
    return chain


def evidence(words: Words, chance: np.ndarray) -> np.ndarray:
    """Per text: log of its likeliest toxic word's chance plus the number of words tagged toxic."""
    tagged = np.concatenate([[0], np.cumsum(np.where(chance >= 0.5, chance, 0))])
    a, b = words.bounds[:-1], words.bounds[1:]
    best = np.zeros(len(a))
    filled = b > a
    if filled.any():
        best[filled] = np.maximum.reduceat(chance, a[filled])
    return np.log(np.maximum(tagged[b] - tagged[a], 0) + best + 1e-3)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton steps."""
    design, beta = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 1e-3 * beta), -3, 3)
    return float(beta[0]), float(beta[1])


def fit_toxicity(
    labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS, fit_characters: int = FIT_CHARACTERS, fit_words: int = FIT_WORDS
) -> Chain:
    """Fit on rows of ``doc_id, text, toxic``.

    About ``fit_documents`` rows, chosen by a hash of ``doc_id``, come to the
    Spark driver; those over ``fit_characters`` long are passed over.
    Of their words, about ``fit_words`` clean ones and as many near toxic ones,
    spread over all these documents, are learned from.
    """
    known = labelled.where(
        F.col("toxic").isin(0, 1) & F.col("text").isNotNull() & (F.length("text") <= fit_characters)
    ).select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, fit_documents / max(labelled.where(F.col("toxic").isNotNull()).count(), 1))
    rows = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).toPandas()
    rows = rows.sort_values(["doc_id", "text"], ignore_index=True)
    return fit_chain(rows.text.tolist(), rows.toxic.to_numpy(), fit_words=fit_words)


def toxicity(docs: DataFrame, chain: Chain, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``score``, ``predicted`` and ``toxic_spans`` for every row of ``docs``.

    ``toxic_spans`` lists ``start:end`` code points (end exclusive) of words
    that are more likely toxic than not, comma-joined.  Null and empty texts
    score as texts without a toxic word.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def score(texts: list) -> tuple[None, list]:
        chain = sent.value
        raw, words, chance = word_chances(texts, chain)
        value = 1 / (1 + np.exp(-np.clip(chain.curve[0] + chain.curve[1] * evidence(words, chance), -30, 30)))
        spans = [[] for _ in texts]
        hits = np.flatnonzero(chance >= 0.5)
        last, byte, char = -1, 0, 0
        for i, k in zip((np.searchsorted(words.bounds, hits, "right") - 1).tolist(), hits.tolist()):
            a, b = int(words.start[k] - words.offset[i]), int(words.end[k] - words.offset[i])
            if i != last:
                last, byte, char = i, 0, 0
            start = char + len(raw[i][byte:a].decode("utf-8", "surrogatepass"))
            byte, char = b, start + len(raw[i][a:b].decode("utf-8", "surrogatepass"))
            spans[i].append(f"{start}:{char}")
        return None, [value, (value >= 0.5).astype(np.int32), [",".join(s) for s in spans]]

    return map_texts(docs, score, "score double, predicted int, toxic_spans string", keep)
