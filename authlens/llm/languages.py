"""Which languages a document mixes, and in what shares.

Byte trigrams of labelled documents give one distribution per language.  A
document is cut into short spans; expectation-maximisation finds the language
shares under which its spans are likeliest.  Languages are then dropped one by
one while the likelihood lost is less than the penalty for keeping them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.batches import map_texts

BUCKETS = 1 << 14
SPAN = 48
FIT_DOCUMENTS = 20_000
NO_LANGUAGE = "und"


def _grams(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Trigram bucket at every byte, and where each text starts (and the last ends)."""
    raw = [f" {t.lower()}  ".encode("utf-8", "surrogatepass") if t else b"   " for t in texts]
    data = np.frombuffer(b"".join(raw) + b"  ", dtype=np.uint8).astype(np.uint32)
    code = (data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]) * np.uint32(2654435761)
    return code >> np.uint32(18), np.cumsum([0, *map(len, raw)])


def fit_profiles(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities, from rows with text and ``lang``.

    About ``fit_documents`` rows, chosen by a hash of ``doc_id``, are counted.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, fit_documents / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(texts: list) -> tuple[list, list]:
        rows, bucket, number = [], [], []
        grams, bounds = _grams(texts)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            found, n = np.unique(grams[a : b - 2], return_counts=True)
            rows.append(np.full(len(found), i))
            bucket.append(found)
            number.append(n)
        return np.concatenate(rows), [np.concatenate(bucket), np.concatenate(number)]

    counted = (
        map_texts(chosen, count, "bucket int, n long", keep=("lang",)).groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    ).toPandas()  # at most one row per language and bucket
    names = sorted(counted.lang.unique())
    table = np.full((len(names), BUCKETS), 0.5)
    np.add.at(table, (np.searchsorted(names, counted.lang), counted.bucket.to_numpy()), counted.n.to_numpy(float))
    return names, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _shares(likely: np.ndarray, own: np.ndarray, first: np.ndarray, active: np.ndarray, rounds: int = 25):
    """EM for each text's shares over its active languages; returns shares and log-likelihood."""
    share = active / active.sum(1, keepdims=True)
    size = np.diff(first, append=len(likely))[:, None]
    for _ in range(rounds):
        joint = likely * share[own]
        joint /= joint.sum(1, keepdims=True)
        share = np.add.reduceat(joint, first) / size
    return share, np.add.reduceat(np.log((likely * share[own]).sum(1)), first)


def mixtures(texts: list, table: np.ndarray, penalty: float = 3.0) -> np.ndarray:
    """Language shares (text x language) of each text; all zero for a text without letters."""
    n, languages = len(texts), len(table)
    if not languages:
        return np.zeros((n, 0))
    grams, bounds = _grams(texts)
    length = np.diff(bounds)
    spans = -(-length // SPAN)
    first = np.cumsum(spans) - spans
    own = np.repeat(np.arange(n), spans)
    start = bounds[own] + SPAN * (np.arange(len(own)) - first[own])
    score = np.stack([np.add.reduceat(row[grams], start) for row in table], axis=1)
    likely = np.exp(np.maximum(score - score.max(1, keepdims=True), -60)).astype(np.float64)
    active = np.ones((n, languages))
    share, fit = _shares(likely, own, first, active)
    cost = penalty + 0.5 * np.log(spans)
    open_ = np.arange(n)
    for _ in range(languages - 1):
        trial = active[open_]
        trial[np.arange(len(open_)), np.where(trial > 0, share[open_], 2).argmin(1)] = 0
        keep = np.isin(own, open_)
        new_own = np.searchsorted(open_, own[keep])
        new_first = np.searchsorted(new_own, np.arange(len(open_)))
        new_share, new_fit = _shares(likely[keep], new_own, new_first, trial)
        better = new_fit + cost[open_] >= fit[open_]
        open_ = open_[better]
        if not len(open_):
            break
        active[open_], share[open_], fit[open_] = trial[better], new_share[better], new_fit[better]
    lettered = np.fromiter((any(map(str.isalpha, t or "")) for t in texts), bool, n)
    return share * lettered[:, None]


def language_mixture(docs: DataFrame, labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """``doc_id, lang_pred, score, languages, shares`` for every row of ``docs``.

    Only ``text`` enters a prediction.  ``lang_pred`` is the language with the
    largest share and ``score`` that share; ``languages`` and ``shares`` list
    all that were kept, largest first.  Null text, text without a letter, and
    any text when ``labelled`` has no usable row, give ``und`` with score 0.
    """
    names, table = fit_profiles(labelled, fit_documents)
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def predict(texts: list) -> tuple[None, list]:
        pred, score, kept, shares = [], [], [], []
        for row in mixtures(texts, sent.value):
            order = [i for i in np.argsort(-row, kind="stable") if row[i] > 0]
            pred.append(names[order[0]] if order else NO_LANGUAGE)
            score.append(min(1.0, float(row[order[0]])) if order else 0.0)
            kept.append([names[i] for i in order])
            shares.append([float(row[i]) for i in order])
        return None, [pred, score, kept, shares]

    return map_texts(docs, predict, "lang_pred string, score double, languages array<string>, shares array<double>")
