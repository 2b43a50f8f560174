"""A random forest for small labelled tables, scored as a column expression."""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

Node = float | tuple[int, float, "Node", "Node"]  # a leaf's share of positives, or feature, bound, below, above


def _impurity(positive: int, n: int) -> float:
    return positive * (n - positive) / n if n else 0.0


def _grow(rows: list[tuple], labels: list[int], depth: int, tried: int, rng: random.Random) -> Node:
    n, positive = len(rows), sum(labels)
    share = (positive + 0.5) / (n + 1)
    if depth == 0 or positive in (0, n) or n < 4:
        return share
    best = (_impurity(positive, n) - 1e-9, None, None)
    for feature in rng.sample(range(len(rows[0])), tried):
        order = sorted(range(n), key=lambda i: rows[i][feature])
        left = 0
        for k in range(1, n):
            left += labels[order[k - 1]]
            low, high = rows[order[k - 1]][feature], rows[order[k]][feature]
            if low < high:
                mixed = _impurity(left, k) + _impurity(positive - left, n - k)
                if mixed < best[0]:
                    best = (mixed, feature, (low + high) / 2)
    _, feature, bound = best
    if feature is None:
        return share
    parts: tuple[list, list] = ([], [])
    for row, label in zip(rows, labels):
        parts[row[feature] >= bound].append((row, label))
    below, above = (_grow([r for r, _ in p], [y for _, y in p], depth - 1, tried, rng) for p in parts)
    return feature, bound, below, above


def fit_forest(rows: list[tuple], labels: list[int], trees: int = 12, depth: int = 5, seed: int = 3) -> list[Node]:
    """Trees on resampled rows, each split choosing among a random half of the features."""
    rng = random.Random(seed)
    if not rows:
        return []
    tried = (len(rows[0]) + 1) // 2
    forest = []
    for _ in range(trees):
        drawn = rng.choices(range(len(rows)), k=len(rows))
        forest.append(_grow([rows[i] for i in drawn], [labels[i] for i in drawn], depth, tried, rng))
    return forest


def forest_score(forest: list[Node], features: list[Column]) -> Column:
    """Mean share of positives over the leaves that a row reaches; 0 for an empty forest."""

    def score(node: Node) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        feature, bound, below, above = node
        return F.when(features[feature] < bound, score(below)).otherwise(score(above))

    total = F.lit(0.0)
    for tree in forest:
        total = total + score(tree)
    return total / max(len(forest), 1)
