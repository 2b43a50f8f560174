"""Groupings counted side by side equal those counted one by one."""

import random
from collections import Counter

from pyspark.sql import functions as F

from authlens.operators import groups
from authlens.operators.groups import Grouping
from tests.test_plans import plan

COLUMNS = ["p", "q", "r", "s"]
GROUPINGS = [Grouping(0, 1, 2), Grouping(3, 0, 1), Grouping(2, 1, 3), Grouping(1), Grouping(left=0, right=2), Grouping(left=2, right=3)]


def _rows(n: int) -> list[tuple]:
    rng = random.Random(4)
    texts = ["a", "b", "a-b", "b-a", "-", "", None]
    rare = lambda: rng.choice(texts) if rng.random() < 0.5 else f"x{rng.randrange(n)}-{rng.choice('ab')}"
    return [(rng.randrange(2), rare(), rare(), rare(), rng.choice(texts), rng.randrange(1, 4)) for _ in range(n)]


def test_labels_nulls_and_large_values(spark):
    rows, want = _rows(1500), Counter()
    for w, *texts, n in rows:
        for i, g in enumerate(GROUPINGS):
            value = None if g.value is None else texts[g.value]
            parts = [None] if g.left is None else [texts[g.left], texts[g.right]]
            want[w, i, value, None if None in parts else "-".join(parts)] += n
    df = spark.createDataFrame(rows, "w long, p string, q string, r string, s string, _n long")
    got = [tuple(r) for r in groups.count_groups(df, COLUMNS, GROUPINGS, by=["w"]).collect()]
    assert len(got) == len(want) and {r[:-1]: r[-1] for r in got} == want


def test_values_frequent_in_no_window_are_counted_where_they_are_sent(spark, monkeypatch):
    stored, keep = [], groups.materialize
    monkeypatch.setattr(groups, "materialize", lambda df, name: stored.append(keep(df, name)) or stored[-1])
    df = spark.createDataFrame([(w, "a", "b", "c", "d", 1) for w in range(600)], "w long, p string, q string, r string, s string, _n long")
    got = groups.count_groups(df, COLUMNS, GROUPINGS, by=["w"])
    assert got.count() == 600 * len(GROUPINGS) and got.where("count != 1").isEmpty()
    assert [s.count() for s in stored] == [0]


def test_groups_of_frequent_values_are_sent_once(spark):
    df = spark.createDataFrame([("a", "b", "c", "d", 1)] * 600, "p string, q string, r string, s string, _n long")
    got = groups.count_groups(df, COLUMNS, GROUPINGS)
    assert [r["count"] for r in got.collect()] == [600] * len(GROUPINGS)
    assert "Union" in plan(got).split("Exchange")[0]  # beside what is sent, not among it


def test_texts_of_a_shuffled_row_are_packed_into_one(spark):
    # Made-up texts, with the signs that part and mark the packed ones.
    texts = ["a", None, "", "\0", "\1", "\1n", "\1b\0\1a", "é-b", None]
    df = spark.createDataFrame([tuple(texts)], ", ".join(f"c{i} string" for i in range(len(texts))))
    packed = df.select(groups._packed([F.col(c) for c in df.columns]).alias("packed"))
    assert packed.select(groups._unpacked("packed")).first()[0] == texts
