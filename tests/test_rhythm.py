"""Change points against all splits of short series, and planted rhythms (names and times are made up)."""

import itertools
import math
import random

import numpy as np

from authlens.operators import ingest, rhythm
from authlens.plans.core import events_of


def _best_split(counts, penalty=5.0):
    def cost(part):
        s = sum(part)
        return penalty - (s * math.log(s / len(part)) if s else 0)

    n, found = len(counts), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            ends = [*cuts, n]
            parts = [counts[i:j] for i, j in zip([0, *cuts], ends)]
            found.append((round(sum(map(cost, parts)), 7), len(parts), ends))
    return min(found)[2]


def test_periods_equal_the_best_of_all_splits():
    rng = random.Random(4)
    for _ in range(150):
        counts = [rng.choice((0, 0, 0, 1, 3, rng.randint(0, 40))) for _ in range(rng.randint(1, 10))]
        counts[0], counts[-1] = max(counts[0], 1), max(counts[-1], 1)
        days = np.flatnonzero(counts)
        got = rhythm.steady_periods(days + 7, np.array(counts)[days], 5.0)
        assert [last - 6 for _, last, _ in got] == _best_split(counts)
        assert got[0][0] == 7 and all(a[1] + 1 == b[0] for a, b in zip(got, got[1:]))
        assert sum(s for *_, s in got) == sum(counts)


def _events(spark, rows):
    return ingest.parse_events(spark.createDataFrame([(f"{t},{u},u,a,{h},k,n,o,s",) for t, u, h in rows], "line string"))


def test_long_silence_is_one_period(spark):
    far = 2**63 - 1
    ev = _events(spark, [(5, "a", "b")] * 40 + [(far, "a", "b")] * 40 + [(-5, "a", "b"), ("+3", "a", "b")])
    got = [tuple(r) for r in rhythm.activity_change_points(ev).orderBy("first_day").collect()]
    last = far // 86400
    assert got == [("a", 0, 0, 40, 40.0), ("a", 1, last - 1, 0, 0.0), ("a", last, last, 40, 40.0)]


def test_hourly_job_is_found_and_random_logons_are_not(spark):
    rng = random.Random(9)
    job = [(3600 * i + 1200 + rng.randint(-60, 60) - 7200, "job", "h") for i in range(60)]
    person = [(rng.randint(0, 10**6), "person", "h") for _ in range(300)]
    got = rhythm.periodic_connections(_events(spark, job * 2 + person)).collect()
    assert {r.account for r in got} == {"job"}
    hourly = next(r for r in got if r.period == 3600)
    assert hourly.regularity > 0.99 and hourly.times == 60 and hourly.cycles == 60


def _peel(pairs):
    near = {}
    for a, b in pairs:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    core, k, left = {}, 0, {n: set(v) for n, v in near.items()}
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        core[node] = (len(near[node]), k)
        for other in left.pop(node):
            left[other].discard(node)
    return core
