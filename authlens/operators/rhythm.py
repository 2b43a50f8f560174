"""Regularity and level of activity over time: periodic connections and change points."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.lines import integer_time
from authlens.operators.groups import fanout_width
from authlens.session import materialize

PERIODS = (900, 1800, 3600, 7200, 14400, 21600, 43200, 86400)
DAY = 86_400
TASK_TIMES = 250_000


def _floor(t: Column, width: int) -> Column:
    """``floor(t / width)`` in whole numbers, at any tick."""
    w = F.lit(int(width))
    return F.call_function("div", t, w) - F.when(t % w < 0, 1).otherwise(0)


def _floors(width: int) -> Callable[[Column], Column]:
    return lambda t: _floor(t, width)


def periodic_connections(
    events: DataFrame, periods: Sequence[int] = PERIODS, min_cycles: int = 10, min_regularity: float = 0.5
) -> DataFrame:
    """``account, dst_host, period, times, cycles, regularity`` of connections that keep to a rhythm.

    Each distinct time is a point on a circle that turns once a period;
    ``regularity`` is how far the points' mean lies from the centre: 1 if all
    fall on one moment of the cycle, near 0 if they are spread.  ``cycles`` is
    the number of periods with a time.

    Times are first reduced to sums per slot, the greatest common part of all
    periods.  A pair of account and host then has one row a slot, so what meets
    in one task is bounded by the time span, however busy the pair is.
    """
    slot = math.gcd(*periods)
    ticks = events.select(F.col("src_user").alias("account"), "dst_host", integer_time("time").alias("t"))
    ticks = ticks.where(F.col("t").isNotNull()).distinct().withColumn("slot", _floor(F.col("t"), slot))
    ticks = materialize(ticks, "connection_times")
    # The sums of a slot take much more room than its times, so tasks get a set number of times each.
    width = max(fanout_width(events.sparkSession), ticks.count() // TASK_TIMES)
    ticks = ticks.repartition(width, "account", "dst_host", "slot")
    sums = [F.count(F.lit(1)).alias("n")]
    for i, p in enumerate(periods):
        angle = F.pmod("t", F.lit(int(p))) * (2 * math.pi / p)
        sums += [F.sum(F.cos(angle)).alias(f"x{i}"), F.sum(F.sin(angle)).alias(f"y{i}")]
    slots = ticks.groupBy("account", "dst_host", "slot").agg(*sums)
    pairs = slots.groupBy("account", "dst_host").agg(
        F.sum("n").alias("times"), F.collect_list("slot").alias("slots"),
        *(F.sum(f"{axis}{i}").alias(f"{axis}{i}") for i in range(len(periods)) for axis in "xy"),
    )
    turns = [
        F.struct(
            F.lit(int(p)).cast("long").alias("period"),
            F.size(F.array_distinct(F.transform("slots", _floors(p // slot)))).cast("long").alias("cycles"),
            (F.hypot(f"x{i}", f"y{i}") / F.col("times")).alias("regularity"),
        )
        for i, p in enumerate(periods)
    ]
    found = pairs.select("account", "dst_host", "times", F.inline(F.array(*turns)))
    found = found.where((F.col("cycles") >= min_cycles) & (F.col("regularity") >= min_regularity))
    return found.select("account", "dst_host", "period", "times", "cycles", "regularity")


def steady_periods(days: np.ndarray, events: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """Split the days from the first to the last of ``days`` where the level of ``events`` changes.

    Returns ``first_day, last_day, events`` of each period.  A period of ``n``
    days with ``S`` events costs ``penalty - S ln(S / n)``; the split costs least
    in total, then has fewest periods, then the earliest first end.

    Days without events form runs.  The cost of a bound inside a run is concave
    in its place, so the best bounds lie at the ends of runs, and a long silence
    is one step of the search.
    """
    gap = np.diff(days) > 1
    first = np.concatenate([days, days[:-1][gap] + 1])
    order = np.argsort(first, kind="stable")
    first = first[order]
    count = np.concatenate([events, np.zeros(gap.sum(), events.dtype)])[order]
    m, end = len(first), np.append(first[1:], days[-1] + 1)
    total = np.concatenate([[0], np.cumsum(count)])
    cost, periods, stop = np.zeros(m + 1), np.zeros(m + 1, int), np.zeros(m, int)
    for i in range(m - 1, -1, -1):
        s, n = (total[i + 1 :] - total[i]).astype(float), (end[i:] - first[i]).astype(float)
        whole = penalty - s * np.log(np.where(s > 0, s, 1) / np.where(s > 0, n, 1)) + cost[i + 1 :]
        best = whole.min()
        ties = np.flatnonzero(whole <= best + 1e-9 + 1e-13 * total[-1])
        pick = ties[periods[i + 1 :][ties].argmin()]
        cost[i], periods[i], stop[i] = whole[pick], periods[i + 1 + pick] + 1, i + 1 + pick
    out, i = [], 0
    while i < m:
        out.append((int(first[i]), int(end[stop[i] - 1]) - 1, int(total[stop[i]] - total[i])))
        i = stop[i]
    return out


def activity_change_points(events: DataFrame, penalty: float = 5.0) -> DataFrame:
    """``account, first_day, last_day, events, daily_mean``: each account's periods of steady activity.

    Events with a time of digits alone are counted per account and day first;
    one task then sees one number per active day of an account.
    """
    digits = F.when(F.col("time").rlike(r"\A[0-9]+\z"), F.col("time").try_cast("long"))
    daily = events.select(F.col("src_user").alias("account"), _floor(digits, DAY).alias("day")).where("day IS NOT NULL")
    daily = daily.groupBy("account", "day").agg(F.count(F.lit(1)).alias("n"))
    accounts = daily.groupBy("account").agg(F.array_sort(F.collect_list(F.struct("day", "n"))).alias("a"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (account, *period)
                for account, days, counts in zip(batch.account, batch.days, batch.counts)
                for period in steady_periods(np.asarray(days), np.asarray(counts), penalty)
            ]
            yield pd.DataFrame(rows, columns=["account", "first_day", "last_day", "events"])

    periods = accounts.select("account", F.col("a.day").alias("days"), F.col("a.n").alias("counts"))
    periods = periods.mapInPandas(split, "account string, first_day long, last_day long, events long")
    return periods.withColumn("daily_mean", F.col("events") / (F.col("last_day") - F.col("first_day") + 1))
