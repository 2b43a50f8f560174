"""Part 4: time slices and tumbling windows over integer ticks.

Two window rules are offered:

* ``half_open`` (default): ``[b, b+w)`` with ``b = floor(t/w)*w``; every
  event with an integer time lands in exactly one window.
* ``strict``: a compatibility rule for existing reports.  The horizon ``m`` is
  the greatest integer time *text* (so ``"9"`` beats ``"12"``); windows
  are the open intervals ``(b, b+w)`` for ``b = 0, w, 2w, ...`` while
  ``b + w < m``.  Events at a window edge, at or below 0, or past the
  last window fall in no window.

The horizon is a scalar subquery, so the strict rule needs no cross join
and no round trip through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.lines import integer_time
from authlens.functions.windows import LAST_TICK, check_width, tumbling_start
from authlens.session import materialize

BOUNDS = ("half_open", "strict")


def with_tick(events: DataFrame, time_col: str = "time", name: str = "_t") -> DataFrame:
    """Add the integer tick ``name`` and keep only events that have one."""
    return events.withColumn(name, integer_time(time_col)).where(F.col(name).isNotNull())


def with_window_start(events: DataFrame, width: int, time_col: str = "time") -> DataFrame:
    """Add ``window_start`` of the half-open window that holds each event's integer tick.

    Events without an integer tick drop out, as do windows whose bounds exceed a BIGINT.
    """
    w = check_width(width)
    placed = events.withColumn("window_start", tumbling_start(integer_time(time_col), w))
    return placed.where(F.col("window_start") <= LAST_TICK - w)


def time_horizon(events: DataFrame, time_col: str = "time") -> DataFrame:
    """One row ``horizon``: the greatest integer time text, read as a number.

    No row when no event has an integer time.
    """
    ints = events.where(integer_time(time_col).isNotNull())
    return (
        ints.agg(F.max(time_col).alias("_m"))
        .where(F.col("_m").isNotNull())
        .select(F.col("_m").cast("long").alias("horizon"))
    )


def horizon_value(events: DataFrame, time_col: str = "time") -> Column:
    """The horizon as a lazy scalar subquery (null when there is none)."""
    ints = events.where(integer_time(time_col).isNotNull())
    return ints.select(F.max(time_col).cast("long")).scalar()


def time_slice(events: DataFrame, lo: int, hi: int, time_col: str = "time") -> DataFrame:
    """Events with ``lo < time < hi`` as numbers; non-integer times drop out."""
    t = integer_time(time_col)
    return events.where((t > F.lit(int(lo))) & (t < F.lit(int(hi))))


def assign_windows(
    events: DataFrame,
    width: int,
    bounds: str = "half_open",
    time_col: str = "time",
) -> DataFrame:
    """Add ``window_start, window_end`` (BIGINT), keeping the events that fall in a window."""
    w = check_width(width)
    if bounds not in BOUNDS:
        raise ValueError(f"bounds must be one of {BOUNDS}")
    placed = with_window_start(events, w, time_col).withColumn("window_end", F.col("window_start") + w)
    if bounds == "half_open":
        return placed
    inside = (F.col("window_start") >= 0) & (integer_time(time_col) != F.col("window_start"))
    return placed.where(inside & (F.col("window_end") < horizon_value(events, time_col)))


def window_counts(events: DataFrame, width: int, bounds: str = "half_open") -> DataFrame:
    """Events per window: ``window_start, window_end, count`` (windows with events only).

    The strict rule reads the log once too: each window's greatest time text
    stands beside its count, and the horizon is the greatest of those.
    """
    if bounds == "half_open":
        placed = assign_windows(events.select("time"), width, bounds)
        return placed.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))
    if bounds not in BOUNDS:
        raise ValueError(f"bounds must be one of {BOUNDS}")
    w = check_width(width)
    ticks = events.select("time", integer_time("time").alias("_t"))
    # Integer times without a window of their own still count for the horizon.
    per = ticks.groupBy(tumbling_start("_t", w).alias("window_start")).agg(
        F.max(F.when(F.col("_t").isNotNull(), F.col("time"))).alias("_latest"),
        F.count_if(F.pmod("_t", F.lit(w)) != 0).alias("count"),
    )
    per = materialize(per, "window_counts")  # else each of the two uses below would scan the log
    horizon = per.select(F.max("_latest").cast("long")).scalar()
    kept = per.where((F.col("window_start") >= 0) & (F.col("count") > 0) & (F.try_add("window_start", F.lit(w)) < horizon))
    return kept.select("window_start", (F.col("window_start") + w).alias("window_end"), "count")
