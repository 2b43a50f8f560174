"""The collector feed: validation, redelivery handling, lateness.

A delivery of an event is superseded by a later delivery (greater
``received_at``); between deliveries received at the same instant the
greater ``status`` wins (null lowest), then the greater value in the first
other column that differs.  That rule is a maximum over a struct, so it is associative,
commutative and idempotent: it can be applied per batch, per partition
or all at once with the same result, and Spark computes it with partial
aggregation (no event's deliveries need to meet in one place before the
shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.schema import FEED_SCHEMA

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
# Wall-clock instant of tick 0.
TICK_ZERO = "2026-03-02 00:00:00"


def conform(feed: DataFrame) -> DataFrame:
    """Select the feed columns in order, cast to the declared types."""
    return feed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def is_valid(feed: DataFrame) -> Column:
    return F.col("time").isNotNull() & F.col("src_host").isNotNull() & F.col("dst_host").isNotNull()


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined records) of a conformed feed."""
    f = conform(feed)
    valid = is_valid(f)
    return f.where(valid), f.where(~valid)


def latest_deliveries(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per ``event_id`` (within ``by``): its latest delivery.

    Of simultaneous ones the greatest status counts, then the greatest value in
    the first column, in table order, in which they differ; null is lowest.
    """
    rest = [c for c in FEED_COLUMNS if c not in ("event_id", "received_at", "status")]
    best = F.max(F.struct("received_at", "status", *rest)).alias("_best")
    return feed.groupBy("event_id", *by).agg(best).select("event_id", "_best.*", *by).select(*FEED_COLUMNS, *by)


def redelivery_report(feed: DataFrame) -> DataFrame:
    """Per collector: records, distinct events, exact copies and corrected events."""
    per_event = feed.groupBy("collector", "event_id").agg(
        F.count(F.lit(1)).alias("_records"),
        (F.countDistinct("status") + F.max(F.col("status").isNull().cast("int"))).alias("_statuses"),
    )
    events = per_event.groupBy("collector").agg(
        F.sum("_records").alias("records"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_statuses") > 1, 1)).alias("corrected"),
    )
    distinct_rows = feed.distinct().groupBy("collector").agg(F.count(F.lit(1)).alias("_distinct"))
    return events.join(distinct_rows, "collector").select(
        "collector",
        F.col("records").cast("long").alias("records"),
        "events",
        (F.col("records") - F.col("_distinct")).cast("long").alias("copies"),
        "corrected",
    )


def seconds_since_zero(instant: Column | str = "received_at") -> Column:
    """Seconds from tick 0 to a wall-clock instant, whatever the session's time zone."""
    since = (F.col(instant) if isinstance(instant, str) else instant) - F.lit(TICK_ZERO).cast("timestamp_ntz")
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(p), since) * F.lit(n) for p, n in parts.items()), F.lit(0)).cast("decimal(24,6)")


def late_arrivals(feed: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Records received more than ``threshold_seconds`` after their event's wall time."""
    delay = (seconds_since_zero().cast("double") - F.col("time")).cast("double")
    return (
        feed.where(F.col("time").isNotNull())
        .select("event_id", "collector", "time", "received_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > threshold_seconds)
    )
