"""Per-account and per-host activity aggregates over the event table.

All of these aggregate with Spark's partial (map-side) aggregation, so a
hot account or host never funnels its raw rows into one task: each task
sends at most one partial row per group across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.keys import access_key
from authlens.functions.windows import LAST_TICK, check_width, tumbling_start
from authlens.operators.windows import with_tick, with_window_start
from authlens.session import materialize
from authlens.sources.sinks import cap_rows



def _accesses(events: DataFrame) -> DataFrame:
    return events.withColumn("access", access_key("src_user", "src_host"))


def access_counts_per_window(events: DataFrame, width: int) -> DataFrame:
    """Events per half-open window and access key."""
    w = check_width(width)
    ev = with_window_start(_accesses(events), w)
    return (
        ev.groupBy("window_start", "access")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("window_start", (F.col("window_start") + w).alias("window_end"), "access", "count")
    )


def top_accesses_per_window(events: DataFrame, width: int, k: int = 10) -> DataFrame:
    """The ``k`` most frequent access keys of each window (ties by key)."""
    counts = access_counts_per_window(events, width)
    return cap_rows(counts, k, [F.col("count").desc(), F.col("access")], by=["window_start"])


def sliding_access_counts(events: DataFrame, width: int, step: int) -> DataFrame:
    """Access counts in windows ``[b, b+width)`` for every multiple ``b`` of ``step``.

    Events are first counted per (step slot, key).  A slot's events enter the
    windows of ``width/step`` starts in a row, so a key's count only changes at
    the first of them and after the last; between changes it is repeated.  So a
    task holds two rows a slot, not one per window.
    """
    w, s = check_width(width), check_width(step, "step")
    if w % s != 0 or w < s:
        raise ValueError("width must be a multiple of step and >= step")
    slots = (
        with_tick(_accesses(events))
        .withColumn("_slot", tumbling_start("_t", s))
        .where(F.col("_slot").isNotNull())
        .groupBy("_slot", "access")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    first, last = -((LAST_TICK + 1) // s) * s, (LAST_TICK - w) // s * s  # starts of windows within BIGINT
    enter = F.coalesce(F.try_subtract("_slot", F.lit(w - s)), F.lit(first))
    leave = F.try_add("_slot", F.lit(s))  # null: never
    changes = F.array(F.struct(enter.alias("_at"), F.col("_n").alias("_more")), F.struct(leave.alias("_at"), (-F.col("_n")).alias("_more")))
    by_start = Window.partitionBy("access").orderBy("_at")
    runs = slots.select("access", F.inline(changes)).where(F.col("_at") <= last)
    runs = runs.select(
        "access",
        "_at",
        F.sum("_more").over(by_start).alias("count"),  # rows of equal start count together
        F.lead("_at").over(by_start).alias("_next"),
    )
    until = F.when(F.col("_next").isNull(), last).when(F.col("_next") > F.col("_at"), F.col("_next") - s)
    runs = runs.withColumn("_until", until)
    runs = runs.where((F.col("count") > 0) & (F.col("_until") >= F.col("_at")))
    starts = F.explode(F.sequence("_at", "_until", F.lit(s).cast("long"))).alias("window_start")
    return runs.select("access", "count", starts).select("window_start", (F.col("window_start") + w).alias("window_end"), "access", "count")


def user_host_fanout(events: DataFrame) -> DataFrame:
    """Per source account: events and distinct source and destination hosts."""
    return events.groupBy(F.col("src_user").alias("account")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("src_host").alias("src_hosts"),
        F.countDistinct("dst_host").alias("dst_hosts"),
    )


def first_seen_user_host(events: DataFrame) -> DataFrame:
    """When each account first and last reached each destination host."""
    ev = with_tick(events)
    return ev.groupBy(F.col("src_user").alias("account"), "dst_host").agg(
        F.min("_t").alias("first_time"),
        F.max("_t").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
    )


def _is_failure(status: str = "status"):
    return F.lower(F.col(status)) == "fail"


def failed_logon_counts(events: DataFrame, width: int) -> DataFrame:
    """Attempts and failures per account and half-open window."""
    w = check_width(width)
    ev = with_window_start(events, w)
    return ev.groupBy(F.col("src_user").alias("account"), "window_start").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(_is_failure(), 1)).alias("failures"),
    ).select("account", "window_start", (F.col("window_start") + w).alias("window_end"), "attempts", "failures")


def failed_logon_bursts(events: DataFrame, width: int, k: int = 20) -> DataFrame:
    """Account windows with at least ``k`` failures, and their distinct targets."""
    w = check_width(width)
    ev = with_window_start(events.where(_is_failure()), w)
    agg = ev.groupBy(F.col("src_user").alias("account"), "window_start").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("dst_host").alias("distinct_dst_hosts"),
    )
    return agg.where(F.col("failures") >= k).select(
        "account", "window_start", (F.col("window_start") + w).alias("window_end"),
        "failures", "distinct_dst_hosts",
    )


def host_connection_edges(events: DataFrame) -> DataFrame:
    """Weighted host-to-host edges: events and distinct source accounts."""
    return events.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("src_user").alias("accounts"),
    )


def host_edges(events: DataFrame) -> DataFrame:
    """Distinct directed host edges without self loops, with event counts ``n``."""
    return (
        events.where(F.col("src_host") != F.col("dst_host"))
        .groupBy("src_host", "dst_host")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def host_degrees(events: DataFrame) -> DataFrame:
    """Per host: distinct peers and events, outgoing and incoming."""
    edges = host_edges(events)
    out = edges.groupBy(F.col("src_host").alias("host")).agg(
        F.count(F.lit(1)).alias("out_peers"), F.sum("n").alias("out_events")
    )
    inc = edges.groupBy(F.col("dst_host").alias("host")).agg(
        F.count(F.lit(1)).alias("in_peers"), F.sum("n").alias("in_events")
    )
    both = out.join(inc, "host", "full")
    zero = F.lit(0).cast("long")
    return both.select(
        "host",
        F.coalesce("out_peers", zero).alias("out_peers"),
        F.coalesce("in_peers", zero).alias("in_peers"),
        F.coalesce("out_events", zero).cast("long").alias("out_events"),
        F.coalesce("in_events", zero).cast("long").alias("in_events"),
    )


def rare_connection_scores(events: DataFrame) -> DataFrame:
    """Score each (account, source host, destination host) by ``-ln(share of the account's events)``.

    The account totals are joined back rather than summed over a window,
    so a hot account's connections stay spread over many tasks.
    """
    triples = events.groupBy(F.col("src_user").alias("account"), "src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("events")
    )
    totals = triples.groupBy("account").agg(F.sum("events").alias("_total"))
    return triples.join(totals, "account").select(
        "account",
        "src_host",
        "dst_host",
        "events",
        F.ln(F.col("_total") / F.col("events")).cast("double").alias("score"),
    )


def account_sessions(events: DataFrame, gap: int = 1800, chunk: int = 86_400) -> DataFrame:
    """Split each account's activity into sessions separated by idle gaps over ``gap`` ticks.

    Skew-safe: no step orders all of one account's events in one task.
    Events are first reduced to distinct (account, tick, destination)
    rows; ticks are ordered only within (account, ``chunk``-tick block)
    groups, which hold at most ``chunk`` distinct ticks however busy the
    account is.  Blocks are then linked in order per account, and there
    is one row per non-empty block, so that step is bounded by the time
    span, not by the event count.
    """
    g, c = check_width(gap, "gap") if gap > 0 else 0, check_width(chunk, "chunk")
    ev = with_tick(events).select(F.col("src_user").alias("account"), F.col("_t").alias("t"), "dst_host")
    # Every later step reads this reduced table, written once: the log is scanned once.
    per_dst = materialize(
        ev.groupBy("account", "t", "dst_host").agg(F.count(F.lit(1)).alias("n")), "session_ticks"
    )
    ticks = per_dst.groupBy("account", "t").agg(F.sum("n").alias("n")).withColumn(
        "blk", F.floor(F.col("t") / c)
    )
    in_blk = Window.partitionBy("account", "blk").orderBy("t")
    ticks = materialize(ticks.withColumn("_prev", F.lag("t").over(in_blk)), "session_ticks")
    blocks = ticks.groupBy("account", "blk").agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    across = Window.partitionBy("account").orderBy("blk")
    blocks = blocks.withColumn("_prev_last", F.lag("_last").over(across))
    ticks = ticks.join(blocks.select("account", "blk", "_prev_last"), ["account", "blk"])
    prev = F.coalesce("_prev", "_prev_last")
    ticks = ticks.withColumn(
        "_start", F.when(F.coalesce(F.try_subtract("t", prev) > g, F.lit(True)), F.col("t"))
    )
    running = in_blk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ticks = ticks.withColumn("_local", F.max("_start").over(running))
    carry = (
        ticks.groupBy("account", "blk")
        .agg(F.max("_start").alias("_blk_start"))
        .withColumn(
            "_carry",
            F.max("_blk_start").over(across.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    ticks = ticks.join(carry.select("account", "blk", "_carry"), ["account", "blk"]).select(
        "account", "t", F.coalesce("_local", "_carry").alias("session_start")
    )
    tagged = per_dst.join(ticks, ["account", "t"])
    return tagged.groupBy("account", "session_start").agg(
        F.max("t").alias("session_end"),
        F.sum("n").cast("long").alias("events"),
        F.countDistinct("dst_host").alias("dst_hosts"),
    )
