"""Lateral movement: time-ordered chains of logons hopping from host to host.

A hop is a successful remote logon (``LogOn``/``Success``, source host
differs from destination).  It continues the latest hop by which its account
reached the host it leaves, if that arrival was earlier and at most
``max_gap`` ticks ago.  Several hops may continue the same one, so a fan-out
from one foothold forms a single tree with the hop that started it.

The link is an as-of match without a range join: arrivals and departures of
one (account, host) are sorted together inside time buckets of ``max_gap``
ticks, with arrivals copied into the next bucket too.  A bucket holds one
account's events at one host within ``2 * max_gap`` ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from authlens.functions.lines import integer_time
from authlens.session import Steps, materialize

HOP = ("account", "src_host", "dst_host", "t")


def logon_hops(events: DataFrame) -> DataFrame:
    """Distinct successful remote logons: ``account, src_host, dst_host, t``."""
    remote = events.where(
        (F.col("orientation") == "LogOn") & (F.col("status") == "Success") & (F.col("src_host") != F.col("dst_host"))
    )
    hops = remote.select(F.col("src_user").alias("account"), "src_host", "dst_host", integer_time("time").alias("t"))
    return hops.where(F.col("t").isNotNull()).distinct()


def previous_hops(hops: DataFrame, max_gap: int) -> DataFrame:
    """``hops`` with ``before``: the hop that each one continues, or null.

    Of arrivals at the same tick, the one from the greatest host counts.
    """
    bucket = F.floor(F.col("t") / int(max_gap))
    hop = F.struct(*HOP)
    leave = hops.select("account", F.col("src_host").alias("host"), "t", F.lit(0).alias("kind"), hop.alias("hop"), bucket.alias("b"))
    reach = hops.select(
        "account", F.col("dst_host").alias("host"), "t", F.lit(1).alias("kind"), hop.alias("hop"),
        F.explode(F.array(bucket, bucket + 1)).alias("b"),
    )
    # At equal ticks departures sort first, so they never take an arrival of that tick.
    order = Window.partitionBy("account", "host", "b").orderBy("t", "kind", "hop").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("kind") == 1, F.col("hop")), ignorenulls=True).over(order)
    matched = leave.unionByName(reach).withColumn("before", last).where("kind = 0")
    near = F.when(F.col("t") - F.col("before.t") <= int(max_gap), F.col("before"))
    return matched.select("hop", near.alias("before"))


def movement_chains(events: DataFrame, marks: DataFrame | None = None, max_gap: int = 3600) -> DataFrame:
    """One row per hop of every chain of at least two hops.

    Columns: ``account, src_host, dst_host, time``; ``step``, 0 for the hop
    that started the chain; ``start_time, start_host, first_host``, which name
    that hop within the account; and ``marked``, whether an analyst mark names
    this hop.  Chains may have any length: each round doubles how far a hop
    looks back.
    """
    steps = Steps(events.sparkSession, "movement")
    linked = previous_hops(logon_hops(events), max_gap)
    state = linked.select(
        "hop", F.coalesce("before", "hop").alias("start"), F.when(F.col("before").isNull(), 0).otherwise(1).cast("long").alias("step")
    )
    total = None
    while True:
        seen = Observation()
        state = steps.write(state.observe(seen, F.sum("step").alias("total")))
        steps.drop_older()
        if seen.get["total"] == total or not seen.get["total"]:
            break
        total = seen.get["total"]
        back = state.select(F.col("hop").alias("start"), F.col("start").alias("earlier"), F.col("step").alias("more"))
        state = state.join(back, "start").select("hop", F.col("earlier").alias("start"), (F.col("step") + F.col("more")).alias("step"))
    started = materialize(state.where("step > 0").select("start").distinct(), "movement_starts")
    chains = state.join(started, "start", "left_semi").select(
        "hop.*", "step", F.col("start.t").alias("start_time"), F.col("start.src_host").alias("start_host"),
        F.col("start.dst_host").alias("first_host"),
    )
    if marks is None:
        marked = chains.withColumn("marked", F.lit(False))
    else:
        known = marks.select(F.col("src_user").alias("account"), "src_host", "dst_host", F.col("time").alias("t")).distinct()
        marked = chains.join(known.withColumn("_m", F.lit(True)), list(HOP), "left").withColumn(
            "marked", F.coalesce("_m", F.lit(False))
        )
    return marked.select(
        "account", "src_host", "dst_host", F.col("t").alias("time"), "step", "start_time", "start_host", "first_host", "marked"
    )
