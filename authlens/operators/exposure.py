"""Which hosts an intruder could have reached, and when first.

Hosts are exposed by analyst marks and then by every later connection from an
exposed host.  This is an earliest-arrival search: each round follows only the
connections of hosts whose exposure just became known or earlier, and keeps the
least time per host.  All of it are joins and partial minima over the whole
connection table; the Spark driver only sees how many hosts changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from authlens.functions.lines import integer_time
from authlens.session import Steps, materialize


def connections(events: DataFrame) -> DataFrame:
    """Distinct ``src_host, dst_host, t`` of events that did not fail, without those inside one host."""
    worked = events.where((F.lower("status") != "fail") & (F.col("src_host") != F.col("dst_host")))
    ticks = worked.select("src_host", "dst_host", integer_time("time").alias("t"))
    return ticks.where(F.col("t").isNotNull()).distinct()


def exposure(events: DataFrame, marks: DataFrame) -> DataFrame:
    """``host, exposed_at, marked`` for every host that marks or later connections expose.

    A mark exposes its ``src_host`` at its ``time``.  A connection at or after
    the moment its source was exposed exposes its destination, also through
    several connections of one tick in any order.  Chains may have any length;
    a chain takes a round for each of its hosts.
    """
    steps = Steps(events.sparkSession, "exposure")
    marked = marks.where("src_host IS NOT NULL AND time IS NOT NULL").groupBy(F.col("src_host").alias("host"))
    known = steps.write(marked.agg(F.min("time").alias("exposed_at")).select("*", F.lit(True).alias("marked"), F.lit(True).alias("fresh")))
    start = known.agg(F.min("exposed_at")).first()[0]
    moves = connections(events)
    # Connections before the first mark expose nothing.
    moves = materialize(moves.where(F.col("t") >= start) if start is not None else moves.limit(0), "exposure_moves")
    while True:
        source = known.where("fresh").select(F.col("host").alias("src_host"), "exposed_at")
        reached = moves.join(source, "src_host").where("t >= exposed_at").groupBy(F.col("dst_host").alias("host")).agg(F.min("t").alias("t"))
        both = known.select("host", "exposed_at", "marked", F.lit(None).cast("long").alias("t")).unionByName(
            reached.select("host", F.lit(None).cast("long").alias("exposed_at"), F.lit(False).alias("marked"), "t")
        )
        merged = both.groupBy("host").agg(F.min("exposed_at").alias("old"), F.min("t").alias("t"), F.max("marked").alias("marked"))
        earlier = F.col("t").isNotNull() & (F.col("old").isNull() | (F.col("t") < F.col("old")))
        seen = Observation()
        merged = merged.select("host", F.least("old", "t").alias("exposed_at"), "marked", earlier.alias("fresh"))
        known = steps.write(merged.observe(seen, F.count_if("fresh").alias("changed")))
        steps.drop_older()
        if not seen.get["changed"]:
            return known.drop("fresh")
