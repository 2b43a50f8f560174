"""Graph analyses on host and account-host graphs, as iterative DataFrame jobs.

Every iteration is a handful of joins and partial aggregations over the
edge list, so the work is spread by node and a hub node (a domain
controller receiving a third of all traffic) only adds rows to stream,
never a group to gather in one task.  Each iteration's result is written
to the shared checkpoint folder and read back, which cuts the lineage so
plans stay small and a lost executor costs one iteration, not the job.
The Spark driver only decides when to stop, from one small count per
iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from authlens.session import Steps, materialize

MAX_ROUNDS = 100


def host_edges(events: DataFrame) -> DataFrame:
    """Distinct directed host edges ``src, dst`` without self loops."""
    return (
        events.where(F.col("src_host") != F.col("dst_host"))
        .select(F.col("src_host").alias("src"), F.col("dst_host").alias("dst"))
        .distinct()
    )


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as ``hi > lo`` pairs, self loops dropped."""
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )


def component_labels(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``node, component`` for every node on a non-loop edge; component = least node.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its least node in
    O(log^2 n) rounds.  The least neighbours are written before they are
    joined back, so both sides of each join arrive through a shuffle of
    their own and adaptive execution can split a hub's rows over tasks.
    """
    steps = Steps(edges.sparkSession, "components")
    e = steps.write(_canonical(edges, a, b))
    for _ in range(MAX_ROUNDS):
        around = e.selectExpr("inline(array(struct(hi AS u, lo AS v), struct(lo AS u, hi AS v)))").groupBy("u")
        around = around.agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count_if(F.expr("v < u")).alias("below"))
        # In a star, a node has either one lesser neighbour or only greater ones.
        seen = Observation()
        loose = F.count_if(F.expr("below > 1 OR (below = 1 AND high > u)")).alias("loose")
        least = steps.write(around.observe(seen, loose).select("u", F.least("low", "u").alias("m")))
        if not seen.get.get("loose"):
            break
        # Large star: the greater neighbours of a node go to the least of its neighbourhood.
        large = steps.write(e.join(least, F.col("lo") == F.col("u")).select("hi", F.col("m").alias("lo")))
        # Small star: a node and its lesser neighbours go to the least of them.
        least = steps.write(large.groupBy("hi").agg(F.min("lo").alias("m")))
        moved = large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        e = steps.write(moved.unionByName(least.withColumnRenamed("m", "lo")).distinct())
        steps.drop_older()
    else:
        raise RuntimeError("connected components did not converge")
    steps.drop_older()
    return least.select(F.col("u").alias("node"), F.col("m").alias("component"))


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``node, component, size``: :func:`component_labels` with each component's number of nodes."""
    labelled = component_labels(edges, a, b)
    sizes = materialize(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component_sizes")
    return labelled.join(sizes, "component").select("node", "component", "size")


def pagerank(
    edges: DataFrame,
    a: str = "src",
    b: str = "dst",
    damping: float = 0.85,
    tol: float | None = None,
    max_iter: int = 300,
) -> DataFrame:
    """``node, rank``: PageRank with dangling mass spread evenly; ranks sum to 1.

    Power iteration until the total absolute change is under ``tol``,
    by default ``1e-6 / N``.  The remaining error is then below about
    ``6 * tol`` in total, which keeps even the smallest rank (at least
    ``0.15 / N``) within 4e-5 of its value, relatively.
    """
    e = edges.select(F.col(a).alias("src"), F.col(b).alias("dst")).distinct()
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    outdeg = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    graph = materialize(nodes.join(outdeg, "node", "left").fillna(0, ["deg"]), "pagerank_nodes")
    e = materialize(e, "pagerank_edges")
    n = graph.count()
    if n == 0:
        return graph.select("node", F.lit(0.0).alias("rank")).limit(0)
    if tol is None:
        tol = 1e-6 / n
    dangling_mass = F.sum(F.when(F.col("deg") == 0, F.col("rank")).otherwise(0.0)).alias("dangling")
    obs = Observation()
    steps = Steps(edges.sparkSession, "pagerank")
    ranks = steps.write(graph.select("node", "deg", F.lit(1.0 / n).alias("rank")).observe(obs, dangling_mass))
    dangling = obs.get["dangling"] or 0.0
    for _ in range(max_iter):
        share = ranks.where(F.col("deg") > 0).select(
            F.col("node").alias("src"), (F.col("rank") / F.col("deg")).alias("_share")
        )
        contrib = e.join(share, "src").groupBy(F.col("dst").alias("node")).agg(F.sum("_share").alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = ranks.join(contrib, "node", "left").select(
            "node",
            "deg",
            (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        # One pass per iteration: the write also reports the change and
        # the next iteration's dangling mass.
        obs = Observation()
        change = F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta")
        ranks = steps.write(nxt.observe(obs, change, dangling_mass).drop("_old"))
        steps.drop_older()
        stats = obs.get
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is None or stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    return ranks.select("node", "rank")


def reachable_within(
    edges: DataFrame, start: str, k: int, a: str = "src", b: str = "dst"
) -> DataFrame:
    """``node, hops``: nodes other than ``start`` reachable in at most ``k`` directed hops."""
    if k < 1:
        raise ValueError("k must be >= 1")
    e = materialize(edges.select(F.col(a).alias("src"), F.col(b).alias("dst")).distinct(), "reach_edges")

    visited = materialize(
        e.where(F.col("src") == start).select(F.col("src").alias("node"), F.lit(0).alias("hops")).distinct(),
        "reach",
    )
    frontier = visited
    for hop in range(1, k + 1):
        step = (
            frontier.select(F.col("node").alias("src"))
            .join(e, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
            .select("node", F.lit(hop).alias("hops"))
        )
        frontier = materialize(step, "reach")
        if frontier.limit(1).count() == 0:
            break
        visited = materialize(visited.unionByName(frontier), "reach")

    return visited.where(F.col("node") != start).select("node", F.col("hops").cast("int").alias("hops"))


def core_numbers(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``node, neighbours, core``: the greatest k for which each node lies in the k-core.

    Every node starts with its number of neighbours and then takes, round by
    round, the greatest k for which k of its neighbours have at least k, until
    nothing changes (Lü et al., 2016).  A hub's neighbours are counted per value
    before they meet, so a task sees the distinct values around a node, not its
    neighbours.  A long chain of hosts takes a round for each two of them.
    """
    steps = Steps(edges.sparkSession, "cores")
    pairs = _canonical(edges, a, b).selectExpr("inline(array(struct(hi AS node, lo AS other), struct(lo AS node, hi AS other)))")
    pairs = materialize(pairs, "core_edges")
    state = steps.write(pairs.groupBy("node").agg(F.count(F.lit(1)).alias("neighbours")).withColumn("core", F.col("neighbours")))
    above = Window.partitionBy("node").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        around = pairs.join(state.select(F.col("node").alias("other"), F.col("core").alias("value")), "other")
        around = around.groupBy("node", "value").agg(F.count(F.lit(1)).alias("n"))
        reach = around.withColumn("k", F.least("value", F.sum("n").over(above))).groupBy("node").agg(F.max("k").alias("k"))
        seen = Observation()
        joined = state.join(reach, "node").observe(seen, F.count_if(F.col("k") < F.col("core")).alias("lower"))
        state = steps.write(joined.select("node", "neighbours", F.least("k", "core").alias("core")))
        steps.drop_older()
        if not seen.get["lower"]:
            return state
