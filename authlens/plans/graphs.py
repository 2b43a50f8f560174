"""Graph queries: host components, PageRank, reachability, account-host components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators import graph
from authlens.plans.core import events_of
from authlens.plans.sql import EVENTS_CTE

DEFAULT_HOPS = 4


def host_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected host graph."""
    cc = graph.connected_components(graph.host_edges(events_of(spark, data_dir)))
    return cc.select(F.col("node").alias("host"), "component", "size")


_HOST_EDGES = "SELECT DISTINCT src_host AS a, dst_host AS b FROM events WHERE src_host <> dst_host"

HOST_GRAPH_COMPONENTS_SQL = f"""WITH RECURSIVE {EVENTS_CTE},
e AS ({_HOST_EDGES}),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(n, m) AS (SELECT a, a FROM u UNION SELECT r.n, u.b FROM r JOIN u ON r.m = u.a),
c AS (SELECT n AS host, min(m) AS component FROM r GROUP BY n)
SELECT host, component, (count(*) OVER (PARTITION BY component))::BIGINT AS size FROM c"""


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of hosts on the directed host graph."""
    pr = graph.pagerank(graph.host_edges(events_of(spark, data_dir)))
    return pr.select(F.col("node").alias("host"), "rank")


def busiest_source(edges: DataFrame) -> str | None:
    """The host with the most distinct out-neighbours (ties: least text)."""
    row = (
        edges.groupBy("src")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("src"))
        .first()
    )
    return None if row is None else row["src"]


def host_reachability(
    spark: SparkSession, data_dir: str, start: str | None = None, k: int = DEFAULT_HOPS
) -> DataFrame:
    """Hosts reachable from ``start`` (default: the busiest source host) within ``k`` hops."""
    edges = graph.host_edges(events_of(spark, data_dir))
    h = start if start is not None else busiest_source(edges)
    if h is None:
        return spark.createDataFrame([], "host string, hops int")
    return graph.reachable_within(edges, h, k).select(F.col("node").alias("host"), "hops")


HOST_REACHABILITY_SQL = f"""WITH RECURSIVE {EVENTS_CTE},
e AS ({_HOST_EDGES}),
s AS (SELECT a AS h FROM e GROUP BY a ORDER BY count(*) DESC, a LIMIT 1),
r(host, hops) AS (
  SELECT h, 0 FROM s
  UNION
  SELECT e.b, r.hops + 1 FROM r JOIN e ON e.a = r.host WHERE r.hops < {DEFAULT_HOPS}
)
SELECT host, CAST(min(hops) AS INT) AS hops FROM r WHERE host <> (SELECT h FROM s) GROUP BY host"""


def account_host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the bipartite graph linking accounts to the hosts they use.

    Nodes are named ``kind:text`` (``account:`` or ``host:``); since the
    kind never holds ``:``, ordering those names orders by (kind, text).
    """
    ev = events_of(spark, data_dir)
    acct = F.concat(F.lit("account:"), F.col("src_user"))
    links = ev.select(acct.alias("a"), F.concat(F.lit("host:"), F.col("src_host")).alias("b")).unionByName(
        ev.select(acct.alias("a"), F.concat(F.lit("host:"), F.col("dst_host")).alias("b"))
    )
    cc = graph.connected_components(links.distinct(), "a", "b")
    kind = F.substring_index("node", ":", 1)
    return cc.select(
        F.expr("substring(node, instr(node, ':') + 1)").alias("node"),
        kind.alias("kind"),
        "component",
        "size",
    )


ACCOUNT_HOST_COMPONENTS_SQL = f"""WITH RECURSIVE {EVENTS_CTE},
l AS (
  SELECT 'account:' || src_user AS a, 'host:' || src_host AS b FROM events
  UNION SELECT 'account:' || src_user, 'host:' || dst_host FROM events
),
u AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
r(n, m) AS (SELECT a, a FROM u UNION SELECT r.n, u.b FROM r JOIN u ON r.m = u.a),
c AS (SELECT n, min(m) AS component FROM r GROUP BY n)
SELECT substr(n, strpos(n, ':') + 1) AS node, split_part(n, ':', 1) AS kind, component,
       (count(*) OVER (PARTITION BY component))::BIGINT AS size
FROM c"""
