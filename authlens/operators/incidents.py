"""Incidents: analyst marks that belong together, and the events around them that no mark names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.lines import integer_time
from authlens.operators.graph import component_labels
from authlens.session import materialize

MARK = ("time", "src_user", "src_host", "dst_host")


def marks_by_incident(marks: DataFrame, max_gap: int = 3600) -> DataFrame:
    """``marks`` with ``incident``, the least ``mark_id`` of all marks joined by links.

    Marks are linked if they are at most ``max_gap`` ticks apart and share the
    account or a host.  Along the marks of one account or host in order of time,
    links between neighbours join the same marks as all links would.
    """
    marks = materialize(marks.select("mark_id", *MARK), "marks")
    shared = F.array(F.concat(F.lit("a:"), "src_user"), F.concat(F.lit("h:"), "src_host"), F.concat(F.lit("h:"), "dst_host"))
    seen = marks.select("mark_id", "time", F.explode(F.array_distinct(shared)).alias("what"))
    order = Window.partitionBy("what").orderBy("time", "mark_id")
    near = F.col("time") - F.lag("time").over(order) <= max_gap
    links = seen.select("mark_id", F.when(near, F.lag("mark_id").over(order)).alias("other")).where("other IS NOT NULL")
    groups = component_labels(links, "mark_id", "other")
    return marks.join(groups.withColumnRenamed("node", "mark_id"), "mark_id", "left").select(
        F.coalesce("component", "mark_id").alias("incident"), "mark_id", *MARK
    )


def incident_events(events: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events that match a mark, and the unmarked events of each incident.

    The first has ``incident, events``; the second the event fields with
    ``incident``: events between an incident's first and last mark that match no
    mark but share account and source host with one of its marks.
    """
    pair = ("src_user", "src_host")
    spans = marks.groupBy("incident").agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    pairs = materialize(marks.select("incident", *pair).distinct().join(spans, "incident"), "incident_pairs")
    ticked = events.withColumn("_t", integer_time("time")).where("_t IS NOT NULL")
    # Only events of marked accounts on their hosts can belong to an incident.
    ticked = materialize(ticked.join(pairs.select(*pair).distinct(), list(pair), "left_semi"), "incident_events")
    named = marks.select("incident", F.col("time").alias("_t"), *MARK[1:]).distinct()
    key = ["_t", *MARK[1:]]
    marked = ticked.groupBy(*key).agg(F.count(F.lit(1)).alias("events")).join(named, key).groupBy("incident").agg(F.sum("events").alias("events"))
    others = ticked.join(named.select(*key).distinct(), key, "left_anti").join(pairs, list(pair))
    return marked, others.where("_t BETWEEN first_time AND last_time").select("incident", *events.columns)


def incident_table(marks: DataFrame, marked: DataFrame, unmarked: DataFrame) -> DataFrame:
    """One row per incident: its span, marks, accounts, hosts, and marked and unmarked events."""
    size = marks.groupBy("incident").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count(F.lit(1)).alias("marks"),
        F.countDistinct("src_user").alias("accounts"),
    )
    hosts = marks.select("incident", F.explode(F.array("src_host", "dst_host")).alias("host")).groupBy("incident")
    more = unmarked.groupBy("incident").agg(F.count(F.lit(1)).alias("unmarked_events"))
    joined = size.join(hosts.agg(F.countDistinct("host").alias("hosts")), "incident")
    joined = joined.join(marked.withColumnRenamed("events", "marked_events"), "incident", "left").join(more, "incident", "left")
    columns = ("incident", "first_time", "last_time", "marks", "accounts", "hosts", "marked_events", "unmarked_events")
    return joined.fillna(0, ["marked_events", "unmarked_events"]).select(*columns)
