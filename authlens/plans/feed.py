"""Collector-feed and directory jobs: ingest, upsert, redelivery, lateness, directory merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators import directory, feed
from authlens.session import output_dir, scratch_dir
from authlens.sources.tables import read_table

# Arrival batches of the registered upsert job.
UPSERT_BATCH = dt.timedelta(days=1)

_FEED_COLS = ", ".join(feed.FEED_COLUMNS)

_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in dict.fromkeys(["received_at", "status", *feed.FEED_COLUMNS]))
LATEST_DELIVERY_SQL = f"""SELECT {_FEED_COLS} FROM auth_feed
WHERE time IS NOT NULL AND src_host IS NOT NULL AND dst_host IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_TIE_ORDER}) = 1"""


def ingest_auth_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate the feed, quarantine invalid records, keep each event's latest delivery."""
    root = out or output_dir(spark, "ingest_auth_feed")
    valid, invalid = feed.split_valid(read_table(spark, data_dir, "auth_feed"))
    invalid.write.mode("overwrite").parquet(f"{root}/quarantine")
    feed.latest_deliveries(valid).write.mode("overwrite").parquet(f"{root}/events")
    return spark.read.parquet(f"{root}/events")


INGEST_AUTH_FEED_SQL = LATEST_DELIVERY_SQL


# ---------------------------------------------------------------- keyed upsert


def upsert_batch(table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one arrival batch into the keyed event table at ``table``.

    The batch is reduced to one delivery per event and written as its own
    partition ``batch=<id>``, replacing only that partition: replaying a
    batch rewrites the same files, so it changes nothing.  Readers merge
    the partitions with the same latest-delivery rule (``read_upserted``),
    which is order-insensitive, so any batching gives the same table.
    """
    valid, _ = feed.split_valid(batch)
    (
        feed.latest_deliveries(valid)
        .withColumn("batch", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(table)
    )


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table: one row per event, merged across batch partitions."""
    return feed.latest_deliveries(spark.read.parquet(table).drop("batch"))


def compact(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Write the merged table once (one row per event) to ``out`` and return it."""
    read_upserted(spark, table).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def auth_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    batch: dt.timedelta = UPSERT_BATCH,
    out: str | None = None,
) -> DataFrame:
    """Merge the feed into a keyed table in ``received_at`` batches, then compact it."""
    root = out or output_dir(spark, "auth_feed_upsert")
    table = scratch_dir(spark, "auth_feed_upsert_batches")
    valid, _ = feed.split_valid(read_table(spark, data_dir, "auth_feed"))
    # A record without an arrival time is older than any other: it goes into the first batch.
    number = F.floor(feed.seconds_since_zero() / int(batch.total_seconds())).cast("int")
    numbered = valid.withColumn("batch", F.coalesce(number, F.lit(-(1 << 31))))
    # All batches are reduced side by side in one pass; each is what upsert_batch would have written for it.
    feed.latest_deliveries(numbered, by=["batch"]).write.partitionBy("batch").parquet(table)
    return compact(spark, table, f"{root}/events")


AUTH_FEED_UPSERT_SQL = LATEST_DELIVERY_SQL


def feed_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector: records, distinct events, exact copies, corrected events."""
    return feed.redelivery_report(feed.conform(read_table(spark, data_dir, "auth_feed")))


FEED_REDELIVERY_REPORT_SQL = """WITH
d AS (SELECT collector, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM auth_feed) GROUP BY 1),
e AS (
  SELECT collector, event_id, count(*) AS records,
         count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS statuses
  FROM auth_feed GROUP BY 1, 2
)
SELECT e.collector, sum(records)::BIGINT AS records, count(*)::BIGINT AS events,
       (sum(records) - any_value(d.distinct_rows))::BIGINT AS copies,
       count(*) FILTER (WHERE statuses > 1)::BIGINT AS corrected
FROM e JOIN d ON e.collector = d.collector GROUP BY e.collector"""


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records received more than an hour after their event."""
    return feed.late_arrivals(feed.conform(read_table(spark, data_dir, "auth_feed")), 3600.0)


FEED_LATE_ARRIVALS_SQL = """SELECT event_id, collector, time, received_at, delay_seconds FROM (
  SELECT *, CAST(epoch_us(received_at) - epoch_us(TIMESTAMP '2026-03-02 00:00:00') AS DOUBLE) / 1000000 - time
            AS delay_seconds
  FROM auth_feed WHERE time IS NOT NULL
) WHERE delay_seconds > 3600"""


def account_directory_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the change feed to the directory snapshot and write the current directory."""
    root = out or output_dir(spark, "account_directory")
    merged = directory.apply_changes(
        read_table(spark, data_dir, "account_directory"), read_table(spark, data_dir, "account_changes")
    )
    merged.write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)


ACCOUNT_DIRECTORY_MERGE_SQL = """WITH
ch AS (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY changed_at, change_id) AS rn,
         lower(trim(op)) AS o
  FROM account_changes WHERE lower(trim(op)) IN ('upsert', 'delete')
),
ld AS (SELECT account, max(rn) AS drn FROM ch WHERE o = 'delete' GROUP BY 1),
u AS (
  SELECT ch.* FROM ch LEFT JOIN ld USING (account)
  WHERE o = 'upsert' AND (ld.drn IS NULL OR ch.rn > ld.drn)
),
nu AS (SELECT account, count(*) AS n FROM u GROUP BY 1),
dep AS (SELECT account, arg_max(department, rn) AS department FROM u WHERE department IS NOT NULL GROUP BY 1),
ena AS (SELECT account, arg_max(enabled, rn) AS enabled FROM u WHERE enabled IS NOT NULL GROUP BY 1),
acc AS (SELECT account FROM account_directory UNION SELECT account FROM ch),
s AS (
  SELECT a.account, d.account IS NOT NULL AND ld.drn IS NULL AS keep, ld.drn IS NOT NULL AS deleted,
         coalesce(nu.n, 0) > 0 AS ups, d.account IS NOT NULL AS listed,
         d.kind, d.department AS d_dep, d.enabled AS d_ena, d.tags, d.created_at,
         dep.department AS c_dep, ena.enabled AS c_ena
  FROM acc a LEFT JOIN account_directory d USING (account) LEFT JOIN ld USING (account)
  LEFT JOIN nu USING (account) LEFT JOIN dep USING (account) LEFT JOIN ena USING (account)
)
SELECT account, CASE WHEN keep THEN kind END AS kind,
       coalesce(c_dep, CASE WHEN keep THEN d_dep END) AS department,
       coalesce(c_ena, CASE WHEN keep THEN d_ena END) AS enabled,
       CASE WHEN keep THEN tags END AS tags, CASE WHEN keep THEN created_at END AS created_at
FROM s WHERE (deleted AND ups) OR (NOT deleted AND (listed OR ups))"""
