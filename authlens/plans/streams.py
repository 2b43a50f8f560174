"""Registered streaming jobs: each streams a table to completion, restarts once, and reads back.

The restart uses the same checkpoint and must find nothing left to do:
that is the guarantee the jobs exist for (no loss, no double counting
across stops).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.plans.core import ACCESS_COUNTS_SQL, PARSE_EVENTS_SQL
from authlens.session import scratch_dir
from authlens.streaming import jobs
from authlens.streaming.sinks import stream_source_path

HOUR = 3_600


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running access counts over the log read as a stream."""
    table, ckpt = _dirs(spark, "stream_access_counts")
    src = stream_source_path(data_dir, "auth_lines")
    for _ in range(2):
        jobs.run_access_counts(spark, src, table, ckpt)
    return jobs.read_access_counts(spark, table)


STREAM_ACCESS_COUNTS_SQL = ACCESS_COUNTS_SQL


def stream_ingest_auth_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table ingested from the log read as a stream."""
    table, ckpt = _dirs(spark, "stream_ingest_auth_lines")
    src = stream_source_path(data_dir, "auth_lines")
    for _ in range(2):
        jobs.run_ingest(spark, src, table, ckpt)
    return jobs.read_ingested(spark, table)


STREAM_INGEST_AUTH_LINES_SQL = PARSE_EVENTS_SQL


def stream_feed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed events per hour of event time and status, streamed."""
    table, ckpt = _dirs(spark, "stream_feed_window_counts")
    src = stream_source_path(data_dir, "auth_feed")
    for _ in range(2):
        jobs.run_feed_window_counts(spark, src, table, ckpt, HOUR)
    return jobs.read_feed_window_counts(spark, table, HOUR)


STREAM_FEED_WINDOW_COUNTS_SQL = f"""SELECT CAST(floor(time / {HOUR}) AS BIGINT) * {HOUR} AS window_start,
       CAST(floor(time / {HOUR}) AS BIGINT) * {HOUR} + {HOUR} AS window_end, status,
       count(DISTINCT event_id)::BIGINT AS events
FROM auth_feed WHERE time IS NOT NULL GROUP BY ALL"""
