"""Streaming versions of the log jobs.

All three read a file stream (new Parquet files arriving in a folder),
keep their progress and state in a checkpoint folder under the shared
checkpoint root, and write with the exactly-once epoch sink.  Stopping a
query and starting it again with the same checkpoint resumes where it
left off: no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.lines import line_tokens, token
from authlens.functions.windows import tumbling_start
from authlens.operators import access as acc
from authlens.operators import ingest
from authlens.schema import EVENT_FIELDS, FEED_SCHEMA, LINE_SCHEMA, STAGED_SCHEMA
from authlens.streaming.sinks import epoch_writer, latest_per_key

HOUR = 3_600


def _lines(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source).select("line")


def _run(writer, checkpoint: str, name: str) -> StreamingQuery:
    q = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


# ---------------------------------------------------------------- running access counts


def run_access_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Process every line available in ``source`` into running access counts at ``table``.

    The counts are a streaming aggregation whose state lives in
    ``checkpoint``; each epoch emits the keys it changed (update mode).
    """
    counts = acc.access_counts(_lines(spark, source, max_files))
    writer = counts.writeStream.outputMode("update").foreachBatch(epoch_writer(table))
    _run(writer, checkpoint, "access_counts")


def read_access_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current access counts: each key's count from the latest epoch that changed it."""
    return latest_per_key(spark, table, ["access"], ["count"])


# ---------------------------------------------------------------- event ingest


def run_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Ingest lines from ``source``: kept events and quarantined lines, per epoch, exactly once."""
    lines = _lines(spark, source, max_files)
    tagged = ingest.classify_lines(lines).where(F.col("outcome") != ingest.INCOMPLETE)
    toks = line_tokens("line")
    kept = F.col("outcome") == ingest.KEPT
    staged = tagged.select(
        "outcome",
        F.when(~kept, F.col("line")).alias("line"),
        *[F.when(kept, token(toks, i)).alias(n) for i, n in enumerate(EVENT_FIELDS)],
    )
    writer = staged.writeStream.outputMode("append").foreachBatch(epoch_writer(table, ["outcome"]))
    _run(writer, checkpoint, "ingest_lines")


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMA).parquet(table).where(F.col("outcome") == ingest.KEPT).select(*EVENT_FIELDS)


def read_stream_quarantine(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMA).parquet(table).where(F.col("outcome") == ingest.MALFORMED).select("line")


# ---------------------------------------------------------------- feed windows


def run_feed_window_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    width: int = HOUR,
    max_files: int | None = None,
) -> None:
    """Distinct feed events per event-time window and status, late records included.

    Records are deduplicated on (window, status, event) in streaming
    state, then counted per (window, status); each epoch emits the counts
    it changed.  A record counts however late it arrives, so the state
    keeps one entry per (window, status, event); a RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``) keeps it on local
    disk instead of the heap.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    recs = reader.parquet(source).where(F.col("time").isNotNull())
    recs = recs.withColumn("window_start", tumbling_start("time", width))
    distinct = recs.dropDuplicates(["window_start", "status", "event_id"])
    counts = distinct.groupBy("window_start", "status").agg(F.count(F.lit(1)).alias("events"))
    writer = counts.writeStream.outputMode("update").foreachBatch(epoch_writer(table))
    _run(writer, checkpoint, "feed_window_counts")


def read_feed_window_counts(spark: SparkSession, table: str, width: int = HOUR) -> DataFrame:
    latest = latest_per_key(spark, table, ["window_start", "status"], ["events"])
    return latest.select(
        "window_start", (F.col("window_start") + width).alias("window_end"), "status", "events"
    )



