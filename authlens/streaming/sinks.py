"""Exactly-once micro-batch sink and readers for its output.

Each micro-batch is written as its own partition ``epoch=<id>``,
replacing only that partition.  A micro-batch replayed after a restart
(Structured Streaming re-runs the last uncommitted epoch from its
checkpoint) rewrites the same partition, so output is never doubled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"


def epoch_writer(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each epoch idempotently under ``path``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn(EPOCH, F.lit(int(epoch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH, *partition_by)
            .parquet(path)
        )

    return write


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For update-mode output: each key's values from the latest epoch that emitted it."""
    rows = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def stream_source_path(data_dir: str, name: str) -> str:
    """Path a file stream can watch for table ``name``.

    A table stored as a folder is watched as is; a table stored as one
    file is watched through a glob that matches exactly that file (file
    streams need a folder or a glob).
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path
