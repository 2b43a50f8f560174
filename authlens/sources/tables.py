"""Table and log readers.

All tables are Parquet, one folder (or file) per table named
``<data_dir>/<name>.parquet``.  Raw text logs can also be read straight
from text files, one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.schema import LINE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str = "auth_lines") -> DataFrame:
    """The raw log as stored: one row per line, column ``line``."""
    return read_table(spark, data_dir, name).select("line")


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Read text log files as one row per ``\\n``-terminated line.

    The separator is fixed to ``\\n`` so a carriage return before it stays
    part of the line, exactly as in the stored log table.
    """
    return spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(path).toDF("line")
