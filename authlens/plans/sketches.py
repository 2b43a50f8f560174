"""Approximate queries over the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.operators import access as acc
from authlens.operators import sketches, sweep
from authlens.plans.core import events_of
from authlens.sources.tables import read_lines

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_hosts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct destination hosts per source account."""
    return sketches.approx_distinct_per(
        events_of(spark, data_dir), "src_user", "dst_host", names=("account", "dst_hosts_estimate")
    )


def approx_heavy_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access keys with at least one in a thousand of the kept lines."""
    return sketches.heavy_accesses(read_lines(spark, data_dir), 0.001)


def approx_access_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of per-access-key line counts."""
    counts = acc.access_counts(read_lines(spark, data_dir))
    return sketches.count_quantiles(counts, "count", QUANTILES)


def approx_sweep_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of count rows of each of the 168 combinations."""
    return sweep.sweep_row_estimates(events_of(spark, data_dir))


def sampled_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access counts estimated from a one-percent sample of lines."""
    return sketches.sampled_access_counts(read_lines(spark, data_dir), 0.01)
