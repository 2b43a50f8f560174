"""Approximate answers: distinct counts, heavy hitters, quantiles, sampling.

Sketches run as ordinary partial aggregations (HyperLogLog and the
Greenwald-Khanna quantile summary are Spark built-ins), so each task folds
its rows into a small summary before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.operators import access as acc
from authlens.session import materialize


def approx_distinct(value: str, lg_k: int) -> Column:
    """Estimated distinct non-null values; the relative standard error is about ``1 / sqrt(2 ** lg_k)``.

    The sketch of a small set takes a few bytes, so many small groups stay cheap.
    """
    seen = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(seen, F.lit(lg_k)))


def approx_distinct_per(df: DataFrame, key: str, value: str, lg_k: int = 14, names=("key", "estimate")) -> DataFrame:
    """Estimated distinct ``value`` per ``key``."""
    return df.groupBy(F.col(key).alias(names[0])).agg(approx_distinct(value, lg_k).cast("long").alias(names[1]))


def heavy_accesses(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Access keys holding at least ``share`` of the kept lines, with their counts.

    The per-key counts are exact: a partial-aggregated ``groupBy`` is as
    cheap as a sketch on Spark and leaves no error to bound.  They are
    written once, and the line total is their sum, so the log is read once.
    """
    counts = acc.access_keys(lines).groupBy("access").agg(F.count(F.lit(1)).alias("count_estimate"))
    counts = materialize(counts, "access_counts")
    total = counts.select(F.sum("count_estimate")).scalar()
    return counts.where(F.col("count_estimate") >= F.lit(share) * total)


def count_quantiles(counts: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` (values taken from the data), one row per ``q``."""
    arr = counts.agg(F.percentile_approx(col, list(qs), accuracy).alias("_v"))
    zipped = arr.select(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value")).alias("_z"))
    return zipped.select(F.inline("_z")).select(F.col("q").cast("double"), F.col("value").cast("long"))


def sampled_access_counts(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Access counts estimated from a Bernoulli sample of lines, scaled by ``1/fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = acc.access_counts(sample)
    return counts.select(
        "access",
        F.col("count").alias("sampled_lines"),
        F.round(F.col("count") / F.lit(fraction)).cast("long").alias("count_estimate"),
    )
