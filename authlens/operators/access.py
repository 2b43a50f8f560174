"""Part 1: how often each account uses each source machine.

An access key is ``[src_user-src_host]`` taken from tokens 2 and 4 of a
complete line; only four tokens are needed, so shorter lines than a full
event still count here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.keys import access_key
from authlens.functions.lines import is_incomplete, line_tokens, token

ACCESS_MIN_FIELDS = 4


def access_keys(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``access`` key per complete line with at least four tokens."""
    toks = line_tokens(line_col)
    return (
        lines.where(~is_incomplete(line_col) & (F.size(toks) >= ACCESS_MIN_FIELDS))
        .select(toks.alias("_t"))
        .select(access_key(token("_t", 1), token("_t", 3)).alias("access"))
    )


def access_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines per access key (partial aggregation before the shuffle)."""
    return access_keys(lines, line_col).groupBy("access").agg(F.count(F.lit(1)).alias("count"))


def top_accesses(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys, ties by key in binary string order.

    Planned as a bounded top-k (``TakeOrderedAndProject``): each task keeps
    only its best ``k`` rows.
    """
    return counts.orderBy(F.col("count").desc(), F.col("access").asc()).limit(k)
