"""Weighted edge lists and node lists (Part 2 building blocks).

``pair_counts`` is the one aggregation behind every relation report: rows
per (entity value, ``left-right`` label).  Grouping is on the joined
label, so pairs whose texts join to the same label merge on purpose.
``node_list`` lists both sides of an edge list in one column; each side
is deduplicated on its own, so a text on both sides appears twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.keys import pair_label


def pair_counts(
    df: DataFrame,
    entity: str,
    left: str,
    right: str,
    by: Sequence[str] = (),
    names: tuple[str, str] = ("entity", "pair"),
) -> DataFrame:
    """Rows per (``entity``, ``left-right``) as ``entity, pair, count``."""
    ent, lab = names
    return (
        df.select(*by, F.col(entity).alias(ent), pair_label(left, right).alias(lab))
        .groupBy(*by, ent, lab)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def node_list(
    edges: DataFrame,
    a: str = "entity",
    b: str = "pair",
    by: Sequence[str] = (),
    name: str = "node",
) -> DataFrame:
    """Distinct ``a`` values plus distinct ``b`` values, in one column ``name``.

    One scan: both sides are unpivoted, then deduplicated per side.
    """
    sides = edges.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("_side"), F.col(a).cast("string").alias(name)),
                F.struct(F.lit(1).alias("_side"), F.col(b).cast("string").alias(name)),
            )
        ),
    )
    return sides.distinct().select(*by, name)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Exact distinct values of one column."""
    return df.select(col).distinct()
