"""The latest value before each row, in an order that spans many tasks.

A window over a key sorts all rows of that key in one task, which a hot account
turns into the slowest task of the job.  Here rows are dealt into blocks by
ranges of (key, order), all of like size, so a hot key covers several blocks.
Each block finds what it can by itself; only a key that continues from earlier
blocks needs a value from there, which is at most one key a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.operators.groups import fanout_width
from authlens.session import materialize

BLOCK = "_block"


def in_blocks(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with the number of their block; equal (key, order) share one."""
    width = fanout_width(rows.sparkSession)
    dealt = rows.repartitionByRange(width, key, *order).withColumn(BLOCK, F.spark_partition_id())
    return materialize(dealt, "ordered_blocks")


def with_latest(
    rows: DataFrame, key: str, order: Sequence[str], value: Column, name: str, own: bool = True, ahead: bool = False
) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` among the rows of ``key`` up to each row.

    ``rows`` come from :func:`in_blocks` with the same ``key`` and a prefix of
    ``order``.  Without ``own`` a row does not see itself; with ``ahead`` the
    search runs towards later rows instead.  Nulls in ``order`` come first.
    """
    side = F.desc if ahead else F.asc
    rows = rows.withColumn("_value", value)
    within = Window.partitionBy(key, BLOCK).orderBy(*map(side, order))
    near = F.last("_value", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0 if own else -1))
    edge = (F.min if ahead else F.max)(F.when(F.col("_value").isNotNull(), F.struct(*order, "_value")))
    across = Window.partitionBy(key).orderBy(side(BLOCK)).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, BLOCK).agg(edge.alias("_edge"))
    carried = carried.select(key, BLOCK, F.last("_edge", ignorenulls=True).over(across).alias("_far")).where("_far IS NOT NULL")
    found = rows.withColumn("_near", near).join(F.broadcast(carried), [key, BLOCK], "left")  # at most one row a block
    return found.withColumn(name, F.coalesce("_near", "_far._value")).drop("_value", "_near", "_far")


def numbered(rows: DataFrame, order: Sequence[Column], name: str = "number") -> DataFrame:
    """``rows`` with their place in ``order``, from 1.

    Ranges of the order are numbered side by side; the sizes of the ranges
    before each one, a number per range, say where its count starts.
    """
    width = fanout_width(rows.sparkSession)
    dealt = materialize(rows.repartitionByRange(width, *order).withColumn(BLOCK, F.spark_partition_id()), "numbered_blocks")
    sizes = dealt.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(BLOCK, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(BLOCK).orderBy(*order)) + F.col("_start")
    return dealt.join(F.broadcast(starts), BLOCK).withColumn(name, place).drop(BLOCK, "_start")
