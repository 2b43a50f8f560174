"""Bottom-k fingerprints of texts, as column expressions.

A fingerprint holds the ``SIZE`` least hashes of a text's distinct five-word
shingles.  The fingerprint of several parts is the least hashes of theirs, and
two fingerprints tell how alike their texts are, how much of one the other
holds, and how many distinct shingles there are.  Words are parted by white
space, A-Z as a-z; a shorter text has its whole word sequence as one shingle; a
text without words, or null, has an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.llm.columns import once

SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, size: int = SIZE) -> Column:
    """The ``size`` least shingle hashes of ``text``, ascending."""

    def least(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        run = F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))
        )
        return F.when(F.size(words) > 0, F.slice(F.sort_array(F.array_distinct(run)), 1, size)).otherwise(_empty())

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\t-\r]+"), "")
    return once(words, least)


def _empty() -> Column:
    return F.array().cast("array<bigint>")


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_groups(sketches: DataFrame, by: str, column: str = "sketch", size: int = SIZE) -> DataFrame:
    """``by, sketch``: one sketch for all rows of each group; a row forwards at most ``size`` hashes."""
    each = sketches.select(by, F.explode(column).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(by).orderBy("_hash"))
    least = each.withColumn("_rank", rank).where(F.col("_rank") <= size)
    return least.groupBy(by).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all distinct shingles that both texts have; 1 for two empty sketches."""
    shared = once(merge(a, b, size), lambda low: F.size(F.array_intersect(F.array_intersect(low, a), b)) / F.size(low))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(F.coalesce(shared, F.lit(0.0)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first text."""
    both = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as base64 of its big-endian 64-bit hashes."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
