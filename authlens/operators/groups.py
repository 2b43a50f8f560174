"""Counting many groupings of the same rows without sending every row once per grouping.

A grouping counts rows per value of one column, per label joined from two, or
per both.  All rows that share a column's value go to one task once, and every
grouping with that column is counted there.  Labels can be equal although their
parts differ (``a-b, c`` and ``a, b-c``), but what stands before the first
hyphen is equal then, so rows go by that part of a value.

A row with the same text in several columns goes there once for all of them, and
takes only the columns that are counted there.

A value with a large share of all rows would overload one task.  Groups without
another value to go by are few for their rows: they are counted by an ordinary
aggregation, each task adding up its own rows first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.keys import pair_label
from authlens.session import materialize

LARGE_SHARE, LARGE_ROWS = 256, 1 << 20  # a value is large above one row in the first, or above the second
TASK_ROWS, KEYS_PER_TASK = 16_000, 16


@dataclass(frozen=True)
class Grouping:
    """Columns by position: ``value`` alone, the label ``left-right`` alone, or both."""

    value: int | None = None
    left: int | None = None
    right: int | None = None


def fanout_width(spark) -> int:
    """Partitions to spread a fan-out over: the session's shuffle width.

    Falls back to the default parallelism when the width is not a number
    (some deployments set it to ``auto``).
    """
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def lookup(values: Sequence, index: Column) -> Column:
    """Constant array lookup by zero-based index."""
    return F.element_at(F.lit(list(values)), index + 1)


def _packed(texts: list[Column]) -> Column:
    """Texts, null or not, as one text, which takes half the room in a shuffle."""
    marked = (F.replace(F.replace(t, F.lit("\1"), F.lit("\1a")), F.lit("\0"), F.lit("\1b")) for t in texts)
    return F.concat_ws("\0", *(F.coalesce(t, F.lit("\1n")) for t in marked))


def _unpacked(packed: str) -> Column:
    """The array of texts that ``_packed`` was given."""
    plain = lambda t: F.replace(F.replace(t, F.lit("\1b"), F.lit("\0")), F.lit("\1a"), F.lit("\1"))
    text = lambda t: F.when(t == "\1n", None).when(F.contains(t, F.lit("\1")), plain(t)).otherwise(t)
    return F.transform(F.split(packed, "\\x00", -1), text)


def _large_parts(rows: DataFrame, parts: list[Column], n: int) -> list[list[int]]:
    """Per column the parts, as hashes, that many of the ``n`` rows share."""
    sizes = rows.select(F.posexplode(F.array(*parts)).alias("column", "part")).groupBy("column", "part").count()
    large: list[list[int]] = [[] for _ in parts]
    for row in sizes.where(F.col("count") > min(n // LARGE_SHARE, LARGE_ROWS)).collect():
        large[row.column].append(row.part)
    return large


def count_groups(
    tuples: DataFrame, columns: Sequence[str], groupings: Sequence[Grouping], by: Sequence[str] = (), dealt_by: str | None = None
) -> DataFrame:
    """``*by, grouping, value, label, count``: the groups of each of ``groupings``, which is told by its position.

    ``tuples`` has ``*by``, the text ``columns`` and ``_n``, how often each row
    counts.  It is read several times, so it should be stored.

    ``dealt_by`` names one more column, by which rows are dealt to tasks.  Groups that differ
    only in ``by`` share it: with it among the keys, gathering them needs no
    further shuffle.
    """
    by, n, every = list(by), tuples.count(), range(len(columns))
    apart = [] if dealt_by else by  # a value that is large over all of ``by`` may be small in each
    parts = [F.xxhash64(*apart, F.substring_index(c, "-", 1)) for c in columns]
    small = F.lit(0)  # bit c: rows may go by the value of column c
    for i, (c, part, large) in enumerate(zip(columns, parts, _large_parts(tuples, parts, n))):
        small = small + F.when(F.isnull(c) | part.isin(large), 0).otherwise(1 << i)

    place = {name: [-1 if getattr(g, name) is None else getattr(g, name) for g in groupings] for name in ("value", "left", "right")}
    at = {name: lookup(places, F.col("grouping")) for name, places in place.items()}
    text = {name: F.get("_texts", at[name]) for name in at}
    may = {name: F.col("_small").bitwiseAND(lookup([1 << i if i >= 0 else 0 for i in place[name]], F.col("grouping"))) > 0 for name in at}
    # A label with a null part is null, so its rows cannot go by the other part.
    by_value, by_left = may["value"], may["left"] & (may["right"] | text["right"].isNotNull())
    # Of two columns to go by the first is taken: later ones then need no earlier column.
    value_first = lookup([v < l or l < 0 for v, l in zip(place["value"], place["left"])], F.col("grouping"))
    home = F.when(by_value & (value_first | ~by_left), at["value"]).when(by_left, at["left"])
    group = (F.col("grouping"), text["value"].alias("value"), pair_label(text["left"], text["right"]).alias("label"))

    marked = tuples.select(*by, *columns, "_n", small.alias("_small"))
    early = marked.select(*by, "_n", "_small", F.array(*columns).alias("_texts"), F.explode(F.lit(list(range(len(groupings))))).alias("grouping"))
    early = early.where(~by_value & ~by_left).select(*by, "_n", *group)
    early = early.groupBy(*by, "grouping", "value", "label").agg(F.sum("_n").alias("_n"))
    if dealt_by:
        marked = materialize(marked.unionByName(early, allowMissingColumns=True), "groups")
    else:  # they are whole, so they need not be sent again
        early = materialize(early.withColumnRenamed("_n", "count"), "groups")
        none = {"grouping": "int", "value": "string", "label": "string"}
        marked = marked.select("*", *(F.lit(None).cast(t).alias(c) for c, t in none.items()))
    counted = F.col("grouping").isNotNull()

    # A row goes once to each of its different small values, with all columns that hold the value as homes.
    width = max(fanout_width(tuples.sparkSession), n // TASK_ROWS)
    hashed = marked.select("*", F.array(*(F.when(F.col("_small").bitwiseAND(1 << i) > 0, part) for i, part in enumerate(parts))).alias("_parts"))
    part_of = [F.get("_parts", F.lit(i)) for i in every]
    sendings = []
    for i in every:
        homes = sum((F.when(part_of[j] == part_of[i], 1 << j).otherwise(0) for j in every[i + 1 :]), F.lit(1 << i))
        known = reduce(Column.__or__, (F.coalesce(part_of[j] == part_of[i], F.lit(False)) for j in every[:i]), F.lit(False))
        key = F.pmod(part_of[i], F.lit(width * KEYS_PER_TASK)).cast("int")
        sendings.append(F.when(part_of[i].isNotNull() & ~known, F.struct(F.lit(i).alias("_from"), homes.alias("_homes"), key.alias("_key"))))
    own = F.pmod(F.xxhash64("grouping", "value", "label"), F.lit(width * KEYS_PER_TASK)).cast("int")
    alone = F.array(F.struct(F.lit(0).alias("_from"), F.lit(0).alias("_homes"), own.alias("_key")))
    ways = F.inline(F.when(counted, alone).otherwise(F.array_compact(F.array(*sendings))))
    sent = hashed.select(*by, *columns, "value", "label", "grouping", "_n", "_small", ways)
    before = lookup([(1 << i) - 1 for i in every], F.col("_from"))
    whole = F.col("_small").bitwiseAND(before) != before  # groups of a large value may be counted at a later column
    needed = [F.when(whole | (F.col("_from") <= i), F.col(c)) for i, c in enumerate(columns)]
    # Numbers go as text too: fields of their own would take more room than most texts.
    numbers = {"_counted": "int", "_n": "long", "_small": "int", "_homes": "int"}
    sent = sent.withColumnRenamed("grouping", "_counted")
    texts = [F.col(c).cast("string") for c in numbers]
    packed = F.when(F.col("_counted").isNotNull(), _packed([*texts, F.col("value"), F.col("label")])).otherwise(_packed([*texts, *needed]))
    sent = sent.select(*by, "_key", packed.alias("_packed")).repartition(width, "_key").select(*by, "_key", _unpacked("_packed").alias("_all"))
    numbers = [F.get("_all", F.lit(i)).cast(t).alias(c) for i, (c, t) in enumerate(numbers.items())]
    sent = sent.select(*by, "_key", *numbers, F.slice("_all", len(numbers) + 1, len(columns)).alias("_texts"))

    counted = F.col("_counted").isNotNull()
    homes = F.array_compact(F.array(*(F.when(F.col("_homes").bitwiseAND(1 << i) > 0, i) for i in every)))
    homes = F.when(counted, F.array(F.lit(-1))).otherwise(homes)
    rows = sent.select(*by, "_key", "_n", "_small", "_counted", "_texts", F.explode(homes).alias("_home"))
    here = F.when(counted, F.array("_counted"))
    for i in every:
        here = here.when(F.col("_home") == i, F.lit([k for k, g in enumerate(groupings) if i in (g.value, g.left)]))
    rows = rows.select("*", F.explode(here).alias("grouping")).where(counted | (home == F.col("_home")))
    value, label = (F.when(counted, F.get("_texts", F.lit(i))).otherwise(c).alias(c_name) for i, (c, c_name) in enumerate(zip(group[1:], ("value", "label"))))
    rows = rows.select(*by, "_key", "_n", "grouping", value, label)
    counts = rows.groupBy("_key", *by, "grouping", "value", "label").agg(F.sum("_n").alias("count"))
    return counts.withColumnRenamed("_key", dealt_by) if dealt_by else counts.drop("_key").unionByName(early)
