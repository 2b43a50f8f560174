"""Replacing accounts and hosts by pseudonyms, so that a log can be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.operators.ordered import numbered
from authlens.session import materialize

# Letter of the pseudonyms, and the two fields whose names share them.
KINDS = {"account": ("U", ("src_user", "dst_user")), "host": ("C", ("src_host", "dst_host"))}


def pseudonym_key(events: DataFrame) -> DataFrame:
    """``kind, name, pseudonym`` for every account and host.

    Names are numbered by how often they stand in either of their fields, the
    most frequent first and ties by text.
    """
    keys = None
    for kind, (letter, fields) in KINDS.items():
        names = events.select(F.explode(F.array(*fields)).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
        key = numbered(names, [F.desc("n"), F.asc("name")])
        key = key.select(F.lit(kind).alias("kind"), "name", F.concat(F.lit(letter), F.col("number").cast("string")).alias("pseudonym"))
        keys = key if keys is None else keys.unionByName(key)
    return materialize(keys, "pseudonyms")


def pseudonymised(events: DataFrame, key: DataFrame) -> DataFrame:
    """``events`` with accounts and hosts replaced by their pseudonyms; all other fields stay."""
    columns = events.columns
    for kind, (_, fields) in KINDS.items():
        names = key.where(F.col("kind") == kind)
        for field in fields:
            events = events.join(names.select(F.col("name").alias(field), F.col("pseudonym").alias("_p")), field)
            events = events.withColumn(field, F.col("_p")).drop("_p")
    return events.select(*columns)
