"""Exposure, history and enrichment against step-by-step versions and on rows built for the test (names are made up)."""

import datetime as dt
import os

import pandas as pd
import pytest

from authlens.operators import directory, exposure, ingest, ordered
from authlens.plans.core import events_of
from authlens.sources.tables import read_table
from pyspark.sql import functions as F


def _brute_exposure(moves, marks):
    """Relax all connections until nothing changes."""
    at = {}
    for host, t in marks:
        at[host] = min(t, at.get(host, t))
    changed = True
    while changed:
        changed = False
        for src, dst, t in moves:
            if src in at and at[src] <= t < at.get(dst, t + 1):
                at[dst], changed = t, True
    return {h: (t, h in {m for m, _ in marks}) for h, t in at.items()}


def test_exposure_follows_long_chains_within_one_tick(spark):
    rows = [f"50,u,u,H{i:02d},H{i + 1:02d},k,n,o,Success" for i in reversed(range(12))]
    rows += ["49,u,u,H00,EARLY,k,n,o,Success", "60,u,u,H12,LATE,k,n,o,FAIL", "70,u,u,H03,H01,k,n,o,s", "x,u,u,H00,ODD,k,n,o,s"]
    ev = ingest.parse_events(spark.createDataFrame([(r,) for r in rows], "line string"))
    marks = spark.createDataFrame([("H00", 50), ("H05", 55), ("ALONE", 1)], "src_host string, time long")
    got = {r.host: (r.exposed_at, r.marked) for r in exposure.exposure(ev, marks).collect()}
    assert got == {f"H{i:02d}": (50, i in (0, 5)) for i in range(13)} | {"ALONE": (1, True)}
    assert exposure.exposure(ev, marks.limit(0)).count() == 0


def test_a_hot_key_covers_many_blocks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("k"), F.col("id").alias("t"))
    rows = ordered.in_blocks(rows.withColumn("v", F.when(F.col("t") % 7919 == 1, F.col("t"))), "k", ["t"])
    assert rows.where("k = 'hot'").select(ordered.BLOCK).distinct().count() > 3
    got = ordered.with_latest(rows, "k", ["t"], F.col("v"), "before", own=False)
    got = ordered.with_latest(got, "k", ["t"], F.col("v"), "after", ahead=True).toPandas().sort_values(["k", "t"])
    by = got.groupby("k").v
    assert got.before.fillna(-1).tolist() == by.transform(lambda v: v.ffill().shift()).fillna(-1).tolist()
    assert got.after.fillna(-1).tolist() == by.transform(lambda v: v.bfill()).fillna(-1).tolist()


def test_history_joins_equal_states_and_ties(spark):
    at = [dt.datetime(2026, 3, 3, h) for h in range(6)]
    snapshot = spark.createDataFrame([("a", "it", True)], "account string, department string, enabled boolean")
    rows = [
        (1, "a", " UPSERT", "it", None, at[0]),  # changes nothing
        (3, "a", "upsert", "hr", None, at[1]), (2, "a", "delete", None, None, at[1]),
        (4, "a", "delete", None, None, at[2]), (5, "a", "upsert", None, None, at[3]), (6, "a", "purge", "x", True, at[4]),
        (7, "b", "delete", None, None, at[4]),
    ]
    changes = spark.createDataFrame(rows, "change_id long, account string, op string, department string, enabled boolean, changed_at timestamp_ntz")
    got = sorted((tuple(r) for r in directory.account_history(snapshot, changes).collect()), key=str)
    assert got == sorted([("a", "it", True, None, at[1]), ("a", "hr", None, at[1], at[2]), ("a", None, None, at[3], None)], key=str)
