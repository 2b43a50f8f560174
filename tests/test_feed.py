"""Feed deduplication, upsert idempotence and lateness on small built rows and the odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from authlens.operators import feed
from authlens.plans import feed as feed_plans

COLS = feed.FEED_COLUMNS


# Made-up collector records for the test.
def _row(eid, t, status, recv, collector="relay-a", src_host="C1", auth="Kerberos"):
    return (eid, t, "U1@DOM1", "U1@DOM1", src_host, "C2", auth, "Network", "LogOn", status, collector, recv)


T0 = dt.datetime(2026, 3, 2)


def _df(spark, rows):
    return spark.createDataFrame(rows, feed.FEED_SCHEMA)


def test_latest_delivery_rules(spark):
    rows = [
        _row(1, 10, "Success", T0 + dt.timedelta(seconds=20)),
        _row(1, 10, "Fail", T0 + dt.timedelta(seconds=3600)),  # a later resend corrects the status
        _row(2, 11, None, T0 + dt.timedelta(seconds=30)),
        _row(2, 11, "Fail", T0 + dt.timedelta(seconds=30)),  # same instant: greater status wins over null
        _row(3, 12, "Success", T0 + dt.timedelta(seconds=40)),
        _row(3, 12, "Success", T0 + dt.timedelta(seconds=40)),  # exact copy
        _row(4, None, "Success", T0),  # invalid: no time
        _row(5, 13, "Success", T0, src_host=None),  # invalid: no source host
    ]
    valid, invalid = feed.split_valid(_df(spark, rows))
    got = {r["event_id"]: r for r in feed.latest_deliveries(valid).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["status"] == "Fail"
    assert got[2]["status"] == "Fail"
    assert invalid.count() == 2


def test_upsert_any_batching_and_replay(spark, tmp_out):
    rows = [_row(i % 7, i, "Success" if i % 3 else "Fail", T0 + dt.timedelta(minutes=i)) for i in range(40)]
    df = _df(spark, rows)
    expected = sorted(tuple(r) for r in feed.latest_deliveries(feed.split_valid(df)[0]).collect())
    for batches in (1, 3, 8):
        table = f"{tmp_out}/t{batches}"
        for b in range(batches):
            part = df.where(F.col("time") % batches == b)
            feed_plans.upsert_batch(table, part, b)
        feed_plans.upsert_batch(table, df.where(F.col("time") % batches == 0), 0)  # replay batch 0
        got = sorted(tuple(r) for r in feed_plans.read_upserted(spark, table).select(*COLS).collect())
        assert got == expected


def test_late_arrivals_delay(spark):
    rows = [
        _row(1, 100, "Success", T0 + dt.timedelta(seconds=100 + 3601, microseconds=500000)),
        _row(2, 100, "Success", T0 + dt.timedelta(seconds=100 + 3599)),
        _row(3, None, "Success", T0 + dt.timedelta(days=3)),
    ]
    got = feed.late_arrivals(_df(spark, rows)).collect()
    assert [r["event_id"] for r in got] == [1]
    assert got[0]["delay_seconds"] == pytest.approx(3601.5)
