"""Streaming jobs resume after a stop without losing or doubling rows."""

import os
import tempfile

import pyarrow.parquet as pq

from authlens.operators import access as acc
from authlens.operators import ingest
from authlens.streaming import jobs
from tests.conftest import sf_dir
from tests.frames import assert_same_rows


def _split(table_path: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write the table as ``parts`` Parquet files in row order; return their paths."""
    t = pq.read_table(table_path)
    if sort_by:
        t = t.sort_by(sort_by)
    out = tempfile.mkdtemp(prefix="authlens-src-")
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _stage(paths, upto, src):
    for p in paths[:upto]:
        dst = os.path.join(src, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)


def test_access_counts_resume(spark, tmp_out):
    lines_path = os.path.join(sf_dir("sf0.001"), "auth_lines.parquet")
    paths = _split(lines_path, 4)
    src = os.path.join(tmp_out, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "ckpt")
    _stage(paths, 2, src)
    jobs.run_access_counts(spark, src, table, ckpt, max_files=1)
    _stage(paths, 4, src)
    jobs.run_access_counts(spark, src, table, ckpt, max_files=1)
    jobs.run_access_counts(spark, src, table, ckpt, max_files=1)
    expected = acc.access_counts(spark.read.parquet(lines_path)).toPandas()
    assert_same_rows(jobs.read_access_counts(spark, table), expected)


def test_ingest_resume_exactly_once(spark, tmp_out):
    lines_path = os.path.join(sf_dir("odd"), "auth_lines.parquet")
    paths = _split(lines_path, 3)
    src = os.path.join(tmp_out, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "ckpt")
    _stage(paths, 1, src)
    jobs.run_ingest(spark, src, table, ckpt, max_files=1)
    _stage(paths, 3, src)
    jobs.run_ingest(spark, src, table, ckpt, max_files=1)
    raw = spark.read.parquet(lines_path)
    assert_same_rows(jobs.read_ingested(spark, table), ingest.parse_events(raw).toPandas())
    assert_same_rows(jobs.read_stream_quarantine(spark, table), ingest.quarantine(raw).toPandas())


def test_feed_windows_resume_with_late_records(spark, tmp_out):
    feed_path = os.path.join(sf_dir("sf0.001"), "auth_feed.parquet")
    paths = _split(feed_path, 4, sort_by="received_at")
    src = os.path.join(tmp_out, "src")
    os.makedirs(src)
    table, ckpt = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "ckpt")
    _stage(paths, 3, src)
    jobs.run_feed_window_counts(spark, src, table, ckpt, max_files=1)
    _stage(paths, 4, src)
    jobs.run_feed_window_counts(spark, src, table, ckpt, max_files=1)
    feed = spark.read.parquet(feed_path)
    feed.createOrReplaceTempView("feed_rows")
    expected = spark.sql(
        "SELECT time - pmod(time, 3600) AS window_start, time - pmod(time, 3600) + 3600 AS window_end, "
        "status, count(DISTINCT event_id) AS events FROM feed_rows WHERE time IS NOT NULL "
        "GROUP BY 1, 2, 3"
    ).toPandas()
    assert_same_rows(jobs.read_feed_window_counts(spark, table), expected)
