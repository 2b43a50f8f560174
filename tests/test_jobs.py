"""What the report jobs write: folder layout, row caps, replacement of earlier runs."""

import glob
import os

from pyspark.sql import functions as F

from authlens.operators import access as acc
from authlens.plans import jobs
from authlens.sources.tables import read_lines
from tests.conftest import sf_dir
from tests.frames import assert_same_rows


def test_top_accesses_report_writes_every_key_as_tuple_text(spark, tmp_out):
    d = sf_dir("sf0.001")
    out = os.path.join(tmp_out, "part1")
    top = jobs.top_accesses_report(spark, d, out=out)
    assert top.count() == 10
    written = spark.read.text(out).toDF("line")
    counts = acc.access_counts(read_lines(spark, d))
    expected = counts.select(F.format_string("(%s,%d)", "access", "count").alias("line")).toPandas()
    assert_same_rows(written, expected)


def test_user_graph_report_writes_four_outputs(spark, tmp_out):
    out = os.path.join(tmp_out, "part2")
    conn = jobs.user_graph_report(spark, sf_dir("sf0.001"), out=out)
    for name in ("connection_counts", "connection_nodes", "outcome_counts", "outcome_nodes"):
        assert glob.glob(os.path.join(out, name, "*.json")), name
    back = spark.read.schema(jobs.CONNECTION_SCHEMA).json(os.path.join(out, "connection_counts"))
    assert_same_rows(back, conn.toPandas())


def test_relation_sweep_report_one_folder_per_combination_and_kind(spark, tmp_out):
    out = os.path.join(tmp_out, "part3")
    jobs.relation_sweep_report(spark, sf_dir("sf0.001"), out=out)
    for kind in ("counts", "nodes"):
        folders = glob.glob(os.path.join(out, kind, "entity_col=*", "left_col=*", "right_col=*"))
        assert len(folders) == 168, kind
    per = spark.read.json(os.path.join(out, "counts")).groupBy("entity_col", "left_col", "right_col").count()
    assert per.agg(F.max("count")).first()[0] <= 10


def test_windowed_report_replaces_outputs_of_earlier_widths(spark, tmp_out):
    out = os.path.join(tmp_out, "part4")
    d = sf_dir("sf0.001")
    jobs.windowed_sweep_report(spark, d, width=3 * 3600, out=out)
    jobs.windowed_sweep_report(spark, d, width=86400, out=out)
    starts = {int(p.split("=")[-1]) for p in glob.glob(os.path.join(out, "counts", "window_start=*"))}
    assert starts and all(s % 86400 == 0 for s in starts)
    per = spark.read.json(os.path.join(out, "counts")).groupBy(
        "window_start", "entity_col", "left_col", "right_col"
    ).count()
    assert per.agg(F.max("count")).first()[0] <= 10


def test_ingest_reports_counts_and_quarantines(spark, tmp_out):
    d = sf_dir("odd")
    root = os.path.join(tmp_out, "ingest")
    counts = jobs.ingest_lines(spark, read_lines(spark, d), root)
    assert sum(counts.values()) == read_lines(spark, d).count()
    assert jobs.read_quarantine(spark, root).count() == counts["malformed"]
    assert jobs.read_ingested_events(spark, root).count() == counts["kept"]
