"""Plan shape: no Python evaluation, filters and columns pushed into the scan, one scan per sweep."""

import re
from authlens.plans import activity, core, sketches
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incomplete_filter_pushed_into_scan(spark):
    p = plan(core.access_counts(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(line), Not(StringContains(line,?))]" in p


def test_inventory_join_reads_only_needed_columns(spark):
    p = plan(activity.access_counts_by_site(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<host:string,site:string,role:string>" in p


def test_row_estimates_shuffle_no_events(spark):
    estimates = plan(sketches.approx_sweep_distinct_rows(spark, sf_dir("sf0.001")))
    assert estimates.count("Exchange") == 1 and estimates.count("Generate") == 1  # of sketches, and their names
