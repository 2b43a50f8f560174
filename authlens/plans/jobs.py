"""Whole jobs that write results: sinks, the four report jobs, and log ingest.

Each job takes an optional output folder; by default it writes under the
session's shared checkpoint folder.  Outputs replace what an earlier run
left.  Results that are written and also returned are materialised once
as Parquet in the shared checkpoint folder so the log is not
scanned again per output.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.operators import access as acc
from authlens.operators import ingest, relations, reports, sweep, windows
from authlens.plans.core import (
    ACCESS_COUNTS_SQL,
    PARSE_EVENTS_SQL,
    TOP_ACCESSES_SQL,
    USER_CONNECTION_COUNTS_SQL,
    events_of,
)

from authlens.plans.sweeps import DAY, WINDOW_KEYS, WINDOWED_SWEEP_COUNTS_SQL, SWEEP_COUNTS_SQL
from authlens.schema import EVENT_FIELDS, STAGED_SCHEMA
from authlens.session import materialize, output_dir
from authlens.sources import sinks
from authlens.sources.tables import read_lines

CONNECTION_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("connection", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
SWEEP_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("entity_col", T.StringType()),
        T.StructField("left_col", T.StringType()),
        T.StructField("right_col", T.StringType()),
    ]
)
TAGS = list(sweep.TAGS)
ROWS_PER_RELATION = 10


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or output_dir(spark, name)


# ---------------------------------------------------------------- sinks


def write_access_tuples(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every access count as a ``(key,count)`` text line, then read the lines back."""
    path = _out(spark, "access_tuples", out)
    sinks.write_tuples(acc.access_counts(read_lines(spark, data_dir)), path)
    return sinks.read_tuples(spark, path)


WRITE_ACCESS_TUPLES_SQL = f"""WITH c AS ({ACCESS_COUNTS_SQL})
SELECT '(' || access || ',' || CAST(count AS VARCHAR) || ')' AS line FROM c"""


def write_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the per-account connection counts in full as JSON Lines, read back."""
    path = _out(spark, "connection_counts_json", out)
    sinks.write_json(reports.user_connection_counts(events_of(spark, data_dir)), path)
    return sinks.read_json(spark, path, CONNECTION_SCHEMA)


WRITE_JSON_SQL = USER_CONNECTION_COUNTS_SQL


def write_json_sample(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the first ten connection counts (count desc, account, connection) as JSON, read back."""
    path = _out(spark, "connection_counts_sample", out)
    counts = reports.user_connection_counts(events_of(spark, data_dir))
    order = [F.col("count").desc(), F.col("account"), F.col("connection")]
    sinks.write_json(counts, path, rows=ROWS_PER_RELATION, order=order, single_file=True)
    return sinks.read_json(spark, path, CONNECTION_SCHEMA)


WRITE_JSON_SAMPLE_SQL = f"""{USER_CONNECTION_COUNTS_SQL}
ORDER BY count DESC, account, connection LIMIT 10"""


def _read_relations(spark: SparkSession, path: str) -> DataFrame:
    back = sinks.read_json(spark, path, SWEEP_SCHEMA)
    return back.select(*TAGS, "entity", "pair", "count")


def write_relations(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write up to ten count rows per combination, one folder per combination, read back."""
    path = _out(spark, "relations", out)
    counts = sweep.sweep_counts(events_of(spark, data_dir))
    order = [F.col("count").desc(), F.col("entity"), F.col("pair")]
    sinks.write_relations(counts, path, keys=TAGS, rows=ROWS_PER_RELATION, order=order)
    return _read_relations(spark, path)


WRITE_RELATIONS_SQL = f"""WITH c AS ({SWEEP_COUNTS_SQL})
SELECT * FROM c
QUALIFY row_number() OVER (PARTITION BY entity_col, left_col, right_col
                           ORDER BY count DESC, entity, pair) <= 10"""


# ---------------------------------------------------------------- report jobs


def top_accesses_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Part 1: count accesses, write all counts as tuple text, return the top ten."""
    path = _out(spark, "top_accesses_report", out)
    counts = materialize(acc.access_counts(read_lines(spark, data_dir)), "access_counts")
    sinks.write_tuples(counts, path)
    return acc.top_accesses(counts, 10)


TOP_ACCESSES_REPORT_SQL = TOP_ACCESSES_SQL


def user_graph_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Part 2: write connection and outcome counts and both node lists; return connection counts."""
    root = _out(spark, "user_graph_report", out)
    events = events_of(spark, data_dir)
    conn = materialize(reports.user_connection_counts(events), "connection_counts")
    auth = materialize(reports.user_auth_counts(events), "outcome_counts")
    sinks.write_json(conn, f"{root}/connection_counts")
    sinks.write_json(relations.node_list(conn, "account", "connection"), f"{root}/connection_nodes")
    sinks.write_json(auth, f"{root}/outcome_counts")
    sinks.write_json(relations.node_list(auth, "account", "outcome"), f"{root}/outcome_nodes")
    return conn


USER_GRAPH_REPORT_SQL = USER_CONNECTION_COUNTS_SQL


def _write_sweep_samples(
    counts: DataFrame, nodes: DataFrame, root: str, by: list[str], folders: list[str]
) -> None:
    """Ten count rows and ten smallest nodes per ``by`` + combination, one folder per ``folders`` value."""
    keys = [*by, *TAGS]
    order = [F.col("count").desc(), F.col("entity"), F.col("pair")]
    for kind, df, kind_order in (("counts", counts, order), ("nodes", nodes, [F.col("node")])):
        capped = sinks.cap_rows(df, ROWS_PER_RELATION, kind_order, by=keys).repartition(*folders)
        sinks.write_relations(capped, f"{root}/{kind}", keys=folders, rows=None)


def relation_sweep_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Part 3: all-combination counts; write ten count rows and ten nodes per combination."""
    root = _out(spark, "relation_sweep_report", out)
    tuples = sweep.attribute_tuples(events_of(spark, data_dir))
    counts = materialize(sweep.sweep_counts(None, tuples=tuples), "sweep_counts")
    nodes = sweep.sweep_nodes(None, tuples=tuples, first=ROWS_PER_RELATION)
    _write_sweep_samples(counts, nodes, root, [], folders=TAGS)
    return counts


RELATION_SWEEP_REPORT_SQL = SWEEP_COUNTS_SQL


def windowed_sweep_report(
    spark: SparkSession, data_dir: str, width: int = DAY, out: str | None = None
) -> DataFrame:
    """Part 4: Part 3 inside each strict window; ten-row samples per window and combination."""
    root = _out(spark, "windowed_sweep_report", out)
    events = windows.assign_windows(events_of(spark, data_dir), width, "strict")
    by = list(WINDOW_KEYS)
    tuples = sweep.attribute_tuples(events, by=by)
    counts = materialize(sweep.sweep_counts(None, by=by, tuples=tuples), "window_sweep_counts")
    nodes = sweep.sweep_nodes(None, by=by, tuples=tuples, first=ROWS_PER_RELATION)
    # One folder per window (combinations as columns): a folder per
    # window and combination would mean hundreds of tiny files per window.
    _write_sweep_samples(counts, nodes, root, by, folders=by)
    return counts


WINDOWED_SWEEP_REPORT_SQL = WINDOWED_SWEEP_COUNTS_SQL


# ---------------------------------------------------------------- ingest


def ingest_lines(
    spark: SparkSession, lines: DataFrame, root: str, min_fields: int = len(EVENT_FIELDS)
) -> dict[str, int]:
    """Ingest raw lines into ``root`` in one pass over the log.

    Writes ``root/staged`` partitioned by outcome (``kept`` rows carry the
    nine event fields, ``malformed`` rows the raw line), then exposes
    ``root/events`` and ``root/quarantine`` readers.  Returns the counts
    of incomplete, malformed and kept lines, observed during the write.
    """
    obs = Observation("ingest_outcomes")
    tagged = ingest.classify_lines(lines, min_fields).observe(
        obs,
        *[
            F.count(F.when(F.col("outcome") == o, 1)).alias(o)
            for o in (ingest.INCOMPLETE, ingest.MALFORMED, ingest.KEPT)
        ],
    )
    toks = F.split(ingest.clean_line_expr("line"), ",", -1)
    kept = F.col("outcome") == ingest.KEPT
    staged = tagged.where(F.col("outcome") != ingest.INCOMPLETE).select(
        "outcome",
        F.when(~kept, F.col("line")).alias("line"),
        *[F.when(kept, F.get(toks, i)).alias(n) for i, n in enumerate(EVENT_FIELDS)],
    )
    staged.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/staged")
    counts = {k: int(v) for k, v in obs.get.items()}
    report = spark.createDataFrame([(k, v) for k, v in counts.items()], "outcome string, lines long")
    report.coalesce(1).write.mode("overwrite").json(f"{root}/report")
    return counts


def read_ingested_events(spark: SparkSession, root: str) -> DataFrame:
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{root}/staged")
    return staged.where(F.col("outcome") == ingest.KEPT).select(*EVENT_FIELDS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{root}/staged")
    return staged.where(F.col("outcome") == ingest.MALFORMED).select("line")


def ingest_auth_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the raw log: drop incomplete lines, quarantine malformed ones, write events."""
    root = _out(spark, "ingest_auth_lines", out)
    ingest_lines(spark, read_lines(spark, data_dir), root)
    return read_ingested_events(spark, root)


INGEST_AUTH_LINES_SQL = PARSE_EVENTS_SQL


