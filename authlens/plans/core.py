"""The log's core queries: ingest, Part 1 and Part 2 building blocks.

Every function reads ``auth_lines`` from ``data_dir``.  The ``*_SQL``
constants restate each result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.functions.keys import pair_label as pair_label_expr
from authlens.operators import access as acc
from authlens.operators import ingest, relations, reports, windows
from authlens.plans.sql import ACCESS_CTE, EVENTS_CTE
from authlens.sources.sinks import cap_rows as cap
from authlens.sources.tables import read_lines

# Time slice used by the registered query: the second day of ticks.
SLICE_LO = 86_400
SLICE_HI = 172_800


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table parsed from the raw log (lines with >= 9 tokens)."""
    return ingest.parse_events(read_lines(spark, data_dir))


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log, one row per stored line, text unchanged."""
    return read_lines(spark, data_dir)


SCAN_LINES_SQL = "SELECT line FROM auth_lines"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with no ``?`` anywhere."""
    return ingest.drop_incomplete(read_lines(spark, data_dir))


DROP_INCOMPLETE_SQL = "SELECT line FROM auth_lines WHERE NOT contains(line, '?')"


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine event fields of every complete, well-formed line."""
    return events_of(spark, data_dir)


PARSE_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM events"


def access_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``[src_user-src_host]`` key per complete line."""
    return acc.access_keys(read_lines(spark, data_dir))


ACCESS_KEY_SQL = f"WITH {ACCESS_CTE} SELECT access FROM keys"


def access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per access key."""
    return acc.access_counts(read_lines(spark, data_dir))


ACCESS_COUNTS_SQL = f"WITH {ACCESS_CTE} SELECT access, count(*)::BIGINT AS count FROM keys GROUP BY access"


def top_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent access keys."""
    return acc.top_accesses(acc.access_counts(read_lines(spark, data_dir)), 10)


TOP_ACCESSES_SQL = f"""WITH {ACCESS_CTE}
SELECT access, count(*)::BIGINT AS count FROM keys GROUP BY access
ORDER BY count DESC, access LIMIT 10"""


def pair_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's host pair label."""
    ev = events_of(spark, data_dir)
    return ev.select("src_host", "dst_host", pair_label_expr("src_host", "dst_host").alias("pair"))


PAIR_LABEL_SQL = f"WITH {EVENTS_CTE} SELECT src_host, dst_host, src_host || '-' || dst_host AS pair FROM events"


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per destination host and ``auth_type-logon_type`` label."""
    return relations.pair_counts(events_of(spark, data_dir), "dst_host", "auth_type", "logon_type")


PAIR_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT dst_host AS entity, auth_type || '-' || logon_type AS pair, count(*)::BIGINT AS count
FROM events GROUP BY 1, 2"""


def node_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the destination-host by auth-label graph."""
    return relations.node_list(pair_counts(spark, data_dir))


NODE_LIST_SQL = f"""WITH {EVENTS_CTE}
SELECT DISTINCT dst_host AS node FROM events
UNION ALL
SELECT DISTINCT auth_type || '-' || logon_type FROM events"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source accounts."""
    return relations.distinct_values(events_of(spark, data_dir), "src_user")


DISTINCT_VALUES_SQL = f"WITH {EVENTS_CTE} SELECT DISTINCT src_user FROM events"


def time_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest integer time text, read as a number."""
    return windows.time_horizon(events_of(spark, data_dir))


TIME_HORIZON_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST(max(time) AS BIGINT) AS horizon FROM ievents HAVING count(*) > 0"""


def cap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most ten connection counts per account, the most frequent first."""
    counts = reports.user_connection_counts(events_of(spark, data_dir))
    return cap(counts, 10, [F.col("count").desc(), F.col("connection")], by=["account"])


CAP_ROWS_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT src_user AS account, src_host || '-' || dst_host AS connection, count(*)::BIGINT AS count
      FROM events GROUP BY 1, 2)
SELECT account, connection, count FROM c
QUALIFY row_number() OVER (PARTITION BY account ORDER BY count DESC, connection) <= 10"""


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events narrowed to ``account, src_host, dst_host``."""
    return reports.project_rename(events_of(spark, data_dir))


PROJECT_RENAME_SQL = f"WITH {EVENTS_CTE} SELECT src_user AS account, src_host, dst_host FROM events"


def time_slice(spark: SparkSession, data_dir: str, lo: int = SLICE_LO, hi: int = SLICE_HI) -> DataFrame:
    """Events with ``lo < time < hi``."""
    return windows.time_slice(events_of(spark, data_dir), lo, hi)


TIME_SLICE_SQL = f"""WITH {EVENTS_CTE}
SELECT time, src_user, dst_user, src_host, dst_host, auth_type, logon_type, orientation, status
FROM ievents WHERE t > {SLICE_LO} AND t < {SLICE_HI}"""


def user_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per account and host-to-host connection."""
    return reports.user_connection_counts(events_of(spark, data_dir))


USER_CONNECTION_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT src_user AS account, src_host || '-' || dst_host AS connection, count(*)::BIGINT AS count
FROM events GROUP BY 1, 2"""


def user_connection_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the account-connection graph."""
    return reports.user_connection_nodes(events_of(spark, data_dir))


USER_CONNECTION_NODES_SQL = f"""WITH {EVENTS_CTE}
SELECT DISTINCT src_user AS node FROM events
UNION ALL
SELECT DISTINCT src_host || '-' || dst_host FROM events"""


def user_auth_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per account and ``orientation-status`` outcome."""
    return reports.user_auth_counts(events_of(spark, data_dir))


USER_AUTH_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT src_user AS account, orientation || '-' || status AS outcome, count(*)::BIGINT AS count
FROM events GROUP BY 1, 2"""


def user_auth_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the account-outcome graph."""
    return reports.user_auth_nodes(events_of(spark, data_dir))


USER_AUTH_NODES_SQL = f"""WITH {EVENTS_CTE}
SELECT DISTINCT src_user AS node FROM events
UNION ALL
SELECT DISTINCT orientation || '-' || status FROM events"""


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per ingest outcome with their share."""
    return ingest.outcome_report(read_lines(spark, data_dir))


MALFORMED_LINE_REPORT_SQL = r"""WITH o AS (
  SELECT CASE WHEN contains(line, '?') THEN 'incomplete'
              WHEN len(string_split(rtrim(regexp_replace(line, '\r$', ''), ','), ',')) < 9 THEN 'malformed'
              ELSE 'kept' END AS outcome
  FROM auth_lines
)
SELECT outcome, count(*)::BIGINT AS lines,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM auth_lines) AS share
FROM o GROUP BY outcome"""


def unknown_field_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field, the share of full-width lines that mark it unknown."""
    return ingest.unknown_field_rates(read_lines(spark, data_dir))


UNKNOWN_FIELD_RATES_SQL = r"""WITH t AS (
  SELECT string_split(rtrim(regexp_replace(line, '\r$', ''), ','), ',') AS t FROM auth_lines
), f AS (SELECT t FROM t WHERE len(t) >= 9),
u AS (
  SELECT unnest(['time','src_user','dst_user','src_host','dst_host','auth_type','logon_type','orientation','status']) AS field,
         unnest(range(1, 10)) AS i
)
SELECT u.field, count(*) FILTER (WHERE f.t[u.i] = '?')::BIGINT AS unknown, count(*)::BIGINT AS total,
       CAST(count(*) FILTER (WHERE f.t[u.i] = '?') AS DOUBLE) / count(*) AS rate
FROM u, f GROUP BY u.field"""
