"""Activity, graph-shape and enrichment queries over the parsed log.

Window widths of the registered queries are one hour of ticks; sliding
windows are one hour wide and advance by a quarter hour; sessions break
after half an hour idle; a failure burst is 20 failures in one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators import activity, enrich
from authlens.operators.relations import pair_counts
from authlens.operators.windows import with_tick, with_window_start
from authlens.plans.core import events_of
from authlens.plans.sql import EVENTS_CTE
from authlens.sources.tables import read_table

HOUR = 3_600
SLIDE_STEP = 900
SESSION_GAP = 1_800
BURST_FAILURES = 20


def access_counts_per_window(spark: SparkSession, data_dir: str, width: int = HOUR) -> DataFrame:
    """Access-key counts per half-open window."""
    return activity.access_counts_per_window(events_of(spark, data_dir), width)


_WINDOW = "CAST(floor(t / {w}) AS BIGINT) * {w}"
ACCESS_COUNTS_PER_WINDOW_SQL = f"""WITH {EVENTS_CTE}
SELECT {_WINDOW.format(w=HOUR)} AS window_start, {_WINDOW.format(w=HOUR)} + {HOUR} AS window_end,
       '[' || src_user || '-' || src_host || ']' AS access, count(*)::BIGINT AS count
FROM ievents GROUP BY ALL"""


def top_accesses_per_window(spark: SparkSession, data_dir: str, width: int = HOUR) -> DataFrame:
    """The ten most frequent access keys of each half-open window."""
    return activity.top_accesses_per_window(events_of(spark, data_dir), width, 10)


TOP_ACCESSES_PER_WINDOW_SQL = f"""WITH c AS ({ACCESS_COUNTS_PER_WINDOW_SQL})
SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count DESC, access) <= 10"""


def sliding_window_access_counts(
    spark: SparkSession, data_dir: str, width: int = HOUR, step: int = SLIDE_STEP
) -> DataFrame:
    """Access-key counts in sliding windows."""
    return activity.sliding_access_counts(events_of(spark, data_dir), width, step)


SLIDING_WINDOW_ACCESS_COUNTS_SQL = f"""WITH {EVENTS_CTE},
w AS (
  SELECT *, unnest(range({_WINDOW.format(w=SLIDE_STEP)} - {HOUR - SLIDE_STEP},
                         {_WINDOW.format(w=SLIDE_STEP)} + 1, {SLIDE_STEP})) AS b
  FROM ievents
)
SELECT b AS window_start, b + {HOUR} AS window_end, '[' || src_user || '-' || src_host || ']' AS access,
       count(*)::BIGINT AS count
FROM w WHERE b <= t AND t < b + {HOUR} GROUP BY ALL"""


def user_host_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: events and distinct source and destination hosts."""
    return activity.user_host_fanout(events_of(spark, data_dir))


USER_HOST_FANOUT_SQL = f"""WITH {EVENTS_CTE}
SELECT src_user AS account, count(*)::BIGINT AS events, count(DISTINCT src_host)::BIGINT AS src_hosts,
       count(DISTINCT dst_host)::BIGINT AS dst_hosts
FROM events GROUP BY 1"""


def first_seen_user_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last time each account reached each destination host."""
    return activity.first_seen_user_host(events_of(spark, data_dir))


FIRST_SEEN_USER_HOST_SQL = f"""WITH {EVENTS_CTE}
SELECT src_user AS account, dst_host, min(t) AS first_time, max(t) AS last_time, count(*)::BIGINT AS events
FROM ievents GROUP BY 1, 2"""


def failed_logon_counts(spark: SparkSession, data_dir: str, width: int = HOUR) -> DataFrame:
    """Attempts and failures per account and half-open window."""
    return activity.failed_logon_counts(events_of(spark, data_dir), width)


FAILED_LOGON_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT src_user AS account, {_WINDOW.format(w=HOUR)} AS window_start, {_WINDOW.format(w=HOUR)} + {HOUR} AS window_end,
       count(*)::BIGINT AS attempts, count(*) FILTER (WHERE lower(status) = 'fail')::BIGINT AS failures
FROM ievents GROUP BY ALL"""


def failed_logon_bursts(
    spark: SparkSession, data_dir: str, width: int = HOUR, k: int = BURST_FAILURES
) -> DataFrame:
    """Account windows with at least ``k`` failures."""
    return activity.failed_logon_bursts(events_of(spark, data_dir), width, k)


FAILED_LOGON_BURSTS_SQL = f"""WITH {EVENTS_CTE}
SELECT src_user AS account, {_WINDOW.format(w=HOUR)} AS window_start, {_WINDOW.format(w=HOUR)} + {HOUR} AS window_end,
       count(*)::BIGINT AS failures, count(DISTINCT dst_host)::BIGINT AS distinct_dst_hosts
FROM ievents WHERE lower(status) = 'fail' GROUP BY ALL HAVING count(*) >= {BURST_FAILURES}"""


def host_connection_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted host-to-host edge list."""
    return activity.host_connection_edges(events_of(spark, data_dir))


HOST_CONNECTION_EDGES_SQL = f"""WITH {EVENTS_CTE}
SELECT src_host, dst_host, count(*)::BIGINT AS events, count(DISTINCT src_user)::BIGINT AS accounts
FROM events GROUP BY 1, 2"""


def host_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct peers and events per host, both directions."""
    return activity.host_degrees(events_of(spark, data_dir))


HOST_DEGREES_SQL = f"""WITH {EVENTS_CTE},
e AS (SELECT src_host, dst_host, count(*) AS n FROM events WHERE src_host <> dst_host GROUP BY ALL),
o AS (SELECT src_host AS host, count(*) AS out_peers, sum(n) AS out_events FROM e GROUP BY 1),
i AS (SELECT dst_host AS host, count(*) AS in_peers, sum(n) AS in_events FROM e GROUP BY 1)
SELECT coalesce(o.host, i.host) AS host, coalesce(out_peers, 0)::BIGINT AS out_peers,
       coalesce(in_peers, 0)::BIGINT AS in_peers, coalesce(out_events, 0)::BIGINT AS out_events,
       coalesce(in_events, 0)::BIGINT AS in_events
FROM o FULL JOIN i ON o.host = i.host"""


def rare_connection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rarity score of each account's host connections."""
    return activity.rare_connection_scores(events_of(spark, data_dir))


RARE_CONNECTION_SCORES_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT src_user AS account, src_host, dst_host, count(*) AS events FROM events GROUP BY ALL)
SELECT account, src_host, dst_host, events::BIGINT AS events,
       -ln(events / sum(events) OVER (PARTITION BY account)) AS score
FROM c"""


def account_sessions(spark: SparkSession, data_dir: str, gap: int = SESSION_GAP) -> DataFrame:
    """Per-account activity sessions split at idle gaps."""
    return activity.account_sessions(events_of(spark, data_dir), gap)


ACCOUNT_SESSIONS_SQL = f"""WITH {EVENTS_CTE},
s AS (
  SELECT src_user AS account, t, dst_host,
         CASE WHEN t - lag(t) OVER (PARTITION BY src_user ORDER BY t) <= {SESSION_GAP} THEN 0 ELSE 1 END AS new
  FROM ievents
),
n AS (SELECT *, sum(new) OVER (PARTITION BY account ORDER BY t) AS sid FROM s)
SELECT account, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS events,
       count(DISTINCT dst_host)::BIGINT AS dst_hosts
FROM n GROUP BY account, sid"""


def orphan_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts in the log missing from the asset inventory."""
    return enrich.orphan_hosts(events_of(spark, data_dir), read_table(spark, data_dir, "host_inventory"))


ORPHAN_HOSTS_SQL = f"""WITH {EVENTS_CTE},
h AS (SELECT src_host AS host FROM events UNION ALL SELECT dst_host FROM events WHERE dst_host <> src_host)
SELECT host, count(*)::BIGINT AS events FROM h
WHERE NOT EXISTS (SELECT 1 FROM host_inventory i WHERE i.host = h.host)
GROUP BY host"""


def access_counts_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events by the site and role of their source host."""
    inv = read_table(spark, data_dir, "host_inventory")
    return enrich.access_counts_by_site(events_of(spark, data_dir), inv)


ACCESS_COUNTS_BY_SITE_SQL = f"""WITH {EVENTS_CTE}
SELECT CASE WHEN i.host IS NOT NULL THEN i.site END AS site,
       CASE WHEN i.host IS NOT NULL THEN i.role END AS role,
       i.host IS NOT NULL AS matched, count(*)::BIGINT AS events, count(DISTINCT e.src_user)::BIGINT AS accounts
FROM events e LEFT JOIN host_inventory i ON e.src_host = i.host GROUP BY ALL"""


def disabled_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logons by accounts marked disabled."""
    d = read_table(spark, data_dir, "account_directory")
    return enrich.disabled_account_activity(events_of(spark, data_dir), d)


DISABLED_ACCOUNT_ACTIVITY_SQL = f"""WITH {EVENTS_CTE}
SELECT src_user AS account, count(*)::BIGINT AS events,
       min(CASE WHEN regexp_full_match(time, '-?[0-9]+') THEN CAST(time AS BIGINT) END) AS first_time,
       max(CASE WHEN regexp_full_match(time, '-?[0-9]+') THEN CAST(time AS BIGINT) END) AS last_time,
       count(DISTINCT dst_host)::BIGINT AS dst_hosts
FROM events
WHERE orientation = 'LogOn' AND status = 'Success'
  AND src_user IN (SELECT account FROM account_directory WHERE enabled = false)
GROUP BY 1"""


def activity_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and active accounts per department and account kind."""
    d = read_table(spark, data_dir, "account_directory")
    return enrich.activity_by_department(events_of(spark, data_dir), d)


ACTIVITY_BY_DEPARTMENT_SQL = f"""WITH {EVENTS_CTE}
SELECT CASE WHEN d.account IS NOT NULL THEN d.department END AS department,
       CASE WHEN d.account IS NOT NULL THEN d.kind END AS kind,
       d.account IS NOT NULL AS listed, count(*)::BIGINT AS events, count(DISTINCT e.src_user)::BIGINT AS accounts
FROM events e LEFT JOIN account_directory d ON e.src_user = d.account GROUP BY ALL"""


def marked_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst marks matched to log events, summarised per tactic."""
    marks = read_table(spark, data_dir, "compromise_marks")
    return enrich.marked_activity_summary(events_of(spark, data_dir), marks)


MARKED_ACTIVITY_SUMMARY_SQL = f"""WITH {EVENTS_CTE},
m AS (
  SELECT m.*, (SELECT count(*) FROM ievents e
               WHERE e.t = m.time AND e.src_user = m.src_user AND e.src_host = m.src_host
                 AND e.dst_host = m.dst_host) AS n
  FROM compromise_marks m
)
SELECT tactic, count(*)::BIGINT AS marks, count(*) FILTER (WHERE n > 0)::BIGINT AS matched_marks,
       (SELECT count(*) FROM ievents e WHERE EXISTS (
          SELECT 1 FROM compromise_marks k WHERE k.tactic = m.tactic AND k.time = e.t
            AND k.src_user = e.src_user AND k.src_host = e.src_host AND k.dst_host = e.dst_host))::BIGINT
         AS matched_events,
       count(DISTINCT src_user)::BIGINT AS accounts
FROM m GROUP BY tactic"""


def windowed_outcome_counts(spark: SparkSession, data_dir: str, width: int = HOUR) -> DataFrame:
    """Events per account, half-open window and ``orientation-status`` outcome.

    The account-outcome graph of the per-account reports, cut into time
    windows, so a change in an account's logon outcomes shows up when it
    happens.
    """
    ev = with_window_start(events_of(spark, data_dir), width)
    counts = pair_counts(ev, "src_user", "orientation", "status", by=["window_start"], names=("account", "outcome"))
    return counts.select(
        "account", "window_start", (counts["window_start"] + width).alias("window_end"), "outcome", "count"
    )


WINDOWED_OUTCOME_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT src_user AS account, {_WINDOW.format(w=HOUR)} AS window_start, {_WINDOW.format(w=HOUR)} + {HOUR} AS window_end,
       orientation || '-' || status AS outcome, count(*)::BIGINT AS count
FROM ievents GROUP BY ALL"""


def host_pair_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each host-to-host connection first and last appears, and how often.

    A connection that first appears late in the log is a new lateral path
    worth a look.
    """
    ev = with_tick(events_of(spark, data_dir))
    return ev.groupBy("src_host", "dst_host").agg(
        F.min("_t").alias("first_time"), F.max("_t").alias("last_time"), F.count(F.lit(1)).alias("events")
    )


HOST_PAIR_FIRST_SEEN_SQL = f"""WITH {EVENTS_CTE}
SELECT src_host, dst_host, min(t) AS first_time, max(t) AS last_time, count(*)::BIGINT AS events
FROM ievents GROUP BY 1, 2"""
