"""Shared SQL fragments (DuckDB dialect) that restate the log rules.

These are the independent statements the query results are tested
against; they follow the rules literally (string split, range joins,
one UNION ALL branch per combination) rather than the Spark plans.
"""

from __future__ import annotations

from authlens.operators.sweep import combinations

# Complete lines, cleaned and split; events are lines with >= 9 tokens.
EVENTS_CTE = r"""
toks AS (
  SELECT string_split(rtrim(regexp_replace(line, '\r$', ''), ','), ',') AS t
  FROM auth_lines
  WHERE NOT contains(line, '?')
),
events AS (
  SELECT t[1] AS time, t[2] AS src_user, t[3] AS dst_user, t[4] AS src_host,
         t[5] AS dst_host, t[6] AS auth_type, t[7] AS logon_type,
         t[8] AS orientation, t[9] AS status
  FROM toks
  WHERE len(t) >= 9
),
ievents AS (
  SELECT *, CAST(time AS BIGINT) AS t
  FROM events
  WHERE regexp_full_match(time, '-?[0-9]+')
)"""

# Complete lines with at least four tokens, keyed for Part 1.
ACCESS_CTE = r"""
toks AS (
  SELECT string_split(rtrim(regexp_replace(line, '\r$', ''), ','), ',') AS t
  FROM auth_lines
  WHERE NOT contains(line, '?')
),
keys AS (
  SELECT '[' || t[2] || '-' || t[4] || ']' AS access
  FROM toks
  WHERE len(t) >= 4
)"""

# Strict windows as a range join to the window grid.
STRICT_WINDOWS_CTE = """
horizon AS (
  SELECT CAST(max(time) AS BIGINT) AS m FROM ievents
),
grid AS (
  SELECT b AS window_start, b + {w} AS window_end
  FROM horizon, range(0, horizon.m, {w}) AS r(b)
  WHERE b + {w} < horizon.m
),
wevents AS (
  SELECT g.window_start, g.window_end, e.*
  FROM ievents e JOIN grid g ON e.t > g.window_start AND e.t < g.window_end
)"""

HALF_OPEN_WINDOWS_CTE = """
wevents AS (
  SELECT CAST(floor(t / {w}) AS BIGINT) * {w} AS window_start,
         CAST(floor(t / {w}) AS BIGINT) * {w} + {w} AS window_end, *
  FROM ievents
)"""


def with_events(body: str, *ctes: str) -> str:
    return "WITH " + ",".join((EVENTS_CTE, *ctes)) + "\n" + body


def sweep_branches(source: str, by: str = "") -> str:
    """One UNION ALL branch per combination over ``source``."""
    parts = []
    for e, left, right in combinations():
        parts.append(
            f"SELECT {by}'{e}' AS entity_col, '{left}' AS left_col, '{right}' AS right_col, "
            f"{e} AS entity, {left} || '-' || {right} AS pair FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)
