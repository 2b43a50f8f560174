"""From raw log lines to the event table.

``parse_events`` binds the first nine tokens of every complete line to
the named event fields.  Lines with a ``?`` are incomplete and dropped
before splitting; lines with too few tokens are malformed and are either
dropped, quarantined (``classify_lines``) or made to fail the job.
All of it is one narrow, codegen-friendly projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.lines import clean_line, is_incomplete, line_tokens, token
from authlens.schema import EVENT_FIELDS

INCOMPLETE = "incomplete"
MALFORMED = "malformed"
KEPT = "kept"


def clean_line_expr(line_col: str = "line"):
    """The cleaned line text (trailing carriage return and commas removed)."""
    return clean_line(line_col)


def drop_incomplete(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep the lines with no ``?`` anywhere, unchanged, repeats included."""
    return lines.where(~is_incomplete(line_col))


def tokenize(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_tokens`` (cleaned and split line) to complete lines."""
    return drop_incomplete(lines, line_col).withColumn("_tokens", line_tokens(line_col))


def parse_events(
    lines: DataFrame,
    min_fields: int = 9,
    on_malformed: str = "drop",
    line_col: str = "line",
) -> DataFrame:
    """Split complete lines into the nine event fields (all strings).

    Lines with fewer than ``min_fields`` tokens are dropped, or, with
    ``on_malformed="fail"``, stop the job.  A ``?`` test comes first, so
    a short line holding ``?`` is dropped without an error.  With
    ``min_fields < 9`` the missing trailing fields are null.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    toks = line_tokens(line_col)
    raw = F.col(line_col)
    if on_malformed == "drop":
        keep = ~is_incomplete(raw) & (F.size(toks) >= min_fields)
    else:
        keep = (
            F.when(is_incomplete(raw), F.lit(False))
            .when(F.size(toks) >= min_fields, F.lit(True))
            .otherwise(F.raise_error(F.concat(F.lit("malformed log line: "), raw)).cast("boolean"))
        )
    parsed = lines.where(keep).select(F.col(line_col).alias("_line"), toks.alias("_tokens"))
    fields = [token("_tokens", i).alias(n) for i, n in enumerate(EVENT_FIELDS)]
    if min_fields >= 2:
        # With two or more tokens the first one is the raw text before the
        # first comma (cleaning only trims the end).  Binding it this way
        # keeps filters on time cheap when Catalyst pushes them below
        # this projection and repeats the expression for every use of time.
        fields[0] = F.substring_index("_line", ",", 1).alias(EVENT_FIELDS[0])
    return parsed.select(*fields)


def classify_lines(lines: DataFrame, min_fields: int = 9, line_col: str = "line") -> DataFrame:
    """Tag every raw line with its ingest outcome: incomplete, malformed or kept."""
    raw = F.col(line_col)
    outcome = (
        F.when(is_incomplete(raw), F.lit(INCOMPLETE))
        .when(F.size(line_tokens(raw)) < min_fields, F.lit(MALFORMED))
        .otherwise(F.lit(KEPT))
    )
    return lines.withColumn("outcome", outcome)


def quarantine(lines: DataFrame, min_fields: int = 9, line_col: str = "line") -> DataFrame:
    """The malformed lines, unchanged."""
    tagged = classify_lines(lines, min_fields, line_col)
    return tagged.where(F.col("outcome") == MALFORMED).select(line_col)


def outcome_report(lines: DataFrame, min_fields: int = 9, line_col: str = "line") -> DataFrame:
    """Lines per ingest outcome and each outcome's share of all lines."""
    counts = classify_lines(lines, min_fields, line_col).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("lines")
    )
    total = lines.select(F.count(F.lit(1))).scalar()
    return counts.select("outcome", "lines", (F.col("lines") / total).cast("double").alias("share"))


def unknown_field_rates(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per field, how many lines with all nine fields mark it unknown (``?``).

    Incomplete lines are included here on purpose: they are what is measured.
    One scan, one global aggregate, then an unpivot of nine numbers.
    """
    toks = lines.select(line_tokens(line_col).alias("_t")).where(F.size("_t") >= len(EVENT_FIELDS))
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count(F.when(token("_t", i) == "?", 1)).alias(n) for i, n in enumerate(EVENT_FIELDS)
    ]
    wide = toks.agg(*aggs)
    long = wide.unpivot("total", list(EVENT_FIELDS), "field", "unknown")
    return long.select(
        "field",
        F.col("unknown").cast("long").alias("unknown"),
        F.col("total").cast("long").alias("total"),
        F.try_divide("unknown", "total").cast("double").alias("rate"),
    )
