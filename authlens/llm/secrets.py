"""Secrets such as access tokens in texts, with false positives removed by a random forest.

Long runs of letters, digits and key signs are candidates.  A forest trained
from labelled findings looks at a candidate's length, how often letters and
digits take turns in it, how much of it dictionary words cover, the path it was
found under, and the words before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.columns import once
from authlens.llm.forest import fit_forest, forest_score

MIN_CHARACTERS = 16
FIT_FINDINGS = 4_000
DICTIONARY_WORDS = 150
NAMED = r"(?i)(token|secret|passw|api.?key|access.?key|credential|bearer)"


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, word_no, run_no, finding, before, path`` for every candidate; null text has none.

    A word between white space can hold several, numbered by ``run_no``.
    """
    split = F.split(F.col("text").cast("string"), r"[\x20\t-\r]+")
    long = lambda words: F.filter(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: F.when(
                F.length(F.get(words, i)) >= MIN_CHARACTERS,
                F.struct(
                    i.alias("word_no"),
                    F.get(words, i).alias("word"),
                    F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1)).alias("before"),
                ),
            ),
        ),
        lambda found: found.isNotNull(),
    )
    found = docs.select(
        "doc_id",
        (F.col(path).cast("string") if path in docs.columns else F.lit("")).alias("path"),
        F.explode(once(split, long)).alias("found"),
    )
    # Each match starts where the last one ended: the text up to the next run, and the run.
    pattern = F.lit(f"(?s)\\G(.*?)([A-Za-z0-9+/_=-]{{{MIN_CHARACTERS},}})")
    gaps, runs = (F.regexp_extract_all("found.word", pattern, F.lit(group)) for group in (1, 2))
    found = found.select("doc_id", "path", "found", gaps.alias("gaps"), runs.alias("runs"))
    found = found.select("*", F.posexplode("runs").alias("run_no", "finding"))
    gap = F.get("gaps", F.col("run_no"))
    later = F.concat(F.get("runs", F.col("run_no") - 1), gap)
    return found.select(
        "doc_id",
        F.col("found.word_no").alias("word_no"),
        "run_no",
        "finding",
        F.when(F.col("run_no") == 0, F.concat_ws(" ", "found.before", gap)).otherwise(later).alias("before"),
        F.coalesce("path", F.lit("")).alias("path"),
    )


def features(dictionary: list[str]) -> list[Column]:
    """Numeric features of a row of :func:`candidates`."""
    found, size = F.col("finding"), F.length("finding")
    turns = F.regexp_count(found, F.lit("[0-9][A-Za-z]")) + F.regexp_count(found, F.lit("[A-Za-z][0-9]"))
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$^"
    covered = size - F.length(F.regexp_replace(F.lower(found), words, ""))
    return [
        size.cast("double"),
        turns / size,
        F.regexp_count(found, F.lit("[0-9]")) / size,
        covered / size,
        F.col("path").rlike("(?i)(test|example|sample|doc)").cast("double"),
        F.col("before").rlike(NAMED).cast("double"),
        F.col("before").rlike("[=:]").cast("double"),
    ]


def frequent_words(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The corpus's most frequent lower-case words of 3 to 12 letters."""
    each = docs.select(F.explode(F.split(F.lower(F.col("text").cast("string")), r"[^a-z]+")).alias("word"))
    top = each.where(F.length("word").between(3, 12)).groupBy("word").count()
    return [r.word for r in top.orderBy(F.desc("count"), "word").limit(words).collect()]


def find_secrets(docs: DataFrame, labelled: DataFrame, dictionary: list[str], path: str = "source") -> DataFrame:
    """``doc_id, word_no, run_no, n_chars, hint, score`` for candidates that the forest takes for secrets.

    ``labelled`` has the columns of :func:`candidates` and ``secret`` (0 or 1);
    about ``FIT_FINDINGS`` of its rows, chosen by hash, are used.  Without
    labelled rows nothing is reported.  ``hint`` is the finding's first four
    characters.  Every row is searched, repeated ones too.
    """
    known = labelled.where("secret IN (0, 1)")
    share = min(1.0, FIT_FINDINGS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("finding", "before", "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    columns = features(dictionary)
    rows = chosen.select("secret", *(c.cast("double").alias(f"f{i}") for i, c in enumerate(columns))).collect()
    rows.sort()
    forest = fit_forest([tuple(r)[1:] for r in rows], [int(r.secret) for r in rows])
    named = candidates(docs, path).select(
        "doc_id", "word_no", "run_no", "finding", *(c.alias(f"f{i}") for i, c in enumerate(columns))
    )
    scored = named.withColumn("score", forest_score(forest, [F.col(f"f{i}") for i in range(len(columns))]))
    return scored.where("score >= 0.5").select(
        "doc_id", "word_no", "run_no", F.length("finding").alias("n_chars"), F.substring("finding", 1, 4).alias("hint"), "score"
    )


def label_by_name(found: DataFrame) -> DataFrame:
    """Label candidates for training: named as a secret and assigned, with digits among letters, or not."""
    mixed = F.col("finding").rlike("[0-9]") & F.col("finding").rlike("[A-Za-z]")
    named = F.col("before").rlike(NAMED + r"[^A-Za-z]*[=:]")
    return found.withColumn("secret", (mixed & named).cast("int"))
