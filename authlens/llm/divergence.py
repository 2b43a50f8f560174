"""Which sources of a language use words unlike the others, and which words set a source apart.

A term is a run of letters (ASCII letters, or any sign beyond ASCII).  Every
source gives each term that its language keeps a smoothed rate per thousand
million, and two sources are as far apart as these rates differ in total.

All pairs of sources times all terms form a cube.  It is cut into cells of two
blocks of sources and one block of terms; each task gets the slices of its
cells, adds up the differences in them, and the sums are then added along the
terms.  No task sees all terms or all sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.llm.batches import pieces
from authlens.llm.words import split_words
from authlens.session import Steps

SOURCE_BLOCK = 128
TERM_BLOCK = 2048

# A-Z become a-z; all other ASCII signs part terms.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def count_terms(texts: list) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Text, term and occurrences of every distinct term of each text."""
    words = split_words([(t or "").encode().translate(_LETTERS) for t in texts])
    _, first, code = np.unique(words.hash, return_index=True, return_inverse=True)
    start, size = words.start[first], (words.end - words.start)[first]
    offset = np.concatenate([[0], np.cumsum(size)])
    letters = words.buffer[np.repeat(start - offset[:-1], size) + np.arange(offset[-1])]
    terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(offset.astype(np.int32)), pa.py_buffer(letters))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    key, n = np.unique(owner * max(len(first), 1) + code, return_counts=True)
    owner, code = np.divmod(key, max(len(first), 1))
    return owner, terms.take(pa.array(code)), n


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, 1):
            owner, terms, n = count_terms(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), terms, pa.array(n)], names=["g", "term", "n"])


def _rate(n: str, total: str) -> Column:
    """Smoothed rate of a term, in whole numbers; 0 where the language keeps no term."""
    share = f"(CAST({n} + 5 AS DECIMAL(20, 0)) * 1000000000BD) div CAST({total} + 5 * v AS DECIMAL(20, 0))"
    return F.expr(f"CASE WHEN v > 0 THEN 1 + {share} ELSE 0 END")


def _cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Differences between the sources of two blocks over one block of terms.

    Rows without a term list the sources with the rate of a term they lack.
    """
    listed = rows.term.isna()
    sources = rows[listed].reset_index(drop=True)
    used = rows[~listed]
    code, terms = pd.factorize(used.term)
    rate = np.repeat(sources.p.to_numpy()[:, None], len(terms), axis=1)
    rate[pd.Index(sources.source).get_indexer(used.source), code] = used.p
    a, b = rows.a.iat[0], rows.b.iat[0]
    right = np.flatnonzero(sources.block == b)
    out = []
    for i in np.flatnonzero(sources.block == a):
        other = right[right > i] if a == b else right
        out.append(
            pd.DataFrame(
                {
                    "lang": rows.lang.iat[0],
                    "left": sources.source[i],
                    "right": sources.source[other],
                    "part": np.abs(rate[other] - rate[i]).sum(axis=1),
                    "seen": len(terms),
                    "gap": np.abs(sources.p[other] - sources.p[i]),
                    "v": rows.v.iat[0],
                }
            )
        )
    return pd.concat(out) if out else pd.DataFrame(columns=["lang", "left", "right", "part", "seen", "gap", "v"])


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` from ``lang, source, text``.

    Part ``pair`` lists for each source of a language every other source by
    how far apart they are; part ``term`` the ``top_terms`` terms that the
    source uses more than its language does.  A language keeps the terms that
    occur in at least ``min_documents`` of its documents.

    Null ``lang``, ``source`` and ``text`` count as empty; a source without a
    term still has its pairs; repeated rows count each time; equal values rank
    by ``item``; other columns are ignored; an empty table gives no rows.  Texts
    are read in pieces of about a megabyte, and a longer one whole.
    """
    steps = Steps(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    group = F.xxhash64("lang", "source").alias("g")
    counted = docs.select(group, "text").mapInArrow(_count_batches, "g long, term string, n long")
    counted = counted.groupBy("g", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"))
    groups = steps.write(docs.select("lang", "source").distinct().select(group, "lang", "source"))

    term = Window.partitionBy("lang", "term")
    kept = steps.write(
        counted.join(groups, "g")
        .select(
            "lang", "source", "term", "n",
            F.sum("docs").over(term).alias("docs"),
            F.sum("n").over(term).alias("lang_n"),
            (F.row_number().over(term.orderBy("source")) == 1).alias("once"),
        )
        .where(F.col("docs") >= min_documents)
        .drop("docs")
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    used = kept.where("once").groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_total"))
    sources = groups.join(totals, ["lang", "source"], "left").join(langs.join(used, "lang", "left"), "lang")
    sources = sources.fillna(0, ["total", "v", "lang_total"]).withColumn("n", F.lit(0))
    sources = steps.write(
        sources.select(
            "lang", "source", "total", "v", "lang_total",
            _rate("n", "total").alias("lacking"),
            F.ceil(F.col("sources") / SOURCE_BLOCK).alias("blocks"),
            F.greatest(F.ceil(F.col("v") / TERM_BLOCK), F.lit(1)).alias("term_blocks"),
        ).withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
    )
    rates = kept.join(sources, ["lang", "source"]).withColumn("p", _rate("n", "total"))

    place = ("lang", "source", "block", "blocks", "v")
    slices = rates.select(*place, "term", "p", F.pmod(F.xxhash64("term"), "term_blocks").alias("k")).unionByName(
        sources.select(
            *place, F.lit(None).cast("string").alias("term"), F.col("lacking").alias("p"),
            F.explode(F.expr("sequence(0L, term_blocks - 1)")).alias("k"),
        )
    )
    slices = slices.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    cells = slices.select(
        "lang", "source", "block", "v", "term", "p", "k", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")
    )
    fields = "lang string, left string, right string, part long, seen long, gap long, v long"
    parts = cells.groupBy("lang", "a", "b", "k").applyInPandas(_cell, fields).groupBy("lang", "left", "right")
    far = parts.agg((F.sum("part") + (F.max("v") - F.sum("seen")) * F.max("gap")).alias("value"))
    pairs = far.select(
        "lang", "value", F.expr("inline(array(struct(left AS source, right AS item), struct(right AS source, left AS item)))")
    )
    above = rates.withColumn("value", F.col("p") - _rate("lang_n", "lang_total")).where("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ("lang", "source", "part", "item", "value")
    ranked = pairs.withColumn("part", F.lit("pair")).select(*columns, rank)
    terms = above.withColumn("part", F.lit("term")).withColumnRenamed("term", "item").select(*columns, rank)
    return ranked.unionByName(terms.where(F.col("rank") <= top_terms))
