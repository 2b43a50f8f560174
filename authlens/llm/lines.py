"""Lines that repeat across a corpus, exactly or nearly, are kept once.

A line's shingles are the 12 characters from each of its characters on, in
lower case; a shorter line is its own shingle.  MinHash bands over them name
candidates, whose exact Jaccard similarity is then computed; connected
components of the confirmed links form groups, and of each group only the first
line in document order stays.  Shingles are hashed in numpy, a block of lines at
a time; grouping, joins and components are DataFrame steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.batches import hash_filter, pieces
from authlens.llm.columns import once
from authlens.llm.words import mix
from authlens.operators.graph import component_labels
from authlens.session import Steps

SHINGLE = 12
SIMILARITY = 0.75
MIN_CHARACTERS = 20
# At the threshold, 12 bands of 3 values miss a pair with a chance of about 1 in 700.
BANDS, ROWS = 12, 3
SMALL_BUCKET = 16
FAR = 2 * SIMILARITY - 1  # two lines less alike than this share no similar line
BLOCK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_POWER = [np.uint64(pow(_BASE, k, 1 << 64)) for k in (1, 2, 4)]
_random = np.random.Generator(np.random.PCG64(5))
_FACTORS = _random.integers(1, 1 << 32, (BANDS, ROWS), dtype=np.uint32) | np.uint32(1)
_PLACE = _random.integers(1, 1 << 63, max(ROWS, SHINGLE), dtype=np.uint64) | np.uint64(1)


def line_shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of ``lines``, one line after another, and where each line's begin.

    Lines hold no newline and are in lower case.
    """
    signs = np.frombuffer(("\n".join(lines) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    end = np.flatnonzero(signs == 10)
    start = np.concatenate([[0], end[:-1] + 1])
    run = np.concatenate([signs, np.zeros(SHINGLE, dtype=np.uint32)]).astype(np.uint64)
    two = run[:-1] * _POWER[0] + run[1:]
    four = two[:-2] * _POWER[1] + two[2:]
    eight = four[:-4] * _POWER[2] + four[4:]
    twelve = eight[: len(signs)] * _POWER[2] + four[8 : 8 + len(signs)]
    whole = np.ones(len(signs), dtype=bool)  # starts of shingles that end within their line
    for k in range(SHINGLE):
        whole[end - k] = False
    short = np.flatnonzero(end - start < SHINGLE)
    if len(short):
        at, size = start[short], end[short] - start[short]
        own = size.astype(np.uint64)
        for k in range(SHINGLE - 1):
            own += np.where(k < size, run[at + k] * _PLACE[k], np.uint64(0))
        twelve[at] = own
        whole[at] = True
    count = np.maximum(end - start - SHINGLE + 1, 1)
    return mix(twelve[whole]), np.cumsum(count) - count


def line_bands(lines: list[str]) -> np.ndarray:
    """Band values of each line: a row of ``BANDS`` numbers."""
    hashes, first = line_shingles(lines)
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    room = np.empty_like(low)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for band, factors in enumerate(_FACTORS):
        for factor, place in zip(factors, _PLACE):
            np.multiply(low, factor, out=room)
            np.add(room, high, out=room)
            bands[:, band] += np.minimum.reduceat(room, first).astype(np.uint64) * place
    return mix(bands).view(np.int64)


def resemblance(left: list[str], right: list[str]) -> np.ndarray:
    """Jaccard similarity of the shingle sets of each line in ``left`` and its counterpart in ``right``."""
    n, sets = len(left), []
    for lines in (left, right):
        hashes, first = line_shingles(lines)
        row = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first, append=len(hashes)))
        marked = np.sort(row << np.uint64(44) | hashes >> np.uint64(20))
        sets.append(marked[np.concatenate([[True], marked[1:] != marked[:-1]])])
    every = np.sort(np.concatenate(sets))
    count = lambda marked: np.bincount((marked >> np.uint64(44)).astype(np.int64), minlength=n)
    shared = count(every[1:][every[1:] == every[:-1]])
    return shared / (count(every) - shared)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's band values in place of its text, the last column."""
    for batch in batches:
        for block in pieces(batch, batch.num_columns - 1, BLOCK_BYTES):
            bands = line_bands(block.columns[-1].to_pylist())
            ends = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
            bands = pa.ListArray.from_arrays(ends, pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], bands], names=[*block.schema.names[:-1], "bands"])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, n`` and the similarity of the lines in the last two columns, as far as it may matter for a link."""
    for batch in batches:
        for part in pieces(batch, 3, BLOCK_BYTES):
            for block in pieces(part, 4, BLOCK_BYTES):
                alike = resemblance(block.column(3).to_pylist(), block.column(4).to_pylist())
                found = pa.RecordBatch.from_arrays([*block.columns[:3], pa.array(alike)], names=["a", "b", "n", "alike"])
                yield found.filter(pa.array(alike >= FAR))


def _compare(steps: Steps, pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs ``a, b, n`` with their exact Jaccard similarity ``alike``, as far as it may matter for a link."""
    both = pairs.join(lines.toDF("a", "line_a"), "a").join(lines.toDF("b", "line_b"), "b")
    both = both.select("a", "b", F.col("n").cast("long").alias("n"), "line_a", "line_b")
    return steps.write(both.mapInArrow(_measure, "a long, b long, n long, alike double"))


def _buckets(steps: Steps, signed: DataFrame) -> DataFrame:
    """``key, node``: different lines whose MinHash values agree in a band share a key; lines alone in theirs are left out."""
    placed = signed.select("node", F.explode("bands").alias("key"))
    shared = placed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = steps.write(shared.select("key"))
    is_shared = hash_filter(shared)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).flatten().to_numpy()
            nodes = np.repeat(batch.column(0).to_numpy(), BANDS)
            some = is_shared(keys)
            yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(nodes[some])], names=["key", "node"])

    placed = signed.select("node", "bands").mapInArrow(place, "key long, node long")
    buckets = steps.write(placed.join(shared, "key").select("key", "node").distinct())
    steps.drop(shared)
    return buckets


def _lines_of(steps: Steps, lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, line`` of the lines in ``nodes``, once each."""
    nodes = steps.write(nodes.distinct())
    is_wanted = hash_filter(nodes)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_wanted(batch.column(0).to_numpy())))

    some = lines.mapInArrow(choose, lines.schema).join(nodes, "node", "left_semi")
    return steps.write(some.groupBy("node").agg(F.first("line").alias("line")))


def line_groups(steps: Steps, signed: DataFrame, lines: DataFrame) -> DataFrame:
    """``node, component`` of the lines that are linked with another.

    ``signed`` has the ``bands`` of each ``node``, ``lines`` its ``line``; both may repeat.

    The groups are those that comparing all pairs of every bucket would give.
    Small buckets do compare all pairs.  In a large one all members meet a few
    heads; heads and what is linked to them leave, and the rest goes on with
    four times as many heads.  A line that left may still be similar to one
    that stayed.  Since 1 - Jaccard is a metric, the second must then be fairly
    near the first one's head too; such pairs are compared at the end, unless
    links join them anyway.
    """
    left = _buckets(steps, signed)
    lines = _lines_of(steps, lines, left.select("node"))
    pair = (F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b"))
    large = F.col("n") > SMALL_BUCKET
    linked = F.col("alike") >= SIMILARITY
    near, seats = [], 1
    while True:
        sizes = steps.write(left.groupBy("key").agg(F.count("node").alias("n")).where("n > 1"))
        if near and sizes.isEmpty():
            break
        seat = F.when(large, F.pmod(F.xxhash64("node"), F.lit(seats))).otherwise(F.col("node"))
        heads = left.join(sizes, "key").groupBy("key", "n", seat.alias("seat")).agg(F.min("node").alias("head"))
        heads = steps.write(heads.drop("seat"))
        met = left.join(heads, "key").where("node != head").select("key", "node", "n", *pair)
        pairs = steps.write(met.groupBy("a", "b").agg(F.max("n").alias("n")))
        near.append(_compare(steps, pairs, lines))
        done = met.where(large).join(near[-1].where(linked).select("a", "b"), ["a", "b"]).select("key", "node")
        done = done.unionByName(heads.select("key", F.col("head").alias("node"))).distinct()
        rest = left.join(sizes.where(large), "key", "left_semi").join(done, ["key", "node"], "left_anti")
        rest = steps.write(rest)
        steps.drop(left, sizes, heads, pairs)
        left = rest
        seats *= 4
    near = reduce(DataFrame.unionByName, near)
    links = near.where(linked).select("a", "b")
    groups = component_labels(links, "a", "b")
    met = near.where(large).selectExpr("inline(array(struct(a AS head, b AS node, alike), struct(b AS head, a AS node, alike)))")
    label = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    apart = met.where(~linked).join(label("head"), "head").join(label("node"), "node", "left")
    apart = apart.where("NOT head_group <=> node_group").select("head", F.col("node").alias("other"), F.col("alike").alias("less"))
    late = met.where(linked).join(steps.write(apart.distinct()), "head").where(F.col("alike") - F.col("less") <= 1 - SIMILARITY)
    late = late.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    late = steps.write(late.withColumn("n", F.lit(0)))
    if late.isEmpty():
        return groups
    found = _compare(steps, late, lines).where(linked).select("a", "b")
    return groups if found.isEmpty() else component_labels(links.unionByName(found), "a", "b")


def drop_repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and columns ``n_lines`` and ``n_removed``.

    Lines part at newlines.  Lines under ``min_characters`` repeat by nature and
    stay.  A group's first line by ``doc_id`` and position is kept.  Null text
    stays null, with no lines; every row and all other columns are returned,
    but for earlier columns ``n_lines`` and ``n_removed``, which are replaced.
    Rows that share ``doc_id`` and text are one document: they lose and keep
    the same lines.  A text of any length is cut into lines first; one line
    must fit a task's memory.  An empty table gives an empty one.
    """
    steps = Steps(docs.sparkSession, "lines")
    docs = docs.drop("n_lines", "n_removed").withColumn("text", F.col("text").cast("string"))
    key = F.xxhash64("doc_id", "text", F.isnull("text"))  # rows with the same id and other texts stay apart
    split = docs.select(key.alias("row"), F.col("doc_id").alias("id"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    split = split.where(F.length("line") >= min_characters).withColumn("line", F.lower("line"))
    split = split.select(F.xxhash64("line").alias("node"), F.struct("id", "row", "pos").alias("place"), "line")
    fields = split.select("node", "place", F.array(F.lit(0).cast("long")).alias("bands")).schema
    signed = steps.write(split.mapInArrow(_sign, fields))
    groups = line_groups(steps, signed, split.select("node", "line"))
    placed = signed.select("node", "place").join(groups, "node", "left").select(F.coalesce("component", "node").alias("group"), "place")
    kept = placed.groupBy("group").agg(F.min("place").alias("kept"), F.count("place").alias("n")).where("n > 1")
    removed = placed.join(steps.write(kept.drop("n")), "group").where("NOT place <=> kept")
    removed = removed.groupBy(F.col("place.row").alias("row")).agg(F.collect_set("place.pos").alias("gone"))
    removed = steps.write(removed)
    steps.drop_older()
    text, gone = F.col("doc.text"), F.col("gone")
    parts = F.split(text, "\n")
    stay = lambda all_: F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), gone)
    left = F.when(gone.isNull(), text).otherwise(
        once(parts, lambda all_: F.array_join(F.transform(stay(all_), lambda i: F.get(all_, i)), "\n"))
    )
    # All columns travel in one, so that none can clash with those used here.
    held = docs.select(key.alias("row"), F.struct(*docs.columns).alias("doc")).join(removed, "row", "left")
    return held.select(
        *((left if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns),
        F.when(text.isNotNull(), F.size(parts)).otherwise(0).alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.size(gone)).alias("n_removed"),
    )
