"""Groups of documents that share most of their five-word shingles.

1. Documents with equal shingle sets form one class; the rest works on classes.
2. MinHash bands name candidate buckets.  At a similarity of 0.75, 32 bands of
   4 values miss a pair with a chance of about 5 in a million.
3. Inside a bucket, odd sketches are compared: bitmaps that hold, for each bit,
   whether an odd number of MinHash samples fell there.  The bits in which two
   differ tell how many samples differ.  The likeliest links that could join all
   members form a tree, so a bucket of n members yields n - 1 links at most.
4. Links are confirmed on the full shingle sets, then components are found.
5. Where a bucket still holds several components, every pair across them that
   the sketches don't rule out is confirmed too.  Large buckets are dealt to
   many tasks, in blocks that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.batches import map_texts, pieces
from authlens.llm.words import mix, shingles, split_words
from authlens.operators.graph import component_labels
from authlens.session import Steps, materialize

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 4
BINS, BITS = 8192, 4096
FILTER_BITS = 1 << 24
BLOCK = 1024

_random = np.random.Generator(np.random.PCG64(7))
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_BAND = _random.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: list) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    return shingles(split_words([(t or "").encode("utf-8", "surrogatepass") for t in texts]), SHINGLE_WORDS)


def sketch(sets: list[np.ndarray]) -> list:
    """Size, identity, band values and odd sketch of each shingle set."""
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    full = np.flatnonzero(size)
    bands = np.zeros((len(sets), BANDS), dtype=np.int64)
    identity = np.zeros((2, len(sets)), dtype=np.int64)
    bits = np.zeros((len(sets), BITS), dtype=np.uint8)
    samples = np.zeros(len(sets), dtype=np.int64)
    if len(full):
        every = np.concatenate([sets[i] for i in full])
        first = np.cumsum(size[full]) - size[full]
        identity[0, full] = np.add.reduceat(every, first).view(np.int64)
        identity[1, full] = np.add.reduceat(mix(every), first).view(np.int64)
        value, room = np.zeros((len(full), BANDS), dtype=np.uint64), np.empty_like(every)
        for i, factor in enumerate(_FACTORS):
            np.multiply(every, factor, out=room)
            value[:, i // ROWS] += np.minimum.reduceat(room, first) * _BAND[i % ROWS]
        bands[full] = mix(value + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        # One-permutation samples: the least hash in each of BINS equal ranges; sets are sorted already.
        row = np.repeat(full, size[full])
        place = row * BINS + (every >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
        least = np.flatnonzero(np.diff(place, prepend=-1))
        row = row[least]
        samples = np.bincount(row, minlength=len(sets))
        flips = (mix(every[least]) & np.uint64(BITS - 1)).astype(np.int64)
        bits = (np.bincount(row * BITS + flips, minlength=len(sets) * BITS).reshape(len(sets), BITS) & 1).astype(np.uint8)
    head = np.stack([size, samples], axis=1).view(np.uint8)
    packed = np.concatenate([head, np.packbits(bits, axis=1)], axis=1)
    return [size, *identity, list(bands), [p.tobytes() for p in packed]]


def resemblance(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of sketches ``a`` and ``b`` and how far off it may be near the threshold.

    A sketch is a row of 64-bit words: set size, number of samples, bitmap.
    """
    limit = PERCENT / 100
    union = np.maximum(a[..., 0] + b[..., 0], 1) / (1 + limit)  # of two sets at the threshold
    used = -BINS * np.expm1(-union / BINS)  # ranges that hold a sample of either
    differ = np.bitwise_count(a[..., 2:] ^ b[..., 2:]).sum(-1, dtype=np.int64) / BITS
    changed = -BITS / 2 * np.log(np.maximum(1 - 2 * differ, 1e-3))
    near = (a[..., 1] + b[..., 1] - changed) / 2 / used
    # Spread: of the samples, as far as they are not the whole sets, and of the bitmap.
    sample = limit * (1 - limit) / used * (1 - used / union)
    expected = 2 * used * (1 - limit)
    odd = (1 - np.exp(-2 * expected / BITS)) / 2
    bitmap = np.exp(4 * expected / BITS) * BITS * odd * (1 - odd) - expected
    return near, 1 / used + 4.5 * np.sqrt(sample + np.maximum(bitmap, 0) / (4 * used**2))


def tree_links(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the sketches of one bucket into trees, the likeliest ones first.

    Members that no possible link joins end up in different trees.
    """
    limit = PERCENT / 100
    rest = np.arange(1, len(words))
    best, parent = np.full(len(rest), -1.0), np.zeros(len(rest), dtype=np.int64)
    at, left, right = 0, [], []
    while len(rest):
        near, slack = resemblance(words[at], words[rest])
        score = np.where(near >= limit + slack, 2.0, np.where(near >= limit - slack, near, -1.0))
        better = score > best
        best[better], parent[better] = score[better], at
        k = int(best.argmax())
        at = int(rest[k])
        if best[k] >= 0:
            left.append(parent[k])
            right.append(at)
        rest, best, parent = (np.delete(x, k) for x in (rest, best, parent))
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def cross_links(words: np.ndarray, bands: np.ndarray, key: int, block: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Possible links between members of different components, and of different blocks if there are several.

    A pair is named only in the first band in which both agree.
    """
    earlier = bands[:, : int(np.flatnonzero(bands[0] == key)[0])]
    between = block.min() != block.max()
    left, right = [], []
    for i in range(len(words) - 1):
        other = label[i + 1 :] != label[i]
        if between:
            other &= block[i + 1 :] != block[i]
        other = np.flatnonzero(other) + i + 1
        if not len(other):
            continue
        near, slack = resemblance(words[i], words[other])
        other = other[near >= PERCENT / 100 - slack]
        other = other[~(earlier[other] == earlier[i]).any(1)]
        left += [i] * len(other)
        right += other.tolist()
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["odd"].to_pylist()), dtype=np.uint64).reshape(len(table), -1)


def _link_batch(ids: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (ids[np.concatenate(x)] for x in zip(*links))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def _first_links(table: pa.Table, first: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Trees of links within the cells that start at rows ``first``."""
    words = _sketches(table)
    pair = first[size == 2]
    near, slack = resemblance(words[pair], words[pair + 1])
    pair = pair[near >= PERCENT / 100 - slack]
    links = [(pair, pair + 1)]
    for a, n in zip(first[size > 2], size[size > 2]):
        left, right = tree_links(words[a : a + n])
        links.append((left + a, right + a))
    return _link_batch(table["node"].to_numpy(), links)


def _other_links(table: pa.Table, first: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """All possible links across components within the cells that start at rows ``first``."""
    words = _sketches(table)
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    key, block, label = (table[c].to_numpy() for c in ("key", "block", "label"))
    links = [(first[:0], first[:0])]
    for a, n in zip(first, size):
        part = slice(a, a + n)
        left, right = cross_links(words[part], bands[part], key[a], block[part], label[part])
        links.append((left + a, right + a))
    return _link_batch(table["node"].to_numpy(), links)


def _by_cell(members: DataFrame, solve: Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """Distinct links ``a, b`` that ``solve`` finds among the rows of each ``cell``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole(cells: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(cells)
            cell = table["cell"].to_numpy()
            first = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1])
            return solve(table, first, np.diff(first, append=len(cell)))

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
            if held and (last or held[0].column("cell")[0].as_py() != cell[0]):
                yield whole([*held, batch.slice(0, last)])
                held = []
            elif last:
                yield whole([batch.slice(0, last)])
            held.append(batch.slice(last))
        if held:
            yield whole(held)

    return members.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(run, "a long, b long").distinct()


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets reach the threshold."""
    for batch in batches:
        sets = [[np.frombuffer(x, dtype=np.uint64) for x in batch.column(c).to_pylist()] for c in ("set_a", "set_b")]
        both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
        keep = [100 * n >= PERCENT * (len(x) + len(y) - n) for n, x, y in zip(both, *sets)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``wanted``.

    A bitmap of fixed size over hashed ids lets most others pass by before
    their texts are read into a shuffle; a join settles the rest.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    rows = (
        wanted.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    bits = np.zeros((FILTER_BITS // (1 << 15) + 2, 1 << 12), dtype=np.uint8)
    for row in rows:
        bits[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, bit = batch.column("part").to_numpy(), batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((sent.value[part, bit >> 3] >> (bit & 7) & 1).astype(bool)))
            for few in pieces(batch, 1):
                sets = [s.tobytes() for s in shingle_sets(few.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([few.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    place = docs.where("doc_id IS NOT NULL").select(
        "doc_id", "text", F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit")
    )
    return place.mapInArrow(shingle, "doc_id long, shingles binary").join(wanted, "doc_id", "left_semi")


def _confirmed(steps: Steps, docs: DataFrame, links: DataFrame) -> DataFrame:
    """Those of ``links`` whose documents are similar enough."""
    sets = steps.write(_sets_of(docs, links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    pairs = links.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    found = steps.write(pairs.select("a", "b", "set_a", "set_b").mapInArrow(_similar, "a long, b long").distinct())
    steps.drop(sets)
    return found


def _cells(members: DataFrame) -> DataFrame:
    """``members`` of buckets with several components, dealt to cells where all pairs across components meet.

    The largest component of a bucket needs no pairs of its own.  It and the
    rest are cut into blocks; each block of the rest meets every block.
    """
    counts = members.groupBy("key", "label").agg(F.count("node").alias("n")).groupBy("key")
    counts = counts.agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("main"))
    counts = counts.where("n > 2 AND main.n < n")  # the first links settle buckets of two
    counts = counts.select(
        "key",
        F.col("main.label").alias("main"),
        F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("others"),
        F.ceil(F.col("main.n") / BLOCK).alias("mains"),
    )
    is_main = F.col("label") == F.col("main")
    mixed = F.xxhash64("node")
    block = F.when(is_main, F.col("others") + F.pmod(mixed, "mains")).otherwise(F.pmod(mixed, "others"))
    met = F.sequence(F.lit(0).cast("long"), F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains")))
    dealt = members.join(counts, "key").withColumn("block", block).withColumn("other", F.explode(met))
    cell = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select(cell.alias("cell"), "key", "node", "block", "label")


def similar_pairs(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Confirmed links ``a, b`` between classes; enough of them to connect every group."""
    steps = Steps(docs.sparkSession, "similar_documents")
    buckets = classes.select("node", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("node").alias("n"), F.min("node").alias("head")).where("n > 1")
    members = steps.write(buckets.join(shared, "key"))
    # The head of a large bucket joins each of its blocks.
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.array(F.pmod(F.xxhash64("node"), blocks))
    dealt = F.when(F.col("node") == F.col("head"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(own)
    dealt = members.select("node", "key", F.explode(dealt).alias("block")).select("node", F.xxhash64("key", "block").alias("cell"))
    tried = steps.write(_by_cell(dealt.join(classes.select("node", "odd"), "node"), _first_links))
    links = _confirmed(steps, docs, tried)
    label = component_labels(links, "a", "b")
    members = members.select("key", "node").join(label, "node", "left").select("key", "node", F.coalesce("component", "node").alias("label"))
    cells = _cells(steps.write(members)).join(classes, "node")
    more = steps.write(_by_cell(cells, _other_links).join(tried, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        links = links.unionByName(_confirmed(steps, docs, more))
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Words are runs without white space, A-Z as a-z.  Two documents are linked
    when 100 * shared >= 75 * all of their distinct five-word shingles; a
    shorter text has its whole word sequence as its one shingle.  Null text and
    text without words have none and are linked with nothing.
    ``component_id`` is the least ``doc_id`` that links reach.  A row without
    ``doc_id`` stands alone: null component, kept.  Rows that repeat a
    ``doc_id`` are one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(
        map_texts(
            docs,
            lambda texts: (None, sketch(shingle_sets(texts))),
            "n_shingles long, id_a long, id_b long, bands array<bigint>, odd binary",
        ),
        "sketches",
    )
    named = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    least = named.groupBy("id_a", "id_b").agg(F.min("doc_id").alias("node"))
    least = materialize(least, "classes")
    classes = named.select(F.col("doc_id").alias("node"), "id_a", "id_b", "bands", "odd").join(
        least, ["node", "id_a", "id_b"], "left_semi"
    )
    classes = materialize(classes.dropDuplicates(["node", "id_a", "id_b"]).select("node", "bands", "odd"), "class_sketches")
    found = component_labels(similar_pairs(docs, classes), "a", "b")
    labelled = materialize(least.join(found, "node", "left"), "class_components")
    component = F.coalesce("component", "node", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "id_a", "id_b")
        .join(labelled, ["id_a", "id_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
