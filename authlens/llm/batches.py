"""Running a numpy function over a text column, in pieces of bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PIECE_BYTES = 1 << 20
FILTER_BITS = 1 << 24


def pieces(batch: pa.RecordBatch, column: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` where its texts add up to about ``limit`` bytes; one longer text stays whole."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    first, size = 0, 0
    for i, n in enumerate(lengths):
        if i > first and size + n > limit:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += n
    if first < len(lengths):
        yield batch.slice(first)


def map_texts(
    docs: DataFrame,
    kernel: Callable[[list], tuple],
    fields: str,
    keep: tuple[str, ...] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Columns ``keep`` and those that ``kernel`` derives from ``text``.

    ``kernel(texts)`` gets a list of texts (``None`` for null) and returns
    ``(rows, columns)``: the position in the list that each output row stems
    from (``None``: one row per text, in order) and a sequence per field.
    """
    made = T._parse_datatype_string(fields)
    schema = T.StructType([docs.schema[c] for c in keep] + made.fields)
    kinds = [to_arrow_type(f.dataType) for f in made.fields]
    names, last = schema.fieldNames(), len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, last):
                rows, columns = kernel(part.column(last).to_pylist())
                kept = [part.column(c) for c in range(last)]
                if rows is not None:
                    kept = [c.take(pa.array(rows, type=pa.int64())) for c in kept]
                new = [pa.array(c, type=k) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([*kept, *new], names=names)

    return docs.select(*keep, F.col(text).cast("string").alias("_text")).mapInArrow(run, schema)


def hash_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for numpy arrays: whether each value may be in the one column of ``hashes``, 64-bit hash values.

    It rests on a bitmap of fixed size, so others pass too, the more the longer
    the column; a join settles those.  It spares a shuffle most other rows.
    """
    slot = F.pmod(F.col(hashes.columns[0]), F.lit(FILTER_BITS))
    parts = hashes.groupBy(F.bitmap_bucket_number(slot).alias("part"))
    parts = parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // (1 << 15) + 1, 1 << 12), dtype=np.uint8)  # slot 0 has part 0, others count from part 1
    for row in parts:
        bits[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    sent = hashes.sparkSession.sparkContext.broadcast(bits)

    def may_hold(values: np.ndarray) -> np.ndarray:
        slot = values & (FILTER_BITS - 1)
        part, bit = np.where(slot > 0, 1 + (slot - 1) // (1 << 15), 0), np.where(slot > 0, (slot - 1) % (1 << 15), 0)
        return (sent.value[part, bit >> 3] >> (bit & 7) & 1).astype(bool)

    return may_hold
