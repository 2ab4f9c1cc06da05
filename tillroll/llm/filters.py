"""A set of hashes in a fixed number of bits, to leave most other rows out before a shuffle.

A row whose hash isn't in the filter has no partner; a row whose hash is may
have one, which the join behind the filter decides. The filter never takes
more than its fixed size, so it can go to every task whatever it was made of:
with too many hashes it lets more rows pass, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import new_location, write_parquet

#: 2^26 bits, or 8 MB.
FILTER_BITS = 26


def hash_filter(rows: DataFrame, column: str) -> Broadcast:
    """The filter of a column of 64-bit hashes, sent to all executors."""
    bits = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    cells = (
        rows.filter(F.col(column).isNotNull())
        .select(F.shiftright(bits, 6).alias("cell"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
        .groupBy("cell")
        .agg(F.bit_or("bit").alias("bits"))
    )
    found = cells.toArrow()  # at most 2^20 cells
    held = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    held[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    return rows.sparkSession.sparkContext.broadcast(held)


def may_hold(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each of the 64-bit hashes."""
    place = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (held[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)).astype(np.int64)) & 1 == 1


def row_id() -> Column:
    """A row's key for decisions: documents without an id, or sources that number theirs alike, are told apart by the text."""
    return F.xxhash64("doc_id", "text")


def keep_decided(documents: DataFrame, decisions: DataFrame, once: bool = False) -> DataFrame:
    """``documents`` (doc_id, text and others) without the rows that ``decisions`` (row_id, kept) drops.

    With ``once``, one row stays of those that ``decisions`` keeps under the same
    row_id, which are equal in id and text. Rows without a decision stay. Whole texts
    are costly to shuffle, so only rows that may be dropped or repeated are joined,
    and the others stay where they are.
    """
    mark = "_mark"
    while any(c.startswith(mark) for c in documents.columns):
        mark += "_"
    kept, repeated = f"{mark}kept", f"{mark}repeated"
    decided = decisions.groupBy(F.col("row_id").alias(mark)).agg(F.max("kept").alias(kept), (F.count(F.lit(1)) > 1).alias(repeated))
    doubtful = decided.filter(~F.col(kept) | F.col(repeated) if once else ~F.col(kept))
    doubtful = write_parquet(doubtful, new_location(documents.sparkSession, "decisions"))
    held = hash_filter(doubtful, mark)

    def part(doubted: bool) -> DataFrame:
        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fits = may_hold(held.value, batch.column(mark).to_numpy()) == doubted
                yield batch.drop_columns([mark]).filter(pa.array(fits))

        return documents.withColumn(mark, row_id()).mapInArrow(chosen, documents.schema)

    rest = part(True).withColumn(mark, row_id()).join(doubtful, mark, "left").filter(F.coalesce(kept, F.lit(True)))
    if once:
        copy = F.when(F.col(repeated), F.lit(-1)).otherwise(F.monotonically_increasing_id())
        rest = rest.withColumn(repeated, copy).dropDuplicates([mark, repeated])
    return part(False).union(rest.select(*documents.columns))
