"""Cleaning rules for the receipt feed.

The feed re-sends receipts: some ids arrive several times as exact copies,
some as corrected versions with different values. Analytics count a receipt
once when all its rows agree, and leave out ids whose rows disagree.

One ``groupBy(id)`` decides both: per column it keeps min, max and the
non-NULL count. Rows agree exactly when, for every column, min equals max
and the column is either NULL on every row or on none. All buffers are
fixed-width, so Spark runs a hash aggregate with a map-side partial step:
one shuffle keyed by id, no sort, and no key can be hot because ids are
receipt numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.schemas import RECEIPT_COLUMNS


def _agreement(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: the common value of each column and whether all rows agree."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    grouped = df.groupBy(key).agg(*aggs)
    checks: list[Column] = [
        F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}"))
        & ((F.col(f"_n_{c}") == 0) | (F.col(f"_n_{c}") == F.col("_rows")))
        for c in columns
    ]
    agree = reduce(lambda a, b: a & b, checks)
    return grouped.select(
        key,
        *[F.col(f"_min_{c}").alias(c) for c in columns],
        agree.alias("_agree"),
        F.col("_rows"),
    )


def clean_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts counted once per id.

    Exact repeated rows collapse into one; ids occurring with differing
    values are left out entirely. Output: one row per kept id, values as
    stored, partitioned by id.
    """
    values = [c for c in RECEIPT_COLUMNS if c != "id"]
    return _agreement(receipts.select(*RECEIPT_COLUMNS), "id", values).filter("_agree").select(*RECEIPT_COLUMNS)


def receipt_versions(receipts: DataFrame) -> DataFrame:
    """Per receipt id: the agreed values, whether the rows agree, and the row count."""
    values = [c for c in RECEIPT_COLUMNS if c != "id"]
    return _agreement(receipts.select(*RECEIPT_COLUMNS), "id", values)


def receipts_of(receipts: DataFrame, condition: Column) -> DataFrame:
    """Cleaned receipts restricted to ids having a row that meets ``condition``.

    The condition is applied at the scan first (pushed down), so only the
    versions of matching ids reach the cleaning shuffle. Use it for
    selective lookups such as one customer's receipts; the cleaning rule
    still sees every version of those ids, so a conflicting version with
    other values still removes the id. Apply ``condition`` again on the
    result. When the matching ids are few they are broadcast, so the second
    scan of receipts is filtered in place instead of shuffled.
    """
    ids = broadcast_if_small(receipts.filter(condition).select(F.col("id").alias("_id")).distinct())
    versions = receipts.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    return clean_receipts(versions)
