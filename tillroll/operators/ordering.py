"""Distributed positions in a global order: dense indexes and exact order statistics.

Spark's ``row_number()`` without ``partitionBy`` and the exact
``percentile`` aggregate both funnel every row through one task. These
operators keep the work spread out:

* :func:`sequential_index` range-partitions and sorts the rows (Spark
  samples the keys to balance the ranges), tags each row with
  ``monotonically_increasing_id`` - partition number in the upper bits,
  position within the sorted partition in the lower ones - writes that once
  to the shared folder, and turns it into a dense 1-based index with one
  small per-partition count table.
* :func:`total_before` sums a column over all earlier rows in the same way:
  within each sorted partition, then over the totals of the partitions.
* Order statistics and ranks count the rows of each distinct value first,
  which map tasks combine, however often a value occurs, and then sum these
  counts in the order of the values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import new_location, write_parquet

_POS_BITS = 33


def sequential_index(df: DataFrame, order: list, name: str = "idx") -> DataFrame:
    """Add a dense 1-based index following ``order`` (Columns or names).

    Ties get consecutive indexes in an unspecified order; add a unique key
    to ``order`` to make the index deterministic.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    stable = write_parquet(ranged, new_location(spark, "index"))
    pid = F.shiftright(F.col("_mid"), _POS_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    counts = stable.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (
        stable.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + pos + 1)
        .drop("_mid", "_pid", "_off")
    )


def total_before(df: DataFrame, order: list, value: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all earlier rows in the global ``order`` (0 for the first).

    ``order`` must end with a unique column. Each sorted partition is summed up by
    its own task; one row per partition carries the totals over to the next ones.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols).withColumn("_mid", F.monotonically_increasing_id())
    stable = write_parquet(ranged, new_location(spark, "running_total")).withColumn("_pid", F.shiftright("_mid", _POS_BITS))
    earlier = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = stable.groupBy("_pid").agg(F.sum(value).alias("_all"))
    offsets = totals.select("_pid", F.sum("_all").over(before).alias("_off"))
    running = F.coalesce(F.sum(value).over(earlier), F.lit(0)) + F.coalesce(F.col("_off"), F.lit(0))
    return stable.join(F.broadcast(offsets), "_pid").withColumn(name, running).drop("_mid", "_pid", "_off")


def counts_in_order(values: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """Per distinct non-NULL ``col``: the value, its rows ``n`` and the rows ``before`` it in order."""
    counts = values.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    summed = total_before(counts, [F.desc(col) if descending else F.asc(col)], "n", "before")
    return write_parquet(summed, new_location(values.sparkSession, "counts_in_order"))


def kth_smallest(counts: DataFrame, col: str, ranks: list[int]) -> DataFrame:
    """Rows ``(rank, value)`` for 1-based ranks, from what :func:`counts_in_order` gives."""
    held = F.filter(F.array(*(F.lit(k).cast("long") for k in sorted(set(ranks)))), lambda k: (k > F.col("before")) & (k <= F.col("before") + F.col("n")))
    return counts.select(F.explode(held).alias("rank"), F.col(col).alias("value"))


def percentile_cont(values: DataFrame, col: str, p: float) -> DataFrame:
    """One row ``value double``: the interpolated percentile of non-NULL ``col``.

    Position h = 1 + p (n - 1) in ascending order; the value interpolates
    linearly between the values at floor(h) and floor(h) + 1. NULL when
    there are no values.
    """
    counts = counts_in_order(values, col)
    n = counts.agg(F.sum("n")).first()[0]
    if not n:
        return counts.agg(F.lit(None).cast("double").alias("value"))
    h = 1 + p * (n - 1)
    lo = min(n, max(1, math.floor(h)))
    hi = min(n, lo + 1)
    picked = kth_smallest(counts, col, [lo, hi])
    vlo = F.max(F.when(F.col("rank") == lo, F.col("value"))).cast("double")
    vhi = F.max(F.when(F.col("rank") == hi, F.col("value"))).cast("double")
    return picked.agg((vlo + F.lit(h - lo) * (vhi - vlo)).alias("value"))


def percentile_disc_timestamp(values: DataFrame, col: str, p: float, name: str) -> DataFrame:
    """One row: the first timestamp whose cumulative share reaches ``p``.

    That is the ceil(p m)-th smallest of the m non-NULL values; NULL when m = 0.
    """
    counts = counts_in_order(values, col)
    m = counts.agg(F.sum("n")).first()[0]
    if not m:
        return counts.agg(F.lit(None).cast("timestamp_ntz").alias(name))
    return kth_smallest(counts, col, [max(1, math.ceil(p * m))]).select(F.col("value").alias(name))
