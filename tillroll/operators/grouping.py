"""Order-dependent sums inside groups that stay distributed when one group is huge.

``sum(...) OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to one
task, and one group may hold a large share of the data (anonymous sales all
share a NULL customer; one account may make most transfers). Here the rows are
sorted by group and order into balanced pieces once. Each piece is summed up by
itself. Only the first group of a piece can have begun in an earlier one, so at
most one row per piece carries sums over, and that small table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import new_location, write_parquet


def sort_into_pieces(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Write the rows sorted by ``keys`` and ``order``, with ``_piece`` and ``_place`` for :func:`add_earlier_sums`.

    ``order`` should end with a unique column, so that the places are deterministic.
    """
    by = [F.col(k) for k in keys] + list(order)
    pieces = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = df.repartitionByRange(pieces, *by).sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id())
    written = write_parquet(placed, new_location(df.sparkSession, "pieces"))
    return written.withColumn("_piece", F.shiftright("_place", 33))  # the id's upper bits number the partition


def add_earlier_sums(placed: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add, per name in ``sums``, the sum of its value over earlier rows of the same group (0 for the first).

    ``placed`` comes from :func:`sort_into_pieces`; rows may have been left out and columns
    changed since. NULL keys form their own group.
    """
    in_piece = Window.partitionBy("_piece", *keys).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_piece", *keys).agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    carried = totals.select(
        F.col("_piece").alias("_to"),
        *(F.col(k).alias(f"_to_{k}") for k in keys),
        *(F.sum(name).over(before).alias(f"_carried_{name}") for name in sums),
        F.count(F.lit(1)).over(before).alias("_pieces"),
    ).filter("_pieces > 0")
    same = F.col("_piece") == F.col("_to")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_to_{k}"))
    summed = placed.withColumns({name: F.coalesce(F.sum(value).over(in_piece), F.lit(0)) for name, value in sums.items()})
    joined = summed.join(F.broadcast(carried), same, "left")
    return joined.withColumns({name: F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0)) for name in sums}).drop(*carried.columns)


def number_within_groups(df: DataFrame, keys: list[str], order: list[Column], name: str = "rn") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of ``keys`` following ``order``."""
    numbered = add_earlier_sums(sort_into_pieces(df, keys, order), keys, {name: F.lit(1)})
    return numbered.withColumn(name, F.col(name) + 1).drop("_piece", "_place")
