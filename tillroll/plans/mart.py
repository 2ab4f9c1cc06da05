"""The sales table that reports start from: clean receipt lines with names and their part of the money paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.plans.quality import PRODUCT_ROWS, split_receipts, tag_lines
from tillroll.sources.storage import new_location, write_parquet
from tillroll.sources.tables import as_tables


def share_receipt_money(lines: DataFrame) -> DataFrame:
    """Add ``amount``: each line's part of its receipt's ``cheque_sum``, in whole cents that add up to it.

    A line is worth quantity times price. What the receipt differs from the sum of these is
    dealt out in proportion to their size, or the whole receipt in equal parts if
    nothing on it has a price. The parts are rounded as running totals, so no cent is lost.
    """
    line = Window.partitionBy("receipt_id").orderBy("art_id", "qnty")
    through = line.rowsBetween(Window.unboundedPreceding, 0)
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    worth = F.coalesce(F.col("qnty") * F.col("price"), F.lit(0))
    value, size = (lambda w: F.sum("_worth").over(w).cast("double")), (lambda w: F.sum(F.abs("_worth")).over(w).cast("double"))
    paid = F.col("cheque_sum").cast("double")
    place, lines_held = F.row_number().over(line), F.count(F.lit(1)).over(whole)
    running = F.when(size(whole) == 0, paid * place / lines_held).otherwise(value(through) + (paid - value(whole)) * F.try_divide(size(through), size(whole)))
    cents = F.when(place == lines_held, F.col("cheque_sum")).otherwise(F.round(running, 2).cast("decimal(20,2)"))
    summed = lines.withColumn("_worth", worth).withColumn("_place", place).withColumn("_total", cents)
    before = F.lag("_total", 1, 0).over(Window.partitionBy("receipt_id").orderBy("_place"))
    return summed.withColumn("amount", (F.col("_total") - before).cast("decimal(20,2)")).drop("_worth", "_place", "_total")


def sales_mart(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write the sales table, one row per clean receipt line, and return it read back.

    A receipt without clean lines has one row without a product, so that the
    amounts add up to the money of all clean receipts. Receipts and lines are each
    shuffled once, by receipt; products and stores are sent to them.
    """
    t = as_tables(spark, source)
    receipts, _ = split_receipts(t["receipts"])
    # Lines without a kept receipt find no partner in the join with the receipts below.
    lines = tag_lines(t["receipt_lines"], t["products"]).filter("reason is null")

    def names(table: str, key: str, name: str) -> DataFrame:
        return t[table].select(F.col("id").alias(key), F.col("name").alias(name))

    products = (
        t["products"].select(F.col("id").alias("art_id"), "price", "category_id", "brand_id")
        .join(names("categories", "category_id", "category"), "category_id", "left")
        .join(names("brands", "brand_id", "brand"), "brand_id", "left")
    )
    stores = (
        t["stores"].select(F.col("id").alias("store_id"), "city_id", F.col("frmt").alias("format_id"))
        .join(names("cities", "city_id", "city"), "city_id", "left")
        .join(names("store_formats", "format_id", "store_format"), "format_id", "left")
    )
    sold = lines.select(F.col("id").alias("receipt_id"), "art_id", "qnty").join(broadcast_if_small(products, PRODUCT_ROWS), "art_id", "left")
    heads = receipts.select(F.col("id").alias("receipt_id"), "dt", "customer_id", "store_id", "cheque_sum")
    shared = share_receipt_money(heads.join(sold, "receipt_id", "left")).join(broadcast_if_small(stores), "store_id", "left")
    columns = ["receipt_id", "dt", "customer_id", "store_id", "city", "store_format", "art_id", "category", "brand", "qnty", "amount"]
    return write_parquet(shared.select(*columns), output or new_location(spark, "sales_mart"))
