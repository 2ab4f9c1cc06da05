"""Loading and checking the feeds: ingest with quarantine, reference checks, reconciliation.

Ingest jobs read the raw feed with its declared schema, split it into the
clean table and a quarantine holding every rejected row with its reason,
and write both to new folders. Nothing is dropped silently: every distinct
input row lands in exactly one of the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import receipt_versions
from tillroll.operators.joins import broadcast_if_small
from tillroll.plans.shared_sql import with_clean
from tillroll.sources.schemas import LINE_COLUMNS, RECEIPT_COLUMNS
from tillroll.sources.storage import new_location, write_parquet
from tillroll.sources.tables import as_tables

REQUIRED_RECEIPT_VALUES = ["dt", "store_id", "cheque_sum"]
#: Products that may be sent to every executor: a few short columns each.
PRODUCT_ROWS = 5_000_000


def _missing(cols: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def split_receipts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean receipts, quarantine) by the ingest rules.

    A row missing dt, store_id or cheque_sum is quarantined as
    'missing_value'. Among the other rows exact repeats collapse; an id still
    holding differing rows is a conflict and all its rows are quarantined as
    'conflict'.
    """
    raw = raw.select(*RECEIPT_COLUMNS)
    missing = _missing(REQUIRED_RECEIPT_VALUES)
    valid = raw.filter(~missing)
    versions = receipt_versions(valid)
    clean = versions.filter("_agree").select(*RECEIPT_COLUMNS)
    conflicting = versions.filter(~F.col("_agree")).select("id")
    quarantine = raw.filter(missing).withColumn("reason", F.lit("missing_value")).unionByName(
        valid.join(conflicting, "id", "left_semi").withColumn("reason", F.lit("conflict"))
    )
    return clean, quarantine


def ingest_receipts(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Validate the raw receipt feed and write the clean receipts table.

    Writes ``<output>/receipts`` and ``<output>/quarantine`` (the rejected
    rows with a ``reason``) and returns the clean table read back.
    """
    t = as_tables(spark, source)
    out = output or new_location(spark, "ingest_receipts")
    clean, quarantine = split_receipts(t["receipts"])
    write_parquet(quarantine, f"{out}/quarantine")
    return write_parquet(clean, f"{out}/receipts")


INGEST_RECEIPTS_SQL = """
WITH valid AS (SELECT DISTINCT * FROM receipts
               WHERE dt IS NOT NULL AND store_id IS NOT NULL AND cheque_sum IS NOT NULL)
SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY id) = 1
"""


def tag_lines(raw_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct line rows with the ``reason`` that the line itself gives to reject it, or NULL.

    The lines are dealt out by receipt once, for the comparison of rows and for what is joined by receipt after it.
    """
    product_ids = broadcast_if_small(products.select(F.col("id").alias("art_id"), F.lit(True).alias("_has_product")).distinct(), PRODUCT_ROWS)
    reason = F.when(_missing(["dt", "qnty"]), "missing_value").when(F.col("_has_product").isNull(), "unknown_product")
    lines = raw_lines.select(*LINE_COLUMNS).repartition("id").distinct()
    return lines.join(product_ids, "art_id", "left").select(*LINE_COLUMNS, reason.alias("reason"))


def split_lines(raw_lines: DataFrame, raw_receipts: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantine) for distinct line rows.

    Reasons, first that applies: 'missing_value' (dt or qnty NULL),
    'unknown_product', 'missing_receipt' (id not kept by receipt ingest).
    """
    kept, _ = split_receipts(raw_receipts)
    receipt_ids = kept.select("id", F.lit(True).alias("_has_receipt"))
    reason = F.coalesce("reason", F.when(F.col("_has_receipt").isNull(), "missing_receipt"))
    tagged = tag_lines(raw_lines, products).join(receipt_ids, "id", "left").select(*LINE_COLUMNS, reason.alias("reason"))
    return tagged.filter(F.col("reason").isNull()).select(*LINE_COLUMNS), tagged.filter(F.col("reason").isNotNull())


def ingest_receipt_lines(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Check each distinct line against receipts and products and write the clean lines table.

    Writes ``<output>/receipt_lines`` and ``<output>/quarantine`` and returns
    the clean table read back.
    """
    t = as_tables(spark, source)
    out = output or new_location(spark, "ingest_receipt_lines")
    clean, quarantine = split_lines(t["receipt_lines"], t["receipts"], t["products"])
    tagged = clean.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantine)
    written = write_parquet(tagged, f"{out}/tagged_lines")
    write_parquet(written.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    return write_parquet(written.filter(F.col("reason").isNull()).select(*LINE_COLUMNS), f"{out}/receipt_lines")


INGEST_RECEIPT_LINES_SQL = """
WITH kept AS (
  SELECT id FROM (SELECT DISTINCT * FROM receipts
                  WHERE dt IS NOT NULL AND store_id IS NOT NULL AND cheque_sum IS NOT NULL)
  GROUP BY id HAVING count(*) = 1)
SELECT DISTINCT l.* FROM receipt_lines l
WHERE l.dt IS NOT NULL AND l.qnty IS NOT NULL
  AND l.art_id IN (SELECT id FROM products) AND l.id IN (SELECT id FROM kept)
"""


def _duplicate_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: rows whose key occurs more than once (every such row counted)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).alias("duplicate_id"))


def _table_report(table: str, df: DataFrame, rules: dict) -> DataFrame:
    """Report rows of one table: one pass counts every row-level rule, one
    grouped pass counts duplicate ids; the result is unpivoted to
    (table_name, rule, rows_checked, violations)."""
    counted = df.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[F.count(F.when(cond, 1)).alias(rule) for rule, cond in rules.items()],
    )
    names = ["duplicate_id", *rules]
    both = counted.crossJoin(_duplicate_rows(df))
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("violations")) for n in names])
    )
    return both.select(F.lit(table).alias("table_name"), F.col("rows_checked").cast("bigint"), stacked.alias("_r")).select(
        "table_name", "_r.rule", "rows_checked", "_r.violations"
    )


def validate_reference_frame(spark: SparkSession, source) -> DataFrame:
    """The 13-row violation report over master and reference tables."""
    t = as_tables(spark, source)
    city_ids = t["cities"].select(F.col("id").alias("city_id"), F.lit(True).alias("_city")).distinct()
    fmt_ids = t["store_formats"].select(F.col("id").alias("frmt"), F.lit(True).alias("_fmt")).distinct()
    cat_ids = t["categories"].select(F.col("id").alias("category_id"), F.lit(True).alias("_cat")).distinct()
    brand_ids = t["brands"].select(F.col("id").alias("brand_id"), F.lit(True).alias("_brand")).distinct()
    stores = t["stores"].join(city_ids, "city_id", "left").join(fmt_ids, "frmt", "left")
    products = t["products"].join(cat_ids, "category_id", "left").join(brand_ids, "brand_id", "left")
    parts = [
        _table_report("customers", t["customers"], {"missing_required": F.col("last_name").isNull()}),
        _table_report(
            "stores",
            stores,
            {
                "missing_required": _missing(["name", "city_id", "open_dt"]),
                "dangling_reference": (F.col("city_id").isNotNull() & F.col("_city").isNull())
                | (F.col("frmt").isNotNull() & F.col("_fmt").isNull()),
                "closed_before_open": F.col("close_dt") < F.col("open_dt"),
            },
        ),
        _table_report(
            "products",
            products,
            {
                "missing_required": F.col("category_id").isNull(),
                "dangling_reference": F.col("_cat").isNull()
                | (F.col("brand_id").isNotNull() & F.col("_brand").isNull()),
            },
        ),
    ]
    parts += [_table_report(n, t[n], {}) for n in ("cities", "store_formats", "categories", "brands")]
    return reduce(DataFrame.unionByName, parts)


def validate_reference_tables(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write the violation report of the master and reference tables and return it."""
    path = output or new_location(spark, "reference_violations")
    return write_parquet(validate_reference_frame(spark, source), path)


def _dup_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'duplicate_id' AS rule, (SELECT count(*) FROM {table}) AS rows_checked, "
        f"coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM {table} GROUP BY id) WHERE c > 1), 0)::BIGINT "
        f"AS violations"
    )


VALIDATE_REFERENCE_TABLES_SQL = "\nUNION ALL\n".join(
    [_dup_sql(n) for n in ["customers", "stores", "products", "cities", "store_formats", "categories", "brands"]]
    + [
        "SELECT 'customers', 'missing_required', count(*), count(*) FILTER (WHERE last_name IS NULL) FROM customers",
        "SELECT 'stores', 'missing_required', count(*), "
        "count(*) FILTER (WHERE name IS NULL OR city_id IS NULL OR open_dt IS NULL) FROM stores",
        "SELECT 'products', 'missing_required', count(*), count(*) FILTER (WHERE category_id IS NULL) FROM products",
        "SELECT 'stores', 'dangling_reference', count(*), count(*) FILTER (WHERE "
        "(city_id IS NOT NULL AND city_id NOT IN (SELECT id FROM cities)) OR "
        "(frmt IS NOT NULL AND frmt NOT IN (SELECT id FROM store_formats))) FROM stores",
        "SELECT 'products', 'dangling_reference', count(*), count(*) FILTER (WHERE "
        "category_id IS NULL OR category_id NOT IN (SELECT id FROM categories) OR "
        "(brand_id IS NOT NULL AND brand_id NOT IN (SELECT id FROM brands))) FROM products",
        "SELECT 'stores', 'closed_before_open', count(*), count(*) FILTER (WHERE close_dt < open_dt) FROM stores",
    ]
)


def receipt_line_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Each receipt id against its lines: line count, units and the receipt's item count.

    Both sides are keyed by id after their own aggregations, so the full
    outer join reuses that partitioning.
    """
    t = as_tables(spark, source)
    receipts = t.clean_receipts.select("id", F.col("qnty").alias("receipt_qnty"), F.lit(True).alias("_r"))
    lines = t.lines.groupBy("id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("qnty").alias("line_units")
    )
    return receipts.join(lines, "id", "full").select(
        "id",
        F.col("_r").isNotNull().alias("has_receipt"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "line_units",
        "receipt_qnty",
    )


RECEIPT_LINE_RECONCILIATION_SQL = with_clean("""
, lines AS (SELECT DISTINCT * FROM receipt_lines),
per_id AS (SELECT id, count(*) AS line_count, sum(qnty) AS line_units FROM lines GROUP BY id)
SELECT coalesce(r.id, l.id) AS id, r.id IS NOT NULL AS has_receipt,
       coalesce(l.line_count, 0) AS line_count, l.line_units, r.qnty AS receipt_qnty
FROM clean_receipts r FULL OUTER JOIN per_id l ON l.id = r.id
""")

