"""Data layouts for fast lookups, table profiling, and indexed substring search.

* A range-clustered copy of receipts, ordered by (store_id, dt): Parquet
  row-group statistics then skip everything outside a store-period lookup.
  Range partitioning on both columns splits a hot store across many files.
* A bucketed copy of receipts by customer_id: an equality lookup reads only
  the buckets of the requested ids, and joins on customer_id with an
  equally bucketed side need no shuffle.
* A profile of row counts and stored bytes per table and per derived copy,
  computed from the scan's file metadata.
* A trigram posting table over document texts for substring search.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import ts
from tillroll.operators.trigrams import build_postings, search, write_postings
from tillroll.sources.schemas import RECEIPTS
from tillroll.sources.storage import new_location, shared_root
from tillroll.sources.tables import Tables, as_tables, stored_bytes


def _copies(t: Tables, layout: str = "") -> str:
    """The folder, below the shared one, of all copies made of a bundle's receipts."""
    table = t.path("receipts") if t.root else "unstored"
    return f"receipt_copies/{uuid.uuid5(uuid.NAMESPACE_URL, table).hex}/{layout}".rstrip("/")


def write_range_clustered(receipts: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write receipts range-partitioned and sorted by (store_id, dt); every row kept."""
    parts = partitions or int(receipts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        receipts.repartitionByRange(parts, "store_id", "dt")
        .sortWithinPartitions("store_id", "dt")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return path


def lookup_store_period(spark: SparkSession, path: str, store_id: int, start, end) -> DataFrame:
    """Rows of the copy with store_id = s and start <= dt < end (NULL dt never matches)."""
    return spark.read.schema(RECEIPTS).parquet(path).filter(
        (F.col("store_id") == store_id) & (F.col("dt") >= ts(start)) & (F.col("dt") < ts(end))
    )


def range_clustered_lookup(
    spark: SparkSession, source, store_id=1, start="2025-03-01", end="2025-04-01", output: str | None = None
) -> DataFrame:
    """Write the (store_id, dt)-ordered copy of receipts and answer one store-period lookup from it."""
    t = as_tables(spark, source)
    path = write_range_clustered(t["receipts"], output or new_location(spark, _copies(t, "by_store_time")))
    return lookup_store_period(spark, path, store_id, start, end)


RANGE_CLUSTERED_LOOKUP_SQL = """
SELECT * FROM receipts
WHERE store_id = 1 AND dt >= TIMESTAMP '2025-03-01' AND dt < TIMESTAMP '2025-04-01'
"""


def write_bucketed(receipts: DataFrame, path: str, buckets: int, table: str | None = None) -> str:
    """Write receipts bucketed (and sorted) by customer_id as a catalog table at ``path``.

    Returns the table name. NULL customer ids all hash to one bucket. Rows
    are first rebalanced by the bucket key into one partition per bucket,
    so each bucket is one file rather than one file per writing task;
    adaptive execution still splits a hot bucket (anonymous sales) over
    several tasks.
    """
    name = table or f"receipts_by_customer_{uuid.uuid4().hex[:12]}"
    (
        receipts.hint("rebalance", buckets, "customer_id")
        .write.mode("errorifexists")
        .bucketBy(buckets, "customer_id")
        .sortBy("customer_id")
        .option("path", path)
        .format("parquet")
        .saveAsTable(name)
    )
    return name


def lookup_customers(spark: SparkSession, table: str, customer_ids) -> DataFrame:
    """Rows of the bucketed copy whose customer_id is requested.

    The lookup is a sort-merge semi join with the requested ids: its
    required partitioning is the copy's bucketing, so Spark keeps the
    bucketed scan (no shuffle of the copy) and, for a list of ids, prunes
    the scan to the buckets those ids hash to. A plain filter would make the
    planner drop the bucketed scan and open every bucket.
    """
    copy = spark.table(table)
    if isinstance(customer_ids, DataFrame):
        keys = customer_ids.select(F.col(customer_ids.columns[0]).cast("bigint").alias("customer_id"))
        scan = copy
    else:
        wanted = sorted({int(i) for i in customer_ids if i is not None})
        keys = spark.createDataFrame([(i,) for i in wanted], "customer_id bigint")
        scan = copy.filter(F.col("customer_id").isin(wanted))
    return scan.join(keys.distinct().hint("merge"), "customer_id", "left_semi").select(*copy.columns)


def bucketed_lookup(
    spark: SparkSession, source, customer_ids=(1, 2, 3), buckets=16, output: str | None = None
) -> DataFrame:
    """Write the customer-bucketed copy of receipts and answer one id-list lookup from it."""
    t = as_tables(spark, source)
    name = write_bucketed(t["receipts"], output or new_location(spark, _copies(t, "by_customer")), buckets)
    return lookup_customers(spark, name, customer_ids).select(*t["receipts"].columns)


BUCKETED_LOOKUP_SQL = "SELECT * FROM receipts WHERE customer_id IN (1, 2, 3)"

PROFILED_TABLES = ("receipts", "receipt_lines", "customers", "stores", "products")


def _file_stats(df: DataFrame) -> DataFrame:
    """One row: rows and total bytes of the files behind a scan."""
    per_file = df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("file_size").alias("_bytes")
    )
    return per_file.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def readable_size(col) -> F.Column:
    """Bytes in readable units, switching unit at ten of the next one ('12 MB')."""
    out = F.concat(col.cast("string"), F.lit(" bytes"))
    for power, unit in ((1, "kB"), (2, "MB"), (3, "GB"), (4, "TB")):
        scaled = F.round(col / F.lit(1024.0**power)).cast("bigint")
        out = F.when(col >= F.lit(10 * 1024**power), F.concat(scaled.cast("string"), F.lit(f" {unit}"))).otherwise(out)
    return out


def table_profile(spark: SparkSession, source, tables=PROFILED_TABLES) -> DataFrame:
    """Row count and stored bytes of tables and of the receipt copies that the two lookups wrote.

    Nothing is written. Copies sent to an ``output`` of the caller's aren't counted.
    """
    t = as_tables(spark, source)
    rows = []
    for name in tables:
        copies = stored_bytes(spark, f"{shared_root(spark)}/{_copies(t)}") if name == "receipts" and t.root else 0
        rows.append(
            _file_stats(t[name]).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.col("bytes").alias("table_bytes"),
                F.lit(copies).cast("bigint").alias("derived_bytes"),
            )
        )
    out = reduce(DataFrame.unionByName, rows).withColumn("total_bytes", F.col("table_bytes") + F.col("derived_bytes"))
    return out.withColumn("total_size", readable_size(F.col("total_bytes")))


# A sample needle for the registered search: a common word ending.
DEFAULT_NEEDLE = "ation"


def trigram_search(spark: SparkSession, source, needle=DEFAULT_NEEDLE, output: str | None = None) -> DataFrame:
    """Write the trigram posting table of the documents and answer one needle from it."""
    docs = as_tables(spark, source)["documents"].select("doc_id", "text")
    postings = write_postings(build_postings(docs, "doc_id", "text"), "doc_id", output or new_location(spark, "document_trigrams"))
    return search(postings, docs, "doc_id", "text", needle)


TRIGRAM_SEARCH_SQL = f"SELECT doc_id FROM documents WHERE instr(text, '{DEFAULT_NEEDLE}') > 0"
