"""The receipt feed as a stream: clean receipts, quarantine and hourly store revenue, kept exact.

A streaming aggregation keyed by receipt id keeps the valid rows that arrived for
each id, with the time of their batch, in Spark's state store. An id has one row or a
few, as receipts are seldom sent again, so no key is hot; late rows are simply more
rows of their id, and there is no watermark to miss. From the state of an id alone, each
micro-batch sees what the id was before and what it is now:

* An id that has its first agreed version is added to the clean receipts, and its
  amount to its store and hour. An id whose versions begin to differ is taken out of both.
* Rows of ids with differing versions go to the quarantine, the earlier ones as soon
  as the conflict shows. Rows missing dt, store_id or cheque_sum get there by a second,
  stateless query over the same feed.

Batches write changes only, each to a folder of its own, so that a repeated batch replaces
itself. At the end of a run the changes since the last run are merged into the clean and the
hourly table; each merge writes a new version of the table, and readers take the latest whole one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import RECEIPT_COLUMNS, RECEIPTS
from tillroll.sources.storage import new_location
from tillroll.sources.tables import as_tables
from tillroll.streaming.feeds import MAX_FILES_PER_BATCH, feed_of, latest_per_key, merge_log, read_feed, read_merged, run_to_end, write_batch

VALUE_COLUMNS = [c for c in RECEIPT_COLUMNS if c != "id"]
REQUIRED = ["dt", "store_id", "cheque_sum"]
CHANGE_SCHEMA = RECEIPTS + ", status string"
HOURLY_SCHEMA = "store_id bigint, hour_start timestamp_ntz, receipts bigint, revenue decimal(20,2)"


def _missing() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED])


def receipt_state(stream: DataFrame) -> DataFrame:
    """Per receipt id: its valid rows with the time of their batch, and the time of the latest batch."""
    stamped = stream.withColumn("_now", F.current_timestamp())
    row = F.struct("_now", F.struct(*VALUE_COLUMNS).alias("values"))
    return stamped.groupBy("id").agg(F.collect_list(F.when(~_missing(), row)).alias("_rows"), F.max("_now").alias("_last"))


def _compared(state: DataFrame) -> DataFrame:
    """What touched ids were before this batch and are now: distinct versions, and the rows of both times."""
    earlier = F.filter("_rows", lambda r: r["_now"] < F.col("_last"))
    fresh = F.filter("_rows", lambda r: r["_now"] >= F.col("_last"))
    return state.select(
        "id",
        F.array_distinct(earlier["values"]).alias("was"),
        F.array_distinct(F.col("_rows.values")).alias("now"),
        F.when(F.size(F.array_distinct(earlier["values"])) > 1, fresh["values"]).otherwise(F.col("_rows.values")).alias("unlisted"),
    )


def _as_receipts(rows: DataFrame, values: Column) -> DataFrame:
    return rows.select("id", *[values[c].alias(c) for c in VALUE_COLUMNS])


def clean_changes(compared: DataFrame) -> DataFrame:
    """Receipts that become part of the clean table ('ok') or leave it ('conflict')."""
    added = compared.filter((F.size("was") == 0) & (F.size("now") == 1))
    removed = compared.filter((F.size("was") == 1) & (F.size("now") > 1))
    return _as_receipts(added, F.col("now")[0]).withColumn("status", F.lit("ok")).unionByName(_as_receipts(removed, F.col("was")[0]).withColumn("status", F.lit("conflict")))


def conflicting_rows(compared: DataFrame) -> DataFrame:
    """Rows of ids with differing versions that aren't in the quarantine yet."""
    return _as_receipts(compared.filter(F.size("now") > 1).select("id", F.explode("unlisted").alias("row")), F.col("row"))


def hourly_changes(changes: DataFrame) -> DataFrame:
    """Per store and hour: receipts and revenue that clean changes add, less what they take away."""
    sign = F.when(F.col("status") == "ok", 1).otherwise(-1)
    return changes.groupBy("store_id", F.date_trunc("hour", "dt").cast("timestamp_ntz").alias("hour_start")).agg(
        F.sum(sign).cast("bigint").alias("receipts"), F.sum(F.col("cheque_sum") * sign).cast("decimal(20,2)").alias("revenue")
    )


def _merge_clean(table: DataFrame, changes: DataFrame) -> DataFrame:
    latest = latest_per_key(changes, "id", ["status", *VALUE_COLUMNS])
    return table.join(latest, "id", "left_anti").unionByName(latest.filter("status = 'ok'").select(*RECEIPT_COLUMNS))


def _merge_hourly(table: DataFrame, changes: DataFrame) -> DataFrame:
    summed = table.unionByName(changes.drop("batch")).groupBy("store_id", "hour_start")
    return summed.agg(F.sum("receipts").alias("receipts"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")).filter("receipts > 0")


#: Tables kept from the logs of changes: schema of the log, schema of the table, how to merge.
_TABLES: dict[str, tuple[str, str, Callable[[DataFrame, DataFrame], DataFrame]]] = {
    "receipts": (CHANGE_SCHEMA, RECEIPTS, _merge_clean),
    "hourly": (HOURLY_SCHEMA, HOURLY_SCHEMA, _merge_hourly),
}


def read_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The ``receipts`` or ``hourly`` table as of the last finished run."""
    return read_merged(spark, f"{out}/{name}", _TABLES[name][1])


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected rows with their ``reason``: missing_value or conflict."""
    return spark.read.schema(f"{RECEIPTS}, reason string, batch bigint").parquet(f"{out}/quarantine").drop("batch")


def run_receipt_stream(
    spark: SparkSession, folder: str, pattern: str, out: str, checkpoint: str, max_files: int = MAX_FILES_PER_BATCH
) -> None:
    """Drain the receipt feed into ``out``: clean receipts, hourly revenue and quarantine."""

    def sink(state: DataFrame, batch_id: int) -> None:
        compared = _compared(state).persist()
        touched = compared.count()
        write_batch(clean_changes(compared), f"{out}/receipts_changes", batch_id, rows=touched)
        write_batch(hourly_changes(clean_changes(compared)), f"{out}/hourly_changes", batch_id, rows=touched)
        write_batch(conflicting_rows(compared), f"{out}/quarantine/reason=conflict", batch_id)
        compared.unpersist()

    def reject(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, f"{out}/quarantine/reason=missing_value", batch_id)

    feed = read_feed(spark, folder, pattern, RECEIPTS, max_files)
    run_to_end(receipt_state(feed).writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint))
    missing = read_feed(spark, folder, pattern, RECEIPTS, max_files).filter(_missing())
    run_to_end(missing.writeStream.foreachBatch(reject).option("checkpointLocation", checkpoint + "-quarantine"))
    for name, (changes, schema, merge) in _TABLES.items():
        merge_log(spark, f"{out}/{name}_changes", changes, f"{out}/{name}", schema, merge)


def _stream_receipts(spark: SparkSession, source, output: str | None) -> str:
    t = as_tables(spark, source)
    folder, pattern = feed_of(t, "receipts")
    out = output or new_location(spark, "receipt_stream")
    run_receipt_stream(spark, folder, pattern, out, f"{out}/_checkpoint")
    return out


def stream_receipts_ingest(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Ingest the receipt feed as a stream and return the clean receipts table.

    Running again with the same ``output`` resumes from the saved progress.
    """
    return read_table(spark, _stream_receipts(spark, source, output), "receipts")


def stream_store_hourly_revenue(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Keep per-store hourly receipts and revenue from the receipt stream; return the table."""
    return read_table(spark, _stream_receipts(spark, source, output), "hourly")


STREAM_STORE_HOURLY_REVENUE_SQL = """
WITH valid AS (SELECT DISTINCT * FROM receipts
               WHERE dt IS NOT NULL AND store_id IS NOT NULL AND cheque_sum IS NOT NULL),
clean AS (SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY id) = 1)
SELECT store_id, date_trunc('hour', dt) AS hour_start, count(*) AS receipts, sum(cheque_sum) AS revenue
FROM clean GROUP BY 1, 2
"""

STREAM_RECEIPTS_INGEST_SQL = """
WITH valid AS (SELECT DISTINCT * FROM receipts
               WHERE dt IS NOT NULL AND store_id IS NOT NULL AND cheque_sum IS NOT NULL)
SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY id) = 1
"""
