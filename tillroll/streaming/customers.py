"""The customer change-request feed as a stream, upserted into customers.

Each micro-batch appends its requests to a request log (one folder per
batch id, rewritten identically if the batch is replayed) and its
unapplicable requests (unknown customers or kinds) to a report log. The
customers table is the base snapshot taken before the first request plus
the log, resolved by the batch rules: highest seq wins per customer and
kind, and sign-ups get ids M+1, M+2, ... in seq order. Because the
resolution orders by seq rather than by arrival, a restart, a replayed
batch, or requests arriving in any batch order give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.maintenance import customer_request_report, next_customers
from tillroll.sources.schemas import CUSTOMER_REQUESTS
from tillroll.sources.storage import new_location, write_parquet
from tillroll.sources.tables import as_tables
from tillroll.streaming.feeds import MAX_FILES_PER_BATCH, feed_of, path_exists, read_feed, read_log, run_to_end, write_batch


def run_request_stream(
    spark: SparkSession, base: DataFrame, folder: str, pattern: str, out: str, checkpoint: str, max_files: int = MAX_FILES_PER_BATCH
) -> None:
    """Drain the request feed into ``out``: request log and report log."""
    requests = read_feed(spark, folder, pattern, CUSTOMER_REQUESTS, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, f"{out}/requests", batch_id)
        write_batch(customer_request_report(base, batch), f"{out}/report", batch_id)
        batch.unpersist()

    run_to_end(requests.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))


def resolve_customers(spark: SparkSession, base: DataFrame, out: str) -> DataFrame:
    """The customers table: base snapshot with every logged request applied."""
    log = read_log(spark, f"{out}/requests", CUSTOMER_REQUESTS).drop("batch")
    return next_customers(base, log)


def stream_customer_requests(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Apply the request feed as a stream; write and return the drained customers table.

    The base snapshot is copied once into ``output`` on the first run, so
    later runs resume against the same base.
    """
    t = as_tables(spark, source)
    out = output or new_location(spark, "customer_stream")
    base_path = f"{out}/base_customers"
    if path_exists(spark, base_path):
        base = spark.read.schema(t["customers"].schema).parquet(base_path)
    else:
        base = write_parquet(t["customers"], base_path)
    folder, pattern = feed_of(t, "customer_requests")
    run_request_stream(spark, base, folder, pattern, out, f"{out}/_checkpoint")
    return write_parquet(resolve_customers(spark, base, out), new_location(spark, "customers_snapshot"))


STREAM_CUSTOMER_REQUESTS_SQL = """
WITH req AS (SELECT *, lower(trim(kind)) AS k FROM customer_requests),
ren AS (SELECT customer_id, first_name FROM req WHERE k = 'rename'
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1),
em AS (SELECT customer_id, email FROM req WHERE k = 'email'
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1)
SELECT c.id, c.birth_dt,
       CASE WHEN r.customer_id IS NOT NULL THEN r.first_name ELSE c.first_name END AS first_name,
       c.last_name, c.phone,
       CASE WHEN e.customer_id IS NOT NULL THEN e.email ELSE c.email END AS email, c.gender
FROM customers c LEFT JOIN ren r ON r.customer_id = c.id LEFT JOIN em e ON e.customer_id = c.id
UNION ALL
SELECT (SELECT max(id) FROM customers) + row_number() OVER (ORDER BY seq) AS id,
       birth_dt, first_name, last_name, phone, email, gender
FROM req WHERE k = 'new'
"""
