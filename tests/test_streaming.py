"""Streams over feeds that arrive in several files, with a restart in between.

The final tables must equal the batch jobs over all rows. Rows are made up
for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from builders import d, receipt, tables, ts
from tillroll.plans.maintenance import next_customers
from tillroll.plans.quality import split_receipts
from tillroll.sources.schemas import CUSTOMER_REQUESTS, RECEIPT_COLUMNS
from tillroll.streaming.customers import resolve_customers, run_request_stream
from tillroll.streaming.feeds import write_batch
from tillroll.streaming.receipts import read_quarantine, read_table, run_receipt_stream

RECEIPT_ARROW = pa.schema(
    [("id", pa.string()), ("dt", pa.timestamp("us")), ("customer_id", pa.int64()), ("store_id", pa.int64()),
     ("qnty", pa.int64()), ("cheque_sum", pa.decimal128(10, 2))]
)
REQUEST_ARROW = pa.schema(
    [("seq", pa.int64()), ("kind", pa.string()), ("customer_id", pa.int64()), ("first_name", pa.string()),
     ("last_name", pa.string()), ("birth_dt", pa.date32()), ("phone", pa.string()), ("email", pa.string()),
     ("gender", pa.int64()), ("requested_at", pa.timestamp("us"))]
)

FEED_1 = [
    receipt("a", "2025-03-01 10:15:00"),
    receipt("b", "2025-03-01 11:00:00", cheque="10.00"),
    receipt("c", None),
    receipt("d", "2025-03-02 09:00:00", store=2, cheque="-5.00"),
    receipt("d", "2025-03-02 09:00:00", store=2, cheque="-5.00"),
]
FEED_2 = [
    receipt("b", "2025-03-01 11:00:00", cheque="12.00"),  # conflicting version after b was written
    receipt("e", "2025-02-20 08:30:00"),  # late
    receipt("a", "2025-03-01 10:15:00"),
]
FEED_3 = [
    receipt("f", "2025-03-01 10:45:00", cheque="7.50"),
    receipt("b", "2025-03-01 11:00:00", cheque="10.00"),
    receipt("g", "2025-03-03 12:00:00", cheque=None),
    receipt("h", "2025-03-01 10:59:59.999999", cheque="1.00"),
    receipt("h", "2025-03-01 10:59:59.999999", cheque="1.00"),
]


def _write(folder: str, name: str, rows, schema: pa.Schema) -> None:
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: list(c) for f, c in zip(schema, cols)}, schema=schema)
    pq.write_table(table, os.path.join(folder, name))


def _batch_hourly(clean):
    return (
        clean.groupBy("store_id", F.date_trunc("hour", "dt").cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("cheque_sum").cast("decimal(20,2)").alias("revenue"))
    )


def test_receipt_stream_survives_restart(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="stream-out-") + "/out"
    _write(feed, "part-1.parquet", FEED_1, RECEIPT_ARROW)
    _write(feed, "part-2.parquet", FEED_2, RECEIPT_ARROW)
    run_receipt_stream(spark, feed, "*.parquet", out, out + "/_checkpoint", max_files=1)
    first = {r.id for r in read_table(spark, out, "receipts").collect()}
    assert first == {"a", "d", "e"}

    _write(feed, "part-3.parquet", FEED_3, RECEIPT_ARROW)
    run_receipt_stream(spark, feed, "*.parquet", out, out + "/_checkpoint", max_files=1)
    run_receipt_stream(spark, feed, "*.parquet", out, out + "/_checkpoint", max_files=1)  # nothing new

    everything = tables(spark, receipts=FEED_1 + FEED_2 + FEED_3)
    clean, quarantine = split_receipts(everything["receipts"])
    assert sorted(read_table(spark, out, "receipts").collect()) == sorted(clean.collect())
    assert sorted(read_table(spark, out, "hourly").collect()) == sorted(_batch_hourly(clean).collect())
    rejected = [sorted(map(str, q.select(*RECEIPT_COLUMNS, "reason").collect())) for q in (read_quarantine(spark, out), quarantine)]
    assert rejected[0] == rejected[1]
    assert sum("id='b'" in r for r in rejected[0]) == 3


def test_request_stream_equals_batch_merge(spark):
    people = [(1, d("1980-01-01"), "Анна", "А", None, "a@example.org", 0), (9, None, "Олег", "Б", None, None, 1)]
    first = [
        (1, "new", None, "Ян", "В", d("2000-01-01"), "1", "y@example.org", 1, ts("2025-09-01 01:00:00")),
        (2, "rename", 1, "Аня", None, None, None, None, None, ts("2025-09-01 02:00:00")),
        (3, "email", 9, None, None, None, None, "o@example.org", None, ts("2025-09-01 03:00:00")),
    ]
    second = [
        (4, "rename", 1, "Анюта", None, None, None, None, None, ts("2025-09-01 04:00:00")),
        (5, "EMAIL", 9, None, None, None, None, None, None, ts("2025-09-01 05:00:00")),
        (6, "new", None, "Ия", "Г", None, None, None, 0, ts("2025-09-01 06:00:00")),
        (7, "rename", 77, "Никто", None, None, None, None, None, ts("2025-09-01 07:00:00")),
    ]
    feed = tempfile.mkdtemp(prefix="requests-")
    out = tempfile.mkdtemp(prefix="requests-out-") + "/out"
    base = tables(spark, customers=people)["customers"]
    _write(feed, "part-1.parquet", first, REQUEST_ARROW)
    run_request_stream(spark, base, feed, "*.parquet", out, out + "/_checkpoint")
    _write(feed, "part-2.parquet", second, REQUEST_ARROW)
    run_request_stream(spark, base, feed, "*.parquet", out, out + "/_checkpoint")

    all_requests = spark.createDataFrame(first + second, CUSTOMER_REQUESTS)
    want = next_customers(base, all_requests)
    got = resolve_customers(spark, base, out)
    assert sorted(got.collect()) == sorted(want.collect())
    rows = {r.id: r for r in got.collect()}
    assert rows[1].first_name == "Анюта" and rows[9].email is None
    assert (rows[10].first_name, rows[11].first_name) == ("Ян", "Ия")
    report = spark.read.parquet(out + "/report")
    assert [r.seq for r in report.collect()] == [7]


def test_few_rows_of_a_batch_are_found_by_many_tasks(spark, tmp_path):
    rows = spark.range(0, 8000, 1, 8)
    found = rows.filter("id % 1000 = 0").withColumn("task", F.udf(lambda _: TaskContext.get().partitionId(), "int")("id"))
    write_batch(found, str(tmp_path / "log"), 0)
    written = spark.read.parquet(str(tmp_path / "log"))
    assert written.select("task").distinct().count() == 8 and len(written.inputFiles()) == 1
