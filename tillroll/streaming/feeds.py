"""Reading feeds as streams and writing micro-batches so that restarts are exact.

A feed is a folder of Parquet files; a glob pattern picks the files of one
table. Streams run with ``availableNow``: they drain what has arrived, in
micro-batches of at most ``max_files`` files, and stop. Progress lives in
the checkpoint folder, so the next run resumes after the last committed
batch.

Sinks are append-only logs with one sub-folder per batch id, written in
overwrite mode: when a batch is replayed after a failure it rewrites the
same folder with the same rows, so nothing is doubled or lost. Tables are
read back by resolving the log, or kept as versions that a merge brings up to date.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Files admitted per micro-batch: a backlog drains in large batches, a
# trickle of new files in small ones.
MAX_FILES_PER_BATCH = 1000


def read_feed(spark: SparkSession, folder: str, pattern: str, schema: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """The files of ``folder`` matching ``pattern`` as a stream, in arrival order."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


ROWS_PER_FILE = 1_000_000


def write_batch(df: DataFrame, log: str, batch_id: int, rows: int | None = None) -> None:
    """Write one micro-batch's rows to its own folder of ``log`` (idempotent).

    Files hold about a million rows: a small batch becomes one file instead
    of one file per state partition, so the log does not collect many tiny
    files over thousands of micro-batches. ``rows`` is an upper bound on
    the row count when the caller knows one; otherwise the rows are counted.
    The rows are shuffled into their files: with ``coalesce`` the few writing tasks
    would also read and join everything that the rows come from.
    """
    files = max(1, -(-(df.count() if rows is None else rows) // ROWS_PER_FILE))
    df.repartition(files).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All batches of a log with their ``batch`` number; empty if none was written."""
    full = f"{schema}, batch bigint"
    if not path_exists(spark, log):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(log)


def merged_batches(spark: SparkSession, table: str) -> list[int]:
    """The batches up to which whole versions of a merged table go, in ascending order."""
    if not path_exists(spark, table):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in found]
    return sorted(int(n.split("=")[1]) for n in names if n.startswith("upto=") and path_exists(spark, f"{table}/{n}/_SUCCESS"))


def read_merged(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The latest whole version of a merged table; empty if there is none."""
    versions = merged_batches(spark, table)
    return spark.read.schema(schema).parquet(f"{table}/upto={versions[-1]}") if versions else spark.createDataFrame([], schema)


def merge_log(
    spark: SparkSession, log: str, log_schema: str, table: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Write the next version of ``table``: ``merge(latest version, batches of the log since then)``.

    Only the new batches are read. Without new batches nothing is written.
    """
    done = max(merged_batches(spark, table), default=-1)
    changes = read_log(spark, log, log_schema).filter(F.col("batch") > done)
    last = changes.agg(F.max("batch")).first()[0]
    if last is not None:
        merge(read_merged(spark, table, schema), changes).write.mode("overwrite").parquet(f"{table}/upto={last}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the storage the session writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def run_to_end(writer) -> None:
    """Start a stream writer with ``availableNow`` and wait until it has drained."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def feed_of(tables, name: str) -> tuple[str, str]:
    """(folder, pattern) of a table's files: a table folder is read as a
    folder of arriving Parquet files; a single table file is picked from its
    folder by name."""
    path = tables.path(name)
    if tables.is_folder(name):
        return path, "*.parquet"
    return os.path.dirname(path), os.path.basename(path)


def latest_per_key(log: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key, the fields of the row from the highest batch."""
    top = F.max(F.struct(F.col("batch"), *[F.col(f) for f in fields])).alias("_last")
    return log.groupBy(key).agg(top).select(key, *[F.col(f"_last.{f}").alias(f) for f in fields])
