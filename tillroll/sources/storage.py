"""Where jobs write: fresh locations under the cluster's shared checkpoint folder.

Jobs never overwrite their input. Each snapshot, side table or layout copy
goes to a new folder below ``spark.checkpoint.dir``, which on a cluster must
name shared storage that every executor can reach. Only a local session
without that setting uses a folder of its own in the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    it gets a new folder below spark.sql.warehouse.dir (also registered as the checkpoint folder);
    a cluster session without it is an error, since a machine-local folder
    would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write"
            )
        _LOCAL_ROOTS[key] = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillroll-{uuid.uuid4().hex}"
    root = _LOCAL_ROOTS[key]
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run used, for one output of one job."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and return it read back from storage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
