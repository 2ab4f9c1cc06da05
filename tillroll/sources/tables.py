"""The table bundle every query reads from.

A :class:`Tables` either reads ``<root>/<name>.parquet`` with the declared
schema or serves DataFrames handed to it (for tests and for callers that
already hold the data). Derived inputs shared by many queries - receipts
counted once per id, receipt lines counted once - are built here once per
bundle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.sources.schemas import SCHEMAS


class Tables:
    """Named retail tables over one root folder or a dict of DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}
        self._materialised = False

    def path(self, name: str) -> str:
        """Location of a table: ``<root>/<name>.parquet`` (a file or a folder of
        files) or, failing that, a folder ``<root>/<name>``."""
        if self.root is None:
            raise KeyError(f"table {name!r} has no file location")
        single = f"{self.root}/{name}.parquet"
        if not _exists(self.spark, single) and _exists(self.spark, f"{self.root}/{name}"):
            return f"{self.root}/{name}"
        return single

    def is_folder(self, name: str) -> bool:
        """Whether a table is stored as a folder of files."""
        return _is_dir(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    @property
    def clean_receipts(self) -> DataFrame:
        """Receipts counted once per id (see :func:`clean_receipts`)."""
        if "clean_receipts" not in self._derived:
            from tillroll.operators.cleaning import clean_receipts

            self._derived["clean_receipts"] = clean_receipts(self["receipts"])
        return self._derived["clean_receipts"]

    def receipts_where(self, condition: Column) -> DataFrame:
        """Receipts counted once per id that meet a condition met by a small part of them.

        Only the versions of ids with a matching row are shuffled, at the cost
        of a second scan (see :func:`receipts_of`). For wide conditions filter
        ``clean_receipts`` instead.
        """
        if self._materialised:
            return self.clean_receipts.filter(condition)
        from tillroll.operators.cleaning import receipts_of

        return receipts_of(self["receipts"], condition).filter(condition)

    @property
    def lines(self) -> DataFrame:
        """Receipt lines with exact repeated rows counted once."""
        if "lines" not in self._derived:
            self._derived["lines"] = self["receipt_lines"].distinct()
        return self._derived["lines"]

    def materialise(self) -> "Tables":
        """Write the derived inputs once to the shared folder and read them from there.

        For a series of queries over one bundle: each would otherwise clean
        the receipts (one shuffle of the receipt table) and de-duplicate the
        lines again. Both are written range-partitioned and sorted by sale
        time, so the period filters of later queries are pushed into the
        scan and skip the files and row groups outside the period. The
        written tables also cut the lineage, so a lost executor does not
        send later queries back to the raw feed.
        """
        from tillroll.sources.storage import new_location, write_parquet

        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))

        def by_time(df: DataFrame) -> DataFrame:
            return df.repartitionByRange(parts, "dt").sortWithinPartitions("dt")

        self._derived["clean_receipts"] = write_parquet(
            by_time(self.clean_receipts), new_location(self.spark, "clean_receipts")
        )
        self._derived["lines"] = write_parquet(by_time(self.lines), new_location(self.spark, "distinct_lines"))
        self._materialised = True
        return self


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a path; 0 if there is none."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def as_tables(spark: SparkSession, source) -> Tables:
    """Accept a root folder or an existing bundle."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, root=str(source))
