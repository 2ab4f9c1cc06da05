"""Bounded samples of labelled texts, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import new_location, write_parquet


def draw_labelled(documents: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[DataFrame, dict[int, int]]:
    """Labelled rows of ``documents``, from up to ``most`` ids of each label, and how many ids have each label.

    The sample is drawn from ``labels`` (doc_id and the named column) by a hash of the id, so only
    that many ids go out to the texts, and the texts aren't shuffled. Labels without an id or a value don't count.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int"))
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    sample = known.limit(0)
    for value in sorted(counts):
        sample = sample.union(known.filter(F.col(label) == value).orderBy(F.xxhash64("doc_id")).limit(most))
    labelled = documents.drop(label).join(F.broadcast(sample), "doc_id")
    return write_parquet(labelled, new_location(documents.sparkSession, "labelled")), counts
