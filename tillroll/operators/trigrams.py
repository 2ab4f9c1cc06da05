"""Substring search through a trigram posting table.

The posting table holds one row per distinct (three-character piece, text
id). It is written in sorted ranges of (piece, id), so a lookup of a few pieces
reads only the files and row groups whose min/max statistics cover them. A search keeps the texts holding every piece of the needle,
then confirms each candidate with an exact ``instr`` test, because holding
all pieces does not imply holding the needle. Needles shorter than three
characters have no pieces and are answered by a scan.

Characters are Unicode code points on both sides (Spark strings and Python
strings agree on this), and nothing is case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import write_parquet

GRAM = 3


def text_trigrams(text: Column) -> Column:
    """The distinct three-character pieces of a text, as an array.

    One regular-expression pass: a zero-width look-ahead captures the piece
    starting at every position, so the cost is linear in the text length
    (position-based ``substring`` calls would rescan the text each time).
    """
    pieces = F.regexp_extract_all(text, F.lit("(?s)(?=(.{%d}))" % GRAM), F.lit(1))
    return F.coalesce(F.array_distinct(pieces), F.array().cast("array<string>"))


def needle_trigrams(needle: str) -> list[str]:
    return sorted({needle[i : i + GRAM] for i in range(len(needle) - GRAM + 1)})


def build_postings(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(gram, key) rows, one per distinct piece per text.

    Texts are spread over at least ``spark.sql.shuffle.partitions`` tasks
    first: a feed of few large files would otherwise extract pieces on few
    cores, and moving texts is cheaper than the extraction.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if texts.rdd.getNumPartitions() < parts:
        texts = texts.repartition(parts)
    return texts.select(F.col(key), F.explode(text_trigrams(F.col(text))).alias("gram")).select("gram", key)


def write_postings(postings: DataFrame, key: str, path: str) -> DataFrame:
    """Write postings in sorted ranges of (gram, ``key``); returns them read back.

    A frequent piece has a row for most texts. As the ranges are cut on the
    text's key too, its rows spread over several tasks and files, both when
    written and when read.
    """
    parts = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_parquet(postings.repartitionByRange(parts, "gram", key).sortWithinPartitions("gram", key), path)


def search(postings: DataFrame, texts: DataFrame, key: str, text: str, needle: str) -> DataFrame:
    """Keys of texts containing ``needle`` exactly (NULL texts never match)."""
    contains = F.instr(F.col(text), needle) > 0
    grams = needle_trigrams(needle)
    if not grams:
        return texts.filter(contains).select(key)
    candidates = (
        postings.filter(F.col("gram").isin(grams))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_hits"))
        .filter(F.col("_hits") == len(grams))
        .select(key)
    )
    return texts.join(candidates, key, "left_semi").filter(contains).select(key)
