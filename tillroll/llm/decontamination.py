"""Finding benchmark passages in training texts by winnowing.

A passage counts as leaked where ``window`` consecutive words of a benchmark item
occur in a document. Hashes of all such windows would be as many as there are
words. Winnowing keeps, for each window, only the least hash of its runs of
``gram`` words; equal windows keep equal hashes, so every shared window meets in
the join of the kept hashes. Each meeting is then extended word by word, which
settles whether a whole window is shared and how far.

Items with fewer words than a window are looked for as a whole.

Before the join, a filter of fixed size drops the documents' hashes that no item
has. Null texts have no words. Items without an id count for the hit words
but are not listed. Repeated rows are judged each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.filters import hash_filter, may_hold
from tillroll.llm.texts import blocks, read_table
from tillroll.llm.words import ALPHANUMERIC, Words, mix
from tillroll.sources.storage import new_location, write_parquet

_PRINT = pa.struct([("hash", pa.int64()), ("first", pa.int64()), ("words", pa.list_(pa.string()))])
_PRINTS = "array<struct<hash: long, first: long, words: array<string>>>"


def _kept(words: Words, window: int, gram: int) -> np.ndarray:
    """First words of the runs that are the least of some window."""
    runs = words.grams(gram)
    count = len(words.hashes) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    least, at = runs[:count].copy(), np.arange(count)
    for ahead in range(1, window - gram + 1):
        here = runs[ahead : ahead + count]
        less = here < least
        least[less] = here[less]
        at[less] = np.flatnonzero(less) + ahead
    text = np.searchsorted(words.first, np.arange(count), "right")
    whole = words.first[text] >= np.arange(count) + window  # the window ends before the next text
    return np.unique(at[whole])


def _prints(words: Words, texts: int, window: int, gram: int, lengths: list[int], held: np.ndarray | None) -> list[list[dict]]:
    """For each text, its kept hashes with the words around them, and those of whole short items.

    Without ``held``, the text is an item: short ones yield one print, of all their words.
    """
    found: list[list[dict]] = [[] for _ in range(texts)]

    def add(at: np.ndarray, hashes: np.ndarray, before: int, size: int) -> None:
        if held is not None:
            some = may_hold(held, hashes)
            at, hashes = at[some], hashes[some]
        text = np.searchsorted(words.first, at, "right") - 1
        for i, t, h in zip(at.tolist(), text.tolist(), hashes.view(np.int64).tolist(), strict=True):
            low, high = int(words.first[t]), int(words.first[t + 1])
            near = [words[j] if low <= j < high else None for j in range(i - before, i - before + size)]
            found[t].append({"hash": h, "first": i - before - low, "words": near})

    kept = _kept(words, window, gram)
    add(kept, words.grams(gram)[kept], window - gram, 2 * window - gram)
    for size in lengths:
        hashes = mix(words.grams(size) + np.uint64(size))
        at = np.arange(len(hashes))
        text = np.searchsorted(words.first, at, "right")
        fits = words.first[text] >= at + size
        if held is None:
            fits &= (words.first[text - 1] == at) & (words.first[text] == at + size)
        add(at[fits], hashes[fits], 0, size)
    return found


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """How much of each document stands in ``benchmark`` (item_id, text).

    Returns ``documents``' columns doc_id and text's findings: n_words, n_hit (words in
    shared windows), spans (first word and end of each shared run) and items (ids of
    the items they come from, as strings, in order), one row per input row.
    """
    spark = documents.sparkSession

    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words.of(batch.column("text"), ALPHANUMERIC)
            found = _prints(words, batch.num_rows, window, gram, list(range(1, window)), None)
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(_PRINT)), pa.array(np.diff(words.first))], ["item_id", "prints", "n_words"])

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(of_items, f"item_id string, prints {_PRINTS}, n_words long")
    items = write_parquet(items.select("item_id", "n_words", F.explode("prints").alias("p")).select("item_id", "n_words", "p.hash", "p.words"), new_location(spark, "item_prints"))
    lengths = sorted(r[0] for r in items.filter(F.col("n_words") < window).select("n_words").distinct().collect())
    shared = hash_filter(items, "hash")

    def of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            words = Words.of(batch.column("text"), ALPHANUMERIC)
            found = _prints(words, batch.num_rows, window, gram, lengths, shared.value)
            rows = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(found, pa.list_(_PRINT))], ["row", "doc_id", "n_words", "prints"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    scanned = documents.select("doc_id", F.col("text").cast("string")).mapInArrow(of_documents, f"row long, doc_id {kind}, n_words long, prints {_PRINTS}")
    scanned = write_parquet(scanned, new_location(spark, "document_prints"))
    prints = scanned.select("row", F.explode("prints").alias("p")).select("row", "p.hash", "p.first", F.col("p.words").alias("own"))
    met = prints.join(items.withColumnRenamed("words", "other"), "hash")
    # Extension: of the windows around the met hash, those whose words are all equal; they follow each other.
    last = f"size(own) - least({window}, size(own))"
    equal = F.expr(
        f"filter(sequence(0, {last}), i -> size(own) = size(other) and slice(own, i + 1, {window}) = slice(other, i + 1, {window})"
        f" and not exists(slice(own, i + 1, {window}), w -> w is null))"
    )
    hits = met.withColumn("at", equal).filter("size(at) > 0")
    hits = hits.select(
        "row", "item_id", F.struct((F.col("first") + F.col("at")[0]).alias("start"), F.expr(f"first + element_at(at, -1) + least({window}, size(own))").alias("end")).alias("span")
    )
    by_row = hits.groupBy("row").agg(F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
    covered = F.expr(
        "aggregate(spans, struct(0L as n, 0L as upto), (s, x) -> struct(s.n + greatest(0L, x.end - greatest(x.start, s.upto)) as n, greatest(s.upto, x.end) as upto), s -> s.n)"
    )
    found = by_row.select("row", covered.alias("n_hit"), "spans", "items")
    return scanned.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """What every document of a folder shares with its ``benchmark`` items, in windows of ten words."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
