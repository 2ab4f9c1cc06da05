"""Short codes for vectors: each of a vector's parts by its nearest codebook entry, learnt with ball k-means.

A vector's components become whole numbers of 1/STEPS, and the vector is cut into
PARTS equal parts. Each place has a codebook of up to ENTRIES entries, which start
as the parts of the vectors with the smallest ids. A round assigns every part to the
nearest entry of its place, and then moves each entry to the mean of its parts.

Parts keep their entry from round to round, which saves most comparisons. The parts
of an entry lie in a ball around it. Another entry can be nearer to one of them only
if it lies within twice the ball's radius; such entries are the ball's neighbours.
Parts closer to their entry than half way to the nearest neighbour form the stable core
and aren't compared at all. Around it lie rings, one from each neighbour's half way to the
next one's, and a part is compared with the neighbours up to its ring only.

All distances are squared and in whole numbers, so the codes don't depend on how the
rows are spread. Ties go to the entry with the lower number; an entry without parts
stays where it is. Only codebooks and the sums by entry reach the driver.

Left out are vectors that are null or empty, that hold a null or a number that isn't finite
or is too large (LARGEST), or whose length differs from that of the vector with the smallest
id. Ids may repeat; equal ids are put in order by their vectors. A null label is a label.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import read_table, spread
from tillroll.sources.storage import new_location, write_parquet

PARTS = 16
ENTRIES = 64
ROUNDS = 2
STEPS = 256
#: Size from which on a component is too large: squared distances and the sums of all vectors fit 64 bits below it.
LARGEST = 65_536
#: Vectors compared at once.
BLOCK = 4096


def nearest(parts: np.ndarray, entries: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for every row of ``parts`` and its squared distance; ``held`` is the entry each had."""
    apart = ((entries[:, None] - entries) ** 2).sum(2)
    order = np.argsort(apart, 1, kind="stable")
    steps = np.take_along_axis(apart, order, 1)
    own = ((parts - entries[held]) ** 2).sum(1)
    best, least = held.copy(), own.copy()
    if len(entries) == 1 or not len(parts):
        return best, least
    radius = np.full(len(entries), -1)
    np.maximum.at(radius, held, own)
    neighbours = int((steps <= 4 * radius[:, None]).sum(1).max())
    outside = np.flatnonzero(4 * own >= steps[held, 1])  # of the stable cores
    if not len(outside):
        return best, least
    ring = (steps[held[outside], :neighbours] <= 4 * own[outside, None]).sum(1)
    starts = np.cumsum(ring) - ring
    part = np.repeat(outside, ring)
    entry = order[held[part], spread(np.zeros(len(ring), np.int64), ring)]
    distance = ((parts[part] - entries[entry]) ** 2).sum(1)
    least[outside] = np.minimum.reduceat(distance, starts)
    best[outside] = np.minimum.reduceat(np.where(distance == least[part], entry, len(entries)), starts)
    return best, least


def _numbers(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, length)


def _assigned(books: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, _, width = books.shape
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(at, BLOCK)
            numbers = _numbers(batch.column("numbers"), places * width)
            held = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, places).astype(np.int64)
            code, error = np.zeros((len(numbers), places), np.uint8), np.zeros(len(numbers), np.int64)
            for p, entries in enumerate(books):
                code[:, p], distance = nearest(numbers[:, p * width : (p + 1) * width], entries, held[:, p])
                error += distance
            columns = [batch.column("vec_id"), batch.column("label"), batch.column("numbers"), pa.array([row.tobytes() for row in code], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "numbers", "code", "error"])


def _summed(shape: tuple[int, int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a task's parts by entry, place after place; behind an entry's components comes the number of its parts."""
    places, entries, width = shape
    sums = np.zeros((places, entries, width + 1), np.int64)
    for batch in batches:
        numbers = _numbers(batch.column("numbers"), places * width)
        code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, places)
        for p in range(places):
            np.add.at(sums[p], code[:, p], np.pad(numbers[:, p * width : (p + 1) * width], ((0, 0), (0, 1)), constant_values=1))
    some = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums.ravel()[some])], ["cell", "total"])


def _moved(books: np.ndarray, coded: DataFrame) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down."""
    places, entries, width = books.shape
    totals = coded.select("numbers", "code").mapInArrow(lambda b: _summed(books.shape, b), "cell long, total long")
    sums = np.zeros(places * entries * (width + 1), np.int64)
    for cell, total in totals.groupBy("cell").agg(F.sum("total")).collect():  # one row for each component of the codebooks
        sums[cell] = total
    sums = sums.reshape(places, entries, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books)


def code_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[np.ndarray, DataFrame]:
    """Codebooks, and for each usable row of ``embeddings`` (vec_id, embedding, label): vec_id, label, code, error.

    Codebooks are whole numbers by part, entry and component. ``code`` has a byte for each
    part, ``error`` is the squared distance between the vector and what the code stands for.
    The vectors' length must be a multiple of ``parts``; ``entries`` is 256 at most.
    """
    spark = embeddings.sparkSession
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))  # NaN is larger than any number
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    kept = embeddings.filter((F.size("embedding") > 0) & fits).select("vec_id", "label", scaled.alias("numbers"))
    first = [r.numbers for r in kept.orderBy("vec_id", "numbers").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    books = np.array([v for v in first if len(v) == length], np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1)
    coded = kept.filter(F.size("numbers") == length).withColumn("code", F.lit(bytes(parts)))
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, label {embeddings.schema['label'].dataType.simpleString()}, numbers array<int>, code binary, error long"

    def assign(rows: DataFrame, to: np.ndarray) -> DataFrame:
        return write_parquet(rows.mapInArrow(lambda b: _assigned(to, b), schema), new_location(spark, "vector_codes"))

    for _ in range(rounds if first else 0):
        coded = assign(coded, books)
        books = _moved(books, coded)
    return books, assign(coded, books).drop("numbers")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code all ``embeddings`` of a folder, with the error of every vector and of all that share its label."""
    books, coded = code_vectors(read_table(spark, folder, "embeddings"))
    listed = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # written, the table shows its size, and a small one isn't shuffled for
    by_label = write_parquet(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), new_location(spark, "label_errors"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(listed).alias("codebooks_sha256"))
