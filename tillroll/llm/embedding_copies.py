"""Near copies among embeddings: an epsilon grid order join on cosine similarity.

On unit vectors, a cosine of at least ``least`` is a distance of at most epsilon.
The vectors are turned so that the directions in which they differ most come
first, and sorted by the grid cells, epsilon wide, of the leading ones. So near
vectors stand near each other in long stretches of the sequence, and a stretch
has a small box around it. The join starts with the whole sequence against itself,
splits both intervals of a pair into FANOUT parts, and drops pairs of parts whose
boxes are farther apart than epsilon, down to blocks of BLOCK vectors. Only the
blocks that remain are multiplied, in double precision.

Only vectors with equal labels are compared. A vector that is null, zero or holds
a null or a number that isn't finite, or whose label is null, links with
nothing; neither do vectors of different lengths. Equal vectors are joined once
and counted as often as they occur.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.components import components
from tillroll.llm.texts import read_table
from tillroll.sources.storage import new_location, write_parquet

#: Vectors in a block, the smallest interval of the sequence.
BLOCK = 1024
FANOUT = 8
#: Leading directions that order the sequence and bound its boxes.
LEADING = 4


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # lengths neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's bytes and key; both null if it can't link."""
    for batch in batches:
        raw, keys, lengths = [], [], []
        for vector, label in zip(batch.column("embedding"), batch.column("label").to_pylist(), strict=True):
            values = vector.values
            own = None
            if label is not None and values is not None and len(values) and not values.null_count:
                own = values.to_numpy(zero_copy_only=False).astype(np.float64)
                own = own.tobytes() if np.isfinite(own).all() and own.any() else None
            raw.append(own)
            lengths.append(len(own) // 8 if own else None)
            keys.append(hashlib.blake2b(own + repr(label).encode(), digest_size=16).digest() if own else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(lengths, pa.int32()), pa.array(keys, pa.binary()), pa.array(raw, pa.binary())], ["vec_id", "label", "dims", "key", "vector"]
        )


def _matrix(column: pa.Array | list, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist() if isinstance(column, pa.Array) else column), np.float64).reshape(-1, dims)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector length, the sum of the unit vectors' outer products in this task."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for dims in batch.column("dims").unique().to_pylist():
            unit = _unit(_matrix(batch.filter(pa.compute.equal(batch.column("dims"), dims)).column("vector"), dims))
            sums[dims] = sums.get(dims, 0) + unit.T @ unit
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["dims", "products"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            sums[row["dims"]] = sums.get(row["dims"], 0) + np.frombuffer(row["products"])
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["dims", "products"])


def _directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the leading principal directions over all vectors."""
    schema = "dims int, products binary"
    rows = vectors.select("dims", "vector").mapInArrow(_products, schema).repartition(8).mapInArrow(_added, schema).collect()
    sums: dict[int, np.ndarray] = {}
    for row in rows:
        sums[row.dims] = sums.get(row.dims, 0) + np.frombuffer(row.products).reshape(row.dims, row.dims)
    return {dims: np.linalg.eigh(total)[1][:, ::-1][:, :LEADING] for dims, total in sums.items()}


def _placed(turned: dict[int, np.ndarray], epsilon: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the coordinates in the leading directions and their grid cells."""
    for batch in batches:
        at = np.zeros((batch.num_rows, LEADING))
        dims = batch.column("dims").to_numpy()
        for d in np.unique(dims):
            same = np.flatnonzero(dims == d)
            own = _unit(_matrix(batch.column("vector").take(pa.array(same)), int(d))) @ turned[int(d)]
            at[same, : own.shape[1]] = own
        cells = np.floor(at / epsilon).astype(np.int32)
        for name, values in (("cells", cells), ("at", at)):
            batch = batch.append_column(name, pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), LEADING).cast(pa.list_(pa.array(values.ravel()).type)))
        yield batch


_BLOCK_SCHEMA = "part int, seq long, label string, dims int, ids array<long>, copies array<long>, vectors binary, low array<double>, high array<double>"


def _blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the sorted sequence into blocks of one label."""
    part, seq, rows = TaskContext.get().partitionId(), 0, []

    def block() -> pa.RecordBatch:
        at = np.array([r["at"] for r in rows])
        values = [part, seq, rows[0]["label"], rows[0]["dims"], [r["vec_id"] for r in rows], [r["copies"] for r in rows], b"".join(r["vector"] for r in rows), at.min(0).tolist(), at.max(0).tolist()]
        kinds = [pa.int32(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], [c.split()[0] for c in _BLOCK_SCHEMA.split(", ")])

    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            for row in batch.slice(at, BLOCK).to_pylist():
                if rows and (len(rows) == BLOCK or (rows[0]["label"], rows[0]["dims"]) != (row["label"], row["dims"])):
                    yield block()
                    seq, rows = seq + 1, []
                rows.append(row)
    if rows:
        yield block()


def _near(epsilon: float) -> Column:
    """Whether the boxes of two intervals are at most epsilon apart."""
    gaps = [F.greatest(F.lit(0.0), F.col("low")[i] - F.col("high2")[i], F.col("low2")[i] - F.col("high")[i]) for i in range(LEADING)]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= epsilon * epsilon


def _interval_pairs(boxes: DataFrame, count: int, epsilon: float) -> DataFrame:
    """Pairs of blocks (i <= i2) that may hold near vectors, by recursion from the whole sequence down."""
    spark = boxes.sparkSession
    group = ["label", "dims"]
    pairs = None
    for level in range(max(1, math.ceil(math.log(max(count, 2), FANOUT))), -1, -1):
        width = FANOUT**level
        corner = [F.array(*(f(F.col(c)[i]) for i in range(LEADING))).alias(c) for f, c in ((F.min, "low"), (F.max, "high"))]
        own = boxes.groupBy(*group, F.expr(f"i div {width}").alias("i")).agg(*corner).withColumn("up", F.expr(f"i div {FANOUT}"))
        other = own.select(*group, *(F.col(c).alias(f"{c}2") for c in ("i", "low", "high", "up")))
        if pairs is None:
            pairs = own.join(other, group)  # a label has one interval here
        else:
            pairs = pairs.join(own, [*group, "up"]).join(other, [*group, "up2"])
        pairs = pairs.filter((F.col("i") <= F.col("i2")) & _near(epsilon)).select(*group, F.col("i").alias("up"), F.col("i2").alias("up2"))
        pairs = write_parquet(pairs, new_location(spark, "intervals"))
    return pairs.select(F.col("up").alias("i"), F.col("up2").alias("i2"))


def _multiplied(least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a pair of blocks: how many vectors each one links with, and links that connect the linked ones."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            one, two = _unit(_matrix([row["vectors"]], row["dims"])), _unit(_matrix([row["vectors2"]], row["dims"]))
            linked = one @ two.T >= least
            same = row["i"] == row["i2"]
            if same:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            ids, ids2 = np.array(row["ids"]), np.array(row["ids2"])
            counts = [(ids, linked @ np.array(row["copies2"]))] + ([] if same else [(ids2, np.array(row["copies"]) @ linked)])
            # the least place that links lead to, for the rows and the columns of the matrix
            of_row, of_column = np.arange(len(ids)), np.full(len(ids2), len(ids))
            while True:
                of_column = np.minimum(of_column, np.where(linked, of_row[:, None], len(ids)).min(0))
                new = np.minimum(of_row, np.where(linked, of_column, len(ids)).min(1))
                if (new == of_row).all():
                    break
                of_row = new
            hit, hit2 = of_row != np.arange(len(ids)), of_column < len(ids)
            a = np.concatenate([ids[hit], ids2[hit2]])
            b = np.concatenate([ids[of_row[hit]], ids[of_column[hit2]]])
            who, n = (np.concatenate(x) for x in zip(*counts, strict=True))
            some = n > 0
            yield pa.RecordBatch.from_arrays([pa.array(who[some]), pa.nulls(int(some.sum()), pa.int64()), pa.array(n[some])], ["a", "b", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "n"])


def link_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """For each row of ``embeddings`` (vec_id, embedding, label): vec_id, n_links, component_id.

    ``n_links`` counts the other vectors with a cosine of at least ``least``, which
    must be positive; ``component_id`` is the smallest vec_id that links lead to.
    """
    spark = embeddings.sparkSession
    epsilon = math.sqrt(2 - 2 * least) + 1e-9
    read = embeddings.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string"))
    rows = write_parquet(read.mapInArrow(_usable, "vec_id long, label string, dims int, key binary, vector binary"), new_location(spark, "vectors"))
    groups = rows.filter("key is not null").groupBy("key")
    classes = groups.agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("label", "dims", "vector")))
    classes = write_parquet(classes, new_location(spark, "distinct_vectors"))

    turned = _directions(classes)
    fields = "key binary, vec_id long, copies long, label string, dims int, vector binary, cells array<int>, at array<double>"
    placed = classes.mapInArrow(lambda b: _placed(turned, epsilon, b), fields)
    order = ["label", "dims", "cells", "vec_id"]
    blocks = write_parquet(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocked, _BLOCK_SCHEMA), new_location(spark, "vector_blocks"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each partition written
    before = blocks.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    blocks = blocks.join(F.broadcast(before), "part").withColumn("i", F.col("before") + F.col("seq"))
    pairs = _interval_pairs(blocks.select("label", "dims", "i", "low", "high"), blocks.count(), epsilon)
    one = blocks.select("i", "dims", "ids", "copies", "vectors")
    two = blocks.select(*(F.col(c).alias(f"{c}2") for c in ("i", "ids", "copies", "vectors")))
    met = pairs.join(one, "i").join(two, "i2")
    found = write_parquet(met.repartition("i", "i2").mapInArrow(lambda b: _multiplied(least, b), "a long, b long, n long"), new_location(spark, "vector_links"))

    counts = found.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    linked = components(found.filter("b is not null").select("a", "b"))
    classes = classes.select("key", F.col("vec_id").alias("node"), "copies").join(counts, "node", "left").join(linked, "node", "left")
    known = classes.select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("component"))
    joined = rows.select("vec_id", "key").join(known, "key", "left")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all ``embeddings`` of a folder, and which vector of each group to keep."""
    found = link_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
