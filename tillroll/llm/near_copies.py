"""Documents that share most of their word runs: an exact similarity join on Jaccard.

A document's set holds its distinct runs of ``size`` words (shingles). Two
documents link when the sets' intersection is at least ``percent`` of their
union. No link is missed and none is guessed:

1. Documents with equal sets form a class and are handled as one from here on.
2. Order all shingles by the number of sets that have them. Two linked sets then
   share one of the rarest shingles of each, as many as may be missing from the
   other and one more. Sets that share one of these get into a cluster; all others are never
   compared. Passages that many documents share come last in the order, so they
   bring no documents together that have little else in common.
3. The sets of a cluster are dealt into blocks by size band. Tiles of two blocks,
   of the same band or neighbouring ones, are compared in tasks of their own.
   Bitmaps of hashed shingles bound the overlap from above by counting bits; what
   passes is settled by intersecting the sorted arrays.
4. A tile gives out the links that hold its documents together, not every pair.

A document with fewer words than ``size`` has one shingle, all its words. One
without words or text has none and is linked with nothing. Hashes have 64 bits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import components
from tillroll.llm.filters import hash_filter, may_hold, row_id
from tillroll.llm.texts import BLOCK_BYTES, blocks, read_table
from tillroll.llm.words import UNSPACED, Words, mix
from tillroll.sources.storage import new_location, write_parquet

#: Documents in a block of a tile.
BLOCK_DOCUMENTS = 256
BITMAP_WORDS = 16
#: Shingles in a bucket, which one task counts at once.
KEYS_HELD = 2_000_000
#: A shingle that one in so many sets of a block has may be one of the most frequent of all.
FEW = 64


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words = Words.of(texts, UNSPACED)
    runs = words.grams(size)
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - first >= size:
            yield np.unique(runs[first : end - size + 1])
        elif end > first:
            whole = np.uint64(end - first)
            for h in words.hashes[first:end]:
                whole = mix(np.array([whole], np.uint64) + h)[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


@lru_cache(maxsize=8)
def size_bands(percent: int) -> np.ndarray:
    """Largest set size of each band; linked sets lie in one band or in neighbouring ones."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append((tops[-1] + 1) * 100 // percent)
    return np.array(tops)


def _identity(hashes: np.ndarray) -> int:
    return int(np.sum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64).view(np.int64))


def _often(sets: list[np.ndarray]) -> tuple[bytes | None, bytes | None]:
    """Shingles that at least one in FEW of a block's sets has, and how many have each."""
    if len(sets) < 4:
        return None, None
    hashes, counts = np.unique(np.concatenate(sets), return_counts=True)
    often = counts >= max(4, len(sets) / FEW)
    return hashes[often].tobytes(), counts[often].astype(np.int64).tobytes()


_SIZES = "n_shingles long, set_id long, often binary, counts binary"


def _sizes(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and identity of every text's set; a block's first row also has the shingles that are frequent there."""
    for batch in blocks(batches):
        sets = list(shingle_sets(batch.column("text"), size))
        own = [_identity(s) if len(s) else None for s in sets]
        often, counts = _often([s for i, s in dict(zip(own, sets, strict=True)).items() if i is not None])
        rest = [None] * (len(sets) - 1)
        columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(own, pa.int64()), pa.array([often, *rest], pa.binary()), pa.array([counts, *rest], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_id"), *columns], ["doc_id", "row_id", *(c.split()[0] for c in _SIZES.split(", "))])


def _frequent(sizes: DataFrame, sets: int) -> np.ndarray:
    """The shingles that very many of all sets have, the rarest of them first.

    At most 2 * FEW for each shingle of an average set, however large the corpus is.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for often, counts in zip(batch.column("often"), batch.column("counts"), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(c.as_buffer(), np.int64)) for c in (often, counts)], ["shingle", "n"])

    found = sizes.filter("often is not null").select("often", "counts").mapInArrow(listed, "shingle long, n long")
    found = found.groupBy("shingle").agg(F.sum("n").alias("n")).filter(F.col("n") * 2 * FEW >= sets)
    return found.orderBy("n", "shingle").toArrow().column("shingle").to_numpy().view(np.uint64)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _read(row: dict, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(row[name] or b"", kind) for name, kind in kinds.items()]


_KEYS = "bucket int, block binary, keys binary, places binary"
#: What one row of each block has for all its sets: ids, how many keys each can leave out, and frequent shingles to compare by.
_TABLE = "ids binary, spare binary, common binary, common_places binary"


def _occurrences(size: int, percent: int, buckets: int, elected, frequent, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of all sets, by bucket: half a hash each, and the place of its set in the block.

    Bucket and half hash are a shingle's key. Frequent shingles stay behind, as they come last in the order.
    """
    ranks = np.argsort(frequent.value)
    known = frequent.value[ranks]
    for batch in blocks(batches, size=2 * BLOCK_BYTES):
        batch = batch.filter(pa.array(may_hold(elected.value, batch.column("row_id").to_numpy())))
        sets: dict[int, np.ndarray] = {}
        for part in blocks(iter([batch])):
            sets.update((_identity(s), s) for s in shingle_sets(part.column("text"), size) if len(s))
        if not sets:
            continue
        ids, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()])
        hashes, place = np.concatenate(list(sets.values())), np.repeat(np.arange(len(ids), dtype=np.uint32), sizes)
        spare = -(-percent * sizes // 100) - 1

        at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
        common = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        rank, common_place, shingles = ranks[at[common]] if len(known) else at[common], place[common], hashes[common]
        order = np.lexsort((rank, common_place))
        first = np.concatenate(([0], np.cumsum(np.bincount(common_place, minlength=len(ids)))))
        kept = np.arange(len(order)) - first[common_place[order]] < (np.diff(first) - spare)[common_place[order]]
        shingles, common_place = shingles[order][kept], common_place[order][kept]
        spare = np.maximum(spare - np.diff(first), 0)

        hashes, place = hashes[~common], place[~common]
        bucket = (hashes % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bucket, half, place = bucket[order], (hashes[order] >> np.uint64(32)).astype(np.uint32), place[order]
        one = _starts(bucket, place, half) if len(half) else np.zeros(0, np.int64)  # shingles of a set with the same key count as one
        spare -= np.bincount(place, minlength=len(ids)) - np.bincount(place[one], minlength=len(ids))
        bucket, half, place = bucket[one], half[one], place[one]

        block = uuid.uuid4().bytes
        has = _starts(bucket) if len(bucket) else np.zeros(0, np.int64)
        rows = [(int(bucket[a]), block, half[a:b].tobytes(), place[a:b].astype(np.uint16 if len(ids) <= 1 << 16 else np.uint32).tobytes()) for a, b in zip(has, [*has[1:], len(bucket)], strict=True)]
        rows = rows or [(0, block, b"", b"")]
        table = [ids.tobytes(), spare.astype(np.int64).tobytes(), shingles.tobytes(), common_place.tobytes()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 3), strict=True)]
        columns += [pa.array([t] + [None] * (len(rows) - 1), pa.binary()) for t in table]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in f"{_KEYS}, {_TABLE}".split(", ")])


def _grouped(column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows that are equal in ``column``, by which they come sorted."""
    rows: list[dict] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            for row in batch.slice(at, 100).to_pylist():
                if rows and rows[0][column] != row[column]:
                    yield rows
                    rows = []
                rows.append(row)
    if rows:
        yield rows


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only the keys that several sets have, with the size of that number; a bucket at a time."""
    names = [c.split()[0] for c in f"{_KEYS}, classes binary, {_TABLE}".split(", ")]
    for rows in _grouped("bucket", batches):
        keys = [np.frombuffer(r["keys"], np.uint32) for r in rows]
        key, ends = np.concatenate(keys), np.cumsum([len(k) for k in keys])
        order = np.argsort(key)
        starts = _starts(key[order]) if len(key) else np.zeros(0, np.int64)
        counts = np.diff(np.append(starts, len(key)))
        number = np.empty(len(key), np.int64)
        number[order] = np.repeat(counts, counts)
        classes = (8 * np.log2(np.maximum(number, 1))).astype(np.uint8)
        for row, half, end in zip(rows, keys, ends, strict=True):
            own = slice(end - len(half), end)
            several = number[own] > 1
            if several.any() or row["ids"] is not None:
                places = np.frombuffer(row["places"], f"u{len(row['places']) // max(1, len(half)) or 2}")
                row |= {"keys": half[several].tobytes(), "places": places[several].astype(np.uint32).tobytes(), "classes": classes[own][several].tobytes()}
                yield pa.RecordBatch.from_arrays([pa.array([row[n]], pa.int32() if n == "bucket" else pa.binary()) for n in names], names)


def _rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's shared keys without the most frequent ones that it can leave out; a block at a time."""
    for rows in _grouped("block", batches):
        (table,) = (r for r in rows if r["ids"] is not None)
        ids, spare, common, common_place = _read(table, ids=np.int64, spare=np.int64, common=np.int64, common_places=np.uint32)
        parts = [(*_read(r, keys=np.uint32, places=np.uint32, classes=np.uint8), r["bucket"]) for r in rows]
        key = np.concatenate([half.astype(np.uint64) | np.uint64(bucket << 32) for half, _, _, bucket in parts])
        place, number = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
        order = np.lexsort((key, number, place))
        key, place = key[order], place[order]
        ends = np.cumsum(np.bincount(place, minlength=len(ids)))
        kept = ends[place] - np.arange(len(place)) > spare[place]
        columns = [np.concatenate([mix(key[kept]).view(np.int64), common]), ids[np.concatenate([place[kept], common_place])]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "set_id"])


def candidate_links(texts: DataFrame, sizes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between sets that hold together all sets with a rare shingle in common.

    ``sizes`` has what :func:`_sizes` found for ``texts``. How many sets have a shingle is
    counted exactly, so the order stays as sharp in a large corpus as in a small one. Only
    the shingles that a good part of all sets has, which would fill one task, are counted
    by block and come last. A task holds one bucket of shingles, or those of one block of texts.
    """
    spark = texts.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # of equal sets one is enough; where the filter lets more pass, they count as neighbours of themselves
    classes = sizes.filter("set_id is not null").groupBy("set_id").agg(F.min("row_id").alias("row_id"), F.max("n_shingles").alias("n"))
    classes = write_parquet(classes, new_location(spark, "set_classes"))
    sets, shingles = classes.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    elected, frequent = hash_filter(classes, "row_id"), spark.sparkContext.broadcast(_frequent(sizes, sets))
    buckets = max(2 * partitions, shingles // KEYS_HELD)
    found = texts.select("row_id", "text").mapInArrow(lambda b: _occurrences(size, percent, buckets, elected, frequent, b), f"{_KEYS}, {_TABLE}")
    shared = found.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(_shared, f"{_KEYS}, classes binary, {_TABLE}")
    rare = shared.repartition(partitions, "block").sortWithinPartitions("block").mapInArrow(_rarest, "key long, set_id long")
    rare = write_parquet(rare, new_location(spark, "rare_shingles"))
    least = rare.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).filter("a < b").select("key", "a")
    return rare.join(least, "key").filter("set_id > a").select("a", F.col("set_id").alias("b")).distinct()


def _held_sets(size: int, held, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        found = [(own, s) for s in shingle_sets(batch.column("text"), size) if len(s) and may_hold(held.value, np.array([own := _identity(s)]))[0]]
        first = dict(found)
        yield pa.RecordBatch.from_arrays([pa.array(list(first), pa.int64()), pa.array([s.tobytes() for s in first.values()], pa.binary())], ["set_id", "hashes"])


def links_within(ids: list[int], sets: list[np.ndarray], percent: int, split: int | None = None) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a tile.

    With ``split``, only those between the sets before and from that position on.
    """
    sizes = np.array([len(s) for s in sets])
    bitmap = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    for i, s in enumerate(sets):
        np.bitwise_xor.at(bitmap[i], (s >> np.uint64(6)) % np.uint64(BITMAP_WORDS), np.uint64(1) << (s & np.uint64(63)))
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in range(len(sets) if split is None else split):
        rest = slice(i + 1 if split is None else split, None)
        differ = np.bitwise_count(bitmap[rest] ^ bitmap[i]).sum(1, dtype=np.int64)
        both = sizes[rest] + sizes[i]
        bound = np.minimum((both - differ) // 2, np.minimum(sizes[rest], sizes[i]))
        for j in (np.flatnonzero(bound * (100 + percent) >= percent * both) + rest.start).tolist():
            if find(i) != find(j):
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    root[find(j)] = find(i)
                    links.append((ids[i], ids[j]))
    return links


def _compared(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares tile after tile; the rows come sorted by tile."""

    def result(rows: list[dict]) -> pa.RecordBatch:
        rows.sort(key=lambda r: r["side"])
        one = rows[0]["tile"][:2] == rows[0]["tile"][2:]
        split = None if one else sum(r["side"] == 0 for r in rows)
        links = links_within([r["set_id"] for r in rows], [np.frombuffer(r["hashes"], np.uint64) for r in rows], percent, split)
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    rows: list[dict] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            for row in batch.slice(at, 100).to_pylist():
                row["tile"] = (row["band"], row["block"], row["band2"], row["block2"])
                if rows and (rows[0]["cluster"], rows[0]["tile"]) != (row["cluster"], row["tile"]):
                    yield result(rows)
                    rows = []
                rows.append(row)
    if rows:
        yield result(rows)


def link_near_copies(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links lead to from the document,
    its own included. A doc_id can be of any type that has an order.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("string")).withColumn("row_id", row_id())
    kind = documents.schema["doc_id"].dataType.simpleString()
    sizes = texts.mapInArrow(lambda b: _sizes(size, b), f"doc_id {kind}, row_id long, {_SIZES}")
    sizes = write_parquet(sizes, new_location(spark, "shingle_sets"))

    clusters = write_parquet(components(candidate_links(texts, sizes, size, percent)).withColumnRenamed("node", "set_id"), new_location(spark, "clusters"))

    tops = size_bands(percent).tolist()
    band = F.expr(f"size(filter(array({', '.join(f'{t}L' for t in tops)}), t -> t < n))")
    lengths = sizes.filter("set_id is not null").groupBy("set_id").agg(F.max("n_shingles").alias("n"))
    dealt = lengths.join(clusters, "set_id").select("set_id", F.col("component").alias("cluster"), band.alias("band"))
    counts = dealt.groupBy("cluster", "band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).cast("int").alias("n"))
    counts = write_parquet(counts, new_location(spark, "blocks"))
    dealt = dealt.join(counts, ["cluster", "band"]).withColumn("block", F.expr("cast(pmod(xxhash64(set_id), n) as int)")).drop("n")
    # each block with itself, the later blocks of its band and those of the next band
    one = counts.select("cluster", "band", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block"))
    two = one.select("cluster", F.col("band").alias("band2"), F.col("block").alias("block2"))
    near_bands = two.withColumn("band", F.explode(F.array("band2", F.col("band2") - 1)))
    tiles = one.join(near_bands, ["cluster", "band"]).filter("band2 > band or block2 >= block")
    sides = tiles.withColumn("side", F.explode(F.expr("if(band = band2 and block = block2, array(0), array(0, 1))")))
    sides = sides.withColumns({"_band": F.expr("if(side = 0, band, band2)"), "_block": F.expr("if(side = 0, block, block2)")})
    order = ["cluster", "band", "block", "band2", "block2"]
    placed = dealt.select("cluster", F.col("band").alias("_band"), F.col("block").alias("_block"), "set_id").join(sides, ["cluster", "_band", "_block"])
    placed = write_parquet(placed.select(*order, "side", "set_id"), new_location(spark, "tiles"))
    # a tile needs a set on either side, or two in its only block; the others' shingles aren't fetched
    full = placed.groupBy(*order).agg(F.count(F.lit(1)).alias("n"), F.min("side").alias("low"), F.max("side").alias("high"))
    full = full.filter("if(band = band2 and block = block2, n > 1, low < high)").select(*order)
    placed = write_parquet(placed.join(full, order), new_location(spark, "full_tiles"))
    held = hash_filter(placed, "set_id")
    sets = texts.select("text").mapInArrow(lambda b: _held_sets(size, held, b), "set_id long, hashes binary")
    rows = sets.groupBy("set_id").agg(F.first("hashes").alias("hashes")).join(placed, "set_id")
    links = rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(lambda b: _compared(percent, b), "a long, b long")

    # from classes of equal sets to documents
    classes = sizes.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    linked = components(links).withColumnRenamed("node", "set_id").join(classes, "set_id")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    joined = linked.join(least, "component").select("set_id", "component_id")
    classes = classes.join(joined, "set_id", "left").select("set_id", F.coalesce("component_id", "least").alias("component_id"))
    return sizes.join(classes, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among a folder's ``documents``: three-word shingles, at least 90 in 100 of them shared."""
    documents = read_table(spark, folder, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    return link_near_copies(documents, size=3, percent=90)
