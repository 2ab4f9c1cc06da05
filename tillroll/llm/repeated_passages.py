"""Removing byte strings that occur more than once in a corpus, by a distributed suffix sort.

A byte goes if it lies in any string of ``length`` bytes that also starts
somewhere else, in the same text or another. Sorting all suffixes would settle
that, at several hundred times the size of the texts. Here each string has an
anchor: of the runs of half its length that start in its first half, the one with
the least hash. Equal strings have equal anchors at equal places, so only
suffixes at anchors are sorted, one in about fifty, and of those only the ones
that counting doesn't settle.

1. All strings around an anchor share the run there. Count the runs and their surroundings:
   a run that occurs once has no repeated strings, and surroundings that occur twice are
   repeated as a whole. Where a run has different ones, one copy of each is looked at again,
   its strings divided by how far they start before the anchor. Those of a part share a longer
   core, which is counted in the same way.
2. What is left after SPLITS differs only in a few bytes at its ends. Each task sorts
   these suffixes and front-codes them: the length of the prefix shared with the one
   before, and the rest. Equal surroundings are kept once for a task, however many copies
   it has, so the edge of a footer that a third of all texts have takes little room.
3. The sorted runs are exchanged by core and merged with a loser tree. It knows
   how long a prefix each contender shares with the last winner and compares only
   what comes after. The merged order gives the prefixes that neighbours share.
4. In that order, suffixes that share enough lie side by side; with as many equal
   bytes before the anchor, the string occurs twice.

Matches never cross texts. Texts are taken as UTF-8 bytes, null as empty. A text
shorter than ``length`` is kept. Of a string that occurs twice, both copies go.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.filters import hash_filter, may_hold
from tillroll.llm.texts import blocks, flat, read_table
from tillroll.llm.words import mix, prefix_hashes, span_hashes
from tillroll.sources.storage import new_location, write_parquet

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])

#: Low bits of a sort key that hold a position in a batch; the others hold the hash.
_PLACE = np.uint64((1 << 30) - 1)

#: Into how many parts the strings around an anchor are divided, and each part again.
SPLITS = (4, 5)
#: Places of cores that a task merges at once, about half a kilobyte each.
PLACES_HELD = 50_000


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes in the texts, and the prefix sums of their hashes."""
    half = length // 2
    sums = prefix_hashes(data)
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), sums
    starts = np.arange(len(data) - half + 1)
    least = (span_hashes(sums, starts, starts + half) & ~_PLACE) | starts.astype(np.uint64)
    width, reach = 1, length - half + 1  # the leftmost least of ``reach`` neighbours, by doubling
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if reach > width:
        least = np.minimum(least[: width - reach], least[reach - width :])
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(ends) >= length
    np.add.at(inside, ends[:-1][long], 1)
    np.add.at(inside, ends[1:][long] - length + 1, -1)
    whole = np.cumsum(inside[:count], dtype=np.int8) > 0
    chosen = np.zeros(len(data), bool)
    chosen[(least[:count][whole] & _PLACE).astype(np.int64)] = True
    return np.flatnonzero(chosen), sums


def _cores(batch: pa.RecordBatch, length: int, divided: list) -> Iterator[tuple[np.ndarray, ...]]:
    """For each step of dividing, the cores around anchors: place, position, text, key, left, right, context.

    A core stands for the strings that start from ``low`` to ``high`` bytes before the anchor. Its
    key is a hash of what they all share, its context one of all that they cover, which reaches from
    ``left`` before the anchor to ``right`` behind it. Only cores whose place is in ``divided`` are divided.
    """
    data, ends = flat(batch.column("text"))
    at, sums = anchors(data, ends, length)
    text = np.searchsorted(ends, at, "right") - 1
    own = batch.column("text_id").to_numpy().view(np.uint64)
    low, high = np.zeros(len(at), np.int64), np.full(len(at), length - length // 2)
    places = np.zeros(0, np.uint64)
    for step in range(len(divided) + 1):
        if step:
            parts = SPLITS[step - 1]
            some = np.repeat(np.flatnonzero(may_hold(divided[step - 1].value, places)), parts)
            part, count = np.arange(len(some)) % parts, high[some] - low[some] + 1
            at, text = at[some], text[some]
            low, high = low[some] + count * part // parts, low[some] + count * (part + 1) // parts - 1
            fits = np.maximum(low, length - (ends[text + 1] - at)) <= np.minimum(high, at - ends[text])
            at, text, low, high = at[fits], text[fits], low[fits], high[fits]
        left, right = np.minimum(high, at - ends[text]), np.minimum(length - low, ends[text + 1] - at)
        part = (low * 8192 + high).astype(np.uint64)
        keys = mix(span_hashes(sums, at - low, at + length - high) + part)
        places = mix(mix(own[text] + (at - ends[text]).astype(np.uint64)) + part)
        yield places, at, text, keys, left, right, mix(span_hashes(sums, at - left, at + right) + keys + (left * 8192 + right).astype(np.uint64))


def _counted(length: int, divided: list, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cores of the last step, each context once for a block of texts, with one of its places."""
    for batch in blocks(batches):
        *_, (places, _, _, keys, _, _, contexts) = _cores(batch, length, divided)
        _, first, copies = np.unique(contexts, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([*(pa.array(x[first].view(np.int64)) for x in (keys, contexts, places)), pa.array(copies)], ["key", "context", "place", "n"])


def _around(data: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> np.ndarray:
    """``width`` bytes from each start; what lies outside low to high is 0."""
    places = starts[:, None] + np.arange(width)
    out = data[np.clip(places, 0, len(data) - 1)]
    out[(places < low[:, None]) | (places >= high[:, None])] = 0
    return out


def _record(length: int) -> np.dtype:
    half = length // 2
    return np.dtype([("context", "<i8"), ("copies", "<i4"), ("left", "<i4"), ("right", "<i4"), ("shared", "<i4"), ("before", "u1", length - half)])


def _suffixes(length: int, buckets: int, divided: list, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Front-coded sorted suffixes at the anchors of cores that differ after the last step, by bucket."""
    half = length // 2
    for batch in blocks(batches):
        data, _ = flat(batch.column("text"))
        *_, found = _cores(batch, length, divided[:-1])
        some = may_hold(divided[-1].value, found[0])
        _, at, _, keys, left, right, contexts = (x[some] for x in found)
        if not len(at):
            continue
        _, first, copies = np.unique(contexts, return_index=True, return_counts=True)
        at, keys, left, right, contexts = (x[first] for x in (at, keys, left, right, contexts))
        suffixes = _around(data, at, at - left, at + right, length)
        bucket = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((suffixes.view(f"S{length}").ravel(), bucket))
        suffixes, bucket = suffixes[order], bucket[order]
        differ = suffixes[1:] != suffixes[:-1]
        shared = np.zeros(len(at), np.int64)
        shared[1:] = np.where(differ.any(1), differ.argmax(1), length) * (bucket[1:] == bucket[:-1])
        records = np.zeros(len(at), _record(length))
        records["context"], records["copies"], records["left"], records["right"] = contexts[order].view(np.int64), copies[order], left[order], right[order]
        records["shared"] = shared
        records["before"] = _around(data, at - (length - half), at - left, at + right, length - half)[order]
        rest = np.arange(length) >= shared[:, None]
        bounds = np.searchsorted(bucket, np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[b], bounds[b + 1])
            raw = records[own].tobytes() + suffixes[own][rest[own]].tobytes()
            rows.append((int(b), pa.compress(raw, "zstd", asbytes=True), len(raw)))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.int64()), strict=True)], ["bucket", "run", "size"])


def _places(length: int, divided: list, repeated, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the contexts in ``repeated`` stand."""
    for batch in blocks(batches):
        _, ends = flat(batch.column("text"))
        ids = batch.column("text_id").to_numpy()
        for _, at, text, _, left, right, contexts in _cores(batch, length, divided):
            some = may_hold(repeated.value, contexts)
            at, text, left, right, contexts = (x[some] for x in (at, text, left, right, contexts))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (contexts.view(np.int64), ids[text], at - ends[text], left, right)], ["context", "text_id", "place", "left", "right"])


def _unpacked(run: bytes, size: int, length: int) -> tuple[np.ndarray, list[bytes]]:
    raw = pa.decompress(run, size, "zstd", asbytes=True)
    kind = _record(length)
    # the records come first; each says how long its rest is
    records = np.frombuffer(raw, kind, size // kind.itemsize)
    taken = np.arange(1, len(records) + 1) * kind.itemsize + np.cumsum(length - records["shared"].astype(np.int64))
    count = int(np.flatnonzero(taken == size)[0]) + 1
    records, total = records[:count], count * kind.itemsize
    suffixes, last = [], b""
    for shared in records["shared"].tolist():
        last = last[:shared] + raw[total : total + length - shared]
        total += length - shared
        suffixes.append(last)
    return records, suffixes


def merge_runs(runs: list[tuple[list[bytes], list[int]]], length: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of strings of ``length`` bytes with a loser tree.

    A run has its strings and the prefix each shares with the one before. Returns
    (run, position) in merged order, and the prefix each shares with the one before.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    place = [0] * leaves
    known = [0] * leaves  # prefix that a run's next string shares with the last winner
    head: list[bytes | None] = [run[0][0] if run[0] else None for run in runs] + [None] * (leaves - len(runs))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        one, two = head[a], head[b]
        if one is None or two is None:
            return (b, a) if one is None else (a, b)
        if known[a] != known[b]:  # the one that follows the last winner longer comes first
            return (a, b) if known[a] > known[b] else (b, a)
        at = known[a]
        if one == two:
            known[b] = length
            return a, b
        differ = int.from_bytes(one[at:]) ^ int.from_bytes(two[at:])
        common = length - (differ.bit_length() + 7) // 8
        if one[common] < two[common]:
            known[b] = common
            return a, b
        known[a] = common
        return b, a

    losers, winners = [0] * leaves, [*([0] * leaves), *range(leaves)]
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    merged, shared = [], []
    while head[best] is not None:
        merged.append((best, place[best]))
        shared.append(known[best])
        place[best] += 1
        strings, prefixes = runs[best]
        if place[best] < len(strings):
            head[best], known[best] = strings[place[best]], prefixes[place[best]]
        else:
            head[best] = None
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return merged, shared


def _repeats(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges bucket after bucket; the rows come sorted by bucket."""
    runs, last = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if runs and row["bucket"] != last:
                yield _reach(length, runs)
                runs = []
            last = row["bucket"]
            runs.append(_unpacked(row["run"], row["size"], length))
    if runs:
        yield _reach(length, runs)


def _reach(length: int, runs: list[tuple[np.ndarray, list[bytes]]]) -> pa.RecordBatch:
    """For every context with a repeated string: how far the repeated strings reach from the anchor."""
    merged, shared = merge_runs([(strings, records["shared"].tolist()) for records, strings in runs], length)
    first = np.cumsum([0] + [len(records) for records, _ in runs])
    order = np.array([first[run] + place for run, place in merged])
    records = np.concatenate([records for records, _ in runs])[order]
    shared = np.array(shared)
    # equal surroundings from several tasks become one
    _, one, inverse = np.unique(records["context"], return_index=True, return_inverse=True)
    copies = np.bincount(inverse, records["copies"])
    keep = np.zeros(len(records), bool)
    keep[one] = True
    total = np.zeros(len(records))
    total[one] = copies
    left, right, before = records["left"], records["right"], records["before"]
    start, stop = np.full(len(records), length), np.zeros(len(records), np.int64)
    tail = np.zeros(len(records), np.uint64)  # hash of the bytes next before the anchor
    for ahead in range(length - length // 2 + 1):
        if ahead:
            tail = mix(tail + before[:, -ahead].astype(np.uint64) + np.uint64(1))
        fits = np.flatnonzero(keep & (left >= ahead) & (right >= length - ahead))
        group = np.cumsum(shared < length - ahead)[fits]
        both = mix(group.astype(np.uint64) + np.uint64(1 << 40)) ^ tail[fits]  # no tail is made of such a number
        by = np.argsort(both)
        edge = np.flatnonzero(np.concatenate(([True], both[by][1:] != both[by][:-1]))) if len(by) else by
        if not len(by):
            continue
        often = np.empty(len(by), bool)
        often[by] = np.repeat(np.add.reduceat(total[fits][by], edge) > 1, np.diff(np.append(edge, len(by))))
        hit = fits[often]
        start[hit] = np.minimum(start[hit], -ahead)
        stop[hit] = np.maximum(stop[hit], length - ahead)
    hit = np.flatnonzero(stop)
    return pa.RecordBatch.from_arrays([pa.array(records["context"][hit]), pa.array(start[hit]), pa.array(stop[hit])], ["context", "start", "stop"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins overlapping spans and leaves them out of the texts."""
    for batch in blocks(batches):
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            raw = (text or "").encode()
            joined: list[dict] = []
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if joined and span["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                else:
                    joined.append(span)
            bounds = [0, *(x for s in joined for x in (s["start"], s["end"])), len(raw)]
            sizes.append(len(raw))
            removed.append(joined)
            kept.append(b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(_SPAN)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(documents: DataFrame, length: int = 200) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_bytes, removed (start and end of each run), kept.

    ``kept`` holds the remaining bytes; a cut can split a character. ``length`` is
    even and at most 4000.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("string")).withColumn("text_id", F.xxhash64("doc_id", "text"))
    read = texts.select("text", "text_id")
    divided: list = []  # filters of the places whose cores are divided, step by step
    settled, rest = [], None
    for _ in range(len(SPLITS) + 1):
        found = read.mapInArrow(lambda b, above=tuple(divided): _counted(length, list(above), b), "key long, context long, place long, n long")
        contexts = found.groupBy("key", "context").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
        contexts = write_parquet(contexts, new_location(spark, "contexts"))
        settled.append(contexts.filter("n > 1").select("context", F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("stop")))
        several = contexts.groupBy("key").agg(F.count(F.lit(1)).alias("contexts")).filter("contexts > 1")
        rest = write_parquet(contexts.join(several, "key", "left_semi").select("place"), new_location(spark, "divided"))
        divided.append(hash_filter(rest, "place"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, rest.count() // PLACES_HELD)
    runs = read.mapInArrow(lambda b: _suffixes(length, buckets, divided, b), "bucket int, run binary, size long").repartition(partitions, "bucket").sortWithinPartitions("bucket")
    merged = runs.mapInArrow(lambda b: _repeats(length, b), "context long, start long, stop long")
    repeats = write_parquet(reduce(DataFrame.union, settled, merged), new_location(spark, "repeated_contexts"))

    repeated = hash_filter(repeats, "context")
    places = read.mapInArrow(lambda b: _places(length, divided[:-1], repeated, b), "context long, text_id long, place long, left long, right long")
    start, stop = F.coalesce("start", -F.col("left")), F.coalesce("stop", "right")
    spans = places.join(repeats, "context").select("text_id", F.struct((F.col("place") + start).alias("start"), (F.col("place") + stop).alias("end")).alias("span"))
    spans = write_parquet(spans.groupBy("text_id").agg(F.collect_set("span").alias("spans")), new_location(spark, "repeated_spans"))

    # texts without spans stay where they are
    cut = hash_filter(spans, "text_id")

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(cut.value, batch.column("text_id").to_numpy())))

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~may_hold(cut.value, batch.column("text_id").to_numpy())))
            kept = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            none = pa.array([[]] * batch.num_rows, pa.list_(_SPAN))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(kept).cast(pa.int64()), none, kept], ["doc_id", "n_bytes", "removed", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    joined = texts.mapInArrow(touched, texts.schema).join(spans, "text_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_without, schema).union(texts.mapInArrow(untouched, schema))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of a folder's ``documents`` without byte strings of 200 that occur more than once."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
