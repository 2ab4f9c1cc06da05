"""Token-id files: all ids of a corpus in a row, with document boundaries in near-minimal space.

A corpus is written as shards in ascending order of document id. A shard
holds the ids of its documents one behind the other, as little-endian unsigned
integers of two bytes (four for vocabularies over 65,536), and two Elias-Fano
sequences: where each document starts, and the document ids. An Elias-Fano
sequence of n ascending numbers below u takes about 2 + log2(u / n) bits a
number; sampled positions of its set bits answer "where does document i
start" without unpacking the rest, and without a table of 64-bit offsets.

The shards are rows of a Parquet folder, so Spark's writers commit them: a lost
executor costs one task, and any storage that Spark reaches will do.

Null texts count as empty and null document ids come first. Repeated ids stay,
next to each other. Other columns of the input are not read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.encoding import encoder, tokenizer_path, with_end
from tillroll.llm.texts import blocks, read_table
from tillroll.sources.storage import new_location

SHARD = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("width", pa.int32())]
    + [(name, pa.int64()) for name in ("tokens_before", "n_docs", "n_tokens", "null_docs")]
    + [(name, pa.binary()) for name in ("ids", "starts", "doc_ids")]
)
SHARD_SCHEMA = from_arrow_schema(SHARD)

#: Bytes of text whose ids make up one shard.
SHARD_BYTES = 8_000_000


class EliasFano:
    """An ascending sequence of integers (repeats allowed) in a compact byte string."""

    _HEAD = struct.Struct("<qqBq")  # count, least number, low bits a number, bytes of the high part
    SAMPLED = 256

    def __init__(self, packed: bytes):
        self.count, self.least, self.low_bits, high = self._HEAD.unpack_from(packed)
        at = self._HEAD.size
        self._high = np.frombuffer(packed, np.uint8, high, at)
        self._samples = np.frombuffer(packed, "<u4", -(-self.count // self.SAMPLED), at + high)
        self._low = np.frombuffer(packed, np.uint8, offset=at + high + 4 * len(self._samples))

    @classmethod
    def pack(cls, numbers: np.ndarray) -> bytes:
        """The byte string for ascending 64-bit integers."""
        count = len(numbers)
        least = int(numbers[0]) if count else 0
        above = (numbers - least).astype(np.uint64)
        low_bits = max(0, int(above[-1]) // count).bit_length() - 1 if count else 0
        low_bits = max(0, low_bits)
        places = (above >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        low = (above[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        high_bytes = np.packbits(high).tobytes()
        samples = places[:: cls.SAMPLED].astype("<u4").tobytes()
        return cls._HEAD.pack(count, least, low_bits, len(high_bytes)) + high_bytes + samples + np.packbits(low.astype(np.uint8)).tobytes()

    def _with_low(self, first: int, high: np.ndarray) -> np.ndarray:
        bits = self.low_bits
        start = first * bits
        some = np.unpackbits(self._low[start // 8 : -(-(start + len(high) * bits) // 8)])[start % 8 :][: len(high) * bits]
        low = some.reshape(len(high), bits).astype(np.int64) @ (np.int64(1) << np.arange(bits, dtype=np.int64))
        return (high << bits) + low + self.least

    def numbers(self) -> np.ndarray:
        """The whole sequence."""
        places = np.flatnonzero(np.unpackbits(self._high))[: self.count]
        return self._with_low(0, places - np.arange(self.count))

    def __getitem__(self, i: int) -> int:
        """Number ``i``, found from the nearest sampled position before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        sample = i // self.SAMPLED
        at, ahead = int(self._samples[sample]), i % self.SAMPLED
        stop = int(self._samples[sample + 1]) + 1 if sample + 1 < len(self._samples) else 8 * len(self._high)
        places = np.flatnonzero(np.unpackbits(self._high[at // 8 : -(-stop // 8)]))
        place = int(places[places >= at % 8][ahead]) + at // 8 * 8
        return int(self._with_low(i, np.array([place - i]))[0])


def _shards(path: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own = encoder(path)
    width = 2 if max(own.vocabulary, end_id + 1) <= 1 << 16 else 4
    part, before = TaskContext.get().partitionId(), 0
    for shard, batch in enumerate(blocks(batches, size=SHARD_BYTES)):
        ids, ends = with_end(*own.encode(batch.column("text")), end_id)
        doc_ids = batch.column("doc_id")
        known = doc_ids.drop_null().to_numpy()
        row = {
            "part": part, "shard": shard, "width": width, "tokens_before": before,
            "n_docs": len(doc_ids), "n_tokens": len(ids), "null_docs": doc_ids.null_count,
            "ids": ids.astype(f"<u{width}").tobytes(), "starts": EliasFano.pack(ends[:-1]), "doc_ids": EliasFano.pack(known),
        }
        before += len(ids)
        yield pa.RecordBatch.from_pylist([row], SHARD)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into shards at the new folder ``path``; returns them read back.

    Every document's ids are followed by ``end_id``. ``tokenizer`` is a file of
    the tokenizers library that the executors can open.
    """
    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(lambda batches: _shards(tokenizer, end_id, batches), SHARD_SCHEMA)
    shards.write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.schema(SHARD_SCHEMA).parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            starts = EliasFano(row["starts"]).numbers()
            ends = np.append(starts[1:], row["n_tokens"])
            doc_ids = [None] * row["null_docs"] + EliasFano(row["doc_ids"]).numbers().tolist()
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
            column = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(ids)) * 4), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts + row["tokens_before"]), pa.array(ends - starts), pa.array([row["part"]] * len(starts), pa.int32()), column.cast(pa.binary())],
                ["doc_id", "start", "n_tokens", "part", "ids"],
            )


def read_token_files(shards: DataFrame) -> DataFrame:
    """The documents in the shards: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each partition written, so the table stays small whatever the corpus
    offsets = totals.select("part", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    documents = shards.mapInArrow(_documents, "doc_id long, start long, n_tokens long, part int, ids binary")
    return documents.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")


def token_file_digests(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all ``documents`` of a folder as token files and check what they hold.

    One row per document, read back from the files: doc_id, start, n_tokens and
    the CRC-32 of its ids.
    """
    path = new_location(spark, "token_files")
    shards = write_token_files(read_table(spark, folder, "documents"), path, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id)
    return read_token_files(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
