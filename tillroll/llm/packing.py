"""Packing documents into training sequences by harmonic classes.

Sequences hold ``capacity`` tokens. A document gives as many full sequences as
it can; what remains of it stays whole and belongs to a class by its length: class k
holds lengths of which k, but not k + 1, fit into a sequence. A sequence of class k takes
k of them. The little room that they leave is filled with the first
tokens of the next document, the only place where a document is cut. So a
document has at most two pieces besides its full sequences.

No task has to know what others hold: each fills its own sequences, whose ids start
with the number of the task. Pieces whose class has too few of them at the
end of a task share sequences, and only the last of these is padded.

Null texts count as empty and hold the end token alone. Other columns of the
input are not read. Repeated documents are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.encoding import ENCODED_BYTES, encoder, tokenizer_path, with_end
from tillroll.llm.texts import blocks, read_table

_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32", "ids"]
_TASK_BITS = 33  # as in monotonically_increasing_id: the task's number stands above the count of its sequences


class Piece(NamedTuple):
    """Consecutive tokens of one document; ``ids`` has four bytes for each."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: memoryview | bytes
    cut: bool  # whether another sequence has the tokens before it because they filled its room

    def split(self, length: int) -> tuple[Piece, Piece]:
        head = self._replace(length=length, ids=self.ids[: 4 * length])
        return head, self._replace(start=self.start + length, length=self.length - length, ids=self.ids[4 * length :], cut=True)


class Packer:
    """Fills the sequences of one task; ``rows`` has the pieces placed so far."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence, self.room = capacity, first_sequence - 1, 0
        self.waiting: dict[int, list[Piece]] = defaultdict(list)
        self.rows: list[tuple] = []

    def _place(self, piece: Piece) -> None:
        """Put a piece into the current sequence, or into a new one if that is full."""
        if not self.room:
            self.sequence, self.room = self.sequence + 1, self.capacity
        offset = self.capacity - self.room
        self.rows.append((*piece[:4], self.sequence, offset, zlib.crc32(piece.ids), bytes(piece.ids)))
        self.room -= piece.length

    def add(self, document: Piece) -> None:
        """Place a document, but for an end that waits for others of its class."""
        rest = document
        if 0 < self.room < rest.length:
            head, rest = rest.split(self.room)
            self._place(head)
        elif self.room:
            self._place(rest)
            return
        while rest.length >= self.capacity:
            full, tail = rest.split(self.capacity)
            self._place(full)
            rest = tail._replace(cut=rest.cut)
        if rest.length:
            fitting = self.capacity // rest.length
            same = self.waiting[fitting]
            same.append(rest._replace(ids=bytes(rest.ids)))  # a copy, which doesn't hold on to the texts read with it
            if len(same) == fitting:
                for piece in self.waiting.pop(fitting):
                    self._place(piece)

    def finish(self) -> None:
        """Place what still waits, the longest that fits first; a document not cut yet fills the room that no other fits."""
        length = attrgetter("length")
        left = sorted((piece for same in self.waiting.values() for piece in same), key=length)
        self.waiting.clear()
        while left:
            fitting = bisect_right(left, self.room or self.capacity, key=length)
            if fitting:
                self._place(left.pop(fitting - 1))
                continue
            whole = next((i for i, piece in enumerate(left) if not piece.cut), None)
            if whole is None:
                self.room = 0
                continue
            head, tail = left.pop(whole).split(self.room)
            self._place(head)
            insort(left, tail, key=length)


def _packed(path: str, end_id: int, capacity: int, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own, packer = encoder(path), Packer(capacity, TaskContext.get().partitionId() << _TASK_BITS)

    def placed() -> pa.RecordBatch:
        columns = dict(zip(_COLUMNS, zip(*packer.rows, strict=True), strict=True)) if packer.rows else dict.fromkeys(_COLUMNS, ())
        packer.rows = []
        return pa.RecordBatch.from_arrays([pa.array(columns[n], pa.binary() if n == "ids" else pa.int64()) for n in names], names)

    for batch in blocks(batches, size=ENCODED_BYTES):
        ids, ends = with_end(*own.encode(batch.column("text")), end_id)
        raw, bounds = memoryview(ids.astype("<u4")).cast("B"), ends.tolist()
        for doc_id, low, high in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
            packer.add(Piece(doc_id, 0, high - low, high - low, raw[4 * low : 4 * high], False))
        yield placed()
    packer.finish()
    yield placed()


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, with_ids: bool = True) -> DataFrame:
    """Place all tokens of ``documents`` (doc_id, text) in sequences of at most ``capacity``.

    One row per piece: doc_id, start and length within the document's tokens,
    doc_tokens, sequence_id, offset within the sequence, ids_crc32 and, if
    ``with_ids``, the ids as little-endian unsigned 32-bit integers. Each
    document's ids are followed by ``end_id``. Sorting a sequence's pieces by
    offset gives the sequence.

    Documents are packed in the order in which a task reads them. Write the result
    before using it twice if that order may change between runs.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    names = _COLUMNS if with_ids else _COLUMNS[:-1]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    return texts.mapInArrow(lambda batches: _packed(tokenizer, end_id, capacity, names, batches), schema)


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Pack all ``documents`` of a folder into sequences of 1024 tokens; one row per piece, without the ids."""
    documents = read_table(spark, folder, "documents")
    return pack(documents, tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id, with_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
