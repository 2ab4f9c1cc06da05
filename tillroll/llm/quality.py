"""Quality of texts: a factorisation machine over words, structure and metadata.

A text's features are its distinct words, hashed; how it is built (signs, digits, capitals,
repeated words, words that end in odd signs, lengths of text, words and lines), each statistic
by the step it falls on; and columns of metadata that the caller names. Besides a weight, every
feature has a short vector, and two features that occur together add the product of their
vectors: capitals may be fine in a short heading and not in a long text. All pairs cost no more
than the features themselves, since the sum over pairs is half the square of the sum less the
sum of the squares.

The model is fitted on a bounded sample of labelled texts (TRAINED ids of each label, whole
texts), in which each label counts by how many rows it has; texts with the same features count
once. A null text counts as an empty one, which has structure but no words. Without labels
of both kinds there is nothing to learn, and every text scores 1.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labels import draw_labelled
from tillroll.llm.linear import sigmoid
from tillroll.llm.texts import blocks, flat, read_table
from tillroll.llm.words import UNSPACED, Words, mix

FEATURE_BITS = 18
#: Length of a feature's vector.
RANK = 4
#: Labelled texts of each label that the model is fitted on, at most.
TRAINED = 3000
EPOCHS = 5
RATE = 0.1
PENALTY = 1e-3
THRESHOLD = 0.3
#: Sampled texts that must have a word for it to be learned.
TEXTS_OF_WORD = 5
#: Steps of a statistic between 0 and 1; near 0, where most lie, they are finer.
STEPS = np.array([0.001, 0.003, 0.01, 0.02, 0.04, 0.07, 0.12, 0.2, 0.3, 0.45, 0.6, 0.8, 0.95])


def _bytes(belongs) -> np.ndarray:
    return np.array([b < 0x80 and belongs(chr(b)) for b in range(256)])


_ODD_SIGNS = _bytes(lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:'\"()-?")
_KINDS = (_ODD_SIGNS, _bytes(str.isdigit), _bytes(str.isupper), ~UNSPACED)


def _structure(texts: pa.Array, words: Words, distinct: np.ndarray) -> np.ndarray:
    """For every text, the step that each of its statistics falls on."""
    raw, ends = flat(texts)
    size, number = np.diff(ends), np.diff(words.first)

    def within(where: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(where)))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    shares = [within(kind[raw], ends) / np.maximum(size, 1) for kind in _KINDS]
    shares += [count / np.maximum(number, 1) for count in (distinct, within(_ODD_SIGNS[words.data[words.ends - 1]], words.first))]
    lengths = [size, number, size / np.maximum(number, 1), size / (1 + within(raw == ord("\n"), ends))]
    return np.stack([*(np.searchsorted(STEPS, s, "right") for s in shares), *(np.log2(1 + x).astype(np.int64) for x in lengths)], 1)


def _step(value: object) -> int:
    """A number by its size, anything else by its text."""
    if isinstance(value, int | float) and math.isfinite(value):
        return int(math.copysign(math.log2(1 + abs(value)), value)) + 4096
    return zlib.crc32(str(value).encode()) + 8192


def features(batch: pa.RecordBatch, metadata: Sequence[str] = ()) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every row, its hashed features and how much of each it has; all words together count as one."""
    texts = batch.column("text")
    words = Words.of(texts, UNSPACED)
    own = [np.unique(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    columns = _structure(texts, words, np.array([len(x) for x in own])).T.tolist()
    columns += [[_step(v) for v in batch.column(name).to_pylist()] for name in metadata]
    others = mix(np.array(columns, np.uint64).T + (np.arange(1, len(columns) + 1, dtype=np.uint64) << np.uint64(40)))
    found = []
    for hashes, rest in zip(own, others, strict=True):
        places = np.concatenate([hashes, rest]) >> np.uint64(64 - FEATURE_BITS)
        found.append((places.astype(np.int32), np.repeat([1 / math.sqrt(max(1, len(hashes))), 1.0], [len(hashes), len(rest)]).astype(np.float32)))
    return found


@dataclass
class Machine:
    """Weights and vectors of all features."""

    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, at: np.ndarray, amounts: np.ndarray) -> float:
        """The sum over features and over all pairs of them, in linear time."""
        scaled = self.vectors[at] * amounts[:, None]
        return self.constant + self.weights[at] @ amounts + 0.5 * ((scaled.sum(0) ** 2).sum() - (scaled**2).sum())


def _trained(examples: list[tuple[float, float, np.ndarray, np.ndarray]]) -> Machine:
    """Fit on (label, weight, features, amounts), one after the other, with a step that shrinks for each number of its own."""
    order = np.random.default_rng(7)
    size = 1 << FEATURE_BITS
    machine = Machine(0.0, np.zeros(size), order.normal(0, 0.05, (size, RANK)))
    once, twice, ever = np.full(size, 1e-6), np.full((size, RANK), 1e-6), 1e-6
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            label, weight, at, amounts = examples[i]
            off = weight * (sigmoid(machine.score(at, amounts)) - label)
            vectors = machine.vectors[at]
            scaled = vectors * amounts[:, None]
            pull = off * amounts + PENALTY * machine.weights[at]
            pulls = off * amounts[:, None] * (scaled.sum(0) - scaled) + PENALTY * vectors
            once[at] += pull**2
            twice[at] += pulls**2
            ever += off**2
            machine.weights[at] -= RATE * pull / np.sqrt(once[at])
            machine.vectors[at] -= RATE * pulls / np.sqrt(twice[at])
            machine.constant -= RATE * off / math.sqrt(ever)
    return machine


def fit(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), trained: int = TRAINED) -> Machine | None:
    """Learn from ``documents`` (doc_id, text, metadata) that ``labels`` (doc_id, quality: 0 or 1) covers; None if one kind is missing."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = features(batch, metadata)
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *(pa.array([f[i].tobytes() for f in found], pa.binary()) for i in (0, 1))], ["quality", "at", "amounts"])

    labelled, counts = draw_labelled(documents.select("doc_id", "text", *metadata), labels.filter("quality in (0, 1)"), "quality", trained)
    rows = sorted(set(labelled.mapInArrow(described, "quality int, at binary, amounts binary").collect()))
    taken = Counter(r.quality for r in rows)
    if len(taken) < 2:
        return None
    # each label counts by its share of all labelled rows; one weighs 1 on average
    weight = {k: counts[k] / sum(counts.values()) * len(rows) / taken[k] for k in taken}
    common = np.bincount(np.concatenate([np.frombuffer(r["at"], np.int32) for r in rows]), minlength=1 << FEATURE_BITS) >= TEXTS_OF_WORD
    examples = []
    for r in rows:
        at, amounts = np.frombuffer(r["at"], np.int32), np.frombuffer(r.amounts, np.float32)
        examples.append((r.quality, weight[r.quality], at[common[at]], amounts[common[at]]))
    machine = _trained(examples)
    machine.weights[~common], machine.vectors[~common] = 0, 0
    return machine


def score_quality(documents: DataFrame, machine: Machine | None, column: str = "quality", metadata: Sequence[str] = ()) -> DataFrame:
    """``documents`` with a score from 0 to 1, the chance that its label is 1; a column of that name is replaced."""
    kept = documents.drop(column)
    if machine is None:
        return kept.withColumn(column, F.lit(1.0))
    sent = documents.sparkSession.sparkContext.broadcast(machine)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sums = np.array([sent.value.score(*found) for found in features(batch, metadata)], np.float64)
            yield batch.append_column(column, pa.array(sigmoid(sums)))

    return kept.mapInArrow(scored, kept.withColumn(column, F.lit(0.0)).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder by its text and length, learning from the labels outside the held-out fifth."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    machine = fit(documents, read_table(spark, folder, "labels").filter(~held_out), ["n_chars"])
    found = score_quality(documents, machine, "score", ["n_chars"])
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
