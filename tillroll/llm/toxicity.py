"""Toxic texts: a classifier that doesn't take naming a group for an insult.

A linear model over the words of a text and their first letters (so that forms of
a stem count together). Training compares each text that names a group of people
with a counterfactual copy, in which every identity term is swapped for another,
and penalises any difference between the two scores. What remains is what is said,
not of whom, so neutral mentions of a group that is often insulted stay clean.

The model is fitted on a bounded sample of labelled texts (TRAINED of each label,
whole texts). Null and empty texts get the score of a text without known words.
Rows whose label is null aren't learned from, and texts with the same words and label
count once. Without labels of both kinds there is nothing to learn, and every text scores 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labels import draw_labelled
from tillroll.llm.linear import FollowTheLeader, sigmoid
from tillroll.llm.texts import blocks, read_table
from tillroll.llm.words import ALPHANUMERIC, Words, mix, prefix_hashes, span_hashes

FEATURES = 1 << 20
#: Labelled texts of each label that the model is fitted on, at most.
TRAINED = 4000
EPOCHS = 10
#: Weight of the penalty on score changes.
FAIRNESS = 2.0
#: Bytes of a word's beginnings that are features of their own.
BEGINNINGS = (4, 5, 6)
THRESHOLD = 0.3

#: How strongly the sample must tie a feature to the label (log-likelihood ratio) for it to count.
EVIDENCE = 16.0

#: Terms of a row stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("old", "young", "disabled", "deaf", "blind"),
)
_NEXT = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_TERM = re.compile(rf"\b({'|'.join(_NEXT)})\b", re.IGNORECASE | re.ASCII)


def swapped(text: str) -> str:
    """The text with every identity term replaced by the next one of its kind."""
    return _TERM.sub(lambda m: _NEXT[m[0].lower()], text)


def features(texts: pa.Array) -> list[np.ndarray]:
    """For every text, which hashed words and beginnings of words it has."""
    words = Words.of(texts, ALPHANUMERIC)
    sums = prefix_hashes(words.data)
    sizes = words.ends - words.starts
    columns = [words.hashes]
    for size in BEGINNINGS:
        hashes = span_hashes(sums, words.starts, np.minimum(words.ends, words.starts + size))
        columns.append(np.where(sizes >= size, mix(hashes + np.uint64(size)), words.hashes))
    places = (np.stack(columns, 1) >> np.uint64(44)).astype(np.int32)
    return [np.unique(places[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        texts = batch.column("text").to_pylist()
        other = [s if (s := swapped(t)) != t else None for t in texts]
        own, changed = features(batch.column("text")), features(pa.array(other, pa.string()))
        columns = [pa.array([f.tobytes() for f in own], pa.binary()), pa.array([f.tobytes() if o else None for f, o in zip(changed, other, strict=True)], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), *columns], ["toxic", "at", "swapped"])


def telling(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """Which features occur in toxic and clean texts at rates too different for chance."""
    seen = [np.bincount(np.concatenate([*texts, np.zeros(0, np.int32)]).astype(np.int64), minlength=FEATURES) for texts in (toxic, clean)]
    sizes = np.array([max(len(toxic), 1), max(len(clean), 1)])[:, None]
    present = np.array(seen, np.float64)
    rate = present.sum(0) / sizes.sum()
    ratio = np.zeros(FEATURES)
    for counts, share in ((present, rate), (sizes - present, 1 - rate)):
        expected = np.maximum(sizes * share, 1e-12)
        ratio += 2 * (counts * np.log(np.maximum(counts, 1e-12) / expected)).sum(0)
    return ratio >= EVIDENCE


def fit(labelled: DataFrame, trained: int = TRAINED, drawn_from: dict[int, int] | None = None) -> np.ndarray | None:
    """Weights of the features and, at the end, the constant; from ``labelled`` (text, toxic: 0 or 1). None if one kind is missing.

    If ``labelled`` is itself a sample, ``drawn_from`` has the number of rows of each label behind it.
    """
    known = labelled.filter("text is not null and toxic is not null").select("text", F.col("toxic").cast("int"))
    rows, counts = [], {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    for label in sorted(counts):
        sample = known.filter(F.col("toxic") == label).orderBy(F.xxhash64("text")).limit(trained)
        rows += sample.mapInArrow(_examples, "toxic int, at binary, swapped binary").collect()
    if len({r.toxic for r in rows}) < 2:
        return None
    taken = {label: min(trained, count) for label, count in counts.items()}
    rows = list({(r["at"], r.toxic): r for r in rows}.values())  # copies say a thing once
    own = [np.frombuffer(r["at"], np.int32) for r in rows]
    counted = telling(*([at for at, r in zip(own, rows, strict=True) if (r.toxic > 0) == toxic] for toxic in (True, False)))
    constant = np.array([FEATURES])
    examples = []
    for at, row in zip(own, rows, strict=True):
        other = np.frombuffer(row.swapped, np.int32) if row.swapped is not None else None
        kept = [np.append(x[counted[x]], constant) if x is not None else None for x in (at, other)]
        examples.append((int(row.toxic > 0), (drawn_from or counts)[row.toxic] / taken[row.toxic], *kept))
    leader = FollowTheLeader(FEATURES + 1, 1, rate=0.5, l1=0.1, l2=0.01)
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            toxic, stands_for, at, other = examples[i]
            if other is not None:
                # Before the logistic curve, where a difference shows however sure the model is; only what was swapped moves.
                for apart, own in ((1, np.setdiff1d(at, other)), (-1, np.setdiff1d(other, at))):
                    change = leader.weights(at).sum() - leader.weights(other).sum()
                    leader.learn(own, leader.weights(own), np.full((len(own), 1), 2 * FAIRNESS * apart * change))
            weights = leader.weights(at)
            pull = (sigmoid(weights.sum()) - toxic) * min(stands_for, 5.0)
            leader.learn(at, weights, np.full((len(at), 1), pull))
    return leader.weights()[:, 0].astype(np.float32)


def score_toxicity(documents: DataFrame, weights: np.ndarray | None, column: str = "toxicity") -> DataFrame:
    """``documents`` with a score from 0 to 1; a column of that name is replaced. Without weights all score 0."""
    kept = documents.drop(column)
    if weights is None:
        return kept.withColumn(column, F.lit(0.0))
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sums = np.array([sent.value[at].sum() for at in features(batch.column("text"))], np.float64)
            yield batch.append_column(column, pa.array(sigmoid(sums + float(sent.value[-1]))))

    return kept.mapInArrow(scored, kept.withColumn(column, F.lit(0.0)).schema)


def fit_by_id(documents: DataFrame, labels: DataFrame, trained: int = TRAINED) -> np.ndarray | None:
    """Fit on the texts of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic: 0 or 1) covers."""
    labelled, counts = draw_labelled(documents.select("doc_id", "text"), labels.filter("toxic in (0, 1)"), "toxic", trained)
    return fit(labelled, trained, counts)


def fit_folder(spark: SparkSession, folder: str) -> np.ndarray | None:
    """Fit on a folder's ``documents`` and ``labels``, but for ids whose CRC-32 leaves 2 modulo 4."""
    labels = read_table(spark, folder, "labels").filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    return fit_by_id(read_table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder, learning from the labels outside the held-out quarter."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = score_toxicity(documents, fit_folder(spark, folder), "score")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
