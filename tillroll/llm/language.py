"""Language of texts: multinomial logistic regression on TF-IDF character n-grams.

Runs of one to three characters, lower-cased, are hashed to FEATURES columns and
weighted by how few documents have them, counted over all documents to learn
from. The model is fitted on a bounded sample of these (of every language up to
TRAINED different texts, whole) with the follow-the-regularised-leader rule and an
elastic net; a part of the sample that training leaves out sets the temperature that
makes scores match how often they are right, each language counting by its share.

A text that is null or has no letter is ``und``, with score 0; so is every text if
there is nothing to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.linear import FollowTheLeader, softmax
from tillroll.llm.texts import blocks, read_table
from tillroll.llm.words import mix

FEATURES = 1 << 15
#: Different texts of each language that the model is fitted on, at most.
TRAINED = 1000
#: The same for all languages together; with many languages each has an equal part of it.
TRAINED_IN_ALL = 20_000
EPOCHS = 3
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed run of one to three characters occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    counts = np.zeros(FEATURES)
    runs = np.zeros(len(codes), np.uint64)
    for size in (1, 2, 3):
        if len(codes) >= size:
            runs = runs[: len(codes) - size + 1] * np.uint64(1 << 21) + codes[size - 1 :]
            counts += np.bincount((mix(runs + np.uint64(size << 62 & (1 << 64) - 1)) >> np.uint64(49)).astype(np.int64), minlength=FEATURES)
    return counts


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each feature occurs; the last number counts the texts."""
    total = np.zeros(FEATURES + 1, np.int64)
    for batch in blocks(batches):
        for text in batch.column("text").to_pylist():
            total[:-1] += gram_counts(text) > 0
            total[-1] += 1
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [np.frombuffer(x.as_buffer(), np.int64) for batch in batches for x in batch.column("counts")]
    yield pa.RecordBatch.from_arrays([pa.array([sum(rows, np.zeros(FEATURES + 1, np.int64)).tobytes()])], ["counts"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        counts = [gram_counts(text) for text in batch.column("text").to_pylist()]
        at = [np.flatnonzero(c) for c in counts]
        columns = [pa.array([a.astype(np.int32).tobytes() for a in at]), pa.array([c[a].astype(np.float32).tobytes() for c, a in zip(counts, at, strict=True)])]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), *columns], ["lang", "place", "at", "counts"])


@dataclass
class LanguageModel:
    """Scores texts by language; small enough to send to every task."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, counts: np.ndarray, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        x = np.log1p(counts) * self.rarity[at]
        return x @ self.weights[at] / max(np.sqrt(x @ x), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        chances = softmax(self.scores(gram_counts(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def draw(known: DataFrame, trained: int) -> tuple[DataFrame, dict[str, int]]:
    """Different texts of every language in ``known`` (text, lang), about ``trained`` of each, and how many rows each has.

    A text is drawn by its hash, so how often it is repeated doesn't matter. A language
    with fewer texts gives them all.
    """
    marked = known.withColumn("mark", F.xxhash64("text"))
    found = marked.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("mark", 0.02).alias("texts")).collect()
    each = min(trained, max(1, TRAINED_IN_ALL // max(1, len(found))))
    # a tenth and some more than asked for, as both the count and the draw vary
    shares = [(r.lang, min(1.0, (1.1 * each + 20) / max(1, r.texts))) for r in found]
    bounds = [(lang, min((1 << 63) - 1, int(share * 2.0**64) - (1 << 63))) for lang, share in shares]
    below = known.sparkSession.createDataFrame(bounds, "lang string, upto long")
    drawn = marked.join(F.broadcast(below), "lang").filter("mark <= upto").dropDuplicates(["lang", "mark"])
    places = Window.partitionBy("lang").orderBy("mark")
    chosen = drawn.withColumn("place", F.row_number().over(places)).filter(F.col("place") <= each)
    return chosen.select("text", "lang", "place"), {r.lang: r.n for r in found}


def fit(documents: DataFrame, trained: int = TRAINED) -> LanguageModel:
    """Learn from text and lang of ``documents``, up to ``trained`` texts of each language; rows without either are left out."""
    known = documents.filter("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    parts = known.select("text").mapInArrow(_document_counts, "counts binary").repartition(8).mapInArrow(_added, "counts binary").collect()
    totals = sum((np.frombuffer(r.counts, np.int64) for r in parts), np.zeros(FEATURES + 1, np.int64))
    rarity = np.log((1 + totals[-1]) / (1 + totals[:-1])) + 0.1
    drawn, rows = draw(known, trained)
    sample = drawn.mapInArrow(_examples, "lang string, place int, at binary, counts binary").collect()
    sample.sort(key=lambda r: (r.lang, r.place))
    examples = [(r.lang, np.frombuffer(r["at"], np.int32), np.frombuffer(r.counts, np.float32)) for r in sample]
    languages = sorted({lang for lang, _, _ in examples})
    model = LanguageModel(languages, rarity, np.zeros((FEATURES, len(languages))))
    if not examples:
        return model
    leader = FollowTheLeader(FEATURES, len(languages), l1=0.05, l2=0.1)
    order = np.random.default_rng(7)
    # every fifth text of a language; one with fewer is learned whole
    aside = [e for e, r in zip(examples, sample, strict=True) if r.place % 5 == 0] if len(examples) >= 50 else []
    learned = [e for e, r in zip(examples, sample, strict=True) if r.place % 5 or not aside]
    for _ in range(EPOCHS):
        for i in order.permutation(len(learned)):
            lang, at, counts = learned[i]
            x = np.log1p(counts) * rarity[at]
            x /= max(np.sqrt(x @ x), 1e-12)
            weights = leader.weights(at)
            off = softmax(x @ weights) - (np.array(languages) == lang)
            leader.learn(at, weights, x[:, None] * off)
    model.weights = leader.weights()
    if aside:
        right = np.array([languages.index(lang) for lang, _, _ in aside])
        scores = np.array([model.scores(counts, at) for _, at, counts in aside])
        stands_for = np.array([rows[lang] for lang in languages])[right] / np.bincount(right)[right]
        tried = np.geomspace(0.05, 5, 60)
        loss = [-np.log(softmax(scores / t)[np.arange(len(right)), right] + 1e-12) @ stands_for for t in tried]
        model.temperature = float(tried[int(np.argmin(loss))])
    return model


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` without text and with lang_pred and score, which replace columns of these names."""
    kept = documents.drop("lang_pred", "score")
    others = [c for c in kept.columns if c != "text"]
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [sent.value.predict(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *columns], [*others, "lang_pred", "score"])

    schema = kept.select(*others, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(judged, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document of a folder, learning from three quarters of them.

    A document is held out if the CRC-32 of its id leaves 2 modulo 4.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return predict(documents.drop("lang"), fit(documents.filter(~F.col("held_out"))))
