"""From raw documents to training sequences, in five stages.

Each stage takes all documents that the one before kept and returns them with its
decisions applied; the last returns the packed sequences. ``run`` writes every
stage's result to the shared folder, so a lost executor never sends the work back
beyond the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, near_copies, packing, personal_data, toxicity
from tillroll.llm.encoding import tokenizer_path
from tillroll.llm.filters import keep_decided, row_id
from tillroll.llm.texts import read_table
from tillroll.sources.storage import new_location, write_parquet


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the folder's labels finds toxic."""
    weights = toxicity.fit_folder(spark, folder)
    score = "_toxicity"
    while score in docs.columns:
        score += "_"
    return toxicity.score_toxicity(docs, weights, score).filter(F.col(score) < toxicity.THRESHOLD).drop(score)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share at least 80 in 100 of their five-word shingles, keep the one with the smallest id.

    Where some have no id, one that has an id stays. Documents without words are copies of nothing and stay.
    """
    own = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", row_id().alias("row_id"))
    found = near_copies.link_near_copies(docs.select(own.alias("doc_id"), "text"), size=5, percent=80).filter("n_shingles > 0")
    return keep_decided(docs, found.select("doc_id.row_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")), once=True)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that share ten words in a row with the folder's benchmark.

    A whole item of fewer words, such as a short answer, is no reason: ``find_leaks`` reports it, and clean texts have it too.
    """
    found = decontamination.find_leaks(docs.select(row_id().alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return keep_decided(docs, found.select(F.col("doc_id").alias("row_id"), (~F.exists("spans", lambda s: s["end"] - s["start"] >= 10)).alias("kept")))


def with_masked_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, such as [EMAIL], and bring n_chars up to date."""
    columns = docs.columns
    masked = personal_data.find_personal_data(docs, mask_from=personal_data.LIKELY)
    if "n_chars" in columns:
        masked = masked.withColumn("n_chars", F.when(F.size("personal_data") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return masked.select(*columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("personal_data", with_masked_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the packed pieces with their token ids."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, folder), new_location(spark, name))
    return docs
