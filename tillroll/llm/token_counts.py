"""Token totals of a corpus, kept up to date from changes alone.

The totals by source, language and tokenizer version are sums, so a change
only adds to them: an inserted document adds its tokens, a deleted one takes
them away, a revised count adds the difference. A batch of changes is reduced
to one signed row per group and stored under the batch's name; the totals are
the sum over all batches. Committing a batch again, after a failure or by
mistake, changes nothing.

A document without text has no tokens but counts as a document. Null sources
and languages form groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.encoding import ENCODED_BYTES, token_counter, tokenizer_path
from tillroll.llm.filters import row_id
from tillroll.llm.texts import blocks, read_table
from tillroll.sources.storage import new_location, write_parquet

GROUP = ["source", "lang", "tokenizer"]
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(documents: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """Tokens of every whole text by every tokenizer: doc_id, source, lang, tokenizer, n_tokens.

    ``tokenizers`` maps a version name to a file of the tokenizers library.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=ENCODED_BYTES):
            columns = [batch.column(c) for c in ("doc_id", "source", "lang")]
            counts = token_counter(tuple(tokenizers.values())).count(batch.column("text"))
            for version, n_tokens in zip(tokenizers, counts, strict=True):
                yield pa.RecordBatch.from_arrays([*columns, pa.array([version] * batch.num_rows), pa.array(n_tokens)], ["doc_id", *GROUP, "n_tokens"])

    texts = documents.select("doc_id", "text", *(F.col(c).cast("string") for c in ("source", "lang")))
    return texts.mapInArrow(counted, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, source string, lang string, tokenizer string, n_tokens long")


class TokenTotals:
    """Totals in a folder of committed batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _batch(self, name: str) -> str:
        return f"{self.path}/batch={quote(name, safe='')}"

    def _committed(self, name: str) -> bool:
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._batch(name)}/_SUCCESS")
        return done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(done)

    def commit(self, name: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None, revised: DataFrame | None = None) -> bool:
        """Add a batch of changes, each with GROUP and n_tokens; ``revised`` also has old_tokens.

        Returns False, and leaves the totals alone, if a batch of this name is
        committed. What a failed attempt left behind is replaced.
        """
        if self._committed(name):
            return False
        signed = [
            (inserted, F.lit(1), F.col("n_tokens")),
            (deleted, F.lit(-1), -F.col("n_tokens")),
            (revised, F.lit(0), F.col("n_tokens") - F.coalesce("old_tokens", F.lit(0)) if revised is not None else None),
        ]
        deltas = self.spark.createDataFrame([], _DELTAS)
        for changes, documents, tokens in signed:
            if changes is not None:
                deltas = deltas.unionByName(changes.select(*GROUP, documents.cast("long").alias("documents"), tokens.cast("long").alias("tokens")))
        summed = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
        summed.write.mode("overwrite").parquet(self._batch(name))
        return True

    def totals(self, batches: list[str] | None = None) -> DataFrame:
        """Documents and tokens by group, over all committed batches or the named ones; groups with no document left are gone."""
        paths = [f"{self.path}/batch=*"] if batches is None else [self._batch(name) for name in batches]
        deltas = self.spark.read.schema(_DELTAS).option("basePath", self.path).parquet(*paths)
        summed = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.filter((F.col("documents") != 0) | (F.col("tokens") != 0))


#: Tokenizer versions counted by default, with their files.
TOKENIZERS = {"byte_bpe_50k": "byte_bpe_50k.json", "word_bpe_49k": "word_bpe_49k.json"}
_SALTS = 32


def exact_copies(documents: DataFrame) -> DataFrame:
    """Row ids of documents whose text one with a smaller row id has; null texts are copies of nothing."""
    texts = documents.filter("text is not null").select(row_id().alias("doc_id"), F.sha2("text", 256).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    # The copies of one text are dealt over several tasks.
    first = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    salted = texts.withColumn("salt", F.pmod("doc_id", F.lit(_SALTS)).cast("int"))
    return salted.join(first, ["digest", "salt"]).filter("doc_id > first").select("doc_id").distinct()


def corpus_token_totals(spark: SparkSession, folder: str, tokenizers: dict[str, str] | None = None) -> DataFrame:
    """Token totals of a folder's ``documents`` as they are and after cleaning, by source, language and tokenizer.

    ``documents`` and ``tokens`` cover the whole table. ``clean_documents`` and ``clean_tokens``
    are the totals after two more batches: one deletes exact copies of other
    documents, one revises the counts of texts in which runs of white space become one space.
    Rows that repeat an id with its text are one document sent again: they stay or go together.
    """
    tokenizers = tokenizers or {version: tokenizer_path(file) for version, file in TOKENIZERS.items()}
    documents = read_table(spark, folder, "documents")
    rows = documents.select(row_id().alias("doc_id"), "text", "source", "lang")
    counts = write_parquet(count_tokens(rows, tokenizers), new_location(spark, "token_counts"))
    copies = write_parquet(exact_copies(documents), new_location(spark, "exact_copies"))
    tidy = F.trim(F.regexp_replace("text", r"\s+", " "))
    # Finding what ``tidy`` would change takes less than making it twice.
    untidy = rows.join(copies, "doc_id", "left_anti").filter(F.col("text").rlike(r"^\s|\s\z|\s\s|[\t-\r]")).withColumn("text", tidy)
    old = counts.select("doc_id", "tokenizer", F.col("n_tokens").alias("old_tokens")).dropDuplicates(["doc_id", "tokenizer"])

    totals = TokenTotals(spark, new_location(spark, "token_totals"))
    totals.commit("load", inserted=counts)
    totals.commit("exact copies", deleted=counts.join(copies, "doc_id", "left_semi"))
    totals.commit("white space", revised=count_tokens(untidy, tokenizers).join(old, ["doc_id", "tokenizer"]))
    clean = totals.totals().select(*(F.col(c).alias(f"_{c}") for c in GROUP), F.col("documents").alias("clean_documents"), F.col("tokens").alias("clean_tokens"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP))
    return totals.totals(["load"]).join(clean, same, "left").select(
        *GROUP, "documents", "tokens", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("clean_documents", "clean_tokens"))
    )
