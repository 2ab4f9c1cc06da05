"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

Rows are the leaves of trees, one for each group, and the trees' tops are the leaves
of a last one, whose top is the root. A node is the digest of up to FANOUT nodes
below it. It is labelled with the interval of leaves that it covers, so what lies
under it can be told from the labels alone:

1. Leaves are numbered within their group by a sort that all tasks share.
2. Level by level, nodes are grouped by the interval of their parent. A group has
   FANOUT rows at most, however many leaves a tree has.
3. From the top down, each node is joined with the one whose interval contains its
   own, found by the interval's place in the level. What the parent's interval has
   to the left and right of the node's own are its siblings, which follow those of
   the levels above. Only parents carry such lists through a shuffle, one row for FANOUT leaves.

A digest is the SHA-256 of its inputs in a row, as lowercase hexadecimal text. A
null group is a group of its own and comes first. Rows equal in group and order
are placed by their digests. A table without rows gives none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import read_table
from tillroll.operators.ordering import sequential_index
from tillroll.sources.storage import new_location, write_parquet

#: Nodes under one node.
FANOUT = 8

_SIBLINGS = "array<struct<left: string, right: string>>"


def row_digest(*values: Column | str) -> Column:
    """Digest of a row's values. Each stands with its length, so no two rows read alike; a null is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above ``leaves`` (tree, n, low, hash), lowest level first: tree, n, low, high, hash, children.

    ``low`` and ``high`` bound the leaves that a node covers, and ``n`` counts those of its tree.
    A tree of one leaf has a node that repeats it; other trees end with the node that covers them.
    """
    largest = leaves.agg(F.max("n")).first()[0] or 0
    below = leaves.withColumn("high", F.col("low") + 1)
    levels: list[DataFrame] = []
    width = 1
    while not levels or width < largest:
        unfinished = below if not levels else below.filter(F.col("n") > width)
        width *= FANOUT
        nodes = unfinished.groupBy("tree", "n", F.expr(f"low div {width}").alias("_place")).agg(F.sort_array(F.collect_list(F.struct("low", "high", "hash"))).alias("children"))
        joined = F.sha2(F.array_join("children.hash", ""), 256)
        below = write_parquet(
            nodes.select(
                "tree",
                "n",
                F.col("children")[0]["low"].alias("low"),
                F.element_at("children", -1)["high"].alias("high"),
                F.when(F.col("n") == 1, F.col("children")[0]["hash"]).otherwise(joined).alias("hash"),
                "children",
            ),
            new_location(leaves.sparkSession, "manifest_level"),
        )
        levels.append(below)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The node of every tree that covers it whole: tree, hash."""
    whole = [level.filter("low = 0 and high = n").select("tree", "hash") for level in levels]
    return reduce(DataFrame.union, whole)


def _below(nodes: DataFrame, parents: DataFrame, width: int, carried: list[str]) -> DataFrame:
    """``nodes`` with ``carried`` of the parents and their own siblings put before the parents' ones.

    Parents cover ``width`` leaves, so the place in the level leads to the one that may contain a node.
    """
    above = parents.select(F.col("tree").alias("_tree"), F.expr(f"low div {width}").alias("_place"), F.col("low").alias("_low"), F.col("high").alias("_high"), "children", "siblings", *carried)
    contained = (F.col("tree") == F.col("_tree")) & (F.expr(f"low div {width}") == F.col("_place")) & (F.col("_low") <= F.col("low")) & (F.col("high") <= F.col("_high"))

    def beside(inside: Column) -> Column:
        return F.array_join(F.transform(inside, lambda c: c["hash"]), "")

    left = beside(F.filter("children", lambda c: c["high"] <= F.col("low")))
    right = beside(F.filter("children", lambda c: c["low"] >= F.col("high")))
    own = F.when(F.col("n") == 1, F.array().cast(_SIBLINGS)).otherwise(F.array(F.struct(left.alias("left"), right.alias("right"))))
    kept = [F.col(f"_node.{c}") for c in nodes.columns]
    packed = nodes.select(F.struct(*nodes.columns).alias("_node"), "tree", "n", "low", "high")
    return packed.join(above, contained).select(*kept, F.concat(own, F.col("siblings")).alias("siblings"), *carried)


def _with_siblings(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with their siblings from the lowest level to the top, then what ``tops`` has for their tree."""
    carried = [c for c in tops.columns if c not in ("tree", "siblings")]
    parents = None
    for i, level in reversed(list(enumerate(levels))):
        nodes = level.select("tree", "n", "low", "high", "children")
        found = nodes.filter("low = 0 and high = n").join(tops, "tree")
        if parents is not None:
            # the parent's own children are needed only to tell the siblings
            inner = nodes.filter("high - low < n").withColumnRenamed("children", "_children")
            found = found.unionByName(_below(inner, parents, FANOUT ** (i + 2), carried).withColumnRenamed("_children", "children"))
        parents = found
    return _below(leaves, parents, FANOUT, carried)


def prove(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot``, the top of the tree of their group, ``root``, and ``siblings``.

    ``siblings`` has an entry for every level from the row's to the root: the digests
    left and right of the row's side there, in a row. Columns of these names are replaced.
    """
    spark = rows.sparkSession
    kept = rows.drop("subroot", "root", "siblings")
    slim = kept.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("by"), F.col(digest).alias("hash"))
    placed = sequential_index(write_parquet(slim, new_location(spark, "manifest_rows")), ["group", "by", "hash"], name="place")
    # a tree is known by the place of its first row; written, the table shows its size, and a small one isn't shuffled for
    groups = write_parquet(placed.groupBy("group").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("n")), new_location(spark, "manifest_groups"))
    owned = placed.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    leaves = write_parquet(owned.select("row", "tree", "n", (F.col("place") - F.col("tree")).alias("low"), "hash"), new_location(spark, "manifest_leaves"))
    levels = _levels(leaves.select("tree", "n", "low", "hash"))

    tops = write_parquet(_tops(levels), new_location(spark, "manifest_tops"))
    number = tops.count()
    last = sequential_index(tops, ["tree"], name="place").select(F.col("tree").alias("subtree"), F.lit(0).cast("long").alias("tree"), F.lit(number).cast("long").alias("n"), (F.col("place") - 1).alias("low"), "hash")
    last = write_parquet(last, new_location(spark, "manifest_top_leaves"))
    upper = _levels(last.drop("subtree"))
    root = _tops(upper).select("tree", F.col("hash").alias("root"), F.array().cast(_SIBLINGS).alias("siblings"))
    above = _with_siblings(last.withColumn("high", F.col("low") + 1), upper, root)
    above = write_parquet(above.select(F.col("subtree").alias("tree"), F.col("hash").alias("subroot"), "root", "siblings"), new_location(spark, "manifest_proofs"))

    found = _with_siblings(leaves.drop("hash").withColumn("high", F.col("low") + 1), levels, above)
    return found.select(*(F.col("row")[c].alias(c) for c in kept.columns), "subroot", "root", "siblings")


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a digest leads to with these siblings; it differs from the true one if a row was changed."""
    return F.aggregate(siblings, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every row of a folder's ``documents``, by language, and try the proofs on changed rows.

    Of a third of the documents, chosen by the CRC-32 of their id, the letters A to Z
    are lower-cased before their root is recomputed, so ``verified`` is false where that changed a text.
    """
    documents = read_table(spark, folder, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", capitals, capitals.lower()))
    others = ["doc_id", "source", "lang", "n_chars"]
    leaves = documents.select("doc_id", "lang", row_digest(*others, "text").alias("leaf"), F.when(lowered.isNotNull(), row_digest(*others, lowered)).alias("changed"))
    found = prove(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("siblings")))
    proof = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
