"""Merkle proofs against a plain tree, on rows made up for the tests."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from tillroll.llm.manifest import document_proofs


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for every leaf what stands left and right of it on each level."""
    sides: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes, under = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, over = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for i, members in enumerate(under[at : at + 8]):
                for m in members:
                    sides[m].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(h(*run))
            over.append([m for members in under[at : at + 8] for m in members])
        nodes, under = above, over
    return nodes[0], sides


def expected(rows: list[tuple]) -> dict:
    langs: dict = {}
    for doc_id, text, lang, source, n_chars in sorted(rows):
        langs.setdefault(lang, []).append((doc_id, text, source, n_chars))
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([leaf(d, s, lang, n, t) for d, t, s, n in langs[lang]]) for lang in order}
    root, upper = tree([trees[lang][0] for lang in order])
    found = {}
    for place, lang in enumerate(order):
        subroot, sides = trees[lang]
        for (doc_id, text, source, n), own in zip(langs[lang], sides, strict=True):
            path = own + upper[place]
            folded = true = leaf(doc_id, source, lang, n, text)
            if zlib.crc32(str(doc_id).encode()) % 3 == 0 and text is not None:
                folded = leaf(doc_id, source, lang, n, "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
            for left, right in path:
                folded = h(left, folded, right)
            found[doc_id] = (true, subroot, root, h(*(a + b for a, b in path)), folded, folded == root)
    return found


@pytest.mark.parametrize("sizes", [{}, {"en": 1}, {"en": 9}, {"en": 600, None: 65, "é": 1, "z": 8, "": 2, **{f"l{i}": 1 for i in range(9)}}])
def test_proofs(spark, tmp_path, sizes):
    rows, at = [], -5
    for lang, size in sizes.items():
        for _ in range(size):
            at += 3
            text = [None, "", "Straße ÄB", "plain", "x" * 5000 + "Y"][at % 5]
            rows.append((at, text, lang, None if at % 7 == 0 else "s", None if at % 4 == 0 else len(text or "")))
    documents = spark.createDataFrame(rows[::-1], "doc_id long, text string, lang string, source string, n_chars long")
    documents.selectExpr("*", "1 as low", "2 as tree").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in document_proofs(spark, str(tmp_path)).collect()}
    assert found == (expected(rows) if rows else {})


def test_repeated_rows(spark, tmp_path):
    rows = [(1, "A b", "en", "s", 3)] * 3 + [(None, None, None, None, None)] * 2
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = document_proofs(spark, str(tmp_path)).collect()
    assert len(found) == 5
    assert all(r.verified for r in found if zlib.crc32(str(r.doc_id).encode()) % 3)
