"""Similarity joins and repeated passages against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from corpus_pipeline import without_benchmark, without_near_copies
from tillroll.llm import repeated_passages
from tillroll.operators.components import components
from tillroll.llm.embedding_copies import link_vectors
from tillroll.llm.filters import keep_decided, row_id
from tillroll.llm.near_copies import link_near_copies
from tillroll.llm.repeated_passages import merge_runs, remove_repeated_passages


def smallest(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that links lead to from each."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 7000), (100, 99), (5, 5)] + [(500, i) for i in range(501, 560)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest(list({x for link in links for x in link}), links)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies(spark, size, percent):
    rng = random.Random(3)
    base = [str(rng.randrange(400)) for _ in range(300)]
    rows = []
    for i in range(250):
        words = base[: rng.choice([8, 60, 300])]
        share = rng.choice([0, 0.004, 0.02])
        rows.append((3 * i, " ".join(f"z{rng.randrange(9)}" if rng.random() < share else w for w in words)))
    rows += [(9001, None), (9002, ""), (9003, " "), (9004, "a"), (9005, "A"), (9006, "a b")]
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    ids = list(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[:i] if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    component = smallest(ids, links)
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    assert {tuple(r) for r in link_near_copies(table, size, percent).collect()} == {(d, len(s), component[d]) for d, s in sets.items()}
    assert link_near_copies(table.limit(0), size, percent).count() == 0


def test_embeddings(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.25).tolist(), i % 3) for i in range(300)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)]
    rows += [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [float("nan")] * 8, 0), (2003, rows[0][1], None), (2004, [1.0], 0), (2005, [None, 1.0], 0)]
    fit = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if i < 2000]
    links = [(a, b) for i, (a, v, x) in enumerate(fit) for b, w, y in fit[:i] if x == y and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93]
    assert len(links) > 100
    counts = Counter(x for link in links for x in link)
    component = smallest([r[0] for r in rows], links)
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {tuple(r) for r in found} == {(r[0], counts[r[0]], component[r[0]]) for r in rows}


def test_merge_keeps_shared_prefixes():
    rng = random.Random(1)

    def prefixes(strings: list[bytes]) -> list[int]:
        return [0] + [next((i for i in range(8) if a[i] != b[i]), 8) for a, b in zip(strings, strings[1:], strict=False)]

    for _ in range(100):
        runs = [sorted(bytes(rng.choices(b"ab", k=8)) for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(1, 9))]
        merged, shared = merge_runs([(run, prefixes(run)) for run in runs], 8)
        strings = [runs[run][place] for run, place in merged]
        assert strings == sorted(s for run in runs for s in run)
        assert shared == prefixes(strings)


@pytest.mark.parametrize("length", [20, 70, 200])
def test_repeated_passages(spark, length):
    rng = random.Random(5)
    words = ["".join(rng.choices("abé ", k=rng.randrange(1, 9))) for _ in range(50)]
    shared = ["".join(rng.choices(words, k=70)) for _ in range(5)]
    rows = [(i, "".join(rng.choice(shared)[rng.randrange(20) :] if rng.random() < 0.3 else rng.choice(words) for _ in range(9))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "a" * 500), (903, "x")]
    starts = Counter(raw[i : i + length] for _, t in rows for raw in [(t or "").encode()] for i in range(len(raw) - length + 1))
    expected = set()
    for doc, text in rows:
        raw = (text or "").encode()
        gone = {j for i in range(len(raw) - length + 1) if starts[raw[i : i + length]] > 1 for j in range(i, i + length)}
        expected.add((doc, len(raw), sum(j - 1 not in gone for j in gone), hashlib.sha256(bytes(c for j, c in enumerate(raw) if j not in gone)).hexdigest()))
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length)
    assert {tuple(r) for r in found.selectExpr("doc_id", "n_bytes", "size(removed)", "sha2(kept, 256)").collect()} == expected


def test_common_line_is_not_merged_in_one_task(spark, monkeypatch):
    """However many texts have a line, strings are merged by cores that only a few bytes can stand next to."""
    rng = random.Random(8)
    line = "".join(rng.choices("abcdefgh ", k=260))
    around = [["".join(rng.choices("ab", k=200)) for _ in range(2)] for _ in range(900)]
    texts = spark.createDataFrame([(i, a + line + b) for i, (a, b) in enumerate(around)], "doc_id long, text string").coalesce(1)
    merged, crowded = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def counted(length, batches):
        sizes = Counter()
        for batch in batches:
            for r in batch.to_pylist():
                sizes[r["bucket"]] += len(repeated_passages._unpacked(r["run"], r["size"], length)[0])
        merged.add(sum(sizes.values()))
        crowded.add(sum(n > 200 for n in sizes.values()))
        yield from ()

    monkeypatch.setattr(repeated_passages, "PLACES_HELD", 1)
    monkeypatch.setattr(repeated_passages, "_repeats", counted)
    remove_repeated_passages(texts, 200)
    assert merged.value > 900
    assert crowded.value == 0


def test_keep_decided(spark):
    rows = [(1, "a"), (2, "b"), (2, "c"), (2, "c"), (None, "d"), (None, "e"), (None, "f"), (None, "f"), (3, None), (3, None)]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, _mark string")
    decisions = documents.filter("text is not null").select(row_id().alias("row_id"), (~F.col("text").isin("b", "d")).alias("kept"))
    found = keep_decided(documents, decisions)
    assert found.columns == documents.columns
    assert sorted(str(r.text) for r in found.collect()) == ["None", "None", "a", "c", "c", "e", "f", "f"]
    assert sorted(str(r.text) for r in keep_decided(documents, decisions, once=True).collect()) == ["None", "None", "a", "c", "e", "f"]
    assert keep_decided(documents.limit(0), decisions.limit(0)).count() == 0


def test_documents_without_own_id_stay(spark, tmp_path):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[3]), (None, texts[2]), (7, texts[4]), (7, texts[4]), (None, None), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(str, without_near_copies(spark, documents, "").collect()))
    assert kept == sorted(str(Row(doc_id=d, text=t)) for d, t in [rows[0], rows[1], rows[2], rows[3], rows[6], rows[8], rows[9]])

    spark.createDataFrame([(1, texts[0]), (2, texts[2]), (3, "b7"), (4, "d1 d2 d3 d4 d5 d6 d7 d8 d9")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = without_benchmark(spark, documents, str(tmp_path)).collect()
    assert sorted(str(r.text) for r in clean) == sorted(str(t) for _, t in rows if t not in (texts[0], texts[2]))
