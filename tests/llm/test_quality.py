"""The quality classifier on held-out texts, made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm.quality import Machine, document_quality, features

LABELS = "doc_id long, quality int, toxic int"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def texts(count: int) -> list[tuple[int, str, int]]:
    """Invented words; bad texts shout, or end their words in odd signs."""
    rng = random.Random(11)
    rows = []
    for i in range(count):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 90))]
        bad = i % 6 == 0
        if bad:
            words = [w.upper() + "!!" for w in words] if i % 12 else [w + rng.choice(["###", "%%%"]) for w in words]
        rows.append((i, " ".join(words), int(not bad)))
    return rows


def written(spark, path, documents: list[tuple], labels: list[tuple]) -> str:
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(labels, LABELS).write.parquet(str(path / "labels.parquet"))
    return str(path)


def held_out(i: int) -> bool:
    return zlib.crc32(str(i).encode()) % 5 == 0


def test_held_out_texts(spark, tmp_path):
    rows = texts(600)
    # held-out labels say the opposite here, which would show if they were learned from
    labels = [(i, 1 - q if held_out(i) else q, None) for i, _, q in rows] + [(None, 0, 0), (0, None, 0), (9999, 1, 0)]
    odd = [(-1, None), (-2, ""), (None, "no id"), (-3, "long text " * 50_000)]
    documents = [(i, t, "en", "s", len(t), "x") for i, t, _ in rows] + [(i, t, None, None, None, None) for i, t in odd]
    found = document_quality(spark, written(spark, tmp_path, documents, labels)).collect()
    assert len(found) == len(documents)
    truth = {i: q for i, _, q in rows}
    own = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(own) > 80
    assert sum(r.predicted == truth[r.doc_id] for r in own) >= 0.97 * len(own)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)


@pytest.mark.parametrize("labels", [[], [(1, 0, 0), (2, 0, 0)]])
def test_nothing_to_learn(spark, tmp_path, labels):
    documents = [(i, t, "en", "s", 1, None) for i, t in enumerate(["One text.", "ANOTHER!!", None])]
    assert {r.predicted for r in document_quality(spark, written(spark, tmp_path, documents, labels)).collect()} == {1}


def test_score_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    machine = Machine(0.5, rng.normal(size=1 << 18), rng.normal(size=(1 << 18, 4)))
    [(at, amounts)] = features(pa.RecordBatch.from_pylist([{"text": "Some words, and some more."}]))
    pairs = sum(machine.vectors[at[i]] @ machine.vectors[at[j]] * amounts[i] * amounts[j] for i in range(len(at)) for j in range(i))
    assert machine.score(at, amounts) == pytest.approx(0.5 + machine.weights[at] @ amounts + pairs)
