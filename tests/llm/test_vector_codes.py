"""Vector codes against plain k-means in whole numbers, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm.vector_codes import code_vectors, embedding_codes, nearest


def expected(rows: list[tuple], parts: int = 16, entries: int = 64, rounds: int = 2) -> dict:
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]

    def assigned() -> dict:
        return {i: [min((sum((a - b) ** 2 for a, b in zip(own, e, strict=True)), n) for n, e in enumerate(books[p])) for p, own in enumerate(v)] for i, v in cut.items()}

    for _ in range(rounds):
        found = assigned()
        for p in range(parts):
            members = defaultdict(list)
            for i, best in found.items():
                members[best[p][1]].append(cut[i][p])
            for n, own in members.items():
                books[p][n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assigned()
    errors = {i: sum(d for d, _ in best) for i, best in found.items()}
    by_label = defaultdict(int)
    for i, _, label in kept:
        by_label[label] += errors[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {i: ("".join(f"{n:02x}" for _, n in found[i]), errors[i], by_label[label], digest) for i, _, label in kept}


@pytest.mark.parametrize("count", [1, 40, 400])
def test_codes(spark, tmp_path, count):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(32)] for _ in range(9)]
    rows = []
    for i in range(count):
        vector = [float(np.float32(x + rng.gauss(0, 0.05))) for x in rng.choice(centres)]
        rows.append((5 * i - 40, vector if i % 11 else [0.5] * 32, rng.choice([None, 1, 2])))
    odd = [None, [], [None] * 32, [float("nan")] + [0.1] * 31, [float("-inf")] * 32]
    rows += [(-1000 + i, v, 1) for i, v in enumerate(odd)]
    spark.createDataFrame([(*r, "x", 3) for r in rows], "vec_id long, embedding array<float>, label int, code string, error int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r.vec_id: tuple(r)[1:] for r in embedding_codes(spark, str(tmp_path)).collect()}
    assert found == expected(rows)


def test_nothing_to_code(spark):
    books, coded = code_vectors(spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int"))
    assert books.size == 0
    assert coded.count() == 0


def test_balls_find_what_all_comparisons_find():
    rng = np.random.default_rng(3)
    for size in (1, 2, 30):
        entries = rng.integers(-20, 20, (size, 3))
        parts = np.concatenate([rng.integers(-25, 25, (500, 3)), entries, entries * 50])
        distances = ((parts[:, None] - entries) ** 2).sum(2)
        best, least = nearest(parts, entries, rng.integers(0, size, len(parts)))
        assert (best == distances.argmin(1)).all()
        assert (least == distances.min(1)).all()
