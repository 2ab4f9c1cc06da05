"""Forecasts against what happened next, and against simpler rules, on the sample tables."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tillroll.plans.forecasts import repurchase_scores, store_sales_forecast
from tillroll.sources.tables import Tables


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.1"))


def without_later(spark, sample, day: str) -> Tables:
    return Tables(spark, frames={"receipts": sample["receipts"].filter(f"dt < timestamp_ntz '{day}'")})


def test_forecast_beats_repeating_the_last_week(spark, sample):
    found = {(r.store_id, r.sale_date): r.forecast for r in store_sales_forecast(spark, sample).collect()}
    daily = sample.clean_receipts.groupBy("store_id", F.to_date("dt").alias("day")).agg(F.sum("cheque_sum").cast("double").alias("s"))
    actual = {(r.store_id, r.day): r.s or 0.0 for r in daily.filter("day >= '2025-08-25'").collect()}
    last_week = {key: actual.get((key[0], date(2025, 8, 25 + (key[1] - date(2025, 9, 1)).days % 7)), 0.0) for key in found}
    error, naive = (sum((guess[k] - actual.get(k, 0.0)) ** 2 for k in found) for guess in (found, last_week))
    assert error <= 1.1 * naive
    assert sum(found.values()) == pytest.approx(sum(actual.get(k, 0.0) for k in found), rel=0.5)
    assert len(found) == 28 * len({store for store, _ in found})
    early = store_sales_forecast(spark, without_later(spark, sample, "2025-09-01"))
    assert {(r.store_id, r.sale_date): r.forecast for r in early.collect()} == pytest.approx(found)


def chance(pairs: list[tuple[float, bool]]) -> float:
    """That a random buyer ranks above a random other, ties counting half."""
    below = wins = 0.0
    groups: dict[float, list[int]] = {}
    for value, bought in pairs:
        groups.setdefault(value, [0, 0])[bought] += 1
    for _, (others, buyers) in sorted(groups.items()):
        wins += buyers * (below + others / 2)
        below += others
    return wins / (below * sum(b for _, b in groups.values()))


def test_scores_rank_and_match_later_purchases(spark, sample):
    scores = {r.customer_id: r.score for r in repurchase_scores(spark, sample).collect()}
    clean = sample.clean_receipts.filter("customer_id is not null").select("customer_id", (F.col("dt") < "2025-07-01").alias("past"), F.col("dt").between("2025-07-01", "2025-09-28 23:59:59").alias("next"))
    rows = clean.groupBy("customer_id").agg(F.count_if("past").alias("n"), F.max("next").alias("bought")).filter("n > 0").collect()
    assert len(scores) == pytest.approx(len(rows), rel=0.01)
    known = [r for r in rows if r.customer_id in scores]
    assert all(0 <= s <= 1 for s in scores.values())
    assert chance([(scores[r.customer_id], r.bought) for r in known]) >= chance([(r.n, r.bought) for r in known]) - 0.03
    assert sum(scores.values()) / len(scores) == pytest.approx(sum(r.bought for r in known) / len(known), abs=0.15)


def test_nothing_known(spark, sample):
    empty = without_later(spark, sample, "2020-01-01")
    assert store_sales_forecast(spark, empty).count() == repurchase_scores(spark, empty).count() == 0
