"""Plan shape: filters reach the scan, no Python in batch plans, few shuffles."""

from __future__ import annotations

import os

import pytest

from tillroll.plans import behaviour, customers, stores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    ("query", "bound"),
    [
        (stores.busiest_store, "GreaterThanOrEqual(dt,2025-03-01T00:00)"),
        (stores.store_units_sold, "EqualTo(store_id,1)"),
        (stores.busiest_store_units, "GreaterThanOrEqual(dt,"),
        (stores.stores_with_large_receipt, "GreaterThanOrEqual(cheque_sum,35000"),
        (stores.large_receipts_with_store, "GreaterThan(cheque_sum,10000"),
        (customers.period_buyers, "GreaterThanOrEqual(dt,2025-04-07T00:00)"),
        (customers.period_receipts_with_buyer, "GreaterThanOrEqual(dt,2025-01-01T00:00)"),
        (customers.receipts_per_buyer_by_gender, "GreaterThanOrEqual(dt,"),
        (behaviour.first_purchases_by_day, "GreaterThanOrEqual(dt,2025-03-01T00:00)"),
        (behaviour.basket_size_range, "GreaterThanOrEqual(dt,2025-04-01T00:00)"),
    ],
)
def test_narrow_filters_reach_the_receipt_scan(spark, folder, query, bound):
    pushed = [line.split("PushedFilters:")[1] for line in _plan(query(spark, folder)).splitlines() if "PushedFilters:" in line]
    assert any(bound in filters for filters in pushed), pushed


def test_large_inputs_are_reduced_before_semi_joins(spark, folder):
    for query in (customers.customers_with_large_receipt, customers.lapsed_customers):
        below = _plan(query(spark, folder)).split("Join", 1)[1]
        assert "HashAggregate(keys=[id" in below


def test_lookup_filter_is_pushed_down(spark, folder):
    plan = _plan(customers.customer_receipts(spark, folder, 1))
    assert "EqualTo(customer_id,1)" in plan


@pytest.mark.parametrize(
    "query",
    [stores.busiest_store, customers.age_group_sales, behaviour.monthly_sales, behaviour.dominant_receipts,
     behaviour.purchase_cadence],
)
def test_batch_queries_stay_in_the_jvm(spark, folder, query):
    plan = _plan(query(spark, folder))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_receipt_cleaning_is_one_partial_aggregate_and_one_shuffle(spark, folder):
    plan = _plan(behaviour.basket_size_bands(spark, folder))
    assert plan.count("Exchange hashpartitioning(id") == 1
    assert "partial_min" in plan and "SortAggregate" not in plan


def test_bucketed_lookup_prunes_buckets(spark, data_root):
    from tillroll.plans import layout

    df = layout.bucketed_lookup(spark, os.path.join(data_root, "sf0.001"), (1, 2, 3), 16)
    plan = _plan(df)
    assert "Bucketed: true" in plan and "SelectedBucketsCount" in plan
