"""Hand-built edge cases: period bounds, ages, bands, cleaning, trends, cadence, lookups.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest

from builders import d, m, receipt, tables, ts
from tillroll.operators.cleaning import clean_receipts
from tillroll.plans import behaviour, customers, stores

CUSTOMER = (1, d("1990-05-01"), "Анна", "Иванова", "8 (912) 000-0000", "anna@example.net", 0)
STORE = (1, "АО «Тест»", 1, 3, m("100.00"), d("2010-01-01"), None)


def test_clean_receipts_collapses_repeats_and_drops_conflicts(spark):
    t = tables(
        spark,
        receipts=[
            receipt("a", "2025-03-01 10:00:00"),
            receipt("a", "2025-03-01 10:00:00"),  # exact repeat
            receipt("b", "2025-03-01 11:00:00", cheque="10.00"),
            receipt("b", "2025-03-01 11:00:00", cheque="12.00"),  # corrected re-send
            receipt("c", "2025-03-01 12:00:00", customer=None),
            receipt("c", "2025-03-01 12:00:00", customer=None),  # repeat with a NULL
            receipt("e", "2025-03-01 12:00:00", customer=None),
            receipt("e", "2025-03-01 12:00:00", customer=7),  # NULL against a value
        ],
    )
    got = sorted(r.id for r in clean_receipts(t["receipts"]).collect())
    assert got == ["a", "c"]


def test_whole_day_and_instant_bounds(spark):
    rows = [
        receipt("r1", "2025-01-31 00:00:00"),
        receipt("r2", "2025-01-31 23:59:59"),
        receipt("r3", "2025-02-01 00:00:00"),
    ]
    t = tables(spark, receipts=rows, customers=[CUSTOMER], stores=[STORE])
    busiest = stores.busiest_store(spark, t, "2025-01-31", "2025-01-31").collect()
    assert busiest[0].receipts == 2
    instant = customers.period_receipts_with_buyer(spark, t, "2025-01-01", "2025-01-31").collect()
    assert [r.id for r in instant] == ["r1"]
    statement = customers.customer_statement(spark, t, 1, "2025-01-01", "2025-01-31").collect()
    assert [r.transaction_id for r in statement] == ["r3", "r2", "r1"]


def test_reversed_period_is_empty(spark):
    t = tables(spark, receipts=[receipt("r1", "2025-03-05 10:00:00")])
    assert stores.busiest_store(spark, t, "2025-03-31", "2025-03-01").count() == 0


def test_leap_day_birthday(spark):
    people = [(7, d("2000-02-29"), "Ира", "Ли", None, None, 1)]
    t = tables(spark, customers=people)
    before = customers.customer_age_variants(spark, t, "2001-02-28").collect()[0]
    after = customers.customer_age_variants(spark, t, "2001-03-01").collect()[0]
    assert (before.age, after.age) == (0, 1)


def test_future_birth_date_gives_negative_age(spark):
    people = [(7, d("2030-06-01"), "Ира", "Ли", None, None, 1)]
    t = tables(spark, customers=people)
    row = customers.customer_age_groups(spark, t, "2025-09-01").collect()[0]
    assert (row.age, row.age_group) == (-4, "18-24")


def test_basket_bands(spark):
    rows = [receipt(f"r{q}", "2025-01-01 10:00:00", qnty=q) for q in (4, 5, 10, 11, 15, 16)]
    t = tables(spark, receipts=rows)
    got = {r.qnty: r.band for r in behaviour.basket_size_bands(spark, t).collect()}
    assert got == {4: "<5", 5: "5-10", 10: "5-10", 11: "11-15", 15: "11-15", 16: None}


def test_spend_trend_slope_and_minimum(spark):
    rows = [receipt(f"a{i}", f"2025-01-0{i} 10:00:00", customer=1, cheque=f"{10 * i}.00") for i in range(1, 7)]
    rows += [receipt(f"b{i}", f"2025-01-0{i} 10:00:00", customer=2, cheque="5.00") for i in range(1, 6)]
    t = tables(spark, receipts=rows)
    got = behaviour.spend_trend(spark, t).collect()
    assert [r.customer_id for r in got] == [1]
    assert got[0].regression_k == pytest.approx(10.0)


def test_purchase_cadence_pools_gaps(spark):
    lines = [
        (f"l{i}", ts(f"2025-03-{day:02d} 10:00:00"), 1, 1, 10, m("1.000"))
        for i, day in enumerate((1, 1, 4, 10))
    ]
    t = tables(
        spark,
        receipt_lines=lines,
        products=[(10, 2, None, m("5.00"), "шт")],
        categories=[(2, "Кофе"), (3, "Сахар")],
    )
    row = behaviour.purchase_cadence(spark, t).collect()[0]
    assert (row.category, row.avg_gap, row.min_gap, row.max_gap) == ("Кофе", 4.5, 3, 6)


def test_single_name_is_not_an_outlier(spark):
    people = [
        (1, d("1950-01-01"), "Уникум", "А", None, None, 1),
        (2, d("1990-01-01"), "Анна", "Б", None, None, 0),
        (3, d("1991-01-01"), "Анна", "В", None, None, 0),
    ]
    t = tables(spark, customers=people)
    assert customers.age_outliers_by_name(spark, t).collect()[0].outliers == 0


def test_spend_stats_without_matches(spark):
    t = tables(spark, receipts=[receipt("r1", "2025-01-01 10:00:00")], customers=[CUSTOMER])
    row = customers.spend_stats_by_name(spark, t, "Никто").collect()[0]
    assert (row.total, row.cnt, row.average) == (None, 0, None)


def test_idle_active_store_ranks_first(spark):
    shops = [STORE, (2, "ООО «Пусто»", 1, 1, None, d("2020-01-01"), None)]
    t = tables(
        spark,
        receipts=[receipt("r1", "2025-05-01 10:00:00", store=1)],
        stores=shops,
        cities=[(1, "Город", None)],
    )
    got = stores.weakest_active_stores(spark, t).collect()
    assert [(r.store_id, r.receipts, float(r.revenue)) for r in got] == [(2, 0, 0.0), (1, 1, 100.0)]
    ratio = stores.receipts_per_active_store(spark, t, "2025-01-01").collect()[0].ratio
    assert ratio == 0.5


def test_customer_record_for_unknown_ids(spark):
    t = tables(spark, customers=[CUSTOMER])
    got = {r.id: r.first_name for r in customers.customer_record(spark, t, [1, 1, 99, None]).collect()}
    assert got == {1: "Анна", 99: None}


def test_name_search_ignores_case_but_not_yo(spark):
    people = [
        (1, d("1970-01-01"), "Пётр", "Семёнов", None, None, 1),
        (2, d("1970-01-01"), "Петр", "Семенов", None, None, 1),
    ]
    t = tables(spark, customers=people)
    got = {r.id for r in customers.customer_name_search(spark, t, "ПЁТ", "zzz").collect()}
    assert got == {1}


def test_namesake_buyers_stay_apart(spark):
    people = [
        (1, d("1990-01-01"), "Анна", "Иванова", None, None, 0),
        (2, d("1991-01-01"), "Анна", "Иванова", None, None, 0),
    ]
    rows = [receipt("r1", "2025-04-08 10:00:00", customer=1), receipt("r2", "2025-04-09 10:00:00", customer=2)]
    t = tables(spark, receipts=rows, customers=people)
    assert customers.period_buyers(spark, t).count() == 2


def test_materialised_bundle_gives_the_same_results(spark, data_root):
    import os

    from tillroll.sources.tables import Tables

    folder = os.path.join(data_root, "odd")
    plain = sorted(behaviour.monthly_sales(spark, folder).collect())
    bundle = Tables(spark, folder).materialise()
    assert sorted(behaviour.monthly_sales(spark, bundle).collect()) == plain
    assert "FileScan parquet" in bundle.clean_receipts._jdf.queryExecution().executedPlan().toString()
    plan = stores.busiest_store(spark, bundle)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(dt,2025-03-01T00:00)" in plan


def test_cadence_per_customer_and_months_by_year(spark):
    lines = [
        (f"l{i}", ts(f"2025-03-{day:02d} 10:00:00"), cust, 1, 10, m("1.000"))
        for i, (cust, day) in enumerate([(1, 1), (1, 3), (1, 5), (2, 1), (2, 11)])
    ]
    t = tables(
        spark,
        receipt_lines=lines,
        products=[(10, 2, None, m("5.00"), "шт")],
        categories=[(2, "Кофе")],
    )
    pooled = behaviour.purchase_cadence(spark, t).collect()[0]
    per_customer = behaviour.purchase_cadence(spark, t, mode="per_customer").collect()[0]
    assert pooled.avg_gap == pytest.approx(14 / 3) and per_customer.avg_gap == pytest.approx(6.0)
    assert (per_customer.min_gap, per_customer.max_gap) == (2, 10)

    rows = [receipt("a", "2024-10-05 10:00:00"), receipt("b", "2025-09-05 10:00:00"), receipt("c", "2024-10-06 10:00:00")]
    t = tables(spark, receipts=rows)
    merged = {r.month_name: r.transactions for r in behaviour.monthly_sales(spark, t, months=13).collect()}
    split = {r.month_name: r.transactions for r in behaviour.monthly_sales(spark, t, months=13, merge_years=False).collect()}
    assert merged == {"October  ": 2, "September": 1}
    assert split == {"October 2024": 2, "September 2025": 1}


def test_tables_stored_as_folders(spark, data_root):
    import os
    import tempfile

    from tillroll.plans.quality import split_receipts
    from tillroll.sources.tables import Tables
    from tillroll.streaming.receipts import stream_receipts_ingest

    root = tempfile.mkdtemp(prefix="folders-")
    source = Tables(spark, os.path.join(data_root, "sf0.001"))
    for name in ("receipts", "stores"):
        source[name].repartition(3).write.parquet(os.path.join(root, name))
    t = Tables(spark, root)
    assert t.is_folder("receipts") and t.path("receipts").endswith("/receipts")
    assert sorted(stores.busiest_store(spark, t).collect()) == sorted(stores.busiest_store(spark, source).collect())
    streamed = stream_receipts_ingest(spark, Tables(spark, root))
    clean, _ = split_receipts(source["receipts"])
    assert sorted(streamed.collect()) == sorted(clean.collect())


def test_customer_lookup_sees_versions_of_other_customers(spark):
    rows = [
        receipt("x", "2025-03-01 10:00:00", customer=1),
        receipt("x", "2025-03-01 10:00:00", customer=2),  # re-sent under another card
        receipt("y", "2025-03-02 10:00:00", customer=1),
        receipt("y", "2025-03-02 10:00:00", customer=1),
    ]
    t = tables(spark, receipts=rows, stores=[STORE])
    assert [r.id for r in customers.customer_receipts(spark, t, 1).collect()] == ["y"]
    assert [r.transaction_id for r in customers.customer_statement(spark, t, 2).collect()] == []
