"""Persons, histories, scores, pairs and classes on hand-built rows (all made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from builders import d, m, receipt, tables, ts

from tillroll.plans import behaviour, customers, maintenance, stores


def customer(i, first="Анна", last="Орлова", phone=None, email=None):
    return (i, None, first, last, phone, email, None)


def test_a_long_chain_and_a_shared_phone_are_one_person_each(spark):
    chain = [customer(i, phone=f"+7 900 {i // 2:07d}", email=f" A{(i + 1) // 2}@X.ru") for i in range(100, 160)]
    shared = [customer(i, "Пётр", " ПЕТРОВ ", "8 (911) 111-11-11") for i in range(5000, 8000)]
    others = [customer(1, "Петр", "Петров", "89111111111"), customer(2, None, "Петров", "89111111111"), customer(3, phone="12345"), customer(4, phone="12345", email=" ")]
    found = {r.customer_id: (r.person_id, r.registrations) for r in customers.resolve_duplicate_customers(spark, tables(spark, customers=chain + shared + others)).collect()}
    assert {found[c[0]] for c in chain} == {(100, 60)}
    assert {found[c[0]] for c in shared} == {(5000, 3000)}
    assert {found[c[0]] for c in others} == {(i, 1) for i in (1, 2, 3, 4)}


def test_latest_versions_are_the_customers_after_the_batch(spark):
    def request(seq, kind, who, first=None, email=None):
        return (seq, kind, who, first, "Новикова", None, None, email, None, ts(f"2025-09-01 00:00:{seq:02d}"))

    batch = [
        request(1, "rename", 1, "Мария"), request(2, "email", 1, email="a@x.ru"), request(3, "rename", 1, "Мария"),
        request(4, "email", 1), request(5, "new", None, "Ольга"), request(6, "rename", 99, "Никто"), request(7, " EMAIL", 2),
    ]
    t = tables(spark, customers=[customer(1), customer(2)], customer_requests=batch)
    rows = maintenance.customer_history(spark, t).orderBy("customer_id", "version").collect()
    assert [(r.customer_id, r.version, r.first_name, r.email) for r in rows] == [
        (1, 1, "Анна", None), (1, 2, "Мария", None), (1, 3, "Мария", "a@x.ru"), (1, 4, "Мария", None), (2, 1, "Анна", None), (3, 1, "Ольга", None),
    ]
    assert [r.valid_from and r.valid_from.second for r in rows] == [None, 1, 2, 4, None, 5]
    assert [r.valid_to and r.valid_to.second for r in rows] == [1, 2, 4, None, None, None]
    after = maintenance.apply_customer_requests(spark, t).collect()
    assert {tuple(r) for r in after} == {(r.customer_id, r.birth_dt, r.first_name, r.last_name, r.phone, r.email, r.gender) for r in rows if r.valid_to is None}


def test_equal_buyers_get_equal_scores(spark):
    sales = [receipt(f"r{i}", "2025-08-01 10:00:00", customer=i, cheque="10.00") for i in range(8)]
    sales += [receipt("s1", "2025-08-31 23:59:59", customer=8, cheque=None), receipt("s2", "2025-08-30 10:00:00", customer=9, cheque="99.00"), receipt("s3", "2025-09-01 00:00:00", customer=10)]
    found = {r.customer_id: tuple(r)[1:] for r in behaviour.customer_rfm_scores(spark, tables(spark, receipts=sales)).collect()}
    assert {found[i] for i in range(8)} == {(31, 1, Decimal("10.00"), 1, 1, 1)}
    assert found[8] == (1, 1, Decimal("0.00"), 5, 1, 1)
    assert found[9] == (2, 1, Decimal("99.00"), 5, 1, 5)
    assert 10 not in found


def line(rid, art, qnty="1.000"):
    return (rid, ts("2025-08-01 10:00:00"), 1, 1, art, m(qnty) if qnty else None)


def test_largest_receipt_without_a_date_loses_ties(spark):
    sales = [receipt("a", None), receipt("b", "2025-03-05 10:00:00")]
    assert [tuple(r) for r in behaviour.largest_receipt_share_by_month(spark, tables(spark, receipts=sales)).collect()] == [(202503, 50.0)]


def test_grading_twice_changes_nothing(spark):
    grades = [(1, "math", None), (1, "math", None), (2, "art", "B")]
    scores = [(1, 1, "math", 95), (2, 1, "math", None), (3, 2, "Art", 99), (4, 9, "math", 80)]
    t = tables(spark, grades=grades, score_requests=scores)
    once = maintenance.grades_snapshot(spark, t)
    twice = maintenance.assign_grades(once, t["score_requests"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "math", "F"), (1, "math", "F"), (2, "art", "B")]


def test_swapped_periods_swap_the_categories(spark):
    goods = [(1, 10, None, m("5.00"), "шт"), (2, 20, None, m("5.00"), "шт")]
    lines = [(f"r{day}{who}", ts(f"2025-0{day}-01 10:00:00"), who, 1, art, m("1.000")) for who in (1, 2) for day, art in ((4, who), (4, 2), (7, 1))]
    t = tables(spark, products=goods, receipt_lines=lines)
    periods = [("2025-04-01", "2025-04-30"), ("2025-07-01", "2025-07-31")]
    # customer 1 spends the same on both categories at first, so the smaller id counts
    assert [tuple(r) for r in behaviour.category_switching(spark, t, *periods).collect()] == [(20, 10, 1)]
    assert [tuple(r) for r in behaviour.category_switching(spark, t, *periods[::-1]).collect()] == [(10, 20, 1)]


def store(i, opened, closed=None, city=1):
    return (i, f"S{i}", city, 1, None, d(opened), closed and d(closed))


def test_a_leap_day_is_compared_with_the_day_before_it(spark):
    sales = [receipt("a", "2023-02-28 12:00:00", cheque="50.00"), receipt("b", "2024-02-29 12:00:00", cheque="75.00"), receipt("c", "2024-02-28 12:00:00")]
    shops = [store(1, "2023-02-28"), store(2, "2020-01-01"), store(3, "2023-03-01"), store(4, "2020-01-01", "2024-02-29")]
    found = stores.like_for_like_growth(spark, tables(spark, receipts=sales, stores=shops), "2024-02-29", "2024-02-29").collect()
    assert [tuple(r) for r in found] == [(1, 2, m("50.00"), m("75.00"), 0.5)]


def test_runs_of_missing_days_end_at_delivered_ones(spark):
    sales = [receipt("a", "2025-01-05 23:59:59"), receipt("b", "2025-01-09 00:00:00"), receipt("c", None), receipt("x", "2025-01-03 10:00:00", store=9)]
    shops = [store(1, "2025-01-03"), store(2, "2024-01-01", "2025-01-04"), store(3, "2025-02-01")]
    found = stores.missing_store_days(spark, tables(spark, receipts=sales, stores=shops), "2025-01-01", "2025-01-11")
    assert sorted(tuple(r) for r in found.collect()) == [(1, d("2025-01-06"), d("2025-01-08"), 3), (2, d("2025-01-01"), d("2025-01-04"), 4)]
