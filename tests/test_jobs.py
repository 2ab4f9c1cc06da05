"""Maintenance jobs, order statistics, trigram search and layouts, checked by laws and brute force.

Hand-built rows here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import shutil
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import d, m, tables, ts
from tillroll import Tables
from tillroll.operators.grouping import add_earlier_sums, number_within_groups, sort_into_pieces
from tillroll.operators.ordering import counts_in_order, kth_smallest, percentile_cont, sequential_index
from tillroll.operators.transfers import settle
from tillroll.operators.trigrams import build_postings, search, write_postings
from tillroll.plans import layout, maintenance, stores


def test_sequential_index_is_dense_and_ordered(spark):
    values = [random.Random(7).randint(-50, 50) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long")
    rows = sequential_index(df, ["v", "k"]).orderBy("idx").collect()
    assert [r.idx for r in rows] == list(range(1, 501))
    assert [(r.v, r.k) for r in rows] == sorted((v, k) for k, v in enumerate(values))


def test_percentiles_match_brute_force(spark):
    rng = random.Random(3)
    values = [Decimal(rng.randint(-10000, 100000)) / 100 for _ in range(1001)]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(10,2)")
    s = sorted(float(v) for v in values)
    for p in (0.0, 0.25, 0.8, 1.0):
        h = 1 + p * (len(s) - 1)
        lo = math.floor(h)
        want = s[lo - 1] + (h - lo) * (s[min(lo, len(s) - 1)] - s[lo - 1])
        assert percentile_cont(df, "x", p).collect()[0].value == pytest.approx(want)
    picked = kth_smallest(counts_in_order(df, "x"), "x", [1, 500, 1001])
    assert {r.rank: float(r.value) for r in picked.collect()} == {1: s[0], 500: s[499], 1001: s[1000]}


def test_number_within_groups_keeps_null_group(spark):
    rows = [(None, 3), (None, 1), (5, 2), (5, 9), (None, 2)]
    df = spark.createDataFrame(rows, "g long, o long")
    got = {(r.g, r.o, r.rn) for r in number_within_groups(df, ["g"], [F.col("o")]).collect()}
    assert got == {(None, 1, 1), (None, 2, 2), (None, 3, 3), (5, 2, 1), (5, 9, 2)}


def test_transfers_follow_sequential_order(spark):
    accounts = [(1, "A", 100), (2, "B", 0), (3, "C", 10)]
    requests = [
        (1, 2, 1, m("50.00"), ts("2025-09-01 00:00:00")),  # B cannot pay yet
        (2, 1, 2, m("100.00"), ts("2025-09-01 00:01:00")),
        (3, 2, 1, m("50.00"), ts("2025-09-01 00:02:00")),  # now B can
        (4, 3, 3, m("5.00"), ts("2025-09-01 00:03:00")),
        (5, 3, 1, m("0.00"), ts("2025-09-01 00:04:00")),
        (6, 3, 1, m("1.50"), ts("2025-09-01 00:05:00")),
        (7, 3, 9, m("1.00"), ts("2025-09-01 00:06:00")),
        (8, 3, 1, None, ts("2025-09-01 00:07:00")),
    ]
    t = tables(spark, accounts=accounts, transfer_requests=requests)
    outcomes, balances = settle(t["accounts"], t["transfer_requests"])
    got = {r.seq: (r.status, r.reason, r.balance_after) for r in outcomes.collect()}
    assert got == {
        1: ("rejected", "insufficient_funds", 0),
        2: ("accepted", None, 0),
        3: ("accepted", None, 50),
        4: ("rejected", "self_transfer", 10),
        5: ("rejected", "bad_amount", 10),
        6: ("rejected", "bad_amount", 10),
        7: ("rejected", "unknown_account", 10),
        8: ("rejected", "bad_amount", 10),
    }
    assert {r.id: r.balance for r in balances.collect()} == {1: 50, 2: 50, 3: 10}


def _sequential_transfers(folder):
    acc = pd.read_parquet(os.path.join(folder, "accounts.parquet"))
    reqs = pd.read_parquet(os.path.join(folder, "transfer_requests.parquet")).sort_values("seq")
    bal = dict(zip(acc.id, acc.balance))
    out = {}
    for r in reqs.itertuples():
        a = r.amount
        if a is None or pd.isna(a) or a <= 0 or a != int(a):
            reason = "bad_amount"
        elif r.from_id == r.to_id:
            reason = "self_transfer"
        elif r.from_id not in bal or r.to_id not in bal:
            reason = "unknown_account"
        elif bal[r.from_id] < int(a):
            reason = "insufficient_funds"
        else:
            reason = None
            bal[r.from_id] -= int(a)
            bal[r.to_id] += int(a)
        out[r.seq] = ("accepted" if reason is None else "rejected", reason, bal.get(r.from_id))
    return out, bal


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfers_equal_a_sequential_loop(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    want_outcomes, want_balances = _sequential_transfers(folder)
    got = maintenance.transfer_outcomes(spark, folder).collect()
    assert {r.seq: (r.status, r.reason, r.balance_after) for r in got} == want_outcomes
    accounts = maintenance.transfer_funds(spark, folder).collect()
    assert {r.id: r.balance for r in accounts} == want_balances
    assert all(r.balance >= 0 for r in accounts)


def test_customer_requests(spark):
    people = [(1, d("1980-01-01"), "Анна", "А", None, "a@example.org", 0), (5, None, "Олег", "Б", None, None, 1)]
    requests = [
        (1, "rename", 1, "Аня", None, None, None, None, None, ts("2025-09-01 01:00:00")),
        (2, "rename", 1, "Анюта", None, None, None, None, None, ts("2025-09-01 02:00:00")),
        (3, "email", 1, None, None, None, None, None, None, ts("2025-09-01 03:00:00")),  # erases
        (4, " NEW", None, "Ян", "В", d("2000-01-01"), "1", "y@example.org", 1, ts("2025-09-01 04:00:00")),
        (5, "rename", 42, "Призрак", None, None, None, None, None, ts("2025-09-01 05:00:00")),
        (6, "delete", 5, None, None, None, None, None, None, ts("2025-09-01 06:00:00")),
        (7, "new", None, "Ян", "В", None, "1", "y@example.org", 1, ts("2025-09-01 07:00:00")),
    ]
    t = tables(spark, customers=people, customer_requests=requests)
    snap = {r.id: r for r in maintenance.next_customers(t["customers"], t["customer_requests"]).collect()}
    assert snap[1].first_name == "Анюта" and snap[1].email is None
    assert snap[5].first_name == "Олег"
    assert (snap[6].first_name, snap[6].birth_dt, snap[7].birth_dt) == ("Ян", d("2000-01-01"), None)
    assert sorted(snap) == [1, 5, 6, 7]
    report = {(r.seq, r.reason) for r in maintenance.customer_request_report(t["customers"], t["customer_requests"]).collect()}
    assert report == {(5, "unknown_customer"), (6, "unknown_kind")}


def test_trigram_search_equals_contains(spark):
    texts = [
        (1, "abcd xyz"),
        (2, "abc bcd"),  # every piece of 'abcd' but not the needle itself
        (3, None),
        (4, "Ёжик в тумане"),
        (5, ""),
        (6, "ab"),
        (7, "emoji 😀😀😀 ok"),
    ]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    postings = build_postings(df, "doc_id", "text")
    for needle in ["abcd", "bcd", "ab", "a", "", "Ёжик", "ёжик", "😀😀", "😀😀😀 o", "zzz"]:
        got = {r.doc_id for r in search(postings, df, "doc_id", "text", needle).collect()}
        want = {k for k, v in texts if v is not None and needle in v}
        assert got == want, needle


def test_a_piece_that_every_text_has_is_spread_over_files(spark, tmp_path):
    texts = spark.range(20_000).selectExpr("id", "'abc' as text")
    postings = write_postings(build_postings(texts, "id", "text"), "id", str(tmp_path / "postings"))
    assert postings.count() == 20_000
    largest = postings.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
    assert largest < 10_000


def test_trigram_search_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    postings = build_postings(docs, "doc_id", "text")
    con = duckdb.connect()
    for needle in ["ation", "the", "Ion", "e d", "qu"]:
        got = {r.doc_id for r in search(postings, docs, "doc_id", "text", needle).collect()}
        want = {
            r[0]
            for r in con.execute(
                f"SELECT doc_id FROM read_parquet('{folder}/documents.parquet') WHERE instr(text, ?) > 0", [needle]
            ).fetchall()
        }
        assert got == want, needle


def test_layouts_return_what_a_filter_returns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(folder, "receipts.parquet"))
    lookup = layout.range_clustered_lookup(spark, folder, 1, "2025-01-01", "2025-03-01")
    want = raw.filter(
        (F.col("store_id") == 1) & (F.col("dt") >= F.lit("2025-01-01").cast("timestamp_ntz"))
        & (F.col("dt") < F.lit("2025-03-01").cast("timestamp_ntz"))
    )
    assert sorted(lookup.collect()) == sorted(want.collect())
    ids = [r.customer_id for r in raw.select("customer_id").distinct().limit(5).collect() if r.customer_id]
    for buckets in (1, 7):
        got = layout.bucketed_lookup(spark, folder, ids, buckets)
        assert sorted(got.collect()) == sorted(raw.filter(F.col("customer_id").isin(ids)).collect())


def test_table_profile_laws(spark, data_root, tmp_path):
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path)
    for name in layout.PROFILED_TABLES:
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    before = {r.table_name: r.derived_bytes for r in layout.table_profile(spark, folder).collect()}
    assert set(before.values()) == {0}
    layout.range_clustered_lookup(spark, folder)
    one = layout.table_profile(spark, folder).filter("table_name = 'receipts'").first().derived_bytes
    layout.bucketed_lookup(spark, folder)
    rows = {r.table_name: r for r in layout.table_profile(spark, folder).collect()}
    assert set(rows) == {"receipts", "receipt_lines", "customers", "stores", "products"}
    for r in rows.values():
        assert r.total_bytes == r.table_bytes + r.derived_bytes and r.table_bytes > 0
    assert rows["receipts"].derived_bytes > one > 0 and rows["stores"].derived_bytes == 0
    assert rows["receipts"].row_count == spark.read.parquet(os.path.join(folder, "receipts.parquet")).count()


def test_readable_size(spark):
    sizes = [5, 10 * 1024, 12 * 1024 * 1024 + 1, 30 * 1024**3]
    df = spark.createDataFrame([(s,) for s in sizes], "b long")
    got = [r[0] for r in df.select(layout.readable_size(F.col("b"))).collect()]
    assert got == ["5 bytes", "10 kB", "12 MB", "30 GB"]


def test_russian_order_sorts_yo_with_ye(spark):
    t = tables(
        spark,
        stores=[(i, "s", i, 1, None, d("2000-01-01"), d("2020-01-01")) for i in (1, 2, 3, 4)],
        cities=[(1, "Ёлкино", None), (2, "Жуково", None), (3, "Елово", None), (4, "абаково", None)],
    )
    names = [r.city_name for r in stores.cities_with_closed_stores_ru_order(spark, t).collect()]
    # Ё sorts with Е (Ёлк < Ело), and lower case is not pushed after capitals.
    assert names == ["абаково", "Ёлкино", "Елово", "Жуково"]


def test_approximate_audience_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.city_id, r.month_start): r.buyers_estimate for r in stores.approx_city_audience(spark, folder).collect()}
    con = duckdb.connect()
    exact = con.execute(
        f"""WITH clean AS (SELECT * FROM (SELECT DISTINCT * FROM read_parquet('{folder}/receipts.parquet'))
                           QUALIFY count(*) OVER (PARTITION BY id) = 1)
            SELECT s.city_id, date_trunc('month', r.dt)::DATE, count(DISTINCT r.customer_id)
            FROM clean r JOIN read_parquet('{folder}/stores.parquet') s ON s.id = r.store_id
            WHERE r.dt IS NOT NULL AND r.customer_id IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    assert set(got) == {(c, mth) for c, mth, _ in exact}
    for c, mth, n in exact:
        assert abs(got[(c, mth)] - n) <= 0.05 * n


def test_approximate_percentile_rank_error(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.store_id: r.value for r in stores.approx_receipt_percentile(spark, folder, 0.5).collect()}
    con = duckdb.connect()
    values = con.execute(
        f"""SELECT store_id, list(cheque_sum::DOUBLE ORDER BY cheque_sum) FROM
              (SELECT * FROM (SELECT DISTINCT * FROM read_parquet('{folder}/receipts.parquet'))
               QUALIFY count(*) OVER (PARTITION BY id) = 1)
            WHERE cheque_sum IS NOT NULL GROUP BY store_id"""
    ).fetchall()
    assert set(got) == {s for s, _ in values}
    for store, vals in values:
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[store]]
        assert ranks and min(abs(r - 0.5 * n) for r in ranks) <= 0.01 * n + 1


def test_sums_within_groups_equal_windows(spark, data_root):
    receipts = Tables(spark, root=os.path.join(data_root, "odd")).clean_receipts.select("customer_id", "dt", "id")
    plain = receipts.withColumn("rn", F.row_number().over(Window.partitionBy("customer_id").orderBy("dt", "id")).cast("long"))
    numbered = number_within_groups(receipts, ["customer_id"], [F.col("dt"), F.col("id")])
    assert plain.exceptAll(numbered).isEmpty() and numbered.exceptAll(plain).isEmpty()
    rng = random.Random(11)
    rows = [(rng.choice([None, 1, 1, 1, 2, 3]), i, rng.randint(-9, 9)) for i in range(400)]  # group 1 fills several pieces
    df = spark.createDataFrame(rows, "g long, o long, v long")
    placed = sort_into_pieces(df, ["g"], [F.col("o")])
    assert placed.filter("g = 1").select("_piece").distinct().count() > 2
    got = {r.o: r.before for r in add_earlier_sums(placed, ["g"], {"before": F.col("v")}).collect()}
    assert got == {o: sum(v for h, p, v in rows if h == g and p < o) for g, o, _ in rows}


def test_transfers_in_long_chains(spark):
    # Each of the first accounts can pay only with what the one before it paid; so could the others, but the first of these is short of money.
    accounts = [(i, "A", 5 if i == 0 else 0) for i in range(61)] + [(100 + i, "B", 4 if i == 0 else 0) for i in range(7)]
    pairs = [(i, i + 1) for i in range(60)] + [(100 + i, 101 + i) for i in range(6)]
    requests = [(n, a, b, m("5.00"), ts("2025-09-01 00:00:00")) for n, (a, b) in enumerate(pairs)]
    t = tables(spark, accounts=accounts, transfer_requests=requests)
    outcomes, balances = settle(t["accounts"], t["transfer_requests"])
    assert {r.seq: r.status for r in outcomes.collect()} == {n: "accepted" if n < 60 else "rejected" for n in range(66)}
    assert {r.id: r.balance for r in balances.collect() if r.balance} == {60: 5, 100: 4}


def test_grades_numbers_and_log(spark):
    # Made-up students and scores.
    grades = spark.createDataFrame(
        [(1, "math", None), (2, "math", None), (3, "math", None), (4, "math", None), (5, "math", None),
         (6, "math", None), (7, "art", "B")],
        "student_id int, subject string, final_grade string",
    )
    scores = spark.createDataFrame(
        [(1, "math", 90, 1), (2, "math", 89, 1), (3, "math", 70, 1), (4, "math", 69, 1), (5, "math", None, 1),
         (6, "math", 10, 1), (6, "math", 80, 2), (9, "math", 99, 1)],
        "student_id int, subject string, score int, seq int",
    )
    got = {r.student_id: r.final_grade for r in maintenance.assign_grades(grades, scores).collect()}
    assert got == {1: "A", 2: "B", 3: "C", 4: "F", 5: "F", 6: "B", 7: "B"}
    assert [r.id for r in maintenance.generate_numbers(spark, 10, 20).orderBy("id").collect()] == list(range(10, 21))
    assert maintenance.generate_numbers(spark, 5, 4).count() == 0
    log = os.path.join(tempfile.mkdtemp(prefix="log-"), "logs")
    maintenance.append_log(spark, ["started"], log)
    rows = maintenance.append_log(spark, ["finished"], log).collect()
    assert sorted(r.message for r in rows) == ["finished", "started"] and all(r.created_at for r in rows)
