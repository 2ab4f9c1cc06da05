"""Property tests on random small inputs: cleaning and transfers against plain Python.

All rows are generated for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import tables
from tillroll.operators.cleaning import clean_receipts
from tillroll.operators.transfers import settle
from tillroll.plans.quality import split_receipts

BASE = datetime(2025, 3, 1)

receipt_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d"]),
        st.one_of(st.none(), st.integers(0, 3).map(lambda h: BASE + timedelta(hours=h))),
        st.one_of(st.none(), st.integers(1, 2)),
        st.integers(1, 2),
        st.integers(0, 2),
        st.one_of(st.none(), st.sampled_from([Decimal("1.00"), Decimal("-2.50")])),
    ),
    max_size=12,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _python_clean(rows, require=()):
    by_id = {}
    for r in rows:
        if any(r[i] is None for i in require):
            continue
        by_id.setdefault(r[0], set()).add(r)
    return sorted(next(iter(v)) for v in by_id.values() if len(v) == 1)


@SETTINGS
@given(receipt_rows)
def test_cleaning_matches_python(spark, rows):
    t = tables(spark, receipts=rows)
    got = sorted(tuple(r) for r in clean_receipts(t["receipts"]).collect())
    assert got == _python_clean(rows)
    clean, quarantine = split_receipts(t["receipts"])
    assert sorted(tuple(r) for r in clean.collect()) == _python_clean(rows, require=(1, 3, 5))
    kept_ids = {r[0] for r in _python_clean(rows, require=(1, 3, 5))}
    kept_rows = sum(1 for r in rows if r[0] in kept_ids and all(r[i] is not None for i in (1, 3, 5)))
    assert quarantine.count() + kept_rows == len(rows)


transfer_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.integers(1, 4),
        st.one_of(st.none(), st.sampled_from([Decimal("0"), Decimal("5"), Decimal("20"), Decimal("2.5")])),
    ),
    max_size=10,
)


@SETTINGS
@given(transfer_rows)
def test_transfers_match_python(spark, rows):
    accounts = [(1, "A", 10), (2, "B", 0), (3, "C", 25)]
    requests = [(i + 1, f, t, a, BASE) for i, (f, t, a) in enumerate(rows)]
    bal = {a: b for a, _, b in accounts}
    want = {}
    for seq, f, to, a, _ in requests:
        if a is None or a <= 0 or a != int(a):
            reason = "bad_amount"
        elif f == to:
            reason = "self_transfer"
        elif f not in bal or to not in bal:
            reason = "unknown_account"
        elif bal[f] < a:
            reason = "insufficient_funds"
        else:
            reason = None
            bal[f] -= int(a)
            bal[to] += int(a)
        want[seq] = ("accepted" if reason is None else "rejected", reason, bal.get(f))
    t = tables(spark, accounts=accounts, transfer_requests=requests)
    outcomes, balances = settle(t["accounts"], t["transfer_requests"])
    assert {r.seq: (r.status, r.reason, r.balance_after) for r in outcomes.collect()} == want
    assert {r.id: r.balance for r in balances.collect()} == bal


ALPHABET = "abcЁёе😀 \n"


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=8),
    st.lists(st.text(alphabet=ALPHABET, max_size=5), min_size=1, max_size=4),
)
def test_trigram_search_equals_contains(spark, texts, needles):
    from tillroll.operators.trigrams import build_postings, search

    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    postings = build_postings(df, "doc_id", "text")
    for needle in needles + [t[1:4] for t in texts if t]:
        got = {r.doc_id for r in search(postings, df, "doc_id", "text", needle).collect()}
        assert got == {k for k, v in rows if v is not None and needle in v}, needle
