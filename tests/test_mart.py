"""The sales table: every clean line once, and no cent lost."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from tillroll.plans import mart, quality
from builders import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_mart_shares_out_all_money(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    prices = {r.id: r.price for r in spark.read.parquet(f"{folder}/products.parquet").collect()}
    paid = {r.id: r.cheque_sum for r in quality.ingest_receipts(spark, folder).collect()}
    lines = defaultdict(list)
    for r in quality.ingest_receipt_lines(spark, folder).collect():
        lines[r.id].append((r.art_id, r.qnty))
    found = defaultdict(list)
    for r in mart.sales_mart(spark, folder).collect():
        found[r.receipt_id].append(((r.art_id, r.qnty), r.amount))
    assert found.keys() == paid.keys()
    for receipt, rows in found.items():
        assert sorted(line for line, _ in rows) == sorted(lines.get(receipt, [(None, None)]))
        assert sum(amount for _, amount in rows) == paid[receipt]
        worth = [(q or 0) * (prices.get(a) or Decimal(0)) for (a, q), _ in rows]
        total, size = sum(worth), sum(map(abs, worth))
        for v, (_, amount) in zip(worth, rows, strict=True):
            exact = v + (paid[receipt] - total) * abs(v) / size if size else paid[receipt] / len(rows)
            assert abs(amount - exact) <= Decimal("0.0100001")


def test_sales_mart_shuffles_lines_and_receipts_once(spark, data_root, monkeypatch):
    plans = []
    monkeypatch.setattr(mart, "write_parquet", lambda df, _: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    mart.sales_mart(spark, os.path.join(data_root, "sf0.01"))
    assert len(re.findall(r"Exchange hashpartitioning\((?:receipt_)?id#", plans[0])) == 2
    assert not re.search(r"Exchange hashpartitioning\((?:art_id|store_id)#\d+L?, \d+\)", plans[0])
