"""Long chains and runs of NULLs, on small rows made up for the tests."""

from __future__ import annotations

import datetime

from tillroll import Tables
from tillroll.plans.behaviour import spend_trend
from tillroll.plans.stores import store_units_sold


def test_spend_trend_skips_frames_of_nulls(spark):
    rows = [(f"r{i}", datetime.datetime(2025, 1, 1 + i), 1, 1, 1, None if i < 4 else i) for i in range(9)]
    kind = "id string, dt timestamp_ntz, customer_id long, store_id long, qnty long, cheque_sum int"
    receipts = spark.createDataFrame(rows, kind).selectExpr("* except (cheque_sum)", "cast(cheque_sum as decimal(10,2)) as cheque_sum")
    found = spend_trend(spark, Tables(spark, frames={"receipts": receipts})).collect()
    assert [r.customer_id for r in found] == [1]
    assert found[0].regression_k > 0


def test_a_conflicting_version_outside_the_filter_removes_the_receipt(spark):
    inside, outside = datetime.datetime(2025, 4, 7), datetime.datetime(2025, 6, 1)
    rows = [("kept", inside, 1, 1, 3, 10), ("kept", inside, 1, 1, 3, 10), ("moved", inside, 1, 1, 5, 10), ("moved", outside, 1, 1, 5, 10)]
    kind = "id string, dt timestamp_ntz, customer_id long, store_id long, qnty long, cheque_sum int"
    receipts = spark.createDataFrame(rows, kind)
    assert store_units_sold(spark, Tables(spark, frames={"receipts": receipts})).first()[0] == 3
