"""The Spark semantics the queries rely on, pinned down on small made-up rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.dates import completed_years, month_name, shift_months, whole_days
from tillroll.functions.numbers import money, ratio, whole


def test_scalar_rules(spark):
    row = spark.sql(
        """SELECT
             5 BETWEEN 1 AND 10 AS closed_range,
             5 BETWEEN 10 AND 1 AS reversed_range,
             'Иванов' LIKE '%ван%' AS like_hit,
             'Иванов' LIKE '%ВАН%' AS like_is_case_sensitive,
             'Иванов' ILIKE '%ВАН%' AS ilike_folds_cyrillic,
             lower('ЁЛКА') AS lower_yo,
             7 / 2 AS true_division,
             7 div 2 AS integer_division,
             7 % 3 AS remainder,
             coalesce(NULL, NULL, 3) AS first_non_null,
             CASE WHEN 1 > 2 THEN 'x' END AS case_without_else,
             'a' || 'b' AS concatenated,
             NULL + 1 AS null_propagates,
             hour(TIMESTAMP_NTZ '2025-03-01 23:59:59') AS hour_part,
             date_trunc('month', TIMESTAMP_NTZ '2025-03-17 10:00:00') AS month_start,
             date_add(DATE '2025-02-28', 1) AS next_day,
             datediff(DATE '2025-03-01', DATE '2025-02-01') AS day_count,
             add_months(DATE '2025-03-31', -1) AS clamped_month"""
    ).first()
    assert row.closed_range and row.reversed_range is False
    assert row.like_hit and not row.like_is_case_sensitive and row.ilike_folds_cyrillic
    assert row.lower_yo == "ёлка"
    assert (row.true_division, row.integer_division, row.remainder) == (3.5, 3, 1)
    assert (row.first_non_null, row.case_without_else, row.concatenated, row.null_propagates) == (3, None, "ab", None)
    assert row.hour_part == 23 and row.month_start.day == 1
    assert (row.next_day, row.day_count, row.clamped_month) == (date(2025, 3, 1), 28, date(2025, 2, 28))


def test_library_helpers(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 5, 3, 10), date(2000, 2, 29), Decimal("2.345"), 1, 0)],
        "ts timestamp_ntz, born date, x decimal(10,3), one int, zero int",
    )
    row = df.select(
        month_name(F.col("ts")).alias("name"),
        completed_years(F.col("born"), date(2001, 2, 28)).alias("before_birthday"),
        completed_years(F.col("born"), date(2001, 3, 1)).alias("after_birthday"),
        money(F.col("x")).alias("half_up"),
        money(-F.col("x")).alias("half_away"),
        whole(F.lit(Decimal("2.5"))).alias("whole_half"),
        ratio(F.col("one"), F.col("zero")).alias("zero_denominator"),
        whole_days(F.col("ts"), "2025-05-03", "2025-05-03").alias("same_day"),
    ).first()
    assert row.name == "May      " and len(row.name) == 9
    assert (row.before_birthday, row.after_birthday) == (0, 1)
    assert (row.half_up, row.half_away, row.whole_half) == (Decimal("2.35"), Decimal("-2.35"), 3)
    assert row.zero_denominator is None and row.same_day
    assert shift_months(date(2025, 3, 31), -1) == date(2025, 2, 28)
    assert shift_months(datetime(2025, 10, 1, 12, 30), -8) == datetime(2025, 2, 1, 12, 30)


def test_aggregate_rules(spark):
    df = spark.createDataFrame([(1, 10.0), (1, None), (2, 20.0), (2, 20.0)], "k int, v double")
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("v").alias("values"),
        F.countDistinct("v").alias("distinct_values"),
        F.sum("v").alias("total"),
        F.percentile("v", 0.5).alias("median"),
    ).first()
    assert (row.rows, row.values, row.distinct_values, row.total, row.median) == (4, 3, 2, 50.0, 20.0)
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double").agg(
        F.regr_slope("y", "x").alias("slope"), F.stddev_samp("y").alias("sd")
    ).first()
    assert one.slope is None and one.sd is None
    empty = df.filter("k > 9").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n")).first()
    assert (empty.s, empty.n) == (None, 0)


def test_window_and_order_rules(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (1, 2, 20.0), (1, 3, 60.0), (2, 1, None)], "k int, o int, v double")
    w = Window.partitionBy("k").orderBy("o")
    rows = {
        (r.k, r.o): r
        for r in df.select(
            "k", "o",
            F.lag("v").over(w).alias("previous"),
            F.avg("v").over(w.rowsBetween(-1, 0)).alias("moving"),
            F.sum("v").over(Window.partitionBy("k")).alias("group_total"),
            F.row_number().over(w).alias("rn"),
        ).collect()
    }
    assert rows[(1, 1)].previous is None and rows[(1, 2)].previous == 10.0
    assert rows[(1, 3)].moving == 40.0 and rows[(1, 1)].group_total == 90.0 and rows[(1, 3)].rn == 3
    ordered = [r.v for r in df.orderBy(F.asc_nulls_last("v")).collect()]
    assert ordered[-1] is None
    top = [r.v for r in df.orderBy(F.desc_nulls_last("v"), "o").limit(2).collect()]
    assert top == [60.0, 20.0]


@pytest.mark.parametrize("collation,first", [("UTF8_BINARY", "Ёлка"), ("ru", "абак")])
def test_collation_changes_order(spark, collation, first):
    df = spark.createDataFrame([("абак",), ("Ёлка",), ("Ель",)], "s string")
    assert df.orderBy(F.collate("s", collation)).first().s == first
