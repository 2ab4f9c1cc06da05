"""Purchase behaviour: monthly sales, first purchases, spend trends, cadence, shares.

Receipts are counted once per id. Per-customer statistics use grouped
aggregates (map-side partial steps) wherever the result does not depend on
row order; order-dependent numbering of a group that may be huge uses
:func:`tillroll.operators.ordering.sequential_index`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    as_date,
    as_datetime,
    month_bounds,
    month_name,
    month_start,
    shift_months,
    ts,
    whole_days,
)
from tillroll.functions.numbers import money, ratio
from tillroll.operators.ordering import counts_in_order, percentile_disc_timestamp, sequential_index
from tillroll.plans.shared_sql import money_div_sql, with_clean
from tillroll.sources.storage import new_location, write_parquet
from tillroll.sources.tables import as_tables


def monthly_sales(
    spark: SparkSession, source, as_of="2025-10-01 00:00", months=12, merge_years=True
) -> DataFrame:
    """Per month name over the trailing months: receipts, revenue, mean, buyers, revenue per buyer.

    Grouped by month name only, so the same month of two years merges; with
    ``merge_years=False`` each calendar month is its own row, labelled
    'May 2025'.
    """
    t = as_tables(spark, source)
    since = shift_months(as_datetime(as_of), -months)
    label = month_name(F.col("dt")) if merge_years else F.date_format("dt", "MMMM yyyy")
    return (
        t.clean_receipts.filter(F.col("dt") >= ts(since))
        .groupBy(label.alias("month_name"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("cheque_sum").alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
        )
        .select(
            "month_name",
            "transactions",
            "revenue",
            money(F.col("revenue") / F.col("transactions")).alias("avg_check"),
            "customers",
            money(F.try_divide(F.col("revenue"), F.col("customers"))).alias("revenue_per_customer"),
        )
    )


MONTHLY_SALES_SQL = with_clean(f"""
SELECT rpad(strftime(dt, '%B'), 9, ' ') AS month_name, count(*) AS transactions,
       sum(cheque_sum) AS revenue, {money_div_sql('sum(cheque_sum)', 'count(*)')}::DECIMAL(20,2) AS avg_check,
       count(DISTINCT customer_id) AS customers,
       CASE WHEN count(DISTINCT customer_id) = 0 THEN NULL
            ELSE {money_div_sql('sum(cheque_sum)', 'count(DISTINCT customer_id)')}::DECIMAL(20,2) END
         AS revenue_per_customer
FROM clean_receipts WHERE dt >= TIMESTAMP '2024-10-01'
GROUP BY 1
""")


def first_purchases_by_day(spark: SparkSession, source, first="2025-03-01", last="2025-04-30") -> DataFrame:
    """Per day, customers whose earliest receipt of the period falls on it."""
    t = as_tables(spark, source)
    return (
        t.receipts_where(whole_days(F.col("dt"), first, last) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("dt").alias("_first"))
        .groupBy(F.to_date("_first").alias("dt"))
        .agg(F.count(F.lit(1)).alias("cnt_customers"))
    )


FIRST_PURCHASES_BY_DAY_SQL = with_clean("""
SELECT first_dt::DATE AS dt, count(*) AS cnt_customers FROM (
  SELECT customer_id, min(dt) AS first_dt FROM clean_receipts
  WHERE dt >= TIMESTAMP '2025-03-01' AND dt < TIMESTAMP '2025-05-01' AND customer_id IS NOT NULL
  GROUP BY customer_id)
GROUP BY 1
""")


def largest_receipt_share_by_month(spark: SparkSession, source) -> DataFrame:
    """Mean share of lifetime spend held by each customer's largest receipt, by that receipt's month.

    One aggregate per customer finds both the largest receipt (ties: earliest
    dt, a NULL dt last, then smallest id) and the lifetime total. The mean share is rounded
    to 3 places, then multiplied by 100.
    """
    t = as_tables(spark, source)
    largest = F.struct(
        (-F.col("cheque_sum")).alias("_neg"), F.col("dt").isNull().alias("_undated"), F.col("dt").alias("dt"), F.col("id").alias("id"),
        F.col("cheque_sum").alias("cheque_sum"),
    )
    per_customer = (
        t.clean_receipts.filter(F.col("customer_id").isNotNull() & F.col("cheque_sum").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(largest).alias("_top"), F.sum("cheque_sum").alias("_total"))
    )
    shares = per_customer.select(
        (F.year("_top.dt") * 100 + F.month("_top.dt")).cast("int").alias("month_id"),
        ratio(F.col("_top.cheque_sum"), F.col("_total")).alias("_share"),
    ).filter(F.col("_share").isNotNull())
    return shares.groupBy("month_id").agg((F.round(F.avg("_share"), 3) * 100).alias("ratio"))


LARGEST_RECEIPT_SHARE_BY_MONTH_SQL = with_clean("""
, kept AS (SELECT * FROM clean_receipts WHERE customer_id IS NOT NULL AND cheque_sum IS NOT NULL),
top AS (SELECT customer_id, dt, cheque_sum, sum(cheque_sum) OVER (PARTITION BY customer_id) AS total
        FROM kept
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cheque_sum DESC, dt ASC NULLS LAST, id) = 1)
SELECT (year(dt) * 100 + month(dt))::INTEGER AS month_id,
       round(avg(cheque_sum::DOUBLE / total::DOUBLE), 3) * 100 AS ratio
FROM top WHERE total <> 0 GROUP BY 1
""")


def spend_trend(
    spark: SparkSession,
    source,
    first="2025-01-01",
    last="2025-06-30",
    w=3,
    min_receipts=6,
    k=10,
) -> DataFrame:
    """Customers whose w-receipt moving average rises fastest against receipt number.

    Receipts of the period are numbered per customer by (dt, id); from the
    w-th on, avg_s is the mean cheque of the last w. regression_k is the
    least-squares slope of avg_s on the number, for customers with at least
    ``min_receipts`` receipts in the period; steepest first, NULL last.

    Anonymous sales, the one group that grows with the feed, take no part, so
    a window per customer holds no more than one person's receipts.
    """
    t = as_tables(spark, source)
    receipts = t.clean_receipts.filter(
        whole_days(F.col("dt"), first, last) & F.col("customer_id").isNotNull()
    ).select("customer_id", "dt", "id", F.col("cheque_sum").cast("double").alias("_c"))
    ordered = Window.partitionBy("customer_id").orderBy("dt", "id")
    numbered = receipts.select(
        "customer_id",
        F.row_number().over(ordered).alias("rn"),
        F.avg("_c").over(ordered.rowsBetween(-(w - 1), 0)).alias("avg_s"),
    )
    full = F.col("rn") >= w
    return (
        numbered.groupBy("customer_id")
        .agg(
            F.max("rn").alias("_n"),
            F.regr_slope(F.when(full, F.col("avg_s")), F.when(full, F.col("rn").cast("double"))).alias("regression_k"),
        )
        .filter(F.col("_n") >= min_receipts)
        .select("customer_id", "regression_k")
        .orderBy(F.desc_nulls_last("regression_k"), "customer_id")
        .limit(k)
    )


SPEND_TREND_SQL = with_clean("""
, numbered AS (
  SELECT customer_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY dt, id) AS rn,
         avg(cheque_sum::DOUBLE) OVER (PARTITION BY customer_id ORDER BY dt, id
                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_s,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM clean_receipts
  WHERE dt >= TIMESTAMP '2025-01-01' AND dt < TIMESTAMP '2025-07-01' AND customer_id IS NOT NULL)
SELECT customer_id, regr_slope(avg_s, rn::DOUBLE) AS regression_k
FROM numbered WHERE rn >= 3 AND n >= 6
GROUP BY customer_id ORDER BY regression_k DESC NULLS LAST, customer_id LIMIT 10
""")


def odd_even_receipt_revenue(spark: SparkSession, source, category="Сахар") -> DataFrame:
    """Revenue of customers' odd- and even-numbered receipts among those containing a category.

    Only receipts with a line of the category are numbered (per customer, by
    dt then id; anonymous receipts numbered together as one group). That group
    may hold a large share of the feed, so it is numbered in sorted ranges
    rather than in one window.
    """
    t = as_tables(spark, source)
    cat = t["categories"].filter(F.col("name") == category).select(F.col("id").alias("category_id"))
    products = t["products"].join(cat, "category_id", "left_semi").select(F.col("id").alias("art_id"))
    with_category = t["receipt_lines"].join(products, "art_id", "left_semi").select("id")
    receipts = t.clean_receipts.join(with_category, "id", "left_semi").select(
        "id", "dt", "customer_id", "cheque_sum"
    )
    ordered = Window.partitionBy("customer_id").orderBy("dt", "id")
    known = receipts.filter(F.col("customer_id").isNotNull()).withColumn("rn", F.row_number().over(ordered))
    anonymous = sequential_index(receipts.filter(F.col("customer_id").isNull()), [F.col("dt"), F.col("id")], name="rn")
    numbered = known.select("rn", "cheque_sum").union(anonymous.select("rn", "cheque_sum"))
    return (
        numbered.groupBy((F.col("rn") % 2).cast("int").alias("parity"))
        .agg(F.sum("cheque_sum").alias("revenue"))
    )


ODD_EVEN_RECEIPT_REVENUE_SQL = with_clean("""
, chosen AS (
  SELECT r.* FROM clean_receipts r WHERE r.id IN (
    SELECT l.id FROM receipt_lines l JOIN products p ON p.id = l.art_id
    JOIN categories c ON c.id = p.category_id WHERE c.name = 'Сахар')),
numbered AS (SELECT cheque_sum,
                    row_number() OVER (PARTITION BY customer_id ORDER BY dt ASC NULLS FIRST, id) AS rn
             FROM chosen)
SELECT (rn % 2)::INTEGER AS parity, sum(cheque_sum) AS revenue FROM numbered GROUP BY 1
""")


def dominant_receipts(spark: SparkSession, source, min_receipts=6, k=10) -> DataFrame:
    """Receipts holding the largest share of their customer's spend.

    Customers need at least ``min_receipts`` receipts. Per-customer count and
    sum come from an aggregate joined back, so a customer with very many
    receipts is combined map-side rather than windowed in one task.
    """
    t = as_tables(spark, source)
    known = t.clean_receipts.filter(F.col("customer_id").isNotNull())
    per_customer = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cheque_sum").alias("_total")
    )
    return (
        known.join(per_customer, "customer_id")
        .filter(F.col("_n") >= min_receipts)
        .select(
            "customer_id",
            F.col("id").alias("receipt_id"),
            ratio(F.col("cheque_sum"), F.col("_total")).alias("cus_share"),
        )
        .filter(F.col("cus_share").isNotNull())
        .orderBy(F.desc("cus_share"), "customer_id", "receipt_id")
        .limit(k)
    )


DOMINANT_RECEIPTS_SQL = with_clean("""
, known AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n,
                   sum(cheque_sum) OVER (PARTITION BY customer_id) AS total
            FROM clean_receipts WHERE customer_id IS NOT NULL)
SELECT customer_id, id AS receipt_id,
       CASE WHEN total = 0 THEN NULL ELSE cheque_sum::DOUBLE / total::DOUBLE END AS cus_share
FROM known WHERE n >= 6 AND cheque_sum IS NOT NULL AND total IS NOT NULL AND total <> 0
ORDER BY cus_share DESC, customer_id, receipt_id LIMIT 10
""")


def purchase_cadence(
    spark: SparkSession,
    source,
    categories=("Кофе", "Сахар"),
    first="2025-03-01",
    last="2025-07-31",
    mode="pooled",
) -> DataFrame:
    """Per category: mean, shortest and longest gap in days between a customer's purchase days.

    ``mode='pooled'`` pools the gaps of all customers per category;
    ``mode='per_customer'`` first averages each customer's gaps, so avg_gap
    is the mean of customers' mean gaps (shortest and longest are the same
    either way). Each (customer, category) window holds at most one row per
    day of the period, so no window partition can grow with the data.
    """
    if mode not in ("pooled", "per_customer"):
        raise ValueError("mode must be 'pooled' or 'per_customer'")
    t = as_tables(spark, source)
    names = t["categories"].filter(F.col("name").isin(list(categories))).select(
        F.col("id").alias("category_id"), F.col("name").alias("category")
    )
    products = t["products"].select(F.col("id").alias("art_id"), "category_id").join(names, "category_id")
    days = (
        t["receipt_lines"].filter(whole_days(F.col("dt"), first, last) & F.col("customer_id").isNotNull())
        .join(products, "art_id")
        .select("customer_id", "category", F.to_date("dt").alias("day"))
        .distinct()
    )
    previous = F.lag("day").over(Window.partitionBy("customer_id", "category").orderBy("day"))
    gaps = days.select("customer_id", "category", F.datediff(F.col("day"), previous).alias("_gap"))
    if mode == "per_customer":
        gaps = gaps.groupBy("customer_id", "category").agg(
            F.avg("_gap").alias("_mean"), F.min("_gap").alias("_lo"), F.max("_gap").alias("_hi")
        )
        return gaps.groupBy("category").agg(
            F.avg("_mean").alias("avg_gap"),
            F.min("_lo").cast("int").alias("min_gap"),
            F.max("_hi").cast("int").alias("max_gap"),
        )
    return gaps.groupBy("category").agg(
        F.avg("_gap").alias("avg_gap"),
        F.min("_gap").cast("int").alias("min_gap"),
        F.max("_gap").cast("int").alias("max_gap"),
    )


PURCHASE_CADENCE_SQL = """
WITH days AS (
  SELECT DISTINCT l.customer_id, c.name AS category, l.dt::DATE AS day
  FROM receipt_lines l JOIN products p ON p.id = l.art_id JOIN categories c ON c.id = p.category_id
  WHERE c.name IN ('Кофе', 'Сахар') AND l.customer_id IS NOT NULL
    AND l.dt >= TIMESTAMP '2025-03-01' AND l.dt < TIMESTAMP '2025-08-01'),
gaps AS (SELECT category, day - lag(day) OVER (PARTITION BY customer_id, category ORDER BY day) AS gap
         FROM days)
SELECT category, avg(gap)::DOUBLE AS avg_gap, min(gap)::INTEGER AS min_gap, max(gap)::INTEGER AS max_gap
FROM gaps GROUP BY category
"""


def basket_size_bands(spark: SparkSession, source) -> DataFrame:
    """Each receipt with a band of its item count: '<5', '5-10', '11-15', NULL above."""
    t = as_tables(spark, source)
    q = F.col("qnty")
    band = F.when(q < 5, "<5").when(q <= 10, "5-10").when(q <= 15, "11-15")
    return t.clean_receipts.select("id", "qnty", band.alias("band"))


BASKET_SIZE_BANDS_SQL = with_clean("""
SELECT id, qnty, CASE WHEN qnty < 5 THEN '<5' WHEN qnty BETWEEN 5 AND 10 THEN '5-10'
                      WHEN qnty BETWEEN 11 AND 15 THEN '11-15' END AS band
FROM clean_receipts
""")


def basket_size_range(spark: SparkSession, source, month="2025-04") -> DataFrame:
    """Largest minus smallest receipt item count within a month."""
    t = as_tables(spark, source)
    start, end = month_bounds(month)
    return (
        t.receipts_where((F.col("dt") >= ts(start)) & (F.col("dt") < ts(end)))
        .agg((F.max("qnty") - F.min("qnty")).alias("size_range"))
    )


BASKET_SIZE_RANGE_SQL = with_clean("""
SELECT max(qnty) - min(qnty) AS size_range FROM clean_receipts
WHERE dt >= TIMESTAMP '2025-04-01' AND dt < TIMESTAMP '2025-05-01'
""")


def median_bulk_purchase_time(spark: SparkSession, source, n=50) -> DataFrame:
    """Discrete median time of receipts with at least n items, exact to the microsecond."""
    t = as_tables(spark, source)
    bulk = t.receipts_where((F.col("qnty") >= n) & F.col("dt").isNotNull()).select("dt")
    return percentile_disc_timestamp(bulk, "dt", 0.5, "median_dt")


MEDIAN_BULK_PURCHASE_TIME_SQL = with_clean("""
SELECT quantile_disc(dt, 0.5) AS median_dt FROM clean_receipts WHERE qnty >= 50 AND dt IS NOT NULL
""")



def customer_cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Share of each first-purchase cohort buying again in each later month.

    Cohort = month of a customer's first receipt (receipts counted once per
    id, known customer id and time). For every cohort and month offset 0, 1,
    ...: customers = cohort members with a receipt in that month,
    cohort_size = members, retention = customers / cohort_size. Each
    customer contributes at most one row per month, so no group can grow
    beyond the number of months.
    """
    t = as_tables(spark, source)
    months = (
        t.clean_receipts.filter(F.col("customer_id").isNotNull() & F.col("dt").isNotNull())
        .select("customer_id", F.trunc(F.to_date("dt"), "month").alias("month"))
        .distinct()
    )
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohorts, "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.filter(F.col("month_offset") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "customers", "cohort_size",
        ratio(F.col("customers"), F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = with_clean("""
, months AS (SELECT DISTINCT customer_id, date_trunc('month', dt)::DATE AS month FROM clean_receipts
             WHERE customer_id IS NOT NULL AND dt IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id),
counts AS (SELECT c.cohort_month, datediff('month', c.cohort_month, m.month)::INTEGER AS month_offset,
                  count(*) AS customers
           FROM months m JOIN cohorts c USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset, a.customers, b.customers AS cohort_size,
       a.customers::DOUBLE / b.customers AS retention
FROM counts a JOIN counts b ON b.cohort_month = a.cohort_month AND b.month_offset = 0
""")


def returning_buyer_share(spark: SparkSession, source) -> DataFrame:
    """Per store and month: buyers, those who also bought there the month before, and their share.

    Buyers are distinct known customers of the cleaned receipts. Each
    (store, customer, month) is matched with the same store and customer one
    month earlier - an equi-join on all three keys, one partner at most.
    """
    t = as_tables(spark, source)
    buyers = (
        t.clean_receipts.filter(F.col("customer_id").isNotNull() & F.col("dt").isNotNull())
        .select("store_id", "customer_id", month_start(F.col("dt")).alias("month_start"))
        .distinct()
    )
    before = buyers.select(
        "store_id", "customer_id", F.add_months("month_start", 1).alias("month_start"), F.lit(1).alias("_back")
    )
    return (
        buyers.join(before, ["store_id", "customer_id", "month_start"], "left")
        .groupBy("store_id", "month_start")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count("_back").alias("returning_buyers"))
        .withColumn("returning_share", ratio(F.col("returning_buyers"), F.col("buyers")))
    )


RETURNING_BUYER_SHARE_SQL = with_clean("""
, buyers AS (SELECT DISTINCT store_id, customer_id, date_trunc('month', dt)::DATE AS month_start
             FROM clean_receipts WHERE customer_id IS NOT NULL AND dt IS NOT NULL)
SELECT b.store_id, b.month_start, count(*) AS buyers, count(p.customer_id) AS returning_buyers,
       count(p.customer_id)::DOUBLE / count(*) AS returning_share
FROM buyers b LEFT JOIN buyers p
  ON p.store_id = b.store_id AND p.customer_id = b.customer_id AND p.month_start = b.month_start - INTERVAL 1 MONTH
GROUP BY 1, 2
""")


def customer_rfm_scores(spark: SparkSession, source, as_of="2025-09-01") -> DataFrame:
    """Buyers before a date, scored 1 to 5 on recency, frequency and spend.

    A score is 1 plus the share of buyers who are strictly worse, in fifths, so
    equal buyers get equal scores. The worse ones are counted by distinct value.
    """
    t = as_tables(spark, source)
    until = as_date(as_of)
    buyers = (
        t.clean_receipts.filter(F.col("customer_id").isNotNull() & (F.col("dt") < ts(until)))
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(until), F.max("dt").cast("date")).alias("recency_days"),
            F.count(F.lit(1)).alias("receipts"),
            F.coalesce(F.sum("cheque_sum"), F.lit(0)).cast("decimal(20,2)").alias("spend"),
        )
    )
    found = buyers = write_parquet(buyers, new_location(spark, "buyers"))
    number = buyers.count()
    measures = {"r_score": "recency_days", "f_score": "receipts", "m_score": "spend"}
    for score, measure in measures.items():
        worse = counts_in_order(buyers, measure, descending=measure == "recency_days")
        found = found.join(worse.select(measure, F.expr(f"cast(1 + 5 * before div {max(number, 1)} as int)").alias(score)), measure)
    return found.select("customer_id", *measures.values(), *measures)


CUSTOMER_RFM_SCORES_SQL = with_clean("""
, b AS (SELECT customer_id, DATE '2025-09-01' - max(dt)::DATE AS recency_days, count(*) AS receipts,
               coalesce(sum(cheque_sum), 0) AS spend
        FROM clean_receipts WHERE customer_id IS NOT NULL AND dt < TIMESTAMP '2025-09-01' GROUP BY 1)
SELECT customer_id, recency_days, receipts, spend,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY receipts) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS m_score
FROM b
""")


def category_switching(
    spark: SparkSession, source, old=("2025-03-01", "2025-05-31"), new=("2025-06-01", "2025-08-31")
) -> DataFrame:
    """How many customers moved from one main category to another between two periods.

    A customer's main category has the largest spend above 0; ties go to the smallest id.
    Both periods are summed up in one pass.
    """
    t = as_tables(spark, source)
    products = t["products"].select(F.col("id").alias("art_id"), "category_id", "price")
    periods = {"old": whole_days(F.col("dt"), *old), "new": whole_days(F.col("dt"), *new)}
    lines = t.lines.filter(F.col("customer_id").isNotNull() & (periods["old"] | periods["new"])).join(products, "art_id")
    spend = F.col("qnty") * F.col("price")
    sums = lines.groupBy("customer_id", "category_id").agg(*[F.sum(F.when(within, spend)).alias(name) for name, within in periods.items()])

    def main(name: str):
        return F.max(F.when(F.col(name) > 0, F.struct(name, (-F.col("category_id")).alias("_c"))))["_c"]

    switched = sums.groupBy("customer_id").agg(*[(-main(name)).alias(f"{name}_category_id") for name in periods]).filter("old_category_id <> new_category_id")
    return switched.groupBy("old_category_id", "new_category_id").agg(F.count(F.lit(1)).alias("customers"))


CATEGORY_SWITCHING_SQL = """
WITH l AS (SELECT DISTINCT * FROM receipt_lines),
s AS (SELECT l.customer_id, p.category_id, l.dt >= TIMESTAMP '2025-06-01' AS late, sum(l.qnty * p.price) AS spend
      FROM l JOIN products p ON p.id = l.art_id
      WHERE l.customer_id IS NOT NULL AND l.dt >= TIMESTAMP '2025-03-01' AND l.dt < TIMESTAMP '2025-09-01' GROUP BY 1, 2, 3),
m AS (SELECT * FROM s WHERE spend > 0 QUALIFY row_number() OVER (PARTITION BY customer_id, late ORDER BY spend DESC, category_id) = 1)
SELECT a.category_id AS old_category_id, b.category_id AS new_category_id, count(*) AS customers
FROM m a JOIN m b ON a.customer_id = b.customer_id AND NOT a.late AND b.late AND a.category_id <> b.category_id GROUP BY 1, 2
"""
