"""Store rankings, traffic and store-city lookups.

Receipts are counted once per id (see :mod:`tillroll.operators.cleaning`).
Queries on a narrow part of the feed clean only the receipts that have a row
there, so their bounds reach the scan. Which reference tables are broadcast
is left to Spark, which knows their sizes.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    as_date,
    as_datetime,
    month_start,
    shift_months,
    shift_years,
    ts,
    whole_days,
)
from tillroll.functions.numbers import money, ratio
from tillroll.operators.ordering import percentile_cont
from tillroll.plans.shared_sql import money_div_sql, with_clean
from tillroll.sources.storage import new_location, write_parquet
from tillroll.sources.tables import as_tables


def busiest_store(spark: SparkSession, source, first="2025-03-01", last="2025-03-31") -> DataFrame:
    """The store with the most receipts in a whole-day period.

    Ties go to the store that sold fewer items, then to the smaller id.
    """
    t = as_tables(spark, source)
    per_store = (
        t.receipts_where(whole_days(F.col("dt"), first, last))
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("qnty").alias("items"))
    )
    return per_store.orderBy(F.desc("receipts"), F.asc("items"), F.asc("store_id")).limit(1)


BUSIEST_STORE_SQL = with_clean("""
SELECT store_id, count(*) AS receipts, sum(qnty) AS items
FROM clean_receipts
WHERE dt >= TIMESTAMP '2025-03-01' AND dt < TIMESTAMP '2025-04-01'
GROUP BY store_id
ORDER BY receipts DESC, items ASC, store_id ASC
LIMIT 1
""")


def store_units_sold(spark: SparkSession, source, store_id=1, first="2025-04-06", last="2025-04-11") -> DataFrame:
    """Items sold by one store over a whole-day period, from receipt item counts."""
    t = as_tables(spark, source)
    return (
        t.receipts_where((F.col("store_id") == store_id) & whole_days(F.col("dt"), first, last))
        .agg(F.sum("qnty").alias("units"))
    )


STORE_UNITS_SOLD_SQL = with_clean("""
SELECT sum(qnty) AS units FROM clean_receipts
WHERE store_id = 1 AND dt >= TIMESTAMP '2025-04-06' AND dt < TIMESTAMP '2025-04-12'
""")


def busiest_store_units(
    spark: SparkSession,
    source,
    rank_first="2025-03-01",
    rank_last="2025-03-31",
    sales_first="2025-04-06",
    sales_last="2025-04-11",
) -> DataFrame:
    """Items sold in the sales period by the busiest store of the ranking period."""
    t = as_tables(spark, source)
    top = busiest_store(spark, t, rank_first, rank_last).select("store_id")
    sold = (
        t.receipts_where(whole_days(F.col("dt"), sales_first, sales_last))
        .join(top, "store_id", "left_semi")
        .groupBy("store_id")
        .agg(F.sum("qnty").alias("units"))
    )
    return top.join(sold, "store_id", "left").select("store_id", "units")


BUSIEST_STORE_UNITS_SQL = with_clean("""
, top AS (
    SELECT store_id FROM clean_receipts
    WHERE dt >= TIMESTAMP '2025-03-01' AND dt < TIMESTAMP '2025-04-01'
    GROUP BY store_id ORDER BY count(*) DESC, sum(qnty) ASC, store_id LIMIT 1
)
SELECT top.store_id,
       (SELECT sum(qnty) FROM clean_receipts r WHERE r.store_id = top.store_id
          AND dt >= TIMESTAMP '2025-04-06' AND dt < TIMESTAMP '2025-04-12') AS units
FROM top
""")


def stores_with_large_receipt(spark: SparkSession, source, threshold=35000) -> DataFrame:
    """How many stores issued at least one receipt at or above a threshold."""
    t = as_tables(spark, source)
    return (
        t.receipts_where(F.col("cheque_sum") >= F.lit(threshold))
        .select("store_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("stores"))
    )


STORES_WITH_LARGE_RECEIPT_SQL = with_clean("""
SELECT count(DISTINCT store_id) AS stores FROM clean_receipts WHERE cheque_sum >= 35000
""")


def receipt_percentile(spark: SparkSession, source, p=0.8, store_ids=(1, 2, 3)) -> DataFrame:
    """Interpolated percentile of receipt totals pooled over chosen stores."""
    t = as_tables(spark, source)
    values = t.receipts_where(F.col("store_id").isin(list(store_ids))).select("cheque_sum")
    return percentile_cont(values, "cheque_sum", p)


RECEIPT_PERCENTILE_SQL = with_clean("""
SELECT quantile_cont(cheque_sum::DOUBLE, 0.8) AS value
FROM clean_receipts WHERE store_id IN (1, 2, 3)
""")


def avg_receipt_by_store(spark: SparkSession, source, since="2025-01-01") -> DataFrame:
    """Mean receipt total per store since a date (refunds count negative)."""
    t = as_tables(spark, source)
    return (
        t.clean_receipts.filter(F.col("dt") >= ts(as_date(since)))
        .groupBy("store_id")
        .agg(F.avg("cheque_sum").cast("double").alias("avg_cheque"))
    )


AVG_RECEIPT_BY_STORE_SQL = with_clean("""
SELECT store_id, avg(cheque_sum)::DOUBLE AS avg_cheque
FROM clean_receipts WHERE dt >= TIMESTAMP '2025-01-01'
GROUP BY store_id
""")


def stores_above_avg_traffic(spark: SparkSession, source) -> DataFrame:
    """Stores with more receipts than the mean over stores that have any.

    count > mean is tested as count * stores > total, exactly in integers.
    """
    t = as_tables(spark, source)
    per_store = t.clean_receipts.groupBy("store_id").agg(F.count(F.lit(1)).alias("transaction_count"))
    totals = per_store.agg(
        F.count(F.lit(1)).alias("_stores"), F.sum("transaction_count").alias("_total")
    )
    return (
        per_store.crossJoin(F.broadcast(totals))
        .filter(F.col("transaction_count") * F.col("_stores") > F.col("_total"))
        .select("store_id", "transaction_count")
    )


STORES_ABOVE_AVG_TRAFFIC_SQL = with_clean("""
, per_store AS (SELECT store_id, count(*) AS transaction_count FROM clean_receipts GROUP BY store_id)
SELECT store_id, transaction_count FROM per_store
WHERE transaction_count > (SELECT avg(transaction_count) FROM per_store)
""")


def store_city_names(spark: SparkSession, source) -> DataFrame:
    """Every store with the name of its city (NULL when the city is unknown)."""
    t = as_tables(spark, source)
    cities = t["cities"].select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    return t["stores"].join(cities, "city_id", "left").select(
        F.col("id").alias("store_id"), "name", "city_id", "city_name"
    )


STORE_CITY_NAMES_SQL = """
SELECT s.id AS store_id, s.name, s.city_id, c.name AS city_name
FROM stores s LEFT JOIN cities c ON c.id = s.city_id
"""


def cities_with_format(spark: SparkSession, source, frmt=1) -> DataFrame:
    """Cities having at least one store, open or closed, of a format."""
    t = as_tables(spark, source)
    stores = t["stores"].filter(F.col("frmt") == frmt).select(F.col("city_id").alias("id"))
    return t["cities"].join(stores, "id", "left_semi").select(
        F.col("id").alias("city_id"), F.col("name").alias("city_name")
    )


CITIES_WITH_FORMAT_SQL = """
SELECT c.id AS city_id, c.name AS city_name FROM cities c
WHERE EXISTS (SELECT 1 FROM stores s WHERE s.city_id = c.id AND s.frmt = 1)
"""


def receipts_per_active_store(spark: SparkSession, source, since="2025-04-01") -> DataFrame:
    """Per city: receipts since a date at its active stores over the number of them.

    Active stores without receipts count in the denominator.
    """
    t = as_tables(spark, source)
    counts = (
        t.clean_receipts.filter(F.col("dt") >= ts(as_date(since)))
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    active = t["stores"].filter(F.col("close_dt").isNull()).select(F.col("id").alias("store_id"), "city_id")
    return (
        active.join(counts, "store_id", "left")
        .groupBy("city_id")
        .agg(ratio(F.sum(F.coalesce("_n", F.lit(0))), F.count(F.lit(1))).alias("ratio"))
    )


RECEIPTS_PER_ACTIVE_STORE_SQL = with_clean("""
, counts AS (SELECT store_id, count(*) AS n FROM clean_receipts
             WHERE dt >= TIMESTAMP '2025-04-01' GROUP BY store_id)
SELECT s.city_id, sum(coalesce(c.n, 0))::DOUBLE / count(*) AS ratio
FROM stores s LEFT JOIN counts c ON c.store_id = s.id
WHERE s.close_dt IS NULL
GROUP BY s.city_id
""")


def hypermarket_cohorts(spark: SparkSession, source, format_name="hypermarket", since="2025-07-01") -> DataFrame:
    """Stores of a format, open or closed on/after a date, by opening year.

    Per year: mean area, first opening date and number of distinct cities.
    """
    t = as_tables(spark, source)
    fmt = t["store_formats"].filter(F.col("name") == format_name).select(F.col("id").alias("frmt"))
    live = (F.col("close_dt").isNull()) | (F.col("close_dt") >= F.lit(as_date(since).isoformat()).cast("date"))
    return (
        t["stores"].join(fmt, "frmt", "left_semi")
        .filter(live)
        .groupBy(F.year("open_dt").alias("open_year"))
        .agg(
            F.avg("square").cast("double").alias("avg_square"),
            F.min("open_dt").alias("first_open_dt"),
            F.countDistinct("city_id").alias("cities"),
        )
    )


HYPERMARKET_COHORTS_SQL = """
SELECT year(s.open_dt)::INTEGER AS open_year, avg(s.square)::DOUBLE AS avg_square,
       min(s.open_dt) AS first_open_dt, count(DISTINCT s.city_id) AS cities
FROM stores s JOIN store_formats f ON f.id = s.frmt
WHERE f.name = 'hypermarket' AND (s.close_dt IS NULL OR s.close_dt >= DATE '2025-07-01')
GROUP BY year(s.open_dt)
"""


def weakest_active_stores(spark: SparkSession, source, months=9, k=5, as_of="2025-10-01 00:00") -> DataFrame:
    """Active stores with the least revenue over recent months; idle stores count 0."""
    t = as_tables(spark, source)
    since = shift_months(as_datetime(as_of), -months)
    sales = (
        t.clean_receipts.filter(F.col("dt") >= ts(since))
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("cheque_sum").alias("revenue"))
    )
    cities = t["cities"].select(F.col("id").alias("city_id"), F.col("population").alias("city_population"))
    active = t["stores"].filter(F.col("close_dt").isNull()).select(
        F.col("id").alias("store_id"), F.col("name").alias("store_name"), "city_id"
    )
    ranked = (
        active.join(sales, "store_id", "left")
        .select(
            "store_id",
            "store_name",
            "city_id",
            F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        )
        .orderBy("revenue", "store_id")
        .limit(k)
    )
    return (
        ranked.join(cities, "city_id", "left")
        .select("store_id", "store_name", "city_population", "receipts", "revenue")
        .orderBy("revenue", "store_id")
    )


WEAKEST_ACTIVE_STORES_SQL = with_clean("""
, sales AS (SELECT store_id, count(*) AS receipts, sum(cheque_sum) AS revenue
            FROM clean_receipts WHERE dt >= TIMESTAMP '2025-01-01' GROUP BY store_id)
SELECT s.id AS store_id, s.name AS store_name, c.population AS city_population,
       coalesce(x.receipts, 0) AS receipts, coalesce(x.revenue, 0)::DECIMAL(20,2) AS revenue
FROM stores s LEFT JOIN sales x ON x.store_id = s.id LEFT JOIN cities c ON c.id = s.city_id
WHERE s.close_dt IS NULL
ORDER BY revenue, store_id LIMIT 5
""")


def active_stores(spark: SparkSession, source) -> DataFrame:
    """All columns of stores that are still open (no closing date)."""
    t = as_tables(spark, source)
    return t["stores"].filter(F.col("close_dt").isNull())


ACTIVE_STORES_SQL = "SELECT * FROM stores WHERE close_dt IS NULL"


def _closed_store_city_names(t) -> DataFrame:
    closed = t["stores"].filter(F.col("close_dt").isNotNull()).select(F.col("city_id").alias("id"))
    return t["cities"].join(closed, "id", "left_semi").select(F.col("name").alias("city_name")).distinct()


def cities_with_closed_stores(spark: SparkSession, source, x=5) -> DataFrame:
    """The first x distinct names, descending in code-point order, of cities with a closed store."""
    t = as_tables(spark, source)
    return _closed_store_city_names(t).orderBy(F.desc("city_name")).limit(x)


CITIES_WITH_CLOSED_STORES_SQL = """
SELECT DISTINCT c.name AS city_name FROM cities c
WHERE EXISTS (SELECT 1 FROM stores s WHERE s.city_id = c.id AND s.close_dt IS NOT NULL)
ORDER BY city_name DESC LIMIT 5
"""


def cities_with_closed_stores_ru_order(spark: SparkSession, source, collation="ru") -> DataFrame:
    """City names with a closed store in Russian alphabetical order.

    Binary order puts 'Ё' after every other Cyrillic letter and capitals
    before all lower case; the ICU collation orders as a dictionary does.
    Ties under the collation fall back to code-point order.
    """
    t = as_tables(spark, source)
    names = _closed_store_city_names(t)
    return names.orderBy(F.collate(F.col("city_name"), collation), F.col("city_name"))


def recently_opened_stores(spark: SparkSession, source, since="2025-01-01") -> DataFrame:
    """Stores opened on or after a date, newest first, with their city."""
    t = as_tables(spark, source)
    cities = t["cities"].select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    return (
        t["stores"].filter(F.col("open_dt") >= F.lit(as_date(since).isoformat()).cast("date"))
        .join(cities, "city_id")
        .select(F.col("id").alias("store_id"), "name", "city_name", "open_dt")
        .orderBy(F.desc("open_dt"), "store_id")
    )


RECENTLY_OPENED_STORES_SQL = """
SELECT s.id AS store_id, s.name, c.name AS city_name, s.open_dt
FROM stores s JOIN cities c ON c.id = s.city_id
WHERE s.open_dt >= DATE '2025-01-01'
ORDER BY s.open_dt DESC, s.id
"""

# The flagship store's name, used as the default for store lookups by name.
DEFAULT_STORE_NAME = "АО «Гиперцентр Главный»"


def store_by_name(spark: SparkSession, source, name=DEFAULT_STORE_NAME) -> DataFrame:
    """Format, area and city of every store with exactly this name."""
    t = as_tables(spark, source)
    cities = t["cities"].select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    return (
        t["stores"].filter(F.col("name") == name)
        .join(cities, "city_id", "left")
        .select("id", "frmt", "square", "city_name")
    )


STORE_BY_NAME_SQL = f"""
SELECT s.id, s.frmt, s.square, c.name AS city_name
FROM stores s LEFT JOIN cities c ON c.id = s.city_id
WHERE s.name = '{DEFAULT_STORE_NAME}'
"""


def receipts_by_store_format(spark: SparkSession, source, frmt=2) -> DataFrame:
    """Receipts issued by stores of one format."""
    t = as_tables(spark, source)
    stores = t["stores"].filter(F.col("frmt") == frmt).select(F.col("id").alias("store_id"), "frmt")
    return t.clean_receipts.join(stores, "store_id").select("id", "cheque_sum", "frmt")


RECEIPTS_BY_STORE_FORMAT_SQL = with_clean("""
SELECT r.id, r.cheque_sum, s.frmt FROM clean_receipts r JOIN stores s ON s.id = r.store_id
WHERE s.frmt = 2
""")


def peak_revenue_hours(spark: SparkSession, source, k=5) -> DataFrame:
    """Hours of the day with the most revenue, over receipts of known stores."""
    t = as_tables(spark, source)
    known = t["stores"].select(F.col("id").alias("store_id"))
    return (
        t.clean_receipts.filter(F.col("dt").isNotNull())
        .join(known, "store_id", "left_semi")
        .groupBy(F.hour("dt").alias("hour_of_day"))
        .agg(F.sum("cheque_sum").alias("revenue"))
        .orderBy(F.desc("revenue"), "hour_of_day")
        .limit(k)
    )


PEAK_REVENUE_HOURS_SQL = with_clean("""
SELECT hour(dt)::INTEGER AS hour_of_day, sum(cheque_sum) AS revenue
FROM clean_receipts r WHERE dt IS NOT NULL AND store_id IN (SELECT id FROM stores)
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, hour_of_day LIMIT 5
""")


def store_daily_summary_frame(spark: SparkSession, source) -> DataFrame:
    """Per store and sale date: receipts, items, revenue, buyers and mean receipt."""
    t = as_tables(spark, source)
    return (
        t.clean_receipts.filter(F.col("dt").isNotNull())
        .groupBy("store_id", F.to_date("dt").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.sum("qnty").alias("items"),
            F.sum("cheque_sum").alias("revenue"),
            F.countDistinct("customer_id").alias("buyers"),
        )
        .withColumn("avg_check", money(F.col("revenue") / F.col("receipts")))
    )


def store_daily_summary(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write the daily store summary table and return it read back.

    ``output`` is a new folder; by default one is made under the shared
    checkpoint folder.
    """
    path = output or new_location(spark, "store_daily_summary")
    return write_parquet(store_daily_summary_frame(spark, source), path)


STORE_DAILY_SUMMARY_SQL = with_clean(f"""
SELECT store_id, dt::DATE AS sale_date, count(*) AS receipts, sum(qnty) AS items,
       sum(cheque_sum) AS revenue, count(DISTINCT customer_id) AS buyers,
       {money_div_sql('sum(cheque_sum)', 'count(*)')}::DECIMAL(20,2) AS avg_check
FROM clean_receipts WHERE dt IS NOT NULL
GROUP BY store_id, dt::DATE
""")


def top_cities_by_units_per_store(spark: SparkSession, source, first="2025-04-01", last="2025-05-31", k=5) -> DataFrame:
    """Cities with most units sold per selling store in a period, with distinct articles."""
    t = as_tables(spark, source)
    stores = t["stores"].select(F.col("id").alias("store_id"), "city_id")
    # Collapse to (city, store, article) first: the two distinct counts then
    # expand a much smaller input.
    per_article = (
        t.lines.filter(whole_days(F.col("dt"), first, last))
        .join(stores, "store_id")
        .groupBy("city_id", "store_id", "art_id")
        .agg(F.sum("qnty").alias("_units"))
    )
    return (
        per_article.groupBy("city_id")
        .agg(
            F.countDistinct("art_id").alias("articles"),
            ratio(F.sum("_units"), F.countDistinct("store_id")).alias("units_per_store"),
        )
        .orderBy(F.desc("units_per_store"), "city_id")
        .limit(k)
    )


TOP_CITIES_BY_UNITS_PER_STORE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM receipt_lines)
SELECT s.city_id, count(DISTINCT l.art_id) AS articles,
       sum(l.qnty)::DOUBLE / count(DISTINCT l.store_id) AS units_per_store
FROM lines l JOIN stores s ON s.id = l.store_id
WHERE l.dt >= TIMESTAMP '2025-04-01' AND l.dt < TIMESTAMP '2025-06-01'
GROUP BY s.city_id ORDER BY units_per_store DESC NULLS LAST, s.city_id LIMIT 5
"""


def _audience(t, start, end) -> DataFrame:
    stores = t["stores"].select(F.col("id").alias("store_id"), "city_id")
    return (
        t.clean_receipts.filter((F.col("dt") >= ts(start)) & (F.col("dt") < ts(end)))
        .join(stores, "store_id")
        .groupBy("city_id")
        .agg(F.countDistinct("customer_id").alias("buyers"))
    )


def cities_by_audience(spark: SparkSession, source, x=5, y=2, z=20, as_of="2025-10-01 00:00") -> DataFrame:
    """Cities with at least z distinct buyers in [as_of - x months, as_of - y months + 1 day)."""
    t = as_tables(spark, source)
    at = as_datetime(as_of)
    start = shift_months(at, -x)
    end = shift_months(at, -y) + timedelta(days=1)
    return _audience(t, start, end).filter(F.col("buyers") >= z).select("city_id")


CITIES_BY_AUDIENCE_SQL = with_clean("""
SELECT s.city_id FROM clean_receipts r JOIN stores s ON s.id = r.store_id
WHERE r.dt >= TIMESTAMP '2025-05-01' AND r.dt < TIMESTAMP '2025-08-02'
GROUP BY s.city_id HAVING count(DISTINCT r.customer_id) >= 20
""")


def cities_by_audience_dates(
    spark: SparkSession, source, x=5, y=2, z=20, as_of="2025-09-30", include_end=True
) -> DataFrame:
    """Cities with at least z distinct buyers between two month offsets, on day bounds."""
    t = as_tables(spark, source)
    at = as_date(as_of)
    start = as_datetime(shift_months(at, -x))
    end = as_datetime(shift_months(at, -y) + timedelta(days=1 if include_end else 0))
    return _audience(t, start, end).filter(F.col("buyers") >= z)


CITIES_BY_AUDIENCE_DATES_SQL = with_clean("""
SELECT s.city_id, count(DISTINCT r.customer_id) AS buyers
FROM clean_receipts r JOIN stores s ON s.id = r.store_id
WHERE r.dt >= TIMESTAMP '2025-04-30' AND r.dt < TIMESTAMP '2025-07-31'
GROUP BY s.city_id HAVING count(DISTINCT r.customer_id) >= 20
""")


def approx_city_audience(spark: SparkSession, source, sketch_bits=14) -> DataFrame:
    """Approximate distinct buyers per city and month (HyperLogLog sketches).

    A sketch per group merges map-side, so a hot city costs no more than
    any other. Small groups are counted almost exactly; with
    2^14 registers the others' relative standard deviation is under 1 %.
    """
    t = as_tables(spark, source)
    stores = t["stores"].select(F.col("id").alias("store_id"), "city_id")
    return (
        t.clean_receipts.filter(F.col("dt").isNotNull() & F.col("customer_id").isNotNull())
        .join(stores, "store_id")
        .groupBy("city_id", month_start(F.col("dt")).alias("month_start"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(sketch_bits))).cast("double").alias("buyers_estimate"))
    )


def approx_receipt_percentile(spark: SparkSession, source, p=0.5, accuracy=10000) -> DataFrame:
    """Approximate percentile of receipt totals per store.

    ``percentile_approx`` keeps a mergeable quantile summary per store whose
    rank error is at most n / accuracy, far inside the 1 % allowed.
    """
    t = as_tables(spark, source)
    return (
        t.clean_receipts.filter(F.col("cheque_sum").isNotNull())
        .groupBy("store_id")
        .agg(F.percentile_approx("cheque_sum", p, accuracy).cast("double").alias("value"))
    )


def large_receipts_with_store(spark: SparkSession, source, threshold=10000) -> DataFrame:
    """Receipts above a threshold with the store name, largest first."""
    t = as_tables(spark, source)
    stores = t["stores"].select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    return (
        t.receipts_where(F.col("cheque_sum") > F.lit(threshold))
        .join(stores, "store_id")
        .select("id", "dt", "cheque_sum", "store_name")
        .orderBy(F.desc("cheque_sum"), "id")
    )


LARGE_RECEIPTS_WITH_STORE_SQL = with_clean("""
SELECT r.id, r.dt, r.cheque_sum, s.name AS store_name
FROM clean_receipts r JOIN stores s ON s.id = r.store_id
WHERE r.cheque_sum > 10000 ORDER BY r.cheque_sum DESC, r.id
""")


def top_recent_receipts(spark: SparkSession, source, x=5, y=5, as_of="2025-10-01 00:00") -> DataFrame:
    """The x largest receipts of the last y months with their store names."""
    t = as_tables(spark, source)
    since = shift_months(as_datetime(as_of), -y)
    top = (
        t.clean_receipts.filter((F.col("dt") >= ts(since)) & F.col("cheque_sum").isNotNull())
        .orderBy(F.desc("cheque_sum"), "id")
        .limit(x)
    )
    stores = t["stores"].select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    return (
        top.join(stores, "store_id", "left")
        .select("id", "cheque_sum", "store_name")
        .orderBy(F.desc("cheque_sum"), "id")
    )


TOP_RECENT_RECEIPTS_SQL = with_clean("""
SELECT r.id, r.cheque_sum, s.name AS store_name
FROM clean_receipts r LEFT JOIN stores s ON s.id = r.store_id
WHERE r.dt >= TIMESTAMP '2025-05-01' AND r.cheque_sum IS NOT NULL
ORDER BY r.cheque_sum DESC, r.id LIMIT 5
""")


def weekday_hour_profile(spark: SparkSession, source, first="2025-01-01", last="2025-06-30") -> DataFrame:
    """Receipts and revenue per store, ISO weekday (1 = Monday) and hour of day in a period.

    The staffing view of a store's week. Groups are at most 168 per store,
    so the aggregate combines map-side to a small result even for the
    flagship store.
    """
    t = as_tables(spark, source)
    return (
        t.clean_receipts.filter(whole_days(F.col("dt"), first, last))
        .groupBy(
            "store_id",
            (F.weekday("dt") + 1).cast("int").alias("weekday"),
            F.hour("dt").cast("int").alias("hour_of_day"),
        )
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("cheque_sum").alias("revenue"))
    )


WEEKDAY_HOUR_PROFILE_SQL = with_clean("""
SELECT store_id, isodow(dt)::INTEGER AS weekday, hour(dt)::INTEGER AS hour_of_day,
       count(*) AS receipts, sum(cheque_sum) AS revenue
FROM clean_receipts WHERE dt >= TIMESTAMP '2025-01-01' AND dt < TIMESTAMP '2025-07-01'
GROUP BY 1, 2, 3
""")


def store_format_mix(spark: SparkSession, source) -> DataFrame:
    """Per city, month and store format: receipts, revenue and the format's share of city revenue.

    Receipts of unknown stores are left out; stores without a format form a
    NULL format. The share divides within (city, month), a handful of rows
    after aggregation.
    """
    t = as_tables(spark, source)
    stores = t["stores"].select(F.col("id").alias("store_id"), "city_id", "frmt")
    formats = t["store_formats"].select(F.col("id").alias("frmt"), F.col("name").alias("format"))
    per_format = (
        t.clean_receipts.filter(F.col("dt").isNotNull())
        .join(stores, "store_id")
        .join(formats, "frmt", "left")
        .groupBy("city_id", month_start(F.col("dt")).alias("month_start"), "format")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("cheque_sum").alias("revenue"))
    )
    city_month = Window.partitionBy("city_id", "month_start")
    return per_format.withColumn("revenue_share", ratio(F.col("revenue"), F.sum("revenue").over(city_month)))


STORE_FORMAT_MIX_SQL = with_clean("""
, per_format AS (
  SELECT s.city_id, date_trunc('month', r.dt)::DATE AS month_start, f.name AS format,
         count(*) AS receipts, sum(r.cheque_sum) AS revenue
  FROM clean_receipts r JOIN stores s ON s.id = r.store_id LEFT JOIN store_formats f ON f.id = s.frmt
  WHERE r.dt IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY city_id, month_start) = 0 THEN NULL
               ELSE revenue::DOUBLE / sum(revenue) OVER (PARTITION BY city_id, month_start) END AS revenue_share
FROM per_format
""")


def like_for_like_growth(spark: SparkSession, source, first="2025-01-01", last="2025-06-30") -> DataFrame:
    """Revenue growth per city over the same days a year before, for stores open throughout both periods."""
    t = as_tables(spark, source)
    now = (as_date(first), as_date(last))
    before = tuple(shift_years(day, -1) for day in now)
    stores = t["stores"].filter((F.col("open_dt") <= F.lit(before[0])) & (F.col("close_dt").isNull() | (F.col("close_dt") > F.lit(now[1]))))
    periods = {"previous_revenue": whole_days(F.col("dt"), *before), "current_revenue": whole_days(F.col("dt"), *now)}
    sums = t.clean_receipts.groupBy("store_id").agg(*[F.sum(F.when(within, F.col("cheque_sum"))).alias(name) for name, within in periods.items()])
    totals = [F.coalesce(F.sum(name), F.lit(0)).cast("decimal(20,2)").alias(name) for name in periods]
    cities = stores.join(sums, F.col("id") == F.col("store_id"), "left").groupBy("city_id").agg(F.count(F.lit(1)).alias("stores"), *totals)
    growth = F.when(F.col("previous_revenue") > 0, ratio(F.col("current_revenue"), F.col("previous_revenue")) - 1)
    return cities.withColumn("growth", growth)


LIKE_FOR_LIKE_GROWTH_SQL = with_clean("""
SELECT s.city_id, count(DISTINCT s.id) AS stores,
       coalesce(sum(r.cheque_sum) FILTER (year(r.dt) = 2024), 0) AS previous_revenue,
       coalesce(sum(r.cheque_sum) FILTER (year(r.dt) = 2025), 0) AS current_revenue,
       CASE WHEN previous_revenue > 0 THEN current_revenue::DOUBLE / previous_revenue::DOUBLE - 1 END AS growth
FROM stores s LEFT JOIN clean_receipts r ON r.store_id = s.id AND year(r.dt) IN (2024, 2025) AND month(r.dt) <= 6
WHERE s.open_dt <= DATE '2024-01-01' AND (s.close_dt IS NULL OR s.close_dt > DATE '2025-06-30') GROUP BY 1
""")


def missing_store_days(spark: SparkSession, source, first="2024-01-01", last="2025-09-30", min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` days on which an open store delivered no receipts.

    The days with receipts are put in order for each store, between the days before and after
    its expected ones; what lies between two neighbours is missing. A store has at most
    one row a day there, so no window grows with the receipts.
    """
    t = as_tables(spark, source)
    start, end = as_date(first), as_date(last)
    opened = F.greatest("open_dt", F.lit(start))
    closed = F.least(F.coalesce("close_dt", F.lit(end)), F.lit(end))
    stores = t["stores"].select(F.col("id").alias("store_id"), opened.alias("_from"), closed.alias("_to")).filter("_from <= _to")
    delivered = t["receipts"].filter(whole_days(F.col("dt"), start, end)).select("store_id", F.to_date("dt").alias("day")).distinct()
    inside = delivered.join(stores, "store_id").filter("day between _from and _to").select("store_id", "day")
    ends = stores.select("store_id", F.explode(F.array(F.date_sub("_from", 1), F.date_add("_to", 1))).alias("day"))
    earlier = F.lag("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = inside.union(ends).select("store_id", F.date_add(earlier, 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"))
    return gaps.withColumn("days", F.date_diff("last_day", "first_day") + 1).filter(F.col("days") >= max(min_days, 1))


MISSING_STORE_DAYS_SQL = """
WITH d AS (SELECT s.id AS store_id, unnest(generate_series(greatest(open_dt, DATE '2024-01-01'),
             least(coalesce(close_dt, DATE '2025-09-30'), DATE '2025-09-30'), INTERVAL 1 DAY))::DATE AS day FROM stores s),
m AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.store_id = d.store_id AND r.dt::DATE = d.day)),
g AS (SELECT *, day - row_number() OVER (PARTITION BY store_id ORDER BY day)::INTEGER AS run FROM m)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days
FROM g GROUP BY store_id, run HAVING count(*) >= 3
"""


def assortment_gaps(spark: SparkSession, source, first="2025-04-01", last="2025-09-30", min_share=0.8) -> DataFrame:
    """Products that a store doesn't sell although at least ``min_share`` of the other stores of its format do.

    Compared are open stores that sold something and had opened by the first day. Only
    products that enough stores of a format sell meet that format's stores, so the
    rows made are at most 1 / ``min_share`` times the store and product pairs with sales.
    """
    t = as_tables(spark, source)
    lines = t["receipt_lines"].filter(whole_days(F.col("dt"), first, last) & (F.col("qnty") > 0)).distinct()
    sold = write_parquet(lines.groupBy("store_id", "art_id").agg(F.sum("qnty").alias("units")), new_location(spark, "store_assortments"))
    stores = (
        t["stores"].filter(F.col("frmt").isNotNull() & (F.col("open_dt") <= F.lit(as_date(first))) & F.col("close_dt").isNull())
        .select(F.col("id").alias("store_id"), "frmt")
        .join(sold, "store_id", "left_semi")
    )
    peers = stores.groupBy("frmt").agg((F.count(F.lit(1)) - 1).alias("peers"))
    sellers = sold.join(stores, "store_id").groupBy("frmt", "art_id").agg(F.count(F.lit(1)).alias("selling_peers"), F.sum("units").alias("units"))
    usual = sellers.join(peers, "frmt").filter(
        (F.col("selling_peers") <= F.col("peers")) & (F.col("selling_peers") >= F.lit(Decimal(str(min_share))) * F.col("peers"))
    )
    return (
        usual.join(stores, "frmt")
        .join(sold.select("store_id", "art_id"), ["store_id", "art_id"], "left_anti")
        .select("store_id", "art_id", "peers", "selling_peers", ratio(F.col("units"), F.col("selling_peers")).alias("units_per_peer"))
    )


ASSORTMENT_GAPS_SQL = """
WITH l AS (SELECT DISTINCT * FROM receipt_lines WHERE dt::DATE BETWEEN '2025-04-01' AND '2025-09-30' AND qnty > 0),
c AS (SELECT id, frmt FROM stores WHERE frmt IS NOT NULL AND open_dt <= DATE '2025-04-01' AND close_dt IS NULL
      AND id IN (SELECT store_id FROM l)),
n AS (SELECT a.id, a.frmt, count(b.id) AS peers FROM c a JOIN c b ON a.frmt = b.frmt AND a.id <> b.id GROUP BY 1, 2)
SELECT n.id AS store_id, l.art_id, n.peers, count(DISTINCT l.store_id) AS selling_peers,
       sum(l.qnty)::DOUBLE / selling_peers AS units_per_peer
FROM n JOIN c ON c.frmt = n.frmt AND c.id <> n.id JOIN l ON l.store_id = c.id
WHERE NOT EXISTS (SELECT 1 FROM l own WHERE own.store_id = n.id AND own.art_id = l.art_id)
GROUP BY n.id, l.art_id, n.peers HAVING selling_peers >= 0.8 * n.peers
"""


def new_store_effect(spark: SparkSession, source, first="2024-04-01", last="2025-06-30", days: int = 90) -> DataFrame:
    """What the buyers of each store opened in a period spent there, and at other stores before and after.

    Receipts are summed by customer, store and day first, so a customer with
    very many receipts has few rows when their purchases at all stores are compared.
    """
    t = as_tables(spark, source)
    opened = t["stores"].filter(F.col("open_dt").between(F.lit(as_date(first)), F.lit(as_date(last)))).select(F.col("id").alias("store_id"), "open_dt")
    known = t.clean_receipts.filter("dt is not null and customer_id is not null")
    daily = write_parquet(
        known.groupBy("customer_id", "store_id", F.to_date("dt").alias("day")).agg(F.coalesce(F.sum("cheque_sum"), F.lit(0)).alias("spend")),
        new_location(spark, "daily_spend"),
    )
    after = F.col("day").between(F.col("open_dt"), F.date_add("open_dt", days - 1))
    before = F.col("day").between(F.date_sub("open_dt", days), F.date_sub("open_dt", 1))
    buyers = daily.join(opened, "store_id").filter(after).groupBy("store_id", "open_dt", "customer_id").agg(F.sum("spend").alias("spend"))
    elsewhere = F.col("other_store") != F.col("store_id")
    habits = (
        buyers.join(daily.select("customer_id", F.col("store_id").alias("other_store"), "day", F.col("spend").alias("paid")), "customer_id")
        .groupBy("store_id", "customer_id", "spend")
        .agg(
            (F.min("day") >= F.first("open_dt")).alias("new"),
            F.sum(F.when(before & elsewhere, F.col("paid"))).alias("before"),
            F.sum(F.when(after & elsewhere, F.col("paid"))).alias("after"),
        )
    )
    sums = habits.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if("new").alias("new_buyers"),
        F.sum("spend").alias("spend"),
        F.sum(F.when(F.col("new"), F.col("spend"))).alias("new_buyer_spend"),
        F.sum(F.when(~F.col("new"), F.col("before"))).alias("elsewhere_before"),
        F.sum(F.when(~F.col("new"), F.col("after"))).alias("elsewhere_after"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("buyers", "new_buyers")]
    money_sums = [F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c) for c in ("spend", "new_buyer_spend", "elsewhere_before", "elsewhere_after")]
    return opened.join(sums, "store_id", "left").select("store_id", *counts, *money_sums)


NEW_STORE_EFFECT_SQL = with_clean("""
, r AS (SELECT customer_id, store_id, dt::DATE AS day, coalesce(cheque_sum, 0) AS paid
        FROM clean_receipts WHERE dt IS NOT NULL AND customer_id IS NOT NULL),
s AS (SELECT id, open_dt FROM stores WHERE open_dt BETWEEN '2024-04-01' AND '2025-06-30'),
b AS (SELECT s.id, s.open_dt, r.customer_id, sum(r.paid) AS spend,
             NOT EXISTS (SELECT 1 FROM r e WHERE e.customer_id = r.customer_id AND e.day < s.open_dt) AS fresh
      FROM s JOIN r ON r.store_id = s.id AND r.day >= s.open_dt AND r.day < s.open_dt + 90 GROUP BY ALL),
o AS (SELECT b.id, sum(r.paid) FILTER (r.day < b.open_dt) AS was, sum(r.paid) FILTER (r.day >= b.open_dt) AS now
      FROM b JOIN r ON r.customer_id = b.customer_id AND r.store_id <> b.id AND r.day >= b.open_dt - 90 AND r.day < b.open_dt + 90
      WHERE NOT b.fresh GROUP BY 1)
SELECT s.id AS store_id, count(b.customer_id) AS buyers, count(*) FILTER (b.fresh) AS new_buyers,
       coalesce(sum(b.spend), 0) AS spend, coalesce(sum(b.spend) FILTER (b.fresh), 0) AS new_buyer_spend,
       coalesce(any_value(o.was), 0) AS elsewhere_before, coalesce(any_value(o.now), 0) AS elsewhere_after
FROM s LEFT JOIN b ON b.id = s.id LEFT JOIN o ON o.id = s.id GROUP BY s.id
""")
