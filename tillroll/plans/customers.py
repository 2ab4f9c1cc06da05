"""Customer segments, ages, lookups and spend per customer.

Ages are whole years at a date (29 February birthdays reached on 1 March).
Per-name statistics are grouped aggregates joined back, not windows: a
common first name would otherwise land in a single window task, while the
aggregate combines it map-side and adaptive execution splits the join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    age_band,
    as_date,
    as_datetime,
    completed_years,
    shift_months,
    shift_years,
    ts,
    whole_days,
)
from tillroll.functions.numbers import money, ratio, whole
from tillroll.operators.cleaning import receipts_of
from tillroll.operators.components import components
from tillroll.operators.joins import broadcast_if_small
from tillroll.plans.shared_sql import money_div_sql, with_clean
from tillroll.sources.schemas import CUSTOMER_COLUMNS
from tillroll.sources.storage import new_location, write_parquet
from tillroll.sources.tables import as_tables

# Age in the DuckDB SQL texts: DuckDB's own age(), a different method from the Spark code.
AGE_SQL = "date_part('year', age(DATE '{at}', birth_dt))"


def _age_sql(at: str) -> str:
    return AGE_SQL.format(at=at)


def _band_sql(age: str) -> str:
    return (
        f"CASE WHEN {age} < 25 THEN '18-24' WHEN {age} < 35 THEN '25-34' "
        f"WHEN {age} < 45 THEN '35-44' WHEN {age} < 55 THEN '45-54' ELSE '55+' END"
    )


def top_name_by_email_suffix(spark: SparkSession, source, suffix=".net") -> DataFrame:
    """The commonest first name among customers whose email ends with a suffix, ignoring case."""
    t = as_tables(spark, source)
    return (
        t["customers"]
        .filter(F.lower("email").endswith(suffix.lower()) & F.col("first_name").isNotNull())
        .groupBy("first_name")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), "first_name")
        .limit(1)
    )


TOP_NAME_BY_EMAIL_SUFFIX_SQL = """
SELECT first_name, count(*) AS customers FROM customers
WHERE ends_with(lower(email), '.net') AND first_name IS NOT NULL
GROUP BY first_name ORDER BY customers DESC, first_name LIMIT 1
"""


def customer_age_variants(spark: SparkSession, source, as_of="2025-09-01") -> DataFrame:
    """Calendar age and day count / 365.25 raw, floored, ceiled and rounded."""
    t = as_tables(spark, source)
    at = as_date(as_of)
    days = F.datediff(F.lit(at.isoformat()).cast("date"), F.col("birth_dt"))
    raw = days / F.lit(365.25)
    return t["customers"].filter(F.col("birth_dt").isNotNull()).select(
        "id",
        completed_years(F.col("birth_dt"), at).alias("age"),
        raw.alias("years_raw"),
        F.floor(raw).cast("bigint").alias("years_floor"),
        F.ceil(raw).cast("bigint").alias("years_ceil"),
        F.round(raw, 0).cast("bigint").alias("years_round"),
    )


CUSTOMER_AGE_VARIANTS_SQL = f"""
SELECT id, {_age_sql('2025-09-01')}::BIGINT AS age,
       (DATE '2025-09-01' - birth_dt) / 365.25 AS years_raw,
       floor((DATE '2025-09-01' - birth_dt) / 365.25)::BIGINT AS years_floor,
       ceil((DATE '2025-09-01' - birth_dt) / 365.25)::BIGINT AS years_ceil,
       round((DATE '2025-09-01' - birth_dt) / 365.25)::BIGINT AS years_round
FROM customers WHERE birth_dt IS NOT NULL
"""


def customers_of_min_age(spark: SparkSession, source, min_age=40, as_of="2025-09-01") -> DataFrame:
    """Number of customers at least ``min_age`` whole years old on a date."""
    t = as_tables(spark, source)
    age = completed_years(F.col("birth_dt"), as_date(as_of))
    return t["customers"].agg(F.count(F.when(age >= min_age, 1)).alias("customers"))


CUSTOMERS_OF_MIN_AGE_SQL = f"""
SELECT count(*) AS customers FROM customers
WHERE birth_dt IS NOT NULL AND {_age_sql('2025-09-01')} >= 40
"""


def customers_with_large_receipt(spark: SparkSession, source, threshold=1000) -> DataFrame:
    """Customers (all columns) with at least one receipt above a threshold."""
    t = as_tables(spark, source)
    buyers = t.clean_receipts.filter(F.col("cheque_sum") > F.lit(threshold)).select(F.col("customer_id").alias("id")).distinct()
    return t["customers"].join(buyers, "id", "left_semi")


CUSTOMERS_WITH_LARGE_RECEIPT_SQL = with_clean("""
SELECT c.* FROM customers c
WHERE c.id IN (SELECT customer_id FROM clean_receipts WHERE cheque_sum > 1000)
""")


def _with_age_group(customers: DataFrame, at) -> DataFrame:
    age = completed_years(F.col("birth_dt"), at)
    return customers.withColumn("age", age).withColumn("age_group", age_band(F.col("age")))


def customer_age_groups(spark: SparkSession, source, as_of="2025-09-01") -> DataFrame:
    """Customers with known birth date, with their age and age band at a date."""
    t = as_tables(spark, source)
    known = t["customers"].filter(F.col("birth_dt").isNotNull())
    return _with_age_group(known, as_date(as_of)).select(
        "id", "first_name", "last_name", "birth_dt", "age", "age_group"
    )


CUSTOMER_AGE_GROUPS_SQL = f"""
SELECT id, first_name, last_name, birth_dt, {_age_sql('2025-09-01')}::BIGINT AS age,
       {_band_sql(_age_sql('2025-09-01'))} AS age_group
FROM customers WHERE birth_dt IS NOT NULL
"""


def age_group_sales(spark: SparkSession, source, as_of="2025-10-01 00:00", days=90) -> DataFrame:
    """Per age band: buyers, receipts, revenue and mean receipt over recent days."""
    t = as_tables(spark, source)
    at = as_datetime(as_of)
    bands = _with_age_group(t["customers"].filter(F.col("birth_dt").isNotNull()), at.date()).select(
        F.col("id").alias("customer_id"), "age_group"
    )
    return (
        t.clean_receipts.filter(F.col("dt") >= ts(at - timedelta(days=days)))
        .join(bands, "customer_id")
        .groupBy("age_group")
        .agg(
            F.countDistinct("customer_id").alias("total_customers"),
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("cheque_sum").alias("total_revenue"),
        )
        .withColumn("avg_check", money(F.col("total_revenue") / F.col("total_transactions")))
    )


AGE_GROUP_SALES_SQL = with_clean(f"""
, bands AS (SELECT id, {_band_sql(_age_sql('2025-10-01'))} AS age_group
            FROM customers WHERE birth_dt IS NOT NULL)
SELECT b.age_group, count(DISTINCT r.customer_id) AS total_customers, count(*) AS total_transactions,
       sum(r.cheque_sum) AS total_revenue,
       {money_div_sql('sum(r.cheque_sum)', 'count(*)')}::DECIMAL(20,2) AS avg_check
FROM clean_receipts r JOIN bands b ON b.id = r.customer_id
WHERE r.dt >= TIMESTAMP '2025-07-03'
GROUP BY b.age_group
""")


def lapsed_customers(spark: SparkSession, source, min_age=26, days=90, k=5, as_of="2025-09-30") -> DataFrame:
    """Youngest customers of at least ``min_age`` with no purchase in recent days.

    Never-buyers qualify. The age test is birth_dt <= as_of - min_age years,
    29 February moving to 28 February.
    """
    t = as_tables(spark, source)
    at = as_date(as_of)
    born_by = shift_years(at, -min_age)
    recent = t.clean_receipts.filter(F.col("dt") >= ts(at - timedelta(days=days))).select(
        F.col("customer_id").alias("id")
    ).distinct()
    return (
        t["customers"].filter(F.col("birth_dt") <= F.lit(born_by.isoformat()).cast("date"))
        .join(recent, "id", "left_anti")
        .orderBy(F.desc("birth_dt"), "id")
        .limit(k)
        .select("id")
    )


LAPSED_CUSTOMERS_SQL = with_clean("""
SELECT c.id FROM customers c
WHERE c.birth_dt <= DATE '1999-09-30'
  AND NOT EXISTS (SELECT 1 FROM clean_receipts r WHERE r.customer_id = c.id AND r.dt >= TIMESTAMP '2025-07-02')
ORDER BY c.birth_dt DESC, c.id LIMIT 5
""")


def age_outliers_by_name(spark: SparkSession, source, as_of="2025-09-01") -> DataFrame:
    """Customers older than the mean plus one sample deviation of their first name."""
    t = as_tables(spark, source)
    people = t["customers"].filter(F.col("birth_dt").isNotNull() & F.col("first_name").isNotNull()).select(
        "first_name", completed_years(F.col("birth_dt"), as_date(as_of)).alias("age")
    )
    stats = people.groupBy("first_name").agg(
        F.avg("age").alias("_mean"), F.stddev_samp("age").alias("_sd")
    )
    return (
        people.join(stats, "first_name")
        .agg(F.count(F.when(F.col("age") > F.col("_mean") + F.col("_sd"), 1)).alias("outliers"))
    )


AGE_OUTLIERS_BY_NAME_SQL = f"""
WITH people AS (SELECT first_name, {_age_sql('2025-09-01')} AS age FROM customers
                WHERE birth_dt IS NOT NULL AND first_name IS NOT NULL),
stats AS (SELECT first_name, avg(age) AS m, stddev_samp(age) AS sd FROM people GROUP BY first_name)
SELECT count(*) AS outliers FROM people p JOIN stats s USING (first_name) WHERE p.age > s.m + s.sd
"""


def customers_born_before(spark: SparkSession, source, before="1964-01-01") -> DataFrame:
    """Customers born before a date, oldest first."""
    t = as_tables(spark, source)
    return (
        t["customers"].filter(F.col("birth_dt") < F.lit(as_date(before).isoformat()).cast("date"))
        .select("id", "first_name", "last_name", "birth_dt")
        .orderBy("birth_dt", "id")
    )


CUSTOMERS_BORN_BEFORE_SQL = """
SELECT id, first_name, last_name, birth_dt FROM customers
WHERE birth_dt < DATE '1964-01-01' ORDER BY birth_dt, id
"""


def customer_name_search(
    spark: SparkSession, source, first="ан", last="ов", born_before="1980-01-01"
) -> DataFrame:
    """Customers whose first or last name contains a fragment, ignoring case, born before a date.

    Case folding covers Cyrillic ('Ё' matches 'ё'; 'ё' does not match 'е').
    The fragments are matched literally: '%' and '_' are ordinary characters.
    """
    t = as_tables(spark, source)
    hit_first = F.instr(F.lower("first_name"), first.lower()) > 0
    hit_last = F.instr(F.lower("last_name"), last.lower()) > 0
    born = F.col("birth_dt") < F.lit(as_date(born_before).isoformat()).cast("date")
    return (
        t["customers"].filter(F.coalesce(hit_first | hit_last, F.lit(False)) & born)
        .select("id", "first_name", "last_name", "email", "phone")
    )


CUSTOMER_NAME_SEARCH_SQL = """
SELECT id, first_name, last_name, email, phone FROM customers
WHERE (contains(lower(first_name), 'ан') OR contains(lower(last_name), 'ов'))
  AND birth_dt < DATE '1980-01-01'
"""


def customer_profile_frame(spark: SparkSession, source, as_of="2025-09-01") -> DataFrame:
    """One row per customer: age band, receipts, spend, first and last purchase."""
    t = as_tables(spark, source)
    spend = (
        t.clean_receipts.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.sum("cheque_sum").alias("total_spent"),
            F.min("dt").alias("first_purchase"),
            F.max("dt").alias("last_purchase"),
        )
    )
    age = completed_years(F.col("birth_dt"), as_date(as_of))
    people = t["customers"].select(
        F.col("id").alias("customer_id"),
        F.when(F.col("birth_dt").isNotNull(), age_band(age)).alias("age_group"),
    )
    return people.join(spend, "customer_id", "left").select(
        "customer_id",
        "age_group",
        F.coalesce("receipts", F.lit(0)).cast("bigint").alias("receipts"),
        "total_spent",
        "first_purchase",
        "last_purchase",
    )


def customer_profile(spark: SparkSession, source, as_of="2025-09-01", output: str | None = None) -> DataFrame:
    """Write the customer profile table to a new folder and return it read back."""
    path = output or new_location(spark, "customer_profile")
    return write_parquet(customer_profile_frame(spark, source, as_of), path)


CUSTOMER_PROFILE_SQL = with_clean(f"""
, spend AS (SELECT customer_id, count(*) AS receipts, sum(cheque_sum) AS total_spent,
                   min(dt) AS first_purchase, max(dt) AS last_purchase
            FROM clean_receipts WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.id AS customer_id,
       CASE WHEN c.birth_dt IS NOT NULL THEN {_band_sql(_age_sql('2025-09-01'))} END AS age_group,
       coalesce(s.receipts, 0) AS receipts, s.total_spent, s.first_purchase, s.last_purchase
FROM customers c LEFT JOIN spend s ON s.customer_id = c.id
""")


def _keys(spark: SparkSession, values, name: str, dtype: str) -> DataFrame:
    """A one-column DataFrame of distinct non-NULL lookup keys."""
    if isinstance(values, DataFrame):
        df = values.select(F.col(values.columns[0]).cast(dtype).alias(name))
    else:
        df = spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")
    return df.filter(F.col(name).isNotNull()).distinct()


# Sample addresses for the email lookup; any list (or a DataFrame of
# addresses, for long lists) can be passed instead.
DEFAULT_EMAILS = (
    "vera.kalech5844@mail.example",
    "konstantin.boryat9411@example.com",
    "VERA.KALECH5844@MAIL.EXAMPLE",
    "nobody@example.invalid",
)


def customers_by_email(spark: SparkSession, source, emails=DEFAULT_EMAILS) -> DataFrame:
    """Contact details of customers whose email equals one of the given addresses.

    The addresses become a DataFrame joined with ``left_semi``, so a list of
    any length is one join instead of a long IN list.
    """
    t = as_tables(spark, source)
    wanted = _keys(spark, emails, "email", "string")
    return t["customers"].join(wanted, "email", "left_semi").select(
        "id", "first_name", "last_name", "phone", "email"
    )


def customer_record(spark: SparkSession, source, ids=(1, 2, 3, 2, -1)) -> DataFrame:
    """Whole customer records for requested ids; unknown ids give empty records."""
    t = as_tables(spark, source)
    wanted = _keys(spark, ids, "id", "bigint")
    return wanted.join(t["customers"], "id", "left").select(*CUSTOMER_COLUMNS)


def customer_receipt_count(spark: SparkSession, source, ids=(1, 2, 3, 2, -1)) -> DataFrame:
    """Number of distinct receipt ids of each requested customer (0 if none).

    Counts the raw feed: repeated and corrected versions of a receipt count
    once because receipt ids are counted distinct.
    """
    t = as_tables(spark, source)
    wanted = _keys(spark, ids, "customer_id", "bigint")
    counts = (
        t["receipts"].join(wanted, "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.countDistinct("id").alias("receipt_count"))
    )
    return wanted.join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce("receipt_count", F.lit(0)).cast("bigint").alias("receipt_count")
    )


def customer_receipts(spark: SparkSession, source, customer_id=1) -> DataFrame:
    """All receipts of one customer, counted once per id.

    The customer filter is applied at the scan; only the versions of that
    customer's receipt ids go through the cleaning rule.
    """
    t = as_tables(spark, source)
    mine = F.col("customer_id") == customer_id
    return receipts_of(t["receipts"], mine).filter(mine)


CUSTOMER_RECEIPTS_SQL = with_clean("SELECT * FROM clean_receipts WHERE customer_id = 1")


def customer_statement(spark: SparkSession, source, customer_id=1, first="2025-01-01", last="2025-12-31") -> DataFrame:
    """A customer's receipts from ``first`` 00:00 to ``last`` + 1 day 00:00 inclusive, newest first."""
    t = as_tables(spark, source)
    mine = F.col("customer_id") == customer_id
    start = as_datetime(as_date(first))
    end = as_datetime(as_date(last) + timedelta(days=1))
    stores = t["stores"].select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    return (
        receipts_of(t["receipts"], mine)
        .filter(mine & (F.col("dt") >= ts(start)) & (F.col("dt") <= ts(end)))
        .join(stores, "store_id")
        .select(
            F.col("id").alias("transaction_id"),
            F.col("dt").alias("transaction_date"),
            "store_name",
            F.col("qnty").alias("quantity"),
            F.col("cheque_sum").alias("cheque_amount"),
        )
        .orderBy(F.desc("transaction_date"), "transaction_id")
    )


CUSTOMER_STATEMENT_SQL = with_clean("""
SELECT r.id AS transaction_id, r.dt AS transaction_date, s.name AS store_name,
       r.qnty AS quantity, r.cheque_sum AS cheque_amount
FROM clean_receipts r JOIN stores s ON s.id = r.store_id
WHERE r.customer_id = 1 AND r.dt >= TIMESTAMP '2025-01-01' AND r.dt <= TIMESTAMP '2026-01-01'
ORDER BY r.dt DESC, r.id
""")


def spend_stats_by_name(spark: SparkSession, source, first_name="Анна") -> DataFrame:
    """Total (whole roubles), count and mean of receipts of customers with a first name.

    Always one row; with no matching receipt it is (NULL, 0, NULL).
    """
    t = as_tables(spark, source)
    named = broadcast_if_small(
        t["customers"].filter(F.col("first_name") == first_name).select(F.col("id").alias("customer_id"))
    )
    return (
        t.clean_receipts.join(named, "customer_id", "left_semi")
        .agg(
            whole(F.sum("cheque_sum")).alias("total"),
            F.count(F.lit(1)).alias("cnt"),
            F.avg("cheque_sum").cast("double").alias("average"),
        )
    )


SPEND_STATS_BY_NAME_SQL = with_clean("""
SELECT round(sum(cheque_sum))::BIGINT AS total, count(*) AS cnt, avg(cheque_sum)::DOUBLE AS average
FROM clean_receipts WHERE customer_id IN (SELECT id FROM customers WHERE first_name = 'Анна')
""")


def customer_name_counts(spark: SparkSession, source) -> DataFrame:
    """How many customers share each (first_name, last_name) pair, exactly as stored."""
    t = as_tables(spark, source)
    return t["customers"].groupBy("first_name", "last_name").agg(F.count(F.lit(1)).alias("cnt"))


CUSTOMER_NAME_COUNTS_SQL = """
SELECT first_name, last_name, count(*) AS cnt FROM customers GROUP BY first_name, last_name
"""


def customers_above_avg_spend(spark: SparkSession, source, x=10) -> DataFrame:
    """The x smallest customer ids whose total spend exceeds the mean total.

    total > mean is tested as total * customers > sum of totals, exactly in
    decimals.
    """
    t = as_tables(spark, source)
    totals = (
        t.clean_receipts.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("cheque_sum").alias("total"))
    )
    overall = totals.agg(F.count("total").alias("_n"), F.sum("total").alias("_sum"))
    return (
        totals.crossJoin(F.broadcast(overall))
        .filter(F.col("total") * F.col("_n") > F.col("_sum"))
        .select("customer_id")
        .orderBy("customer_id")
        .limit(x)
    )


CUSTOMERS_ABOVE_AVG_SPEND_SQL = with_clean("""
, totals AS (SELECT customer_id, sum(cheque_sum) AS total FROM clean_receipts
             WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id FROM totals WHERE total > (SELECT avg(total) FROM totals)
ORDER BY customer_id LIMIT 10
""")


def big_spender_count(spark: SparkSession, source, x=50000, y=4, as_of="2025-10-01 00:00") -> DataFrame:
    """Number of known customers whose spend over the last y months reaches x."""
    t = as_tables(spark, source)
    since = shift_months(as_datetime(as_of), -y)
    known = t["customers"].select(F.col("id").alias("customer_id"))
    totals = (
        t.clean_receipts.filter(F.col("dt") >= ts(since))
        .join(known, "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.sum("cheque_sum").alias("total"))
    )
    return totals.agg(F.count(F.when(F.col("total") >= F.lit(x), 1)).alias("customers"))


BIG_SPENDER_COUNT_SQL = with_clean("""
SELECT count(*) AS customers FROM (
  SELECT customer_id FROM clean_receipts
  WHERE dt >= TIMESTAMP '2025-06-01' AND customer_id IN (SELECT id FROM customers)
  GROUP BY customer_id HAVING sum(cheque_sum) >= 50000)
""")


def period_buyers(spark: SparkSession, source, first="2025-04-07", last="2025-04-13", k=5) -> DataFrame:
    """Buyers of a period with spend and last purchase, earliest last purchase first."""
    t = as_tables(spark, source)
    spend = (
        t.receipts_where(whole_days(F.col("dt"), first, last))
        .groupBy("customer_id")
        .agg(F.sum("cheque_sum").alias("total_spent"), F.max("dt").alias("last_purchase_date"))
    )
    people = t["customers"].select(F.col("id").alias("customer_id"), "first_name", "last_name")
    order = [F.asc("last_purchase_date"), F.desc("total_spent"), F.asc("customer_id")]
    return (
        spend.join(people, "customer_id")
        .select("customer_id", "first_name", "last_name", "total_spent", "last_purchase_date")
        .orderBy(*order)
        .limit(k)
    )


PERIOD_BUYERS_SQL = with_clean("""
SELECT c.id AS customer_id, c.first_name, c.last_name, sum(r.cheque_sum) AS total_spent,
       max(r.dt) AS last_purchase_date
FROM clean_receipts r JOIN customers c ON c.id = r.customer_id
WHERE r.dt >= TIMESTAMP '2025-04-07' AND r.dt < TIMESTAMP '2025-04-14'
GROUP BY c.id, c.first_name, c.last_name
ORDER BY last_purchase_date ASC, total_spent DESC NULLS LAST, customer_id LIMIT 5
""")


def period_receipts_with_buyer(spark: SparkSession, source, first="2025-01-01", last="2025-01-31") -> DataFrame:
    """Receipts with ``first`` 00:00 <= dt <= ``last`` 00:00, with the buyer's first name."""
    t = as_tables(spark, source)
    people = t["customers"].select(F.col("id").alias("customer_id"), "first_name")
    return (
        t.receipts_where((F.col("dt") >= ts(as_date(first))) & (F.col("dt") <= ts(as_date(last))))
        .join(people, "customer_id")
        .select("id", "dt", "cheque_sum", "first_name")
        .orderBy(F.desc_nulls_last("cheque_sum"), "id")
    )


PERIOD_RECEIPTS_WITH_BUYER_SQL = with_clean("""
SELECT r.id, r.dt, r.cheque_sum, c.first_name
FROM clean_receipts r JOIN customers c ON c.id = r.customer_id
WHERE r.dt >= TIMESTAMP '2025-01-01' AND r.dt <= TIMESTAMP '2025-01-31'
ORDER BY r.cheque_sum DESC NULLS LAST, r.id
""")


def receipts_per_buyer_by_gender(spark: SparkSession, source, first="2025-02-01", last="2025-03-14") -> DataFrame:
    """Per gender: receipts per distinct buyer in a period (cleaned receipt ids are unique)."""
    t = as_tables(spark, source)
    people = t["customers"].select(F.col("id").alias("customer_id"), "gender")
    return (
        t.receipts_where(whole_days(F.col("dt"), first, last))
        .join(people, "customer_id")
        .groupBy("gender")
        .agg(ratio(F.count(F.lit(1)), F.countDistinct("customer_id")).alias("ratio"))
    )


RECEIPTS_PER_BUYER_BY_GENDER_SQL = with_clean("""
SELECT c.gender, count(DISTINCT r.id)::DOUBLE / count(DISTINCT r.customer_id) AS ratio
FROM clean_receipts r JOIN customers c ON c.id = r.customer_id
WHERE r.dt >= TIMESTAMP '2025-02-01' AND r.dt < TIMESTAMP '2025-03-15'
GROUP BY c.gender
""")


CUSTOMERS_BY_EMAIL_SQL = f"""
SELECT id, first_name, last_name, phone, email FROM customers
WHERE email IN ({", ".join(repr(e) for e in DEFAULT_EMAILS)})
"""

CUSTOMER_RECORD_SQL = """
SELECT k.id, c.birth_dt, c.first_name, c.last_name, c.phone, c.email, c.gender
FROM (SELECT DISTINCT id FROM (VALUES (1), (2), (3), (2), (-1)) v(id)) k
LEFT JOIN customers c ON c.id = k.id
"""

CUSTOMER_RECEIPT_COUNT_SQL = """
SELECT k.id AS customer_id, count(DISTINCT r.id) AS receipt_count
FROM (SELECT DISTINCT id FROM (VALUES (1), (2), (3), (2), (-1)) v(id)) k
LEFT JOIN receipts r ON r.customer_id = k.id
GROUP BY k.id
"""


def resolve_duplicate_customers(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Map every customer to one person, and write the mapping.

    Customers with equal first and last names who share a phone or an email are one
    person, and so are those whom a chain of such matches connects. Customers with a
    value in common are linked through the smallest id among them, so a number that
    thousands share makes thousands of links and not all pairs.
    """
    t = as_tables(spark, source)

    def plain(name: str):
        text = F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
        return F.when(text != "", text)

    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(
        F.struct(F.lit("phone").alias("kind"), F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))).alias("value")),
        F.struct(F.lit("email").alias("kind"), plain("email").alias("value")),
    )
    named = t["customers"].select("id", plain("first_name").alias("first"), plain("last_name").alias("last"), F.explode(contacts).alias("contact"))
    keys = ["first", "last", "kind", "value"]
    known = named.select("id", "first", "last", "contact.*").dropna(subset=keys)
    least = known.groupBy(*keys).agg(F.min("id").alias("a"), F.max("id").alias("_b")).filter("a < _b").drop("_b")
    people = components(known.join(least, keys).select("a", F.col("id").alias("b")))
    mapped = t["customers"].select(F.col("id").alias("customer_id")).join(people.withColumnRenamed("node", "customer_id"), "customer_id", "left")
    mapped = mapped.select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    sizes = mapped.groupBy("person_id").agg(F.count(F.lit(1)).alias("registrations"))
    return write_parquet(mapped.join(sizes, "person_id").select("customer_id", "person_id", "registrations"), output or new_location(spark, "customer_persons"))


RESOLVE_DUPLICATE_CUSTOMERS_SQL = """
WITH RECURSIVE c AS (
  SELECT id, nullif(lower(trim(first_name)), '') AS f, nullif(lower(trim(last_name)), '') AS l,
         nullif(lower(trim(email)), '') AS e, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM customers),
k AS (SELECT id, f, l, 'e' || e AS v FROM c WHERE e IS NOT NULL
      UNION ALL SELECT id, f, l, 'p' || right(d, 10) FROM c WHERE length(d) >= 10),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM k x JOIN k y ON x.f = y.f AND x.l = y.l AND x.v = y.v),
reached AS (SELECT id AS customer_id, id AS other FROM c
            UNION SELECT r.customer_id, n.b FROM reached r JOIN links n ON n.a = r.other),
persons AS (SELECT customer_id, min(other) AS person_id FROM reached GROUP BY 1)
SELECT customers.id AS customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS registrations
FROM customers JOIN persons ON customers.id = customer_id
"""
