"""SQL functions for Spark SQL users of the retail tables.

:func:`register` exposes a table bundle as temporary views (raw tables under
their names, plus ``clean_receipts``: receipts counted once per id) and
defines temporary SQL functions over them. Function bodies are single SQL
expressions or queries, so Catalyst inlines them into the calling query and
optimises them together - no Python runs per row.

Scalar functions: ``completed_years(born, at)``, ``age_band(age)``,
``month_name(ts)``, ``in_whole_days(ts, first, last)``,
``is_active_store(close_dt)``.

Table functions: ``active_stores()``, ``customer_record(id)`` (no row for
an unknown id), ``customer_receipt_count(id)`` (always one row, 0 when
none), ``customer_statement(id, first, last)``,
``cities_by_audience(x, y, z, as_of)``. A list of keys is looked up in one
query with a lateral call, for example
``SELECT ids.id, c.receipt_count FROM ids, LATERAL customer_receipt_count(ids.id) c``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.sources.tables import as_tables

VIEWS = ("receipts", "receipt_lines", "customers", "stores", "products", "cities", "categories", "brands",
         "store_formats")

SCALAR_FUNCTIONS = {
    "completed_years": """
CREATE OR REPLACE TEMPORARY FUNCTION completed_years(born DATE, at DATE) RETURNS BIGINT RETURN
  CASE WHEN born <= at
       THEN year(at) - year(born)
            - CASE WHEN month(at) * 100 + day(at) < month(born) * 100 + day(born) THEN 1 ELSE 0 END
       ELSE -(year(born) - year(at)
            - CASE WHEN month(born) * 100 + day(born) < month(at) * 100 + day(at) THEN 1 ELSE 0 END)
  END""",
    "age_band": """
CREATE OR REPLACE TEMPORARY FUNCTION age_band(age BIGINT) RETURNS STRING RETURN
  CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
       WHEN age < 55 THEN '45-54' ELSE '55+' END""",
    "month_name": """
CREATE OR REPLACE TEMPORARY FUNCTION month_name(ts TIMESTAMP_NTZ) RETURNS STRING RETURN
  rpad(date_format(ts, 'MMMM'), 9, ' ')""",
    "in_whole_days": """
CREATE OR REPLACE TEMPORARY FUNCTION in_whole_days(ts TIMESTAMP_NTZ, first DATE, last DATE) RETURNS BOOLEAN RETURN
  ts >= CAST(first AS TIMESTAMP_NTZ) AND ts < CAST(date_add(last, 1) AS TIMESTAMP_NTZ)""",
    "is_active_store": """
CREATE OR REPLACE TEMPORARY FUNCTION is_active_store(close_dt DATE) RETURNS BOOLEAN RETURN close_dt IS NULL""",
}

TABLE_FUNCTIONS = {
    "active_stores": """
CREATE OR REPLACE TEMPORARY FUNCTION active_stores()
RETURNS TABLE (id BIGINT, name STRING, city_id BIGINT, frmt BIGINT, square DECIMAL(10,2), open_dt DATE,
               close_dt DATE)
RETURN SELECT * FROM stores WHERE close_dt IS NULL""",
    "customer_record": """
CREATE OR REPLACE TEMPORARY FUNCTION customer_record(wanted BIGINT)
RETURNS TABLE (id BIGINT, birth_dt DATE, first_name STRING, last_name STRING, phone STRING, email STRING,
               gender BIGINT)
RETURN SELECT * FROM customers WHERE id = customer_record.wanted""",
    "customer_receipt_count": """
CREATE OR REPLACE TEMPORARY FUNCTION customer_receipt_count(wanted BIGINT)
RETURNS TABLE (receipt_count BIGINT)
RETURN SELECT count(DISTINCT id) FROM receipts WHERE customer_id = customer_receipt_count.wanted""",
    "customer_statement": """
CREATE OR REPLACE TEMPORARY FUNCTION customer_statement(wanted BIGINT, first DATE, last DATE)
RETURNS TABLE (transaction_id STRING, transaction_date TIMESTAMP_NTZ, store_name STRING, quantity BIGINT,
               cheque_amount DECIMAL(10,2))
RETURN SELECT r.id, r.dt, s.name, r.qnty, r.cheque_sum
       FROM clean_receipts r JOIN stores s ON s.id = r.store_id
       WHERE r.customer_id = customer_statement.wanted
         AND r.dt >= CAST(customer_statement.first AS TIMESTAMP_NTZ)
         AND r.dt <= CAST(date_add(customer_statement.last, 1) AS TIMESTAMP_NTZ)""",
    "cities_by_audience": """
CREATE OR REPLACE TEMPORARY FUNCTION cities_by_audience(x INT, y INT, z INT, as_of TIMESTAMP_NTZ)
RETURNS TABLE (city_id BIGINT)
RETURN SELECT s.city_id FROM clean_receipts r JOIN stores s ON s.id = r.store_id
       WHERE r.dt >= cities_by_audience.as_of - make_ym_interval(0, cities_by_audience.x)
         AND r.dt < cities_by_audience.as_of - make_ym_interval(0, cities_by_audience.y) + INTERVAL 1 DAY
       GROUP BY s.city_id HAVING count(DISTINCT r.customer_id) >= cities_by_audience.z""",
}


def register(spark: SparkSession, source) -> list[str]:
    """Create the temporary views and SQL functions for a table bundle; return the function names."""
    t = as_tables(spark, source)
    for name in VIEWS:
        t[name].createOrReplaceTempView(name)
    t.clean_receipts.createOrReplaceTempView("clean_receipts")
    for statement in list(SCALAR_FUNCTIONS.values()) + list(TABLE_FUNCTIONS.values()):
        spark.sql(statement)
    return list(SCALAR_FUNCTIONS) + list(TABLE_FUNCTIONS)
