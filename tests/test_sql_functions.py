"""SQL functions agree with the DataFrame queries they mirror."""

from __future__ import annotations

import os

from tillroll.plans import customers, sql_functions, stores


def test_sql_functions_match_dataframe_queries(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    names = sql_functions.register(spark, folder)
    assert "active_stores" in names and "completed_years" in names

    assert sorted(spark.sql("SELECT * FROM active_stores()").collect()) == sorted(
        stores.active_stores(spark, folder).collect()
    )
    got = spark.sql(
        "SELECT id, completed_years(birth_dt, DATE '2025-09-01') AS age, "
        "age_band(completed_years(birth_dt, DATE '2025-09-01')) AS age_group "
        "FROM customers WHERE birth_dt IS NOT NULL"
    )
    want = customers.customer_age_groups(spark, folder).select("id", "age", "age_group")
    assert sorted(got.collect()) == sorted(want.collect())

    statement = spark.sql("SELECT * FROM customer_statement(1, DATE '2025-01-01', DATE '2025-12-31')")
    assert sorted(statement.collect()) == sorted(customers.customer_statement(spark, folder).collect())

    audience = spark.sql("SELECT * FROM cities_by_audience(5, 2, 20, TIMESTAMP_NTZ '2025-10-01 00:00:00')")
    assert sorted(audience.collect()) == sorted(stores.cities_by_audience(spark, folder).collect())

    lateral = spark.sql(
        "SELECT ids.id AS customer_id, c.receipt_count "
        "FROM VALUES (1L), (2L), (-1L) AS ids(id), LATERAL customer_receipt_count(ids.id) c"
    )
    want = customers.customer_receipt_count(spark, folder, [1, 2, -1])
    assert sorted(lateral.collect()) == sorted(want.collect())
    records = spark.sql("SELECT c.* FROM VALUES (1L), (-1L) AS ids(id), LATERAL customer_record(ids.id) c")
    assert sorted(records.collect()) == sorted(customers.customer_record(spark, folder, [1]).collect())
    assert spark.sql("SELECT month_name(TIMESTAMP_NTZ '2025-05-03 10:00:00')").first()[0] == "May      "
