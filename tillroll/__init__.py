"""Retail analytics on Spark.

Receipts, receipt lines, customers, stores and products of a retail chain,
queried as lazy DataFrame plans: store rankings, customer segments, spend
trends, purchase cadence, assortment gaps, table maintenance jobs, data
layouts and substring search.

Every query takes a SparkSession and a table source (a folder holding one
Parquet file per table, or a :class:`tillroll.sources.tables.Tables`
bundle) plus keyword parameters, and returns a DataFrame.
"""

from tillroll.sources.tables import Tables, as_tables

__all__ = ["Tables", "as_tables"]
