"""What is to come: revenue of stores by day, and buyers' chances of coming back.

Models are fitted on receipts before a date only, from sums that map tasks
combine; no rows of later days are read into them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import as_date, dlit, ts
from tillroll.functions.numbers import ratio
from tillroll.operators.cleaning import clean_receipts
from tillroll.sources.storage import new_location, write_parquet
from tillroll.sources.tables import as_tables

#: Weeks that a store's level and its week are taken from.
WEEKS = 8
#: Weeks of the whole chain's weekly pattern that are mixed into a store's own.
CHAIN_WEEKS = 4


def _earlier_receipts(t, until) -> DataFrame:
    return clean_receipts(t["receipts"].filter(F.col("dt") < ts(until)))


def store_sales_forecast(spark: SparkSession, source, as_of="2025-09-01", days: int = 28, output: str | None = None) -> DataFrame:
    """Expected revenue of every store that lately sold, for each of the coming days; writes the forecast.

    A store has a level, its mean daily revenue over WEEKS weeks (or since its first receipt there),
    and a weekly pattern. The pattern is the store's own mean by weekday, drawn towards that of the
    chain, since a few weeks of one small store are mostly chance.
    """
    t = as_tables(spark, source)
    start = as_date(as_of)
    lately = F.col("day") >= dlit(start - timedelta(days=28))
    receipts = _earlier_receipts(t, start).filter(F.col("dt") >= ts(start - timedelta(weeks=WEEKS)))
    daily = receipts.groupBy("store_id", F.to_date("dt").alias("day")).agg(F.coalesce(F.sum("cheque_sum").cast("double"), F.lit(0.0)).alias("revenue"))
    daily = write_parquet(daily, new_location(spark, "daily_revenue"))
    stores = (
        daily.groupBy("store_id")
        .agg(F.sum("revenue").alias("total"), (F.date_diff(dlit(start), F.min("day")) / 7.0).alias("weeks"), F.max(lately).alias("_sells"))
        .filter("_sells")
    )
    weekday = F.weekday("day").alias("weekday")
    own = daily.groupBy("store_id", weekday).agg(F.sum("revenue").alias("own"))
    everything = daily.agg(F.sum("revenue").alias("all"))
    chain = daily.groupBy(weekday).agg(F.sum("revenue").alias("of_day")).crossJoin(F.broadcast(everything))
    chain = chain.select("weekday", F.coalesce(ratio(7 * F.col("of_day"), F.col("all")), F.lit(1.0)).alias("pattern"))  # seven rows
    dates = F.explode(F.sequence(dlit(start), dlit(start + timedelta(days=days - 1)))).alias("sale_date")
    rows = stores.select("store_id", "total", "weeks", dates).withColumn("weekday", F.weekday("sale_date"))
    rows = rows.join(own, ["store_id", "weekday"], "left").join(F.broadcast(chain), "weekday", "left")
    level = F.col("total") / (7 * F.col("weeks"))
    drawn = CHAIN_WEEKS * level * F.coalesce("pattern", F.lit(1.0))
    forecast = (F.coalesce("own", F.lit(0.0)) + drawn) / (F.col("weeks") + CHAIN_WEEKS)
    return write_parquet(rows.select("store_id", "sale_date", forecast.alias("forecast")), output or new_location(spark, "sales_forecast"))


def repurchase_scores(spark: SparkSession, source, as_of="2025-07-01", horizon: int = 90) -> DataFrame:
    """The chance that each known buyer buys again within ``horizon`` days.

    Customers buy at steady rates of their own, spread over the customers by a gamma
    distribution. Its two numbers come from an earlier slice of time: how many receipts
    customers had in the ``horizon`` days before ``as_of``, by how many they had before those.
    Without enough history to tell, everybody gets the share who bought again in that slice.
    """
    t = as_tables(spark, source)
    start = as_date(as_of)
    cut = ts(start - timedelta(days=horizon))
    counts = _earlier_receipts(t, start).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.when(F.col("dt") < cut, 1)).alias("before"), F.count(F.when(F.col("dt") >= cut, 1)).alias("after"), F.min("dt").alias("first")
    )
    counts = write_parquet(counts, new_location(spark, "purchase_counts"))
    history = counts.agg(F.date_diff(dlit(start), F.to_date(F.min("first")))).first()[0] or 0
    learned = counts.filter("before > 0").agg(F.regr_slope("after", "before"), F.regr_intercept("after", "before"), F.avg((F.col("after") > 0).cast("double"))).first()
    slope, intercept, share = learned
    score = F.lit(share if share is not None else 0.5)
    if slope and slope > 0:
        # expected receipts in the horizon are horizon * (shape + before) / (rate + days before)
        rate = max(horizon / slope - (history - horizon), 1e-6)
        shape = max(intercept / slope, 0.0)
        score = 1 - F.pow(F.lit(1 + horizon / (rate + history)), -(shape + F.col("before") + F.col("after")))
    return counts.select("customer_id", score.cast("double").alias("score"))
