"""Forecast how many invoice lines each store will ring up per day.

The count of a store's day is taken as the store's own level, times a factor of the weekday,
times a factor of the month. Factors are learned from all stores together, since a single
store's days are few; the level is learned from the store's last year, seasons taken out.
Only counts per store and day leave the transactions, so all that follows is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.time import utc_day
from batchwright.plans.sales import counted_lines
from batchwright.sources.tables import read_table


def store_sales_forecast(transactions: DataFrame, cutoff: dt.date, days: int = 28, memory: int = 364) -> DataFrame:
    """Expected sale and refund lines of each store on each of the ``days`` after ``cutoff``: ``store_id``, ``day``, ``lines_forecast``.

    Nothing dated after the cut-off is used. A store needs a line by then. Its level is its mean
    over the last ``memory`` days, or since its first line; a store without lines in that time
    is expected to have none. A month that was never seen counts like the newest one.
    """
    daily = (counted_lines(transactions).select("store_id", utc_day("date").alias("day")).where(F.col("day") <= F.lit(cutoff))
             .groupBy("store_id", "day").agg(F.count("*").alias("lines")))
    bounds = daily.agg(F.min("day").alias("first")).select(F.explode(F.sequence("first", F.lit(cutoff))).alias("day"))
    totals = (bounds.join(daily.groupBy("day").agg(F.sum("lines").alias("lines")), "day", "left")
              .select("day", F.coalesce("lines", F.lit(0)).alias("lines"), F.dayofweek("day").alias("weekday"), F.month("day").alias("month")))
    by_weekday = totals.groupBy("weekday").agg(F.avg("lines").alias("weekday_factor"))
    even = totals.join(by_weekday, "weekday").where("weekday_factor > 0").withColumn("even", F.col("lines") / F.col("weekday_factor"))
    by_month = even.groupBy("month").agg(F.avg("even").alias("month_factor"), F.max("day").alias("seen"))
    newest = by_month.agg(F.max_by("month_factor", "seen")).scalar()

    def with_factor(dates: DataFrame) -> DataFrame:
        return (dates.withColumns({"weekday": F.dayofweek("day"), "month": F.month("day")}).join(by_weekday, "weekday", "left")
                .join(by_month.drop("seen"), "month", "left")
                .select(*dates.columns, (F.coalesce("weekday_factor", F.lit(0.0)) * F.coalesce("month_factor", newest)).alias("factor")))

    start = F.greatest("first", F.lit(cutoff - dt.timedelta(memory - 1)))
    stores = daily.groupBy("store_id").agg(
        F.min("day").alias("first"), F.sum(F.when(F.col("day") > F.lit(cutoff - dt.timedelta(memory)), F.col("lines"))).alias("lines"))
    expected = (with_factor(stores.select("store_id", F.explode(F.sequence(start, F.lit(cutoff))).alias("day")))
                .groupBy("store_id").agg(F.sum("factor").alias("expected")))
    levels = stores.join(expected, "store_id").select("store_id", F.coalesce(F.try_divide("lines", "expected"), F.lit(0.0)).alias("level"))
    ahead = levels.select("*", F.explode(F.sequence(F.lit(cutoff + dt.timedelta(1)), F.lit(cutoff + dt.timedelta(days)))).alias("day"))
    return with_factor(ahead).select("store_id", "day", (F.col("level") * F.col("factor")).alias("lines_forecast"))


def store_sales_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four weeks after a cut-off four weeks before the newest counted day."""
    transactions = read_table(spark, folder, "transactions")
    newest = counted_lines(transactions).agg(F.max(utc_day("date"))).first()[0] or dt.date(1970, 1, 29)
    return store_sales_forecast(transactions, newest - dt.timedelta(28))
