"""How far the values of a table's columns move from one month to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwright.functions.time import utc_month
from batchwright.session import written
from batchwright.sources.tables import read_table

TEXTS = ("size", "color", "currency", "currency_symbol", "transaction_type", "payment_method")
NUMBERS = ("unit_price", "quantity", "discount", "line_total", "invoice_total")


def _value_counts(rows: DataFrame, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """(month, column_name, text, number, n): how often each value occurs; both are NULL for NULL."""
    none = F.lit(None)
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), none.cast("double").alias("number")) for c in texts]
    values += [F.struct(F.lit(c).alias("column_name"), none.cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in numbers]
    each = rows.where("date is not null").select(utc_month("date").alias("month"), F.inline(F.array(*values)))
    return each.groupBy("month", "column_name", "text", "number").agg(F.count("*").alias("n"))


def _greatest_gap(counts: DataFrame) -> DataFrame:
    """(month, column_name, drift): the greatest difference of the shares of values up to any value.

    Sums run within ranges of values first and then over the ranges, so that a column of
    very many different values does not pass through one task.
    """
    group = ["month", "column_name"]
    # NaN is greater than every number, and its range has to be the last one.
    counts = counts.withColumn("range", F.when(F.isnan("number"), F.lit(float("inf"))).otherwise(F.floor(F.col("number") / 8).cast("double")))
    within = Window.partitionBy(*group, "range").orderBy("number")
    before = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy(*group, "range").agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))
    sums = sums.select(*group, "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_below") for c in ("now", "earlier")])
    upto = counts.select(*group, "range", "rows_now", "rows_earlier", *[F.sum(c).over(within).alias(c) for c in ("now", "earlier")])
    gap = F.abs((F.col("now") + F.col("now_below")) / F.col("rows_now") - (F.col("earlier") + F.col("earlier_below")) / F.col("rows_earlier"))
    return upto.join(sums, [*group, "range"]).groupBy(*group).agg(F.max(gap).alias("drift"))


def value_drift(rows: DataFrame, texts: Sequence[str] = TEXTS, numbers: Sequence[str] = NUMBERS) -> DataFrame:
    """(month, column_name, nulls_before, nulls_now, drift) of every month but the first, compared with the one before it.

    ``drift`` runs from 0, the same distribution of values, to 1, nothing in common: for texts half the
    summed difference of the values' shares, for numbers the greatest difference of the shares up to any value.
    It is NULL if either month has no value. Months are UTC months of ``date`` that have rows. The
    table is read once, and all else works on counts of its different values.
    """
    counts = written(_value_counts(rows, texts, numbers), "value-counts")
    filled = F.coalesce("text", F.col("number").cast("string")).isNotNull()
    totals = counts.groupBy("month", "column_name").agg(F.sum("n").alias("rows"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"))
    previous = Window.partitionBy("column_name").orderBy("month")
    months = totals.select("month", "column_name", F.lag("month").over(previous).alias("month_before"),
                           F.lag(1 - F.col("filled") / F.col("rows")).over(previous).alias("nulls_before"),
                           (1 - F.col("filled") / F.col("rows")).alias("nulls_now"),
                           F.col("filled").alias("rows_now"), F.lag("filled").over(previous).alias("rows_earlier"))
    months = written(months.where("month_before is not null"), "compared-months")

    # Every count stands in its own month, and in the next one as an earlier value. There is one row per month and column to look up.
    sizes = F.broadcast(months.where("rows_now > 0 and rows_earlier > 0").select("month", "month_before", "column_name", "rows_now", "rows_earlier"))
    values, same = counts.where(filled), ["column_name", "text", "number"]
    now = values.select("month", *same, F.col("n").alias("now"), F.lit(0).cast("long").alias("earlier"))
    earlier = values.withColumnRenamed("month", "month_before").join(sizes, ["month_before", "column_name"]).select(
        "month", *same, F.lit(0).cast("long").alias("now"), F.col("n").alias("earlier"))
    both = now.unionByName(earlier).groupBy("month", *same).agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))
    both = written(both.join(sizes, ["month", "column_name"]), "value-shares")
    text = both.where("text is not null").groupBy("month", "column_name").agg(
        (F.sum(F.abs(F.col("now") / F.col("rows_now") - F.col("earlier") / F.col("rows_earlier"))) / 2).alias("drift"))
    drift = text.unionByName(_greatest_gap(both.where("number is not null")))
    return months.join(drift, ["month", "column_name"], "left").select("month", "column_name", "nulls_before", "nulls_now", "drift")


def value_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return value_drift(read_table(spark, folder, "transactions"))
