"""Whether a discount campaign sold more than the days just before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.time import utc_day
from batchwright.operators.dedupe import drop_exact_duplicates
from batchwright.plans.sales import line_kind
from batchwright.sources.tables import read_table


def _group(category: str, sub_category: str) -> Column:
    """The product group that two labels name; null unless both are there."""
    name = F.struct(F.lower(F.trim(category)).alias("category"), F.lower(F.trim(sub_category)).alias("sub_category"))
    return F.when(F.col(category).isNotNull() & F.col(sub_category).isNotNull(), name)


def daily_group_units(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """(group, day, units) sold per product group and UTC day; a null ``group`` has the units of all products.

    Exact repeats of a line count once. Lines are added up by product and day before products
    are looked up, so a product that sells a lot meets its groups once a day.
    """
    sales = drop_exact_duplicates(transactions).where((line_kind() == "sale") & F.col("date").isNotNull())
    units = sales.groupBy("product_id", utc_day("date").alias("day")).agg(F.sum("quantity").cast("long").alias("units"))
    groups = products.select("product_id", _group("category", "sub_category").alias("group")).dropna()
    groups = groups.groupBy("product_id").agg(F.collect_set("group").alias("groups"))
    every = F.array(F.lit(None).cast(groups.schema["groups"].dataType.elementType))
    found = units.join(groups, "product_id", "left").select(
        F.explode(F.concat(every, F.coalesce("groups", F.array()))).alias("group"), "day", "units")
    return found.groupBy("group", "day").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))


def campaign_uplift(transactions: DataFrame, products: DataFrame, discounts: DataFrame) -> DataFrame:
    """Units sold during each campaign and in as many days before it.

    Returns ``start``, ``end``, ``category``, ``sub_category``, ``window_days``, ``units_during``,
    ``units_before`` and ``uplift``, their ratio. A campaign without categories covers all products,
    one with both covers the products of that group, and one with a single category covers none.
    ``uplift`` is null if nothing was sold before, or if sales are not known for all of the days.
    Campaigns that end before they start, or lack a date, are left out.
    """
    keys = ["start", "end", "category", "sub_category"]
    daily = daily_group_units(transactions, products)
    known = daily.where("group IS NULL").agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    length = F.datediff("end", "start") + 1
    campaigns = discounts.select(*keys).distinct().where("start <= end").withColumns({
        "window_days": length, "before": F.date_sub("start", length), "group": _group("category", "sub_category"),
        "covers": F.col("category").isNull() == F.col("sub_category").isNull()})
    days = campaigns.select("*", F.explode(F.sequence("before", "end")).alias("day"))
    sold = days.join(daily, days["group"].eqNullSafe(daily["group"]) & (days["day"] == daily["day"]) & F.col("covers"), "left")

    def units(within: Column) -> Column:
        return F.coalesce(F.sum(F.when(within, F.col("units"))), F.lit(0))

    total = sold.groupBy(*keys, "window_days", "before").agg(
        units(days["day"] >= F.col("start")).alias("units_during"), units(days["day"] < F.col("start")).alias("units_before"))
    complete = (F.col("before") >= known["first"]) & (F.col("end") <= known["last"]) & (F.col("units_before") != 0)
    return total.select(*keys, "window_days", "units_during", "units_before",
                        F.when(complete, F.col("units_during") / F.col("units_before")).alias("uplift"))


def campaign_uplift_job(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_uplift(*[read_table(spark, folder, name) for name in ("transactions", "products", "discounts")])
