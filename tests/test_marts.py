"""Baskets, forecasts, wide tables and landing headers against SQL, brute force and known values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchwright import sql
from batchwright.operators import cleaning
from batchwright.operators.spread import heavy_values, spread_lookup
from batchwright.plans import baskets, forecast, mart, uplift, value_drift
from batchwright.plans.integrity import drop_exact_duplicates_job
from batchwright.plans.sales import counted_lines
from batchwright.sources.landing import write_csv_table
from batchwright.sources.tables import read_table, read_tables
from conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("group", [1, 3, 200])
def test_products_bought_together(spark, request, folder, group):
    folder = request.getfixturevalue(folder)
    transactions = read_table(spark, folder, "transactions")
    found = baskets.products_bought_together(transactions.union(transactions.limit(50)), group)
    assert_same(found, duck(folder), sql.statement("plans", "products_bought_together"))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_customer_lifetime_value(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(mart.customer_lifetime_value_job(spark, folder), duck(folder), sql.statement("plans", "customer_lifetime_value"))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_campaign_uplift(spark, request, folder):
    folder = request.getfixturevalue(folder)
    transactions, products, discounts = [read_table(spark, folder, name) for name in ("transactions", "products", "discounts")]
    found = uplift.campaign_uplift(transactions.union(transactions.limit(50)), products.union(products), discounts.union(discounts))
    assert_same(found, duck(folder), sql.statement("plans", "campaign_uplift"))


def test_campaign_uplift_of_known_sales(spark):
    # Made-up sales: two units a day, then five a day during a campaign of two days; the last campaign outlasts the sales.
    day = lambda n: dt.date(2024, 3, n)
    sales = [(7, " Sale", 2 if n < 5 else 5, dt.datetime(2024, 3, n, 12), n) for n in range(1, 8)] + [(8, "refund", -9, dt.datetime(2024, 3, 5), 0)]
    transactions = spark.createDataFrame(sales, "product_id long, transaction_type string, quantity int, date timestamp, line int")
    products = spark.createDataFrame([(7, "Men ", "shoes"), (7, "Kids", None)], "product_id long, category string, sub_category string")
    campaigns = [(day(5), day(6), "men", "Shoes"), (day(5), day(6), None, None), (day(5), day(6), "Kids", None), (day(6), day(5), None, None),
                 (day(7), day(8), None, None), (None, day(5), None, None)]
    discounts = spark.createDataFrame(campaigns, "start date, end date, category string, sub_category string")
    found = {(r.start.day, r.category): (r.window_days, r.units_during, r.units_before, r.uplift)
             for r in uplift.campaign_uplift(transactions, products, discounts).collect()}
    assert found == {(5, "men"): (2, 10, 4, 2.5), (5, None): (2, 10, 4, 2.5), (5, "Kids"): (2, 0, 0, None), (7, None): (2, 5, 10, None)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_value_drift(spark, request, folder):
    folder = request.getfixturevalue(folder)
    transactions = read_table(spark, folder, "transactions")
    assert_same(value_drift.value_drift(transactions.union(transactions)), duck(folder), sql.statement("plans", "value_drift_report"))


def test_value_drift_of_odd_values(spark):
    # Made-up prices: all values change, NaN and infinity stay the greatest, a month is missing, and one has no colour.
    months = [dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 5), dt.datetime(2024, 4, 5)]
    rows = [(months[0], p, "red") for p in (1.0, 2.0)] + [(months[1], p, None) for p in (float("nan"), float("inf"), 900.0, None)]
    rows += [(months[2], p, "red") for p in (float("nan"), -900.0)] + [(None, 5.0, "blue")]
    found = value_drift.value_drift(spark.createDataFrame(rows, "date timestamp, price double, color string"), ["color"], ["price"])
    assert {tuple(r) for r in found.collect()} == {
        ("2024-03", "price", 0.0, 0.25, 1.0), ("2024-03", "color", 0.0, 1.0, None),
        ("2024-04", "price", 0.25, 0.0, 0.5), ("2024-04", "color", 1.0, 0.0, None)}


def test_forecast_beats_the_flat_one_and_sees_no_later_line(spark, mid_dir):
    transactions = read_table(spark, mid_dir, "transactions")
    lines = counted_lines(transactions).groupBy("store_id", F.to_date("date").alias("day")).count().collect()
    for cutoff in (dt.date(2024, 12, 3), dt.date(2024, 6, 30)):
        real = {(r.store_id, r.day): r["count"] for r in lines}
        found = {(r.store_id, r.day): r.lines_forecast for r in forecast.store_sales_forecast(transactions, cutoff).collect()}
        stores = {s for s, day in real if day <= cutoff}
        assert set(found) == {(s, cutoff + dt.timedelta(i)) for s in stores for i in range(1, 29)}
        flat = {s: sum(real.get((s, cutoff - dt.timedelta(i)), 0) for i in range(28)) / 28 for s in stores}
        errors = sum((f - real.get(k, 0)) ** 2 for k, f in found.items())
        assert errors < sum((flat[s] - real.get((s, day), 0)) ** 2 for s, day in found)
        early = transactions.where(F.col("date") < F.lit(cutoff + dt.timedelta(1)).cast("timestamp"))
        again = {(r.store_id, r.day): r.lines_forecast for r in forecast.store_sales_forecast(early, cutoff).collect()}
        assert again.keys() == found.keys() and all(abs(again[k] - f) < 1e-9 and f >= 0 for k, f in found.items())


def test_forecast_of_few_lines(spark):
    # Made-up sales: one store that stopped long ago, and one that opened a day before the cut-off.
    rows = [(1, dt.datetime(2020, 5, 4, 9), "Sale"), (2, dt.datetime(2024, 1, 30, 9), "sale "), (2, dt.datetime(2024, 1, 30, 10), "REFUND")]
    found = forecast.store_sales_forecast(spark.createDataFrame(rows, "store_id int, date timestamp, transaction_type string"), dt.date(2024, 1, 31))
    values = {s: [r.lines_forecast for r in found.collect() if r.store_id == s] for s in (1, 2)}
    assert values[1] == [0.0] * 28 and len(values[2]) == 28 and all(v is not None and v >= 0 for v in values[2])
    assert forecast.store_sales_forecast(spark.createDataFrame([], "store_id int, date timestamp, transaction_type string"), dt.date(2024, 1, 31)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sales_mart_keeps_every_line_once(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = read_tables(spark, folder, ["transactions", "customers", "products", "stores", "employees"])
    found = mart.sales_mart(**tables)
    lines = drop_exact_duplicates_job(spark, folder).select(*mart.LINE_COLUMNS)
    assert found.count() == lines.count() and found.select(*mart.LINE_COLUMNS).exceptAll(lines).isEmpty()
    customers = {}
    for r in mart.places(tables["customers"], "customer_id", "customer").collect():
        customers[r.customer_id] = r.customer_country, r.customer_city
    assert all((r.customer_country, r.customer_city) == customers.get(r.customer_id, (None, None)) for r in found.collect())
    assert found.where("store_country = 'Germany' AND customer_country = 'Germany'").count() > 0


def test_a_heavy_key_is_spread_over_tasks(spark):
    rows = spark.range(20000).select(F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("key"), "id")
    attributes = spark.range(15000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("twice"))
    heavy = heavy_values(rows, ["key"])
    assert heavy == {"key": [1]}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = spread_lookup(rows, attributes, "key", heavy["key"])
        tasks = found.where("key = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(r["count"] for r in tasks) < 3000
    assert found.count() == 20000 and found.where("twice IS NULL").count() == rows.where("key >= 15000").count()


def test_timestamps_are_cut_to_their_utc_day_in_any_session(spark):
    late = spark.createDataFrame([("2024-01-31T23:30:00Z",), ("2024-02-01T00:30:00Z",), (None,)], "t string").select(F.col("t").cast("timestamp"))
    try:
        for zone in ("America/New_York", "Asia/Manila", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = cleaning.timestamp_to_date(late, ["t"]).select(F.col("t").cast("string")).collect()
            assert [r.t for r in days] == ["2024-01-31", "2024-02-01", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
