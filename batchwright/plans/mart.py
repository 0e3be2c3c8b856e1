"""Wide tables over the whole purchase history, for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.time import utc_day
from batchwright.operators import cleaning
from batchwright.operators.dedupe import drop_exact_duplicates
from batchwright.operators.spread import heavy_values, spread_lookup
from batchwright.plans.sales import counted_lines, line_kind, product_groups
from batchwright.retail.lookups import CITY_NAMES, COUNTRY_NAMES
from batchwright.session import written
from batchwright.sources.tables import read_table, read_tables

LINE_COLUMNS = ("invoice_id", "line", "date", "customer_id", "product_id", "store_id", "employee_id", "quantity", "line_total", "currency")
KEYS = ("customer_id", "product_id", "store_id", "employee_id")


def places(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """One row per ``key`` with its standardised country and city: the smallest of several."""
    names = ["country", "city"]
    out = cleaning.nullify_placeholders(cleaning.normalize_whitespace(df.select(key, *names), names), names)
    out = cleaning.standardize_values(cleaning.standardize_values(out, "city", CITY_NAMES, title_case=True), "country", COUNTRY_NAMES)
    return out.groupBy(key).agg(*[F.min(n).alias(f"{prefix}_{n}") for n in names])


def sales_mart(transactions: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame, employees: DataFrame) -> DataFrame:
    """Every distinct transactions row with the attributes of its customer, product, store and employee.

    Of several rows of an id, each attribute takes its smallest value; an unknown id gives
    NULL, so no line is lost or multiplied. Ids that many lines share are spread over tasks.
    """
    heavy = heavy_values(transactions, KEYS)
    lines = drop_exact_duplicates(transactions).select(*LINE_COLUMNS, line_kind().alias("transaction_type"))
    lookups = {
        "customer_id": places(customers, "customer_id", "customer"),
        "product_id": product_groups(products),
        "store_id": places(stores, "store_id", "store"),
        "employee_id": employees.groupBy("employee_id").agg(F.min("position").alias("position")),
    }
    for key, attributes in lookups.items():
        lines = spread_lookup(lines, attributes, key, heavy[key])
    return lines.select(*LINE_COLUMNS, "transaction_type", "customer_country", "customer_city", "category", "sub_category",
                        "store_country", "store_city", "position")


def customer_lifetime_value(transactions: DataFrame) -> DataFrame:
    """Net spend and invoices of every customer in each currency, and days since the first purchase.

    ``tenure_days`` runs from the customer's first sale in any currency to the newest line of the
    table, in UTC days; it is NULL for customers with refunds only. Lines are summed up per
    customer and currency first, and only those sums meet the customer's first sale.
    """
    lines = counted_lines(transactions)
    day = utc_day("date")
    sums = lines.groupBy("customer_id", "currency", "invoice_id").agg(
        F.sum("line_total").alias("net"), F.min(F.when(F.col("kind") == "sale", day)).alias("first"))
    sums = sums.groupBy("customer_id", "currency").agg(
        F.round(F.sum("net"), 2).alias("net_spend"), F.count("*").alias("invoices"), F.min("first").alias("first"))
    firsts = sums.groupBy(F.col("customer_id").alias("_id")).agg(F.min("first").alias("_first"))
    newest = lines.agg(F.max(day)).scalar()
    return sums.join(firsts, F.col("customer_id").eqNullSafe(F.col("_id"))).select(
        "customer_id", "currency", "net_spend", "invoices", F.datediff(newest, "_first").alias("tenure_days"))


def sales_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sales mart, written to the shared folder and read back."""
    return written(sales_mart(**read_tables(spark, folder, ["transactions", "customers", "products", "stores", "employees"])), "sales-mart")


def customer_lifetime_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_lifetime_value(read_table(spark, folder, "transactions"))
