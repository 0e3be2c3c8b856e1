"""Sales reports over transactions.

Every report starts from the *counted lines*: the distinct transactions rows
(an exact repeated row is one sale, not two) whose type, trimmed and
lower-cased, is ``sale`` or ``refund``. Days and months are UTC calendar
periods of the line's timestamp, whatever the session time zone.

Plans are built so that the only full-width shuffle is the de-duplication;
every report then aggregates with map-side partial aggregation before its own
(small) shuffle, and joins to dimension tables happen after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwright.functions.text import PLACEHOLDER_TOKENS
from batchwright.functions.time import utc_day, utc_month
from batchwright.operators.dedupe import drop_exact_duplicates
from batchwright.operators.ordered import prefix_max
from batchwright.sources.tables import read_table


def line_kind(col: str = "transaction_type"):
    """``sale``, ``refund`` or another lower-cased, trimmed type."""
    return F.lower(F.trim(F.col(col)))


def counted_lines(transactions: DataFrame) -> DataFrame:
    """Distinct transactions rows of type sale or refund, with a ``kind`` column.

    The type filter refers only to grouping columns of the de-duplication, so
    Catalyst pushes it below the aggregate and other types are dropped before
    the shuffle.
    """
    return (drop_exact_duplicates(transactions)
            .where(line_kind().isin("sale", "refund"))
            .withColumn("kind", line_kind()))


def _lines(transactions: DataFrame, counted: DataFrame | None) -> DataFrame:
    """The counted lines: given ones (already de-duplicated and typed) or computed now."""
    return counted if counted is not None else counted_lines(transactions)


def _is(kind: str):
    return F.col("kind") == F.lit(kind)


def daily_store_sales(transactions: DataFrame, *, counted: DataFrame | None = None) -> DataFrame:
    """Per store and UTC day: sale and refund lines, gross, refunds, net, invoices."""
    lines = _lines(transactions, counted).withColumn("day", utc_day("date"))
    agg = lines.groupBy("store_id", "day").agg(
        F.count_if(_is("sale")).alias("sale_lines"),
        F.count_if(_is("refund")).alias("refund_lines"),
        F.sum(F.when(_is("sale"), F.col("line_total")).otherwise(F.lit(0.0))).alias("gross"),
        F.sum(F.when(_is("refund"), F.col("line_total")).otherwise(F.lit(0.0))).alias("refunds"),
        F.countDistinct("invoice_id").alias("invoices"),
    )
    return agg.select("store_id", "day", "sale_lines", "refund_lines", "gross", "refunds",
                      (F.col("gross") + F.col("refunds")).alias("net"), "invoices")


def product_groups(products: DataFrame) -> DataFrame:
    """One row per product_id: normalised category and sub_category.

    Values are trimmed and lower-cased; placeholders count as NULL; when an id
    repeats, each column takes its smallest non-NULL value.
    """
    def norm(c: str):
        v = F.lower(F.trim(F.col(c)))
        return F.when(~v.isin(list(PLACEHOLDER_TOKENS)), v)

    return products.groupBy("product_id").agg(F.min(norm("category")).alias("category"),
                                              F.min(norm("sub_category")).alias("sub_category"))


def monthly_category_sales(transactions: DataFrame, products: DataFrame, *,
                           counted: DataFrame | None = None) -> DataFrame:
    """Units and net amount per UTC month, currency, category and sub-category.

    Lines are first aggregated per (month, currency, product): the join to the
    product groups then sees one row per product and month instead of one per
    line, and the final aggregate merges products of a category.
    """
    lines = _lines(transactions, counted).withColumn("month", utc_month("date"))
    per_product = lines.groupBy("month", "currency", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("line_total").alias("net"))
    joined = per_product.join(product_groups(products), "product_id", "left")
    return joined.groupBy("month", "currency", "category", "sub_category").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("net").alias("net"))


def customer_purchase_summary(transactions: DataFrame, *, counted: DataFrame | None = None) -> DataFrame:
    """Per customer: invoices, units bought and returned, first and last sale time."""
    lines = _lines(transactions, counted)
    return lines.groupBy("customer_id").agg(
        F.countDistinct("invoice_id").alias("invoices"),
        F.coalesce(F.sum(F.when(_is("sale"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("units_bought"),
        (-F.coalesce(F.sum(F.when(_is("refund"), F.col("quantity"))), F.lit(0))).cast("bigint")
        .alias("units_returned"),
        F.min(F.when(_is("sale"), F.col("date"))).alias("first_purchase"),
        F.max(F.when(_is("sale"), F.col("date"))).alias("last_purchase"),
    )


def employee_sales_ranking(transactions: DataFrame, *, counted: DataFrame | None = None) -> DataFrame:
    """Net sales per (store, employee) and the employee's rank within the store.

    The window runs over one row per employee, after aggregation.
    """
    net = _lines(transactions, counted).groupBy("store_id", "employee_id").agg(F.sum("line_total").alias("net"))
    w = Window.partitionBy("store_id").orderBy(F.col("net").desc())
    return net.withColumn("rank", F.rank().over(w).cast("int"))


def top_products_by_store(transactions: DataFrame, k: int = 10, *, counted: DataFrame | None = None) -> DataFrame:
    """Products of each store with rank <= ``k`` by units sold (sale lines), ties kept.

    The rank filter lets Spark insert a per-task group limit before the
    window's shuffle.
    """
    sales = (counted.where(_is("sale")) if counted is not None
             else drop_exact_duplicates(transactions).where(line_kind() == F.lit("sale")))
    units = sales.groupBy("store_id", "product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    w = Window.partitionBy("store_id").orderBy(F.col("units").desc())
    return units.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def refund_rate_by_product(transactions: DataFrame, *, counted: DataFrame | None = None) -> DataFrame:
    """Sale and refund lines per product and their ratio (NULL without sales)."""
    agg = _lines(transactions, counted).groupBy("product_id").agg(
        F.count_if(_is("sale")).alias("sale_lines"), F.count_if(_is("refund")).alias("refund_lines"))
    rate = F.when(F.col("sale_lines") > 0, F.col("refund_lines") / F.col("sale_lines"))
    return agg.withColumn("refund_rate", rate.cast("double"))


def store_sales_rollup(transactions: DataFrame, stores: DataFrame, *,
                       counted: DataFrame | None = None) -> DataFrame:
    """Net sales and lines at store, city, country and currency level, with subtotals.

    Lines are aggregated per (currency, store) before the join to stores, and
    the rollup runs over that small result; the grand total is not reported.
    """
    per_store = _lines(transactions, counted).groupBy("currency", "store_id").agg(
        F.sum("line_total").alias("net"), F.count(F.lit(1)).alias("lines"))
    placed = per_store.join(stores.select("store_id", "country", "city"), "store_id", "inner")
    rolled = placed.rollup("currency", "country", "city", "store_id").agg(
        F.sum("net").alias("net"), F.sum("lines").cast("bigint").alias("lines"),
        F.grouping_id().alias("_gid"))
    level = (F.lit(4) - F.bit_count(F.col("_gid"))).cast("int")
    return (rolled.where(F.col("_gid") < 15)
            .select("currency", "country", "city", "store_id", level.alias("level"), "net", "lines"))


def customer_purchase_gaps(transactions: DataFrame, *, counted: DataFrame | None = None) -> DataFrame:
    """For each (customer, invoice): the customer's previous invoice and the days between.

    Invoice time is the earliest counted line of the invoice for that
    customer. The previous invoice is the greatest (time, invoice_id) before
    this one, found with :func:`operators.ordered.prefix_max` split by UTC day,
    so a customer with a very large share of invoices is spread over many tasks.
    """
    invoices = _lines(transactions, counted).groupBy("customer_id", "invoice_id").agg(F.min("date").alias("t"))
    ranked = prefix_max(invoices, ["customer_id"], [F.col("t"), F.col("invoice_id")],
                        bucket=utc_day("t"), value=F.struct(F.col("t"), F.col("invoice_id")),
                        out="prev", inclusive=False)
    return ranked.select(
        "customer_id", "invoice_id",
        F.col("prev.invoice_id").alias("previous_invoice_id"),
        F.datediff(utc_day("t"), utc_day(F.col("prev.t"))).cast("int").alias("gap_days"))


def basket_size_distribution(transactions: DataFrame) -> DataFrame:
    """How many invoices have 1, 2, ... distinct line numbers, and their share.

    The share's denominator is a window over the handful of size rows left
    after aggregation, not over the data.
    """
    sizes = transactions.groupBy("invoice_id").agg(F.countDistinct("line").alias("lines"))
    dist = sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("invoices"))
    total = F.sum("invoices").over(Window.partitionBy(F.lit(0)))
    return dist.withColumn("share", F.col("invoices") / total)


# ------------------------------------------------------------ shared input

def write_sales_reports(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write every counted-lines report of a table folder under ``out``; returns name -> path.

    The de-duplicated counted lines are the one full-width shuffle these
    reports share, so they are written once to ``out/counted_lines`` and every
    report reads that table instead of de-duplicating the transactions again.
    All paths must not exist yet.
    """
    transactions = read_table(spark, folder, "transactions")
    counted_lines(transactions).write.parquet(f"{out}/counted_lines")
    counted = spark.read.parquet(f"{out}/counted_lines")
    products, stores = read_table(spark, folder, "products"), read_table(spark, folder, "stores")
    reports = {
        "daily_store_sales": daily_store_sales(transactions, counted=counted),
        "monthly_category_sales": monthly_category_sales(transactions, products, counted=counted),
        "customer_purchase_summary": customer_purchase_summary(transactions, counted=counted),
        "employee_sales_ranking": employee_sales_ranking(transactions, counted=counted),
        "top_products_by_store": top_products_by_store(transactions, counted=counted),
        "refund_rate_by_product": refund_rate_by_product(transactions, counted=counted),
        "store_sales_rollup": store_sales_rollup(transactions, stores, counted=counted),
        "customer_purchase_gaps": customer_purchase_gaps(transactions, counted=counted),
    }
    paths = {}
    for name, df in reports.items():
        df.write.parquet(f"{out}/{name}")
        paths[name] = f"{out}/{name}"
    return paths


# ----------------------------------------------------------------- folder jobs

def daily_store_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_store_sales(read_table(spark, folder, "transactions"))


def monthly_category_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_category_sales(read_table(spark, folder, "transactions"), read_table(spark, folder, "products"))


def customer_purchase_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_purchase_summary(read_table(spark, folder, "transactions"))


def employee_sales_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return employee_sales_ranking(read_table(spark, folder, "transactions"))


def top_products_by_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_store(read_table(spark, folder, "transactions"))


def refund_rate_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return refund_rate_by_product(read_table(spark, folder, "transactions"))


def store_sales_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_sales_rollup(read_table(spark, folder, "transactions"), read_table(spark, folder, "stores"))


def customer_purchase_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_purchase_gaps(read_table(spark, folder, "transactions"))


def basket_size_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return basket_size_distribution(read_table(spark, folder, "transactions"))
