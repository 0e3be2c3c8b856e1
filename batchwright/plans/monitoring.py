"""Monitoring reports for very large batches: skew, sketches and samples.

``hot_key_report`` is exact. The ``approx_*`` reports trade a stated error for
fixed-size per-task state: HyperLogLog++ for distinct counts, Greenwald-Khanna
style quantile summaries (``percentile_approx``) for quantiles, and
a frequent-items sketch for heavy hitters. ``sampled_violation_estimate`` reads
a Bernoulli sample of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.plans.integrity import QUARANTINE_RULES
from batchwright.plans.sales import line_kind
from batchwright.sources.tables import read_table

HOT_KEY_COLUMNS: tuple[str, ...] = ("customer_id", "product_id", "store_id", "employee_id")


def hot_key_report(transactions: DataFrame, columns=HOT_KEY_COLUMNS, min_share: float = 0.01) -> DataFrame:
    """(column_name, value, rows, share) for values holding at least ``min_share`` of all rows.

    All columns are counted together: each row is unpivoted into
    (column, value) pairs and counted with map-side partial aggregation, so a
    hot value costs one partial count per task. The table's row count is a
    plain count, which reads no column.
    """
    pairs = transactions.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")) for c in columns],
    )).alias("p")).select("p.*").where("value is not null")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    total = transactions.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    keyed = counts.withColumn("_one", F.lit(1))
    # ``total`` is one row by construction (an aggregate without a key), so it
    # is broadcast; a shuffle join on the constant key would gather every value in one task.
    joined = keyed.join(F.broadcast(total), "_one")
    return (joined.where(F.col("rows") >= F.lit(min_share) * F.col("_n"))
            .select("column_name", "value", "rows", (F.col("rows") / F.col("_n")).alias("share")))


def hot_key_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return hot_key_report(read_table(spark, folder, "transactions"))


def approx_hot_keys(transactions: DataFrame, column: str = "customer_id", k: int = 20000,
                    report_share: float = 0.0075) -> DataFrame:
    """Heavy values of ``column`` from one frequent-items sketch over all rows.

    A sketch that tracks 20,000 values (``k``) errs by less than 0.0005 of all rows, so a
    threshold of ``report_share`` returns every value with 1% of the rows and none with
    less than 0.5%. At most 1 / ``report_share`` values can reach it.
    """
    most = int(1 / report_share) + 2
    found = transactions.agg(F.count(F.lit(1)).alias("total"), F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(k)).alias("top"))
    items = found.select("total", F.explode("top").alias("top"))
    return (items.where(F.col("top.item").isNotNull() & (F.col("top.count") >= F.lit(report_share) * F.col("total")))
            .select(F.col("top.item").cast("bigint").alias(column), F.col("top.count").cast("double").alias("rows_estimate")))


def approx_hot_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_hot_keys(read_table(spark, folder, "transactions"))


def approx_distinct_by_group(df: DataFrame, group: str, column: str, rsd: float = 0.01,
                             exact_below: int = 150) -> DataFrame:
    """(group, estimate) of distinct non-NULL ``column`` values per group.

    HyperLogLog++ per group; groups whose estimate is under ``exact_below``
    are recounted exactly (only their rows are read again, through a semi
    join on the small set of such groups), so small groups are exact.
    """
    est = df.groupBy(group).agg(F.approx_count_distinct(column, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(group)
    exact = (df.join(small, group, "left_semi").groupBy(group)
             .agg(F.count_distinct(F.col(column)).cast("double").alias("_exact")))
    return (est.join(exact, group, "left")
            .select(group, F.coalesce(F.col("_exact"), F.col("_est").cast("double")).alias("estimate")))


def approx_distinct_customers_by_store_job(spark: SparkSession, folder: str) -> DataFrame:
    out = approx_distinct_by_group(read_table(spark, folder, "transactions"), "store_id", "customer_id")
    return out.withColumnRenamed("estimate", "customers_estimate")


def approx_line_total_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of sale line totals per store, each an actual value within rank error 1/accuracy."""
    sales = transactions.where((line_kind() == F.lit("sale")) & F.col("line_total").isNotNull()
                               & ~F.isnan("line_total"))
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy)
    return (sales.groupBy("store_id").agg(q.alias("_q"))
            .select("store_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_line_total_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_line_total_quantiles(read_table(spark, folder, "transactions"))


def sampled_violation_estimate(transactions: DataFrame, fraction: float = 0.05, seed: int = 42,
                               rules=QUARANTINE_RULES) -> DataFrame:
    """Per rule: rows in a Bernoulli sample and the share of them that break the rule.

    Sampling is a per-row filter inside the scan's stage, so the aggregate
    reads the whole table once but evaluates rules on the sample only.
    """
    sample = transactions.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(r.failed()).alias(f"v{i}") for i, r in enumerate(rules)])
    structs = [F.struct(F.lit(r.rule_name).alias("rule"), F.col("_n").alias("sampled_rows"),
                        (F.col(f"v{i}") / F.col("_n")).alias("violation_rate"))
               for i, r in enumerate(rules)]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def sampled_violation_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampled_violation_estimate(read_table(spark, folder, "transactions"))
