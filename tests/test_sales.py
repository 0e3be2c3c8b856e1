"""Sales reports against their SQL statements, and the skew-safe ordering operator."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from batchwright.operators.ordered import prefix_max
from batchwright.plans import sales

JOBS = {
    "daily_store_sales": sales.daily_store_sales_job,
    "monthly_category_sales": sales.monthly_category_sales_job,
    "customer_purchase_summary": sales.customer_purchase_summary_job,
    "employee_sales_ranking": sales.employee_sales_ranking_job,
    "top_products_by_store": sales.top_products_by_store_job,
    "refund_rate_by_product": sales.refund_rate_by_product_job,
    "store_sales_rollup": sales.store_sales_rollup_job,
    "customer_purchase_gaps": sales.customer_purchase_gaps_job,
    "basket_size_distribution": sales.basket_size_distribution_job,
}


def test_prefix_max_equals_plain_window(spark):
    # One hot key holding most rows, several small ones, a NULL key, ties in the order.
    rows = [(None if i % 13 == 0 else (1 if i % 4 else i % 7), i // 3, i) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    split = prefix_max(df, ["k"], [F.col("t"), F.col("v")], bucket=(F.col("t") / 10).cast("int"),
                       value=F.struct("t", "v"), out="m", inclusive=False)
    w = Window.partitionBy("k").orderBy("t", "v").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("m", F.max(F.struct("t", "v")).over(w))
    assert sorted(split.collect(), key=repr) == sorted(plain.collect(), key=repr)


def r(df):
    """Doubles rounded to 6 decimals, so sums in another order compare equal."""
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_reports_from_written_counted_lines_match_direct_ones(spark, small_dir):
    import uuid

    from batchwright.session import checkpoint_root

    out = f"{checkpoint_root(spark)}/test-sales-{uuid.uuid4().hex}"
    paths = sales.write_sales_reports(spark, small_dir, out)
    for name, path in paths.items():
        direct = JOBS[name](spark, small_dir)
        written = spark.read.parquet(path).select(*direct.columns)
        assert r(direct).exceptAll(r(written)).count() == 0 and r(written).exceptAll(r(direct)).count() == 0
