"""Products that are bought together.

A basket of n products has n²/2 pairs, so a few very large baskets could hold up the whole
job. The products of such a basket are dealt into groups, and each group meets the basket's
products in another task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.plans.sales import line_kind
from batchwright.sources.tables import read_table

GROUP = 200


def products_bought_together(transactions: DataFrame, group: int = GROUP) -> DataFrame:
    """Pairs of products that share a basket: ``product_a`` < ``product_b``, ``baskets``, ``lift``.

    A basket is the set of products on an invoice's sale lines. ``lift`` is how many times more
    often the two are together than if they were bought independently. Baskets of more than
    ``group`` products are split over tasks. Lines without an invoice or product are left out.
    """
    items = (transactions.where(line_kind() == "sale").select("invoice_id", "product_id").dropna().distinct())
    sizes = items.groupBy("invoice_id").agg(F.ceil(F.count("*") / group).alias("groups"))
    wide = items.join(sizes.where("groups > 1"), "invoice_id", "left").withColumn("groups", F.coalesce("groups", F.lit(1).cast("bigint")))
    one = wide.select("invoice_id", F.pmod(F.xxhash64("product_id"), "groups").alias("part"), F.col("product_id").alias("product_a"))
    other = wide.select("invoice_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("part"),
                        F.col("product_id").alias("product_b"))
    pairs = (one.join(other, ["invoice_id", "part"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    every = sizes.agg(F.count("*")).scalar()
    counts = items.groupBy("product_id").agg(F.count("*").alias("n"))
    lift = F.col("baskets").cast("double") * every / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.join(counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "baskets", lift.alias("lift")))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(read_table(spark, folder, "transactions"))
