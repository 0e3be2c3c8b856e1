"""Erase customers from everything that was published.

Their records leave the customers table of every date. Their sales stay, so that no total
changes, but belong to the shared walk-in account from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.spread import spread_lookup
from batchwright.retail.contracts import WALK_IN_CUSTOMER
from batchwright.sinks.dated import list_batches
from batchwright.sinks.rewrite import rewrite_folder


def erase_customers(spark: SparkSession, root: str, requested: DataFrame, staging: str) -> list[str]:
    """Erase the ``customer_id`` values of ``requested`` under a publish root; returns the folders rewritten.

    Dates that hold none of them are only read. ``staging`` is a folder outside the root that
    must be the same when a stopped erasure is run again. Running a finished request again
    rewrites nothing. The walk-in account cannot be erased.
    """
    ids = requested.select("customer_id").where(F.col("customer_id") != WALK_IN_CUSTOMER).distinct()

    def with_ids(rows: DataFrame) -> DataFrame:
        return rows.select("customer_id").where(F.col("customer_id") != WALK_IN_CUSTOMER).join(ids, "customer_id", "left_semi")

    def dropped(rows: DataFrame) -> DataFrame:
        return rows.join(ids, "customer_id", "left_anti")

    def unlinked(rows: DataFrame) -> DataFrame:
        owner = F.when(F.col("_requested"), F.lit(WALK_IN_CUSTOMER)).otherwise(F.col("customer_id"))
        marked = spread_lookup(rows, ids.withColumn("_requested", F.lit(True)), "customer_id", [WALK_IN_CUSTOMER])
        return marked.withColumn("customer_id", owner.cast(rows.schema["customer_id"].dataType)).select(*rows.columns)

    return [path for table, change in (("customers", dropped), ("transactions", unlinked))
            for day, path in list_batches(spark, root, table)
            if rewrite_folder(spark, path, f"{staging.rstrip('/')}/{table}-{day}", with_ids, change)]
