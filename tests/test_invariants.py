"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchwright.operators import dedupe, quality
from batchwright.plans import integrity, sales
from batchwright.sources.tables import read_table

JOBS = {
    "daily_store_sales": sales.daily_store_sales,
    "customer_purchase_gaps": sales.customer_purchase_gaps,
    "refund_to_sale_match": integrity.refund_to_sale_match,
    "invoice_total_reconciliation": integrity.invoice_total_reconciliation,
    "duplicate_keys": lambda t: quality.duplicate_keys(t, ["invoice_id", "line"]),
    "drop_exact_duplicates": dedupe.drop_exact_duplicates,
    "top_products_by_store": sales.top_products_by_store,
}


def rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_partitioning_does_not_change_results(spark, odd_dir, name):
    t = read_table(spark, odd_dir, "transactions")
    one = rounded(JOBS[name](t.coalesce(1)))
    many = rounded(JOBS[name](t.repartition(7, "store_id")))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
