"""Integrity reports against their SQL statements, plus laws between reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchwright import sql
from batchwright.plans import integrity, validation
from conftest import assert_same, duck

JOBS = {
    "exact_duplicate_rows": integrity.exact_duplicate_rows_job,
    "conflicting_duplicate_keys": integrity.conflicting_duplicate_keys_job,
    "drop_exact_duplicates": integrity.drop_exact_duplicates_job,
    "orphan_references": integrity.orphan_references_job,
    "employee_store_mismatch": integrity.employee_store_mismatch_job,
    "line_total_reconciliation": integrity.line_total_reconciliation_job,
    "invoice_total_reconciliation": integrity.invoice_total_reconciliation_job,
    "quarantine_invalid_transactions": integrity.quarantine_invalid_transactions_job,
    "discount_campaign_match": integrity.discount_campaign_match_job,
    "overlapping_discount_campaigns": integrity.overlapping_discount_campaigns_job,
    "refund_to_sale_match": integrity.refund_to_sale_match_job,
    "currency_consistency": integrity.currency_consistency_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reports_match_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, path), duck(path), sql.statement("plans", name))


def test_dedupe_laws(spark, small_dir):
    once = integrity.drop_exact_duplicates_job(spark, small_dir)
    assert once.distinct().count() == once.count()
    stats = [r for r in integrity.exact_duplicate_rows_job(spark, small_dir).collect()
             if r.table_name == "transactions"][0]
    assert once.count() == stats.distinct_rows
    dup_rows = validation.duplicate_rows_job(spark, small_dir).count()
    keys = validation.duplicate_keys_job(spark, small_dir).where("table_name = 'transactions'")
    assert dup_rows == keys.agg(F.sum("rows")).first()[0]


def test_expected_line_total_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.675, 1, None), (1.005, 1, 0.0), (-1.005, 1, 0.0)],
                               "p double, q int, d double")
    got = [r[0] for r in df.select(integrity.expected_line_total(F.col("p"), F.col("q"), F.col("d"))).collect()]
    assert got == [2.68, 1.01, -1.01]


def test_overlap_pairs_include_exact_repeats(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "2024-01-10", 0.1, "x", None, None),
         ("2024-01-01", "2024-01-10", 0.1, "x", None, None),
         ("2024-01-10", "2024-01-12", 0.2, "y", None, None),
         ("2024-01-11", "2024-01-12", 0.3, "z", "Men", None)],
        "start string, end string, discont double, description string, category string, sub_category string",
    ).withColumn("start", F.to_date("start")).withColumn("end", F.to_date("end"))
    assert integrity.overlapping_discount_campaigns(df).count() == 3


def test_quarantine_writes_curated_valid_rows_and_tagged_rest(spark, small_dir):
    import uuid

    from batchwright.session import checkpoint_root

    root = f"{checkpoint_root(spark)}/test-quarantine-{uuid.uuid4().hex}"
    tagged = integrity.quarantine_invalid_transactions_job(spark, small_dir, output_root=root)
    valid = spark.read.parquet(f"{root}/transactions")
    bad = spark.read.parquet(f"{root}/transactions_quarantine")
    total = spark.read.parquet(f"{small_dir}/transactions.parquet").count()
    assert valid.count() + bad.count() == total == tagged.count()
    assert {"ingestion_timestamp", "batch_date", "source_system", "load_type"} <= set(valid.columns)
    assert bad.where(F.size("failed_rules") == 0).count() == 0


def test_currency_consistency_flags_odd_lines(spark):
    rows = [("A", 1, 1, "EUR", "€"), ("A", 2, 1, "EUR", "€"), ("B", 1, 1, "USD", "$"),
            ("C", 1, 2, "USD", "$"), ("C", 2, 2, "USD", None), ("D", 1, 2, "USD", "US$")]
    df = spark.createDataFrame(rows, "invoice_id string, line int, store_id bigint, currency string, "
                                     "currency_symbol string")
    got = sorted((r.invoice_id, r.line, r.store_currency, r.usual_symbol)
                 for r in integrity.currency_consistency(df).collect())
    assert got == [("B", 1, "EUR", "$"), ("D", 1, "USD", "$")]
