"""Curation recipes against their SQL statements, and recipe invariants."""

from __future__ import annotations

import pytest

from batchwright import sql
from batchwright.plans import curation
from conftest import assert_same, duck

JOBS = {
    "curate_customers": curation.curate_customers_job,
    "curate_products": curation.curate_products_job,
    "curate_transactions": curation.curate_transactions_job,
    "curate_stores": curation.curate_stores_job,
    "curate_employees": curation.curate_employees_job,
    "curate_discounts": curation.curate_discounts_job,
}


def test_recipes_add_no_shuffle_or_python(spark, small_dir):
    for job in JOBS.values():
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_catalog_schemas(spark, small_dir):
    rows = curation.curate_catalog_job(spark, small_dir).collect()
    stores = [(r.column_name, r.data_type) for r in rows if r.table_name == "stores"]
    assert stores[6] == ("latitude", "decimal(10,6)")
    assert [r.column_name for r in rows if r.table_name == "customers"][-4:] == [
        "ingestion_timestamp", "batch_date", "source_system", "load_type"]


def test_catalog_matches_sql(spark, small_dir):
    assert_same(curation.curate_catalog_job(spark, small_dir), duck(small_dir),
                sql.statement("plans", "curate_catalog"))
