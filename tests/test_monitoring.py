"""Monitoring reports: exact hot keys against SQL, approximate ones against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from batchwright import sql
from batchwright.plans import monitoring
from batchwright.sources.tables import read_table
from conftest import assert_same, duck


def test_hot_keys_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(monitoring.hot_key_report_job(spark, folder), duck(folder),
                    sql.statement("plans", "hot_key_report"))


def test_approx_hot_keys_bounds(spark, mid_dir):
    t = read_table(spark, mid_dir, "transactions").repartition(6)
    n = t.count()
    exact = {r.customer_id: r["count"] for r in t.groupBy("customer_id").count().collect()
             if r.customer_id is not None}
    got = {r.customer_id: r.rows_estimate for r in monitoring.approx_hot_keys(t).collect()}
    assert 1 in got
    for c, f in exact.items():
        if f >= 0.01 * n:
            assert c in got
    for c, est in got.items():
        assert exact[c] >= 0.005 * n
        assert abs(est - exact[c]) <= 0.001 * n


def test_approx_hot_keys_with_tiny_summaries(spark):
    # Few counters force pruning: the error bound must still hold.
    df = spark.createDataFrame([(i % 50 if i % 3 else 7,) for i in range(3000)], "customer_id bigint")
    got = {r.customer_id: r.rows_estimate for r in monitoring.approx_hot_keys(df, k=10, report_share=0.2).collect()}
    true7 = sum(1 for i in range(3000) if (i % 50 if i % 3 else 7) == 7)
    assert abs(got[7] - true7) <= 3000 / 11


def test_distinct_estimates(spark, mid_dir):
    t = read_table(spark, mid_dir, "transactions")
    exact = {r.store_id: r.n for r in t.groupBy("store_id").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in monitoring.approx_distinct_customers_by_store_job(spark, mid_dir).collect():
        e = exact[r.store_id]
        if e < 100:
            assert r.customers_estimate == e
        else:
            assert abs(r.customers_estimate - e) <= 0.05 * e


def test_quantiles_within_rank_error(spark, mid_dir):
    t = read_table(spark, mid_dir, "transactions")
    sales = t.where(F.lower(F.trim("transaction_type")) == "sale").where(F.col("line_total").isNotNull())
    values = {}
    for r in sales.select("store_id", "line_total").collect():
        values.setdefault(r.store_id, []).append(r.line_total)
    for r in monitoring.approx_line_total_quantiles_job(spark, mid_dir).collect():
        vs = sorted(values[r.store_id])
        n = len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            lo = vs.index(v)
            hi = n - 1 - vs[::-1].index(v)
            target = q * n
            assert min(abs(lo + 1 - target), abs(hi + 1 - target)) <= 0.01 * n + 1 or lo <= target <= hi + 1


def test_sampled_rates_within_error(spark, mid_dir):
    t = read_table(spark, mid_dir, "transactions")
    n = t.count()
    from batchwright.plans.integrity import QUARANTINE_RULES
    exact = {r.rule_name: t.where(r.failed()).count() / n for r in QUARANTINE_RULES}
    for r in monitoring.sampled_violation_estimate_job(spark, mid_dir).collect():
        p = exact[r.rule]
        se = math.sqrt(p * (1 - p) / r.sampled_rows)
        assert abs(r.violation_rate - p) <= max(4 * se, 0.002)
