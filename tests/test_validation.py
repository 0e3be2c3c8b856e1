"""Validation jobs against SQL statements, plus the report and the gate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchwright import sql
from batchwright.contracts import Rule
from batchwright.operators import quality
from batchwright.plans import validation
from batchwright.retail.contracts import CONTRACTS, TABLES
from batchwright.sources.tables import read_tables
from conftest import assert_same, duck

JOBS = {
    "check_not_null": validation.check_not_null_job,
    "duplicate_keys": validation.duplicate_keys_job,
    "duplicate_rows": validation.duplicate_rows_job,
    "duplicate_key_sample": validation.duplicate_key_sample_job,
    "violation_sample": validation.violation_sample_job,
    "check_lower_bound": validation.check_lower_bound_job,
    "check_allowed_values": validation.check_allowed_values_job,
    "check_pattern": validation.check_pattern_job,
}


def test_columns_and_types_pass_on_landing_tables(spark, small_dir):
    cols = validation.check_columns_job(spark, small_dir).collect()
    assert {r.status for r in cols} == {"ok"}
    types = validation.check_types_job(spark, small_dir).collect()
    assert all(r.ok for r in types)
    date = [r for r in types if r.table_name == "transactions" and r.column_name == "date"][0]
    assert (date.expected_type, date.actual_type) == ("date", "date")


def test_columns_detect_missing_and_extra(spark):
    df = spark.createDataFrame([(1, "a")], "customer_id bigint, Email string")
    status = dict(quality.column_status(df, CONTRACTS["customers"]))
    assert status["email"] == "missing" and status["Email"] == "extra"
    assert status["customer_id"] == "ok"


def test_type_mismatch_blocks(spark):
    df = spark.createDataFrame([(1, "x")], "store_id int, country string")
    types = {c: ok for c, _, _, ok in quality.column_types(df, CONTRACTS["stores"])}
    assert types["store_id"] is False and types["country"] is True and types["city"] is False


def test_report_covers_every_rule_and_warns_only(spark, small_dir):
    rows = validation.validate_batch_job(spark, small_dir).collect()
    names = {(r.table_name, r.check_name, r.column_name) for r in rows}
    for t in TABLES:
        assert (t, "columns", "*") in names and (t, "duplicate_keys", "*") in names
        for c in CONTRACTS[t].required:
            assert (t, "not_null", c) in names
    assert ("transactions", "range", "quantity") in names
    assert not quality.failures(rows)
    dup = [r for r in rows if r.table_name == "transactions" and r.check_name == "duplicate_keys"][0]
    con = duck(small_dir)
    want = con.execute("SELECT count(*) FROM (SELECT 1 FROM transactions GROUP BY invoice_id, line "
                       "HAVING count(*) > 1)").fetchone()[0]
    assert dup.violations == want and dup.severity == "warn"


def test_report_blocks_on_required_null(spark, small_dir):
    tables = read_tables(spark, small_dir, TABLES)
    tables["discounts"] = tables["discounts"].withColumn(
        "discont", F.when(F.col("discont") > 0.1, None).otherwise(F.col("discont")))
    rows = quality.validation_report(spark, tables, CONTRACTS).collect()
    with pytest.raises(ValueError, match="discont"):
        quality.enforce(rows)


def test_range_rule_cases(spark):
    df = spark.createDataFrame([(0,), (1,), (100,), (101,), (None,)], "quantity int")
    rule = Rule("range", "quantity", "range", lower=1, upper=100)
    assert df.where(rule.failed()).count() == 2
    nan = spark.createDataFrame([(float("nan"),), (5.0,)], "v double")
    assert nan.where(Rule("range", "v", "range", lower=0, upper=10).failed()).count() == 1


def test_duplicate_keys_null_parts_group(spark):
    df = spark.createDataFrame(
        [("2024-01-01", None, 0.1), ("2024-01-01", None, 0.2), ("2024-01-02", "x", 0.3)],
        "start string, category string, rate double")
    keys = quality.duplicate_keys(df, ["start", "category"]).collect()
    assert [(list(r.key_values), r.rows) for r in keys] == [(["2024-01-01", None], 2)]
    assert quality.duplicate_rows(df, ["start", "category"]).count() == 2


def test_violation_sample_is_bounded_and_repeatable(spark):
    df = spark.range(150).select(F.col("id").cast("string").alias("invoice_id"),
                                 F.lit(1).alias("line"), F.lit(500).alias("quantity"))
    rule = Rule("range", "quantity", "range", lower=1, upper=100)
    a = quality.violation_sample(df.repartition(7), [rule], ["invoice_id", "line"]).collect()
    b = quality.violation_sample(df.repartition(3), [rule], ["invoice_id", "line"]).collect()
    assert len(a) == 100 and sorted(a) == sorted(b)


def test_check_range_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(validation.check_range_job(spark, folder), duck(folder), sql.statement("plans", "check_range"))


def test_nan_fails_an_upper_bound_even_when_statistics_omit_it(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Parquet statistics written by Arrow leave NaN out of min/max.
    pq.write_table(pa.table({"v": [1.0, float("nan"), 2.0, None]}), str(tmp_path / "t.parquet"))
    df = spark.read.parquet(str(tmp_path / "t.parquet"))
    rule = Rule("range", "v", "range", lower=0, upper=5)
    assert df.where(rule.failed()).count() == 1
    assert df.where(Rule("range", "v", "range", lower=1.5).failed()).count() == 1


def test_report_keeps_the_type_check_beside_an_extra_column(spark, small_dir):
    stores = spark.read.parquet(f"{small_dir}/stores.parquet")
    extra = quality.validation_report(spark, {"stores": stores.selectExpr("*", "1 AS more")}, CONTRACTS).collect()
    assert [(r.check_name, r.violations) for r in extra] == [("columns", 1), ("types", 0)]
    sold = spark.read.parquet(f"{small_dir}/transactions.parquet")
    text_day = quality.validation_report(
        spark, {"transactions": sold.selectExpr("* EXCEPT (date)", "string(date) AS date")}, CONTRACTS).collect()
    assert [(r.check_name, r.violations) for r in text_day] == [("columns", 0), ("types", 1)]
    with pytest.raises(quality.ValidationError) as blocked:
        quality.enforce(text_day)
    assert blocked.value.report == text_day
