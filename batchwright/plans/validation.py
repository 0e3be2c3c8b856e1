"""Validation jobs over a folder of raw retail tables.

Each job reads only the tables (and, thanks to column pruning, only the
columns) its checks need, and returns a DataFrame report. ``validate_batch_job``
is the gate of the batch job: it reports every rule and then raises when a
blocking rule failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators import quality
from batchwright.retail.contracts import CONTRACTS, TABLES
from batchwright.sources.tables import read_table, read_tables


def check_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contract column names against actual names: ok, missing or extra."""
    return quality.columns_report(spark, read_tables(spark, folder, TABLES), CONTRACTS)


def check_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each contract column's actual type against the contract type."""
    return quality.types_report(spark, read_tables(spark, folder, TABLES), CONTRACTS)


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every required column of every table (one aggregate per table)."""
    parts = []
    for name, df in read_tables(spark, folder, TABLES).items():
        counts = quality.null_counts(df, CONTRACTS[name].required)
        parts.append(counts.select(F.lit(name).alias("table_name"), "column_name", "nulls"))
    return _union(parts)


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key values carried by more than one row, for transactions and discounts."""
    parts = []
    for name in ("transactions", "discounts"):
        dup = quality.duplicate_keys(read_table(spark, folder, name), CONTRACTS[name].key)
        parts.append(dup.select(F.lit(name).alias("table_name"), "key_values", "rows"))
    return _union(parts)


def duplicate_key_sample_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` repeated keys of transactions and of discounts, in key order."""
    parts = []
    for name in ("transactions", "discounts"):
        found = quality.duplicate_key_sample(read_table(spark, folder, name), CONTRACTS[name].key, n)
        parts.append(found.select(F.lit(name).alias("table_name"), "key_values", "rows"))
    return _union(parts)


def duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full transactions rows whose (invoice_id, line) occurs more than once."""
    return quality.duplicate_rows(read_table(spark, folder, "transactions"), CONTRACTS["transactions"].key)


def violation_sample_job(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """First ``n`` failures of each transactions range rule, by invoice, line and value."""
    rules = list(CONTRACTS["transactions"].rules)
    return quality.violation_sample(read_table(spark, folder, "transactions"), rules,
                                    ["invoice_id", "line"], n)


def check_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows outside each transactions range rule (value read as double, NULL passes)."""
    rules = list(CONTRACTS["transactions"].rules)
    return quality.bound_counts(read_table(spark, folder, "transactions"), "transactions", rules)


def check_lower_bound_job(spark: SparkSession, folder: str) -> DataFrame:
    """The declared one-sided bounds and the discount range, counted per rule."""
    parts = []
    for name in ("transactions", "products", "stores"):
        rules = [r for r in CONTRACTS[name].declared_rules if r.kind == "range"]
        parts.append(quality.bound_counts(read_table(spark, folder, name), name, rules))
    return _union(parts)


def check_allowed_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each disallowed raw value with its row count; matching is exact and NULL passes."""
    parts = []
    for name in ("customers", "transactions"):
        df = read_table(spark, folder, name)
        for rule in (r for r in CONTRACTS[name].declared_rules if r.kind == "allowed"):
            bad = quality.disallowed_values(df, rule)
            parts.append(bad.select(F.lit(name).alias("table_name"), F.lit(rule.column).alias("column_name"),
                                    "value", "rows"))
    return _union(parts)


def check_pattern_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-value pattern checks of customer email and telephone."""
    rules = [r for r in CONTRACTS["customers"].declared_rules if r.kind == "pattern"]
    return quality.pattern_counts(read_table(spark, folder, "customers"), rules)


def validate_batch_job(spark: SparkSession, folder: str, enforce: bool = True) -> DataFrame:
    """The full validation report of the six tables; raises after it on a blocking failure.

    The report is small (one row per rule) and is computed once: it is
    collected, checked, and handed back as a local DataFrame so that showing it
    does not re-run the scans.
    """
    report = quality.validation_report(spark, read_tables(spark, folder, TABLES), CONTRACTS)
    rows = report.collect()
    if enforce:
        quality.enforce(rows)
    return spark.createDataFrame(rows, quality.REPORT_SCHEMA)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
