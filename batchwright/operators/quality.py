"""Data-quality checks that return DataFrames, and a gate that raises.

Checks never raise by themselves: they describe what they found as rows, so a
caller can publish a full report before deciding. :func:`enforce` turns a
collected report into an exception when an error-severity rule fails.

Cost model, per table:

* column and type checks read the analysed schema only (no job);
* every row rule of a table (NULL counts, ranges, allowed values, patterns) is
  evaluated in **one** global aggregate, i.e. one scan of the needed columns
  with partial aggregation per task and a one-row final merge;
* duplicate keys are one ``groupBy(key)`` with map-side partial counts, so a hot
  key costs one partial count per task, never a skewed reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from batchwright.contracts import ERROR, WARN, Rule, TableContract
from batchwright.operators.prefilter import split_repeated

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("check_name", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("violations", LongType(), False),
    StructField("severity", StringType(), False),
    StructField("detail", StringType(), True),
])


# ---------------------------------------------------------------- schema checks

def column_status(df: DataFrame, contract: TableContract) -> list[tuple[str, str]]:
    """(column_name, status) for the union of contract and actual names.

    Status is ``ok``, ``missing`` (contract only) or ``extra`` (table only);
    names compare exactly and order does not matter.
    """
    return names_status(df.columns, contract)


def names_status(names: Sequence[str], contract: TableContract) -> list[tuple[str, str]]:
    """:func:`column_status` for a plain list of names, such as a CSV header."""
    expected = list(contract.columns)
    actual = list(names)
    out = [(c, "ok" if c in actual else "missing") for c in expected]
    out += [(c, "extra") for c in actual if c not in expected]
    return out


def _type_after_cut(df: DataFrame, column: str, as_date: bool) -> str:
    """The column's type; a timestamp that is checked as a day counts as a date."""
    actual = df.schema[column].dataType.simpleString()
    return "date" if as_date and actual.startswith("timestamp") else actual


def column_types(df: DataFrame, contract: TableContract) -> list[tuple[str, str, str | None, bool]]:
    """(column_name, expected_type, actual_type, ok) for every contract column.

    Columns listed in ``check_as_date`` are compared after cutting them to a
    day. Extra columns and nullability are ignored.
    """
    out = []
    for name in contract.columns:
        expected = contract.expected_type(name)
        actual = (_type_after_cut(df, name, name in contract.check_as_date)
                  if name in df.columns else None)
        out.append((name, expected, actual, actual == expected))
    return out


def columns_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                   contracts: Mapping[str, TableContract]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        contract = _contract(contracts, name)
        rows += [(name, c, s) for c, s in column_status(df, contract)]
    return spark.createDataFrame(rows, "table_name string, column_name string, status string")


def types_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                 contracts: Mapping[str, TableContract]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        contract = _contract(contracts, name)
        rows += [(name, *t) for t in column_types(df, contract)]
    schema = StructType([
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("expected_type", StringType(), False),
        StructField("actual_type", StringType(), True),
        StructField("ok", BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def _contract(contracts: Mapping[str, TableContract], name: str) -> TableContract:
    if name not in contracts:
        raise ValueError(f"no contract defined for table {name!r}")
    return contracts[name]


# ------------------------------------------------------------------- row checks

def _counts_to_rows(agg: DataFrame, labels: Sequence[tuple[str, ...]],
                    label_names: Sequence[str], value_name: str) -> DataFrame:
    """Turn a one-row aggregate with columns c0..cN into one row per label."""
    pairs = []
    for i, label in enumerate(labels):
        pairs.append(F.struct(*[F.lit(v).alias(n) for v, n in zip(label, label_names)],
                              F.col(f"c{i}").cast("bigint").alias(value_name)))
    if not pairs:
        return agg.sparkSession.createDataFrame(
            [], ", ".join(f"{n} string" for n in label_names) + f", {value_name} bigint")
    return agg.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, nulls) for each column, in one aggregate over the table.

    Only SQL NULL counts: blanks, NaN and placeholder words are values.
    """
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    return _counts_to_rows(agg, [(c,) for c in columns], ["column_name"], "nulls")


def rule_violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(rule_name, column_name, violations) for each rule, in one aggregate."""
    agg = df.agg(*[F.count_if(r.failed()).alias(f"c{i}") for i, r in enumerate(rules)])
    return _counts_to_rows(agg, [(r.rule_name, r.column) for r in rules],
                           ["rule_name", "column_name"], "violations")


def key_text(columns: Sequence[str]) -> Column:
    """The key parts as an array of text: dates ``yyyy-MM-dd``, numbers in decimal, NULL kept."""
    return F.array(*[F.col(c).cast("string") for c in columns])


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every key value carried by two or more rows, with its row count.

    NULL key parts group together. Repeated rows and differing rows both
    count. The count is a partial/final aggregate, so a key holding a large
    share of the table is counted per task before the shuffle.
    """
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(key_text(key).alias("key_values"), "rows"))


def duplicate_key_sample(df: DataFrame, key: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` repeated keys in key order (NULL parts first), with their row counts.

    A top-``n`` over the repeated keys: each task keeps at most ``n`` keys,
    so the sample is repeatable and cheap however many keys repeat.
    """
    found = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
             .orderBy(*[F.col(k).asc_nulls_first() for k in key]).limit(n))
    return found.select(key_text(key).alias("key_values"), "rows")


def duplicate_key_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row, one column ``c0``: how many key values occur more than once."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .agg(F.count_if(F.col("rows") > 1).alias("c0")))


def null_safe_condition(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The full rows of every key carried by two or more rows, once per occurrence.

    Rows whose key surely occurs once are left out before any shuffle of whole
    rows. The repeated keys are found with a partial aggregate and joined back with
    a null-safe left-semi join, so NULL key parts match like in the count.
    Adaptive execution splits a skewed join partition when one key is hot.
    """
    df = split_repeated(df, key)[0]
    keys = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > 1).drop("_rows"))
    keys = keys.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    cond = None
    for k in key:
        part = df[k].eqNullSafe(keys[f"_k_{k}"])
        cond = part if cond is None else cond & part
    return df.join(keys, cond, "left_semi")


def violation_sample(df: DataFrame, rules: Sequence[Rule], order: Sequence[str],
                     n: int = 100) -> DataFrame:
    """First ``n`` failing rows per rule, ordered by ``order`` then the checked value.

    Each rule is a filter plus a top-``n`` (``TakeOrderedAndProject``): every
    task keeps at most ``n`` rows, so the sample costs one scan and bounded
    memory however many rows fail.
    """
    parts = []
    for r in rules:
        value = F.col(r.column).cast("double")
        part = (df.where(r.failed())
                .select(F.lit(r.rule_name).alias("rule"), *[F.col(c) for c in order],
                        value.alias("value"))
                .orderBy(*[F.col(c).asc() for c in order], F.col("value").asc())
                .limit(n))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def disallowed_values(df: DataFrame, rule: Rule) -> DataFrame:
    """(value, rows) for each value that breaks an allowed-values rule; NULL passes."""
    return (df.where(rule.failed()).groupBy(F.col(rule.column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def pattern_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(column_name, checked, violations): non-NULL rows and failing rows per pattern."""
    aggs = []
    for i, r in enumerate(rules):
        aggs += [F.count(F.col(r.column)).alias(f"n{i}"), F.count_if(r.failed()).alias(f"v{i}")]
    agg = df.agg(*aggs)
    pairs = [F.struct(F.lit(r.column).alias("column_name"),
                      F.col(f"n{i}").cast("bigint").alias("checked"),
                      F.col(f"v{i}").cast("bigint").alias("violations"))
             for i, r in enumerate(rules)]
    return agg.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")


def bound_counts(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """(table_name, column_name, lower, upper, violations) for range rules, one aggregate."""
    agg = df.agg(*[F.count_if(r.failed()).alias(f"c{i}") for i, r in enumerate(rules)])
    pairs = [F.struct(F.lit(table).alias("table_name"), F.lit(r.column).alias("column_name"),
                      F.lit(r.lower).cast(DoubleType()).alias("lower"),
                      F.lit(r.upper).cast(DoubleType()).alias("upper"),
                      F.col(f"c{i}").cast("bigint").alias("violations"))
             for i, r in enumerate(rules)]
    return agg.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")


# ------------------------------------------------------------------ the suite

def _report_part(agg_rows: DataFrame, table: str, check: str, severity: str,
                 detail: Column) -> DataFrame:
    return agg_rows.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                           "column_name", F.col("violations").cast("bigint").alias("violations"),
                           F.lit(severity).alias("severity"), detail.alias("detail"))


def row_rules_report(df: DataFrame, contract: TableContract, table: str | None = None) -> DataFrame:
    """Report rows of every row-level rule of a table (required values and row rules).

    All of them are evaluated in a single global aggregate, i.e. one scan of
    the columns they need, however many rules the contract has.
    """
    items = [("not_null", c, ERROR, "NULL values in a required column", F.col(c).isNull())
             for c in contract.required]
    items += [(r.check_name, r.column, r.severity, r.describe(), r.failed()) for r in contract.rules]
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (*_, cond) in enumerate(items)])
    structs = [F.struct(F.lit(table or contract.table).alias("table_name"), F.lit(check).alias("check_name"),
                        F.lit(col).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("violations"),
                        F.lit(sev).alias("severity"), F.lit(detail).alias("detail"))
               for i, (check, col, sev, detail, _) in enumerate(items)]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def validation_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                      contracts: Mapping[str, TableContract]) -> DataFrame:
    """One row per rule of every table, passing rules included.

    Checks: ``columns`` and ``types`` (from schemas), then, only when both pass,
    ``not_null`` per required column, ``duplicate_keys`` and the contract's row
    rules. The result is one lazy DataFrame: collecting it runs every table's
    scans as stages of a single job, so independent tables are read in parallel.
    """
    static_rows: list[tuple] = []
    parts: list[DataFrame] = []
    for name, df in tables.items():
        contract = _contract(contracts, name)
        status = column_status(df, contract)
        missing = [c for c, s in status if s == "missing"]
        extra = [c for c, s in status if s == "extra"]
        static_rows.append((name, "columns", "*", len(missing) + len(extra), ERROR,
                            f"missing={missing} extra={extra}"))
        wrong = [(c, e, a) for c, e, a, ok in column_types(df, contract) if not ok and c not in missing]
        static_rows.append((name, "types", "*", len(wrong), ERROR,
                            "; ".join(f"{c}: expected {e}, got {a}" for c, e, a in wrong) or "all match"))
        if missing or extra or wrong:
            continue
        parts.append(row_rules_report(df, contract, name))
        dup = duplicate_key_count(df, contract.key).select(
            F.lit("*").alias("column_name"), F.col("c0").alias("violations"))
        parts.append(_report_part(dup, name, "duplicate_keys", WARN,
                                  F.lit("key values on more than one row: " + ", ".join(contract.key))))
    out = spark.createDataFrame(static_rows, REPORT_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out


def failures(report_rows: Iterable[Row]) -> list[Row]:
    return [r for r in report_rows if r["severity"] == ERROR and r["violations"] > 0]


class ValidationError(ValueError):
    """A blocking rule failed; ``report`` holds the whole validation report."""

    def __init__(self, message: str, report: list[Row]):
        super().__init__(message)
        self.report = report


def enforce(report_rows: Iterable[Row]) -> None:
    """Raise :class:`ValidationError` listing every failed error-severity rule of a collected report."""
    report_rows = list(report_rows)
    failed = failures(report_rows)
    if failed:
        lines = [f"{r['table_name']}.{r['column_name']} {r['check_name']}: "
                 f"{r['violations']} ({r['detail']})" for r in failed]
        raise ValidationError("blocking data-quality failures:\n" + "\n".join(lines), report_rows)


__all__ = [
    "REPORT_SCHEMA",
    "bound_counts",
    "column_status",
    "column_types",
    "columns_report",
    "disallowed_values",
    "duplicate_key_count",
    "duplicate_keys",
    "duplicate_rows",
    "enforce",
    "failures",
    "key_text",
    "null_counts",
    "null_safe_condition",
    "pattern_counts",
    "rule_violation_counts",
    "types_report",
    "validation_report",
    "violation_sample",
]
