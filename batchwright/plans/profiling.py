"""Column profiles of raw tables, exact and approximate, and cleaning audits.

Profiles are global aggregates: one pass per table, partial aggregation per
task, one small row per column at the end. Exact distinct counts shuffle each
column's distinct values once; the approximate profile replaces them with
HyperLogLog++ sketches (fixed-size state per task) and only counts exactly the
few columns whose estimate says they are small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions import text
from batchwright.operators.cleaning import snake_case, string_columns
from batchwright.plans.curation import SNAPSHOT_BATCH
from batchwright.retail.contracts import CONTRACTS, TABLES
from batchwright.retail.recipes import RECIPES
from batchwright.sources.tables import read_table, read_tables


# Prefix of raw values carried through a recipe; already in snake case, so
# the recipe's header normalisation leaves it unchanged.
_CARRY = "rawcopy_"


def _explode_structs(agg: DataFrame, structs: Sequence[Column]) -> DataFrame:
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, rows, nulls, distinct_values, min_value, max_value).

    Each column is counted by value first. That scan reads one column and sends one row per
    value and task, where distinct counts of all columns at once would copy every row per column.
    """
    def profile(name: str) -> DataFrame:
        values = df.select(F.col(name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.min("value").cast("string").alias("min_value"), F.max("value").cast("string").alias("max_value"),
        ).select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "*")

    return _union([profile(c) for c in df.columns])


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return _union([column_profile(df, t) for t, df in read_tables(spark, folder, TABLES).items()])


def approx_column_profile(df: DataFrame, table: str, rsd: float = 0.02, exact_below: int = 150) -> DataFrame:
    """Rows and NULLs exactly, distinct values estimated with HyperLogLog++.

    A first pass computes counts and sketches for every column. Columns whose
    estimate is under ``exact_below`` (set well above 100 so that no column
    with fewer than 100 values is missed at relative error ``rsd``) are then
    counted exactly in a second, narrow pass; small cardinalities are cheap to
    count exactly and are where a sketch's relative error matters most.
    """
    cols = df.columns
    first = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
                   *[F.approx_count_distinct(c, rsd).alias(f"a{i}") for i, c in enumerate(cols)]).first()
    small = [i for i in range(len(cols)) if first[f"a{i}"] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(F.col(cols[i])).alias(f"e{i}") for i in small]).first()
        exact = {i: row[f"e{i}"] for i in small}
    rows = [(table, c, first["_rows"], first[f"n{i}"], float(exact.get(i, first[f"a{i}"])))
            for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, rows bigint, nulls bigint, distinct_estimate double")


def approx_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return _union([approx_column_profile(df, t) for t, df in read_tables(spark, folder, TABLES).items()])


def placeholder_profile(df: DataFrame, table: str) -> DataFrame:
    """Per string column: non-NULL rows, rows whitespace cleanup changes, rows with U+00A0, placeholders."""
    cols = string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, non_null bigint, padded bigint, nbsp bigint, "
                "placeholders bigint")
    # Per-row flags are computed in one projection and summed: the whitespace
    # form is only built for values that need cleanup, so clean text never
    # reaches a regular expression.
    flags = []
    for i, c in enumerate(cols):
        col = F.col(c)
        padded = text.needs_whitespace_cleanup(col)
        form = text.whitespace_form(col)
        flags.append(F.struct(col.isNotNull().cast("int").alias("n"), padded.cast("int").alias("p"),
                              F.contains(col, F.lit(text.NBSP)).cast("int").alias("s"),
                              text.is_placeholder(form).cast("int").alias("h")).alias(f"x{i}"))
    agg = df.select(*flags).agg(*[F.sum(f"x{i}.{k}").alias(f"{k}{i}") for i in range(len(cols)) for k in "npsh"])
    return _explode_structs(agg, [
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("non_null"),
                 F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("bigint").alias("padded"),
                 F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("bigint").alias("nbsp"),
                 F.coalesce(F.col(f"h{i}"), F.lit(0)).cast("bigint").alias("placeholders"))
        for i, c in enumerate(cols)])


def placeholder_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return _union([placeholder_profile(df, t) for t, df in read_tables(spark, folder, TABLES).items()])


def cleaning_change_report(raw: DataFrame, curate, batch=SNAPSHOT_BATCH) -> DataFrame:
    """Per raw column: its curated name, rows whose value changed, and rows turned into NULL.

    Recipes are row-wise projections, so each raw value is carried next to its
    curated form through the recipe and compared in the same row: one pass and
    one aggregate, no join.
    """
    carried = raw.select(*raw.columns, *[F.col(c).alias(f"{_CARRY}{i}") for i, c in enumerate(raw.columns)])
    both = curate(carried, batch)
    pairs = [(i, c, snake_case(c)) for i, c in enumerate(raw.columns) if snake_case(c) in both.columns]
    aggs = []
    for i, _, new in pairs:
        before, after = F.col(f"{_CARRY}{i}"), F.col(new)
        aggs += [F.count_if(~before.eqNullSafe(after)).alias(f"c{i}"),
                 F.count_if(before.isNotNull() & after.isNull()).alias(f"z{i}")]
    agg = both.agg(*aggs)
    return _explode_structs(agg, [
        F.struct(F.lit(c).alias("column_name"), F.lit(new).alias("curated_name"),
                 F.col(f"c{i}").cast("bigint").alias("changed"), F.col(f"z{i}").cast("bigint").alias("to_null"))
        for i, c, new in pairs])


def cleaning_change_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_change_report(read_table(spark, folder, "customers"), RECIPES["customers"])


def required_after_cleaning(tables: Mapping[str, DataFrame], batch=SNAPSHOT_BATCH) -> DataFrame:
    """NULLs of every required column before and after curation, per table.

    Raw and curated NULL counts come from the same pass: the recipe is a
    projection, so each raw column is carried next to its curated form.
    """
    parts = []
    for name, raw in tables.items():
        required = CONTRACTS[name].required
        carried = raw.select(*raw.columns, *[F.col(c).alias(f"{_CARRY}{i}") for i, c in enumerate(required)])
        both = RECIPES[name](carried, batch)
        agg = both.agg(*[F.count_if(F.col(f"{_CARRY}{i}").isNull()).alias(f"r{i}") for i in range(len(required))],
                       *[F.count_if(F.col(snake_case(c)).isNull()).alias(f"k{i}") for i, c in enumerate(required)])
        parts.append(_explode_structs(agg, [
            F.struct(F.lit(name).alias("table_name"), F.lit(snake_case(c)).alias("column_name"),
                     F.col(f"r{i}").cast("bigint").alias("nulls_raw"),
                     F.col(f"k{i}").cast("bigint").alias("nulls_curated"))
            for i, c in enumerate(required)]))
    return _union(parts)


def required_after_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    return required_after_cleaning(read_tables(spark, folder, TABLES))
