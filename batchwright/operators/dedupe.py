"""Exact-duplicate and key-conflict operators.

Two rows are the same when every column is equal, NULL equal to NULL and text
compared exactly. Most rows of a table occur once, so hashes of the rows are
counted first, and only rows whose hash repeats are grouped by their full value.
The others need no shuffle and no task's memory. Rows are spread by a hash of the
whole row: even a key that holds a large share of the table is spread evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.operators.prefilter import split_repeated
from batchwright.operators.quality import key_text


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; rows that only share a key all stay."""
    repeated, single = split_repeated(df, df.columns)
    return single.unionByName(repeated.distinct())


def duplicate_row_stats(df: DataFrame) -> DataFrame:
    """One row: rows, distinct_rows, repeated_rows, repeated_groups.

    Rows that surely occur once are only counted.
    """
    repeated, single = split_repeated(df, df.columns)
    groups = repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    counts = [groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.count_if(F.col("_n") > 1).alias("repeated_groups")),
              single.agg(F.count(F.lit(1)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.lit(0).cast("bigint").alias("repeated_groups"))]
    return counts[0].unionByName(counts[1]).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("repeated_groups").alias("repeated_groups"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "repeated_groups")


def conflicting_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys with two or more distinct row versions: key_values, versions, rows.

    Rows of repeated keys are first grouped by their full value (collapsing exact
    repeats with partial aggregation), then by key: the second shuffle carries
    one row per version, not per row.
    """
    versions = split_repeated(df, key)[0].groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*key).agg(F.count(F.lit(1)).alias("versions"),
                                         F.sum("_n").cast("bigint").alias("rows"))
    return per_key.where(F.col("versions") > 1).select(key_text(key).alias("key_values"), "versions", "rows")
