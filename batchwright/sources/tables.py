"""Read named tables stored as ``<folder>/<name>.parquet``.

Parquet scans keep Spark's column pruning and predicate pushdown, so a report
that needs three columns reads three columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a Parquet table folder."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several tables of a folder, keyed by name, in the order given."""
    return {name: read_table(spark, folder, name) for name in names}
