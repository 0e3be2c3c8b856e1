"""Curation of a catalog of tables, and the curation jobs over a table folder.

``curate_table`` picks a table's recipe by name; a table without a recipe
comes back unchanged and without lineage columns. The ``*_job`` functions take
a session and a folder of ``<table>.parquet`` files and return the curated
DataFrame, lazily: nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from batchwright.contracts import Batch
from batchwright.retail.contracts import TABLES
from batchwright.retail.recipes import RECIPES, Recipe
from batchwright.sources.tables import read_table, read_tables

# Lineage of the landing snapshot the packaged jobs curate by default.
SNAPSHOT_BATCH = Batch.of("2024-01-31", "2024-01-31T00:00:00+00:00", "csv", "full")


def curate_table(name: str, df: DataFrame, batch: Batch,
                 recipes: Mapping[str, Recipe] = RECIPES) -> DataFrame:
    """Apply the recipe named after the table; no recipe means the table is returned as is."""
    recipe = recipes.get(name)
    return df if recipe is None else recipe(df, batch)


def curate_tables(tables: Mapping[str, DataFrame], batch: Batch,
                  recipes: Mapping[str, Recipe] = RECIPES) -> dict[str, DataFrame]:
    """Curate every table of a catalog by its own recipe."""
    return {name: curate_table(name, df, batch, recipes) for name, df in tables.items()}


SCHEMA_REPORT = StructType([
    StructField("table_name", StringType(), False),
    StructField("ordinal", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
])


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column) of each table's schema, ordinal from 1.

    Built from analysed schemas only: no job runs over the data.
    """
    rows = [
        (name, i, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def _curated(spark: SparkSession, folder: str, table: str, batch: Batch) -> DataFrame:
    return RECIPES[table](read_table(spark, folder, table), batch)


def curate_customers_job(spark: SparkSession, folder: str, batch: Batch = SNAPSHOT_BATCH) -> DataFrame:
    return _curated(spark, folder, "customers", batch)


def curate_products_job(spark: SparkSession, folder: str, batch: Batch = SNAPSHOT_BATCH) -> DataFrame:
    return _curated(spark, folder, "products", batch)


def curate_transactions_job(spark: SparkSession, folder: str, batch: Batch = SNAPSHOT_BATCH) -> DataFrame:
    return _curated(spark, folder, "transactions", batch)


def curate_stores_job(spark: SparkSession, folder: str, batch: Batch = SNAPSHOT_BATCH) -> DataFrame:
    return _curated(spark, folder, "stores", batch)


def curate_employees_job(spark: SparkSession, folder: str, batch: Batch = SNAPSHOT_BATCH) -> DataFrame:
    return _curated(spark, folder, "employees", batch)


def curate_discounts_job(spark: SparkSession, folder: str, batch: Batch = SNAPSHOT_BATCH) -> DataFrame:
    return _curated(spark, folder, "discounts", batch)


def curate_catalog_job(spark: SparkSession, folder: str, batch: Batch = SNAPSHOT_BATCH) -> DataFrame:
    """Curate the six retail tables and describe the output schemas."""
    curated = curate_tables(read_tables(spark, folder, TABLES), batch)
    return schema_report(spark, curated)


__all__ = [
    "SNAPSHOT_BATCH",
    "curate_catalog_job",
    "curate_customers_job",
    "curate_discounts_job",
    "curate_employees_job",
    "curate_products_job",
    "curate_stores_job",
    "curate_table",
    "curate_tables",
    "curate_transactions_job",
    "schema_report",
]
