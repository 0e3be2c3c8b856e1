"""Each cleaning step applied alone to the raw columns it is meant for.

A step audit returns the table's key, the raw value and the stepped value
side by side, so a data team can see exactly what one rule does to a batch
before it is part of a recipe. Every audit is one projection over the raw
table: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators import cleaning as c
from batchwright.plans.curation import SNAPSHOT_BATCH
from batchwright.retail.lookups import CITY_NAMES, COUNTRY_NAMES, GENDER_CODES
from batchwright.sources.tables import read_table


def step_audit(df: DataFrame, key: list[str], column: str,
               step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(key..., raw, cleaned) for one column and one step."""
    carried = df.select(*key, F.col(column).alias("raw"), F.col(column).alias(column))
    return step(carried).select(*key, "raw", F.col(column).alias("cleaned"))


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customers")


def normalize_column_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Original and normalised header of every raw table column."""
    from batchwright.operators.cleaning import snake_case
    from batchwright.retail.contracts import TABLES

    rows = [(t, col, snake_case(col)) for t in TABLES for col in read_table(spark, folder, t).columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, normalized_name string")


def normalize_whitespace_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(_customers(spark, folder), ["customer_id"], "name", lambda d: c.normalize_whitespace(d, ["name"]))


def nullify_placeholders_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(_customers(spark, folder), ["customer_id"], "email",
                      lambda d: c.nullify_placeholders(d, ["email"]))


def clean_person_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(_customers(spark, folder), ["customer_id"], "name", lambda d: c.clean_person_name(d, ["name"]))


def clean_email_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(_customers(spark, folder), ["customer_id"], "email", lambda d: c.clean_email(d, ["email"]))


def clean_phone_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(_customers(spark, folder), ["customer_id"], "telephone",
                      lambda d: c.clean_phone(d, ["telephone"]))


def standardize_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(_customers(spark, folder), ["customer_id"], "city",
                      lambda d: c.standardize_values(d, "city", CITY_NAMES, title_case=True))


def standardize_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(_customers(spark, folder), ["customer_id"], "country",
                      lambda d: c.standardize_values(d, "country", COUNTRY_NAMES))


def standardize_gender_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(_customers(spark, folder), ["customer_id"], "gender",
                      lambda d: c.standardize_values(d, "gender", GENDER_CODES))


def clean_job_title_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(_customers(spark, folder), ["customer_id"], "job_title",
                      lambda d: c.collapse_spaces(d, ["job_title"]))


def cast_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with ids and birth dates cast to the contract types."""
    return c.cast_columns(_customers(spark, folder), {"customer_id": "bigint", "date_of_birth": "date"})


def timestamp_to_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(read_table(spark, folder, "transactions"), ["invoice_id", "line"], "date",
                      lambda d: c.timestamp_to_date(d, ["date"]))


def fill_blank_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(read_table(spark, folder, "products"), ["product_id"], "color",
                      lambda d: c.fill_blank_columns(d, ["color"]))


def cast_coordinates_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_audit(read_table(spark, folder, "stores"), ["store_id"], "latitude",
                      lambda d: c.cast_coordinates(d, ["latitude"]))


def add_batch_metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with the snapshot batch's lineage columns appended."""
    return c.add_batch_metadata(read_table(spark, folder, "employees"), SNAPSHOT_BATCH)
