"""Curation recipes of the six retail tables.

A recipe is a function ``(DataFrame, Batch) -> DataFrame`` made of the general
cleaning steps in ``operators.cleaning``. Recipes only add projections: no
shuffle, no Python evaluation, one pipelined stage per table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from batchwright.contracts import Batch
from batchwright.operators import cleaning as c
from batchwright.retail.lookups import CITY_NAMES, COUNTRY_NAMES, GENDER_CODES

Recipe = Callable[[DataFrame, Batch], DataFrame]

_CUSTOMER_TEXT = ("name", "email", "telephone", "city", "country", "gender", "job_title")


def curate_customers(df: DataFrame, batch: Batch) -> DataFrame:
    """Whitespace and placeholder cleanup, then per-column standardisation."""
    out = c.normalize_column_names(df)
    text_cols = [col for col in _CUSTOMER_TEXT if col in out.columns]
    out = c.normalize_whitespace(out, text_cols)
    out = c.nullify_placeholders(out, text_cols)
    out = c.clean_person_name(out, ["name"])
    out = c.clean_email(out, ["email"])
    out = c.clean_phone(out, ["telephone"])
    out = c.standardize_values(out, "city", CITY_NAMES, title_case=True)
    out = c.standardize_values(out, "country", COUNTRY_NAMES)
    out = c.standardize_values(out, "gender", GENDER_CODES)
    out = c.collapse_spaces(out, ["job_title"])
    out = c.cast_columns(out, {"customer_id": "bigint", "date_of_birth": "date"})
    return c.add_batch_metadata(out, batch)


def curate_products(df: DataFrame, batch: Batch) -> DataFrame:
    """Snake-case headers and a default for blank colours; sizes are left alone."""
    out = c.normalize_column_names(df)
    out = c.fill_blank_columns(out, ["color"])
    return c.add_batch_metadata(out, batch)


def curate_transactions(df: DataFrame, batch: Batch) -> DataFrame:
    """Snake-case headers and defaults for blank size and colour; every row kept."""
    out = c.normalize_column_names(df)
    out = c.fill_blank_columns(out, ["color", "size"])
    return c.add_batch_metadata(out, batch)


def curate_stores(df: DataFrame, batch: Batch) -> DataFrame:
    """Snake-case headers and six-decimal coordinates; places are not translated."""
    out = c.normalize_column_names(df)
    out = c.cast_coordinates(out, ["latitude", "longitude"])
    return c.add_batch_metadata(out, batch)


def curate_employees(df: DataFrame, batch: Batch) -> DataFrame:
    """Snake-case headers only; names and positions keep their padding and case."""
    return c.add_batch_metadata(c.normalize_column_names(df), batch)


def curate_discounts(df: DataFrame, batch: Batch) -> DataFrame:
    """Snake-case headers only; the rate header keeps its spelling ``discont``."""
    return c.add_batch_metadata(c.normalize_column_names(df), batch)


RECIPES: dict[str, Recipe] = {
    "customers": curate_customers,
    "products": curate_products,
    "transactions": curate_transactions,
    "stores": curate_stores,
    "employees": curate_employees,
    "discounts": curate_discounts,
}
