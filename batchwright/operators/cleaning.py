"""Cleaning steps: pure ``DataFrame -> DataFrame`` operators.

Each step is one projection (``withColumns`` / ``select``) of built-in
expressions, so a recipe of many steps is a chain of narrow ``Project`` nodes
that Catalyst collapses and Spark runs in one pipelined, code-generated stage
with no shuffle. Steps keep the row count and keep NULL as NULL, except
:func:`fill_blank_columns` which exists to replace NULLs.

Steps take the columns they act on as arguments; ``None`` means "every string
column" where that makes sense.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, TimestampType

from batchwright.contracts import Batch
from batchwright.functions import text
from batchwright.functions.time import utc_day

WORD_BREAKS = re.compile(r"[\s_-]+")


def snake_case(name: str) -> str:
    """The words of a header in lower case, joined by ``_``.

    Words end at white space, hyphens and underscores and keep their ASCII letters and
    digits only. ``" Date Of-Birth "`` gives ``"date_of_birth"``; ``"Price ($)"`` gives
    ``"price"``; CamelCase is not split (``"UnitPrice"`` gives ``"unitprice"``).
    """
    words = ("".join(c for c in word if c.isascii() and c.isalnum()) for word in WORD_BREAKS.split(name.lower()))
    return "_".join(word for word in words if word)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to :func:`snake_case`.

    Raises ``ValueError`` when a header normalises to nothing or two headers
    normalise to the same name, instead of producing an ambiguous table.
    """
    names = [snake_case(c) for c in df.columns]
    empty = [c for c, n in zip(df.columns, names) if not n]
    if empty:
        raise ValueError(f"headers normalise to an empty name: {empty}")
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    if names == list(df.columns):
        return df
    return df.toDF(*names)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _targets(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    return string_columns(df) if columns is None else list(columns)


def normalize_whitespace(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`functions.text.whitespace_form` to string columns."""
    cols = _targets(df, columns)
    return df.withColumns({c: text.whitespace_form(c) for c in cols}) if cols else df


def nullify_placeholders(df: DataFrame, columns: Iterable[str] | None = None,
                         tokens: tuple[str, ...] = text.PLACEHOLDER_TOKENS) -> DataFrame:
    """Placeholder values (``n/a``, ``unknown``, empty, ...) become NULL."""
    cols = _targets(df, columns)
    return df.withColumns({c: text.null_if_placeholder(c, tokens) for c in cols}) if cols else df


def clean_person_name(df: DataFrame, columns: Iterable[str], letters: str = "a-zA-Z") -> DataFrame:
    return df.withColumns({c: text.clean_person_name(c, letters) for c in columns})


def clean_email(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: text.clean_email(c) for c in columns})


def clean_phone(df: DataFrame, columns: Iterable[str], separator: str = "+") -> DataFrame:
    return df.withColumns({c: text.clean_phone(c, separator) for c in columns})


def standardize_values(df: DataFrame, column: str, mapping: Mapping[str, str],
                       title_case: bool = False) -> DataFrame:
    """Translate a column through a small lookup; optionally title-case first.

    Used for cities (title-cased, then translated), countries and genders
    (exact match). Values without an entry pass through unchanged.
    """
    source = text.title_words(column) if title_case else F.col(column)
    return df.withColumn(column, text.lookup(source, mapping))


def collapse_spaces(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim outer spaces and collapse inner whitespace runs; case is kept."""
    return df.withColumns({c: text.collapse_whitespace(F.trim(F.col(c))) for c in columns})


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = False) -> DataFrame:
    """Cast columns to Spark simple type names (``"bigint"``, ``"date"``, ...).

    Under ANSI mode a malformed value raises rather than silently becoming
    NULL; ``lenient=True`` uses ``try_cast`` and turns such values into NULL.
    """
    if lenient:
        return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def timestamp_to_date(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cut timestamps to their UTC day, whatever the session's time zone; other columns are cast to a date."""
    return df.withColumns({c: utc_day(c) if df.schema[c].dataType == TimestampType() else F.to_date(c) for c in columns})


def fill_blank_columns(df: DataFrame, columns: Iterable[str], default: str = "Unknown") -> DataFrame:
    """NULL, empty or spaces-only values become ``default``; others are kept untrimmed."""
    return df.withColumns({c: text.fill_blank(c, default) for c in columns})


def cast_coordinates(df: DataFrame, columns: Iterable[str] = ("latitude", "longitude"),
                     precision: int = 10, scale: int = 6, lenient: bool = False) -> DataFrame:
    """Fix coordinates to ``decimal(precision, scale)``, rounding half away from zero.

    A value too large for the decimal raises under ANSI mode; ``lenient=True``
    makes it NULL instead.
    """
    target = DecimalType(precision, scale)
    if lenient:
        return df.withColumns({c: F.col(c).try_cast(target) for c in columns})
    return df.withColumns({c: F.col(c).cast(target) for c in columns})


LINEAGE_COLUMNS: tuple[str, ...] = ("ingestion_timestamp", "batch_date", "source_system", "load_type")


def add_batch_metadata(df: DataFrame, batch: Batch) -> DataFrame:
    """Append the run's lineage columns; every row of every table gets the same values."""
    return df.withColumns({
        "ingestion_timestamp": F.lit(batch.ingested_at),
        "batch_date": F.lit(batch.batch_date),
        "source_system": F.lit(batch.source_system),
        "load_type": F.lit(batch.load_type),
    })
