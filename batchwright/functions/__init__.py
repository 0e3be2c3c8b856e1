"""Column expressions built only from Spark's built-in functions."""

from batchwright.functions.text import (
    PLACEHOLDER_TOKENS,
    clean_email,
    clean_person_name,
    clean_phone,
    collapse_whitespace,
    digits_only,
    fill_blank,
    is_placeholder,
    lookup,
    normalized_email,
    null_if_placeholder,
    title_words,
    whitespace_form,
)
from batchwright.functions.time import utc_day, utc_month

__all__ = [
    "PLACEHOLDER_TOKENS",
    "clean_email",
    "clean_person_name",
    "clean_phone",
    "collapse_whitespace",
    "digits_only",
    "fill_blank",
    "is_placeholder",
    "lookup",
    "normalized_email",
    "null_if_placeholder",
    "title_words",
    "utc_day",
    "utc_month",
    "whitespace_form",
]
