"""Text cleanup expressions.

Every function takes and returns a :class:`pyspark.sql.Column` and is made of
built-in Spark expressions only, so it runs inside whole-stage code generation
and never leaves the JVM. NULL input gives NULL output unless stated.

Spark's Java regular expressions are used throughout: ``\\s`` is the ASCII
whitespace class ``[ \\t\\n\\x0B\\f\\r]`` and does not include U+00A0, which is why
:func:`whitespace_form` replaces U+00A0 explicitly first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased values that mean "no value" in landing data.
PLACEHOLDER_TOKENS: tuple[str, ...] = ("", "na", "n/a", "none", "null", "-", "_", "unknown")

NBSP = "\u00a0"

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: ColumnOrName, replacement: str = " ") -> Column:
    """Replace every run of ASCII whitespace with ``replacement``."""
    return F.regexp_replace(_col(c), r"\s+", replacement)


def needs_whitespace_cleanup(c: ColumnOrName) -> Column:
    """True exactly when :func:`whitespace_form` would change the value.

    That is: it holds U+00A0, an outer space, two spaces in a row, or a
    whitespace character other than a space. Built from plain substring
    tests, which are much cheaper than the regular expression they avoid.
    """
    col = _col(c)
    cond = col.startswith(" ") | col.endswith(" ") | F.contains(col, F.lit("  "))
    for ch in (NBSP, "\t", "\n", "\u000b", "\f", "\r"):
        cond = cond | F.contains(col, F.lit(ch))
    return cond


def whitespace_form(c: ColumnOrName) -> Column:
    """U+00A0 becomes a space, outer spaces are trimmed, whitespace runs become one space.

    The trim removes U+0020 only, so an outer tab survives and then becomes a
    single space: ``"\\tNA"`` gives ``" NA"``. Values that need no cleanup
    (most of them) skip the regular expression.
    """
    col = _col(c)
    cleaned = collapse_whitespace(F.trim(F.translate(col, NBSP, " ")))
    return F.when(needs_whitespace_cleanup(col), cleaned).otherwise(col)


def is_placeholder(c: ColumnOrName, tokens: tuple[str, ...] = PLACEHOLDER_TOKENS) -> Column:
    """True when the lower-cased value is one of the placeholder tokens.

    Values longer than the longest token are rejected by length first, so
    long text is never lower-cased just to be compared.
    """
    col = _col(c)
    longest = max((len(t) for t in tokens), default=0)
    return (F.length(col) <= F.lit(longest)) & F.lower(col).isin(list(tokens))


def null_if_placeholder(c: ColumnOrName, tokens: tuple[str, ...] = PLACEHOLDER_TOKENS) -> Column:
    """NULL when the lower-cased value is a placeholder token, else the value."""
    col = _col(c)
    return F.when(~is_placeholder(col, tokens), col)


def title_words(c: ColumnOrName) -> Column:
    """Lower-case, then upper-case the first letter of each space-separated word."""
    return F.initcap(_col(c))


def clean_person_name(c: ColumnOrName, letters: str = "a-zA-Z") -> Column:
    """Keep ``letters``, whitespace, apostrophes and hyphens; collapse, trim, title-case.

    ``letters`` is a regex character-class body; the default keeps ASCII letters
    only, so accented and non-Latin letters are removed and a name may become
    the empty string.
    """
    kept = F.regexp_replace(_col(c), rf"[^{letters}\s'\-]", "")
    return F.initcap(F.trim(collapse_whitespace(kept)))


def clean_email(c: ColumnOrName) -> Column:
    """Trim, lower-case, remove all whitespace, then turn ``@fake_`` into ``@``."""
    compact = F.regexp_replace(F.lower(F.trim(_col(c))), r"\s+", "")
    return F.replace(compact, F.lit("@fake_"), F.lit("@"))


def clean_phone(c: ColumnOrName, separator: str = "+") -> Column:
    """Trim; parentheses become spaces; whitespace runs become ``separator``; empty is NULL."""
    spaced = F.regexp_replace(F.trim(_col(c)), r"[()]", " ")
    joined = F.regexp_replace(spaced, r"\s+", separator)
    return F.nullif(joined, F.lit(""))


def lookup(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Translate exact matches through a small literal map; other values pass through.

    The map is a literal ``MapType`` constant folded into the plan, so it costs
    nothing per row beyond a hash lookup. It must stay small: it is embedded in
    every task's code.
    """
    col = _col(c)
    if not mapping:
        return col
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), col)


def fill_blank(c: ColumnOrName, default: str = "Unknown") -> Column:
    """NULL, empty or spaces-only becomes ``default``; any other value is kept untrimmed."""
    col = _col(c)
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit(default)).otherwise(col)


def normalized_email(c: ColumnOrName) -> Column:
    """Email as used for identity matching: cleaned, and NULL unless it has an ``@``.

    Placeholders (after cleaning) are NULL too, so they never link records.
    """
    cleaned = F.replace(F.regexp_replace(F.lower(_col(c)), r"\s+", ""), F.lit("@fake_"), F.lit("@"))
    usable = F.contains(cleaned, F.lit("@")) & ~is_placeholder(cleaned)
    return F.when(usable, cleaned)


def digits_only(c: ColumnOrName, min_digits: int = 0) -> Column:
    """The value's ASCII digits; NULL when fewer than ``min_digits`` remain."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    if min_digits <= 0:
        return digits
    return F.when(F.length(digits) >= min_digits, digits)
