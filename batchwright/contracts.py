"""Declarative table contracts, row rules and batch lineage.

A :class:`TableContract` says what a landing table must look like: its columns
and types, the columns that may hold no NULL, its unique key, and the row rules
that are evaluated against it. Contracts are plain frozen data, so one set of
general operators (``operators.quality``) can check any table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ERROR = "error"
WARN = "warn"

_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def schema_of(columns: str) -> StructType:
    """A flat schema from ``"name type, name type"`` with Spark's simple type names.

    Works without a Spark session, so contracts can be module constants.
    """
    fields = []
    for part in columns.split(","):
        name, type_name = part.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip().strip("`"), _SIMPLE_TYPES[type_name.strip()], True))
    return StructType(fields)


@dataclass(frozen=True)
class Rule:
    """One row rule on one column.

    ``kind`` is ``"range"`` (inclusive ``lower``/``upper``, either may be open,
    value read as double), ``"allowed"`` (exact membership in ``values``) or
    ``"pattern"`` (whole-value Java regex). A NULL value always passes. NaN is
    greater than every number in Spark, so it fails any finite upper bound.
    """

    check_name: str
    column: str
    kind: str
    lower: float | None = None
    upper: float | None = None
    values: tuple[str, ...] = ()
    pattern: str | None = None
    severity: str = WARN
    name: str | None = None

    @property
    def rule_name(self) -> str:
        return self.name or f"{self.column}_{self.check_name}"

    def violation(self, col: Column | None = None) -> Column:
        """Boolean column: true when the row breaks the rule, NULL/false otherwise."""
        c = F.col(self.column) if col is None else col
        if self.kind == "range":
            x = c.cast("double")
            ok = F.lit(True)
            if self.lower is not None:
                ok = ok & (x >= F.lit(float(self.lower)))
            if self.upper is not None:
                ok = ok & (x <= F.lit(float(self.upper)))
            return ~ok
        if self.kind == "allowed":
            return ~c.isin(list(self.values))
        if self.kind == "pattern":
            return ~c.rlike(self.pattern)
        raise ValueError(f"unknown rule kind {self.kind!r}")

    def failed(self, col: Column | None = None) -> Column:
        """Like :meth:`violation` but never NULL: NULL values pass.

        Written as ``value IS NOT NULL AND violation`` (rather than a
        ``coalesce``) so that, used as a filter, membership rules and
        lower-bound rules reach the Parquet scan as pushed filters. A rule
        with an upper bound also tests ``isnan`` explicitly: NaN fails it, but
        Parquet writers leave NaN out of column statistics, so a pushed
        ``value > upper`` could skip the row group that holds it.
        """
        c = F.col(self.column) if col is None else col
        bad = self.violation(c)
        if self.kind == "range" and self.upper is not None:
            bad = bad | F.isnan(c.cast("double"))
        return c.isNotNull() & bad

    def describe(self) -> str:
        if self.kind == "range":
            lo = "-inf" if self.lower is None else f"{self.lower:g}"
            hi = "+inf" if self.upper is None else f"{self.upper:g}"
            return f"{self.column} in [{lo}, {hi}]"
        if self.kind == "allowed":
            return f"{self.column} in {{{', '.join(self.values)}}}"
        return f"{self.column} matches {self.pattern}"


@dataclass(frozen=True)
class TableContract:
    """What one landing table must look like.

    ``check_as_date`` names timestamp columns whose type check is made after
    cutting them to a day; the data itself keeps the timestamp.
    """

    table: str
    schema: StructType
    required: tuple[str, ...]
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    declared_rules: tuple[Rule, ...] = ()
    check_as_date: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.schema.fieldNames())

    def expected_type(self, column: str) -> str:
        if column in self.check_as_date:
            return "date"
        return self.schema[column].dataType.simpleString()

    def severity_of(self, check_name: str) -> str:
        return ERROR if check_name in ("columns", "types", "not_null") else WARN


@dataclass(frozen=True)
class Batch:
    """Lineage of one run: every table of the run carries the same values."""

    batch_date: dt.date
    ingested_at: dt.datetime
    source_system: str = "csv"
    load_type: str = "full"

    @staticmethod
    def of(batch_date: str | dt.date, ingested_at: str | dt.datetime | None = None,
           source_system: str = "csv", load_type: str = "full") -> "Batch":
        """Build a batch; ``ingested_at`` defaults to midnight UTC of the batch date."""
        day = dt.date.fromisoformat(batch_date) if isinstance(batch_date, str) else batch_date
        if ingested_at is None:
            instant = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        elif isinstance(ingested_at, str):
            instant = dt.datetime.fromisoformat(ingested_at)
        else:
            instant = ingested_at
        if instant.tzinfo is None:
            instant = instant.replace(tzinfo=dt.timezone.utc)
        return Batch(day, instant, source_system, load_type)
