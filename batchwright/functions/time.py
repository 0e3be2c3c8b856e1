"""Calendar expressions that do not depend on the session time zone.

``to_date`` and ``date_format`` on a timestamp use ``spark.sql.session.timeZone``;
reports that promise a UTC day must not change with that setting, so the day is
derived from the instant's microseconds since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(c: Column | str) -> Column:
    """``yyyy-MM`` of the UTC calendar date of a timestamp."""
    day = utc_day(c)
    return F.format_string("%04d-%02d", F.year(day), F.month(day))
