"""Publish several tables so that readers see all of them or none.

Every run writes a new release of its date, ``<root>/batch_date=<date>/release=<n>/<table>``, and
marks it as committed once all tables are there. Readers take the newest committed release
of each date, so an unfinished or stopped run stays invisible, and a date under correction
keeps its old version until the new one is complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.sources.landing import _fs_path

MARKER = "_COMMITTED"


def _releases(spark: SparkSession, root: str, day: str) -> dict[int, bool]:
    """Number of each release of a date, and whether it is committed."""
    fs, folder = _fs_path(spark, f"{root}/batch_date={day}")
    if not fs.exists(folder):
        return {}
    return {int(s.getPath().getName().split("=")[1]): fs.exists(_fs_path(spark, f"{s.getPath()}/{MARKER}")[1])
            for s in fs.listStatus(folder) if s.getPath().getName().startswith("release=")}


def write_release(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, batch_date: dt.date) -> int:
    """Write all ``tables`` as the next release of a date and commit it; returns its number.

    Running a stopped release again replaces what it had written. One run at a time may write a date.
    """
    done = [n for n, committed in _releases(spark, root, batch_date.isoformat()).items() if committed]
    release = max(done, default=0) + 1
    path = f"{root}/batch_date={batch_date.isoformat()}/release={release}"
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
    fs, marker = _fs_path(spark, f"{path}/{MARKER}")
    fs.create(marker, True).close()
    return release


def visible_batches(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of the newest committed release of each date, by date; its sub-folders are the tables."""
    fs, base = _fs_path(spark, root)
    days = sorted(s.getPath().getName().split("=")[1] for s in fs.listStatus(base)
                  if s.getPath().getName().startswith("batch_date=")) if fs.exists(base) else []
    newest = {day: max([n for n, committed in _releases(spark, root, day).items() if committed], default=None) for day in days}
    return {day: f"{root}/batch_date={day}/release={n}" for day, n in newest.items() if n is not None}


def visible_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, batch_date, rows) of every table that readers see, from one job."""
    counts = spark.createDataFrame([], "table_name string, batch_date date, rows bigint")
    for day, path in visible_batches(spark, root).items():
        fs, folder = _fs_path(spark, path)
        for name in sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()):
            counts = counts.unionByName(spark.read.parquet(f"{path}/{name}").agg(F.count("*").alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(day).cast("date").alias("batch_date"), "rows"))
    return counts
