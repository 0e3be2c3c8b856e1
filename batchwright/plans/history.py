"""One history of versions from dated full snapshots.

Every snapshot applied adds one folder ``as_of=<date>`` to the history: its own versions with
the date since when they hold (``state=open``), and the versions of the snapshot before it
that it lacks (``state=closed``). Earlier folders never change, so applying a snapshot costs
the same however long the history is, a stopped one leaves a folder that readers ignore, and
the newest one can be applied again. The history is the open rows of the newest folder and
the closed rows of all. Open rows of older folders are read by nobody and may be archived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.sinks.rewrite import is_complete
from batchwright.sources.landing import _fs_path

OWN = ("valid_from", "valid_to", "as_of", "state")


def applied_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Dates of the snapshots that were applied completely, in order."""
    fs, base = _fs_path(spark, root)
    found = [s.getPath() for s in fs.listStatus(base)] if fs.exists(base) else []
    return sorted(dt.date.fromisoformat(p.getName().split("=")[1]) for p in found
                  if p.getName().startswith("as_of=") and is_complete(spark, p.toString()))


def _folders(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame | None:
    """Rows of some applied snapshots; None if they hold none."""
    try:
        return spark.read.option("basePath", root).parquet(*[f"{root}/as_of={d}" for d in days]) if days else None
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None


def apply_snapshot(spark: SparkSession, root: str, snapshot: DataFrame, day: dt.date) -> None:
    """Add a full snapshot to the history under ``root``.

    A version is a distinct row, NULL equal to NULL; repeated rows count once. ``day`` must not be
    before the newest snapshot applied; the newest one may be applied again. All snapshots
    need the same columns.
    """
    clash = set(snapshot.columns) & set(OWN)
    if clash:
        raise ValueError(f"the history itself needs these columns: {sorted(clash)}")
    days = applied_dates(spark, root)
    if days and day < days[-1]:
        raise ValueError(f"snapshot {day} is older than {days[-1]}, which was applied already")
    versions = snapshot.select("*", F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("_held"))
    before = _folders(spark, root, [d for d in days if d < day][-1:])
    if before is not None:
        held = before.where("state = 'open'").select(*snapshot.columns, "valid_from", F.lit(False).alias("_held"))
        versions = versions.unionByName(held)
    merged = versions.groupBy(*snapshot.columns).agg(F.min("valid_from").alias("valid_from"), F.bool_or("_held").alias("_held"))
    (merged.select(*snapshot.columns, F.coalesce("valid_from", F.lit(day)).alias("valid_from"),
                   F.when(~F.col("_held"), F.lit(day)).alias("valid_to"),
                   F.when(F.col("_held"), "open").otherwise("closed").alias("state"))
     .write.mode("overwrite").partitionBy("state").parquet(f"{root}/as_of={day}"))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version with ``valid_from`` and ``valid_to``, the first day without it, NULL while it still holds."""
    days = applied_dates(spark, root)
    rows = _folders(spark, root, days)
    if rows is None:
        raise ValueError(f"no versions in {root}")
    newest = (F.col("state") == "closed") | (F.col("as_of") == F.lit(days[-1]))
    return rows.where(newest).drop("as_of", "state")
