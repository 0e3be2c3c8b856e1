"""A table stored by day that takes new and corrected groups of rows, such as invoices, without being written anew.

Every load writes the days that it changes, whole, to ``<root>/rows/load=<n>/<day>=<date>``, and
then lists them in ``<root>/days/load=<n>``. Readers take each day from the newest load that
lists it. A load counts only once its list is complete: one that was stopped stays invisible,
and running it again writes a new load. No file is ever replaced or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.prefilter import split_by_hash
from batchwright.session import written
from batchwright.sinks.rewrite import is_complete
from batchwright.sources.landing import _fs_path


def _loads(spark: SparkSession, folder: str) -> list[int]:
    fs, path = _fs_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.split("=")[1]) for n in names if n.startswith("load="))


def _matching(rows: DataFrame, others: DataFrame, column: str, how: str) -> DataFrame:
    """Semi or anti join by one column, NULL equal to NULL."""
    return rows.join(others.select(F.col(column).alias("_other")), F.col(column).eqNullSafe(F.col("_other")), how)


def read_loads(spark: SparkSession, root: str, day: str) -> DataFrame | None:
    """The table's present rows, or None before the first load."""
    done = [n for n in _loads(spark, f"{root}/days") if is_complete(spark, f"{root}/days/load={n}")]
    if not done:
        return None
    days = spark.read.option("basePath", f"{root}/days").parquet(*[f"{root}/days/load={n}" for n in done])
    newest = days.groupBy(F.col(day).alias("_day")).agg(F.max("load").alias("_load"))
    rows = spark.read.option("basePath", f"{root}/rows").parquet(*[f"{root}/rows/load={n}" for n in done])
    # One row per day, so that Spark reads no other folders.
    return rows.join(F.broadcast(newest), (F.col("load") == F.col("_load")) & F.col(day).eqNullSafe(F.col("_day"))).drop("load", "_load", "_day")


def _hashed(rows: DataFrame, key: str) -> DataFrame:
    """The key of each row and two hashes of the whole row, so that only these are shuffled."""
    return rows.select(key, *[F.xxhash64(F.lit(i), *sorted(rows.columns)).alias(f"_hash{i}") for i in range(2)])


def _versions(hashed: DataFrame, key: str) -> DataFrame:
    """What each group holds, whatever the order of its rows."""
    hashes = [F.sum(F.col(f"_hash{i}").cast("decimal(20,0)")) for i in range(2)]
    return hashed.groupBy(key).agg(F.struct(F.count("*"), *hashes).alias("version"))


def load_groups(spark: SparkSession, root: str, rows: DataFrame, key: str, day: str) -> int | None:
    """Replace all stored rows of every ``key`` value in ``rows`` by its new ones; returns the load's number.

    The rows may lie under other days than before. Days without a new or changed group are not
    written, and where nothing has changed, neither is a load (None). Repeated rows stay. One
    load at a time may run.
    """
    stored = read_loads(spark, root, day)
    if stored is None:
        days, result = written(rows.select(day).distinct(), "changed-days"), rows
    else:
        before = _matching(_hashed(stored, key), rows.select(key).distinct(), key, "left_semi")
        known = _versions(before, key).toDF("_key", "_version")
        changed = written(_versions(_hashed(rows, key), key).join(known, F.col(key).eqNullSafe(F.col("_key")), "left")
                          .where(~F.col("version").eqNullSafe(F.col("_version"))).select(key), "changed-groups")
        new = _matching(rows, changed, key, "left_semi")
        old = _matching(stored, changed, key, "left_semi")
        days = written(new.select(day).union(old.select(day)).distinct(), "changed-days")
        perhaps, surely = split_by_hash(_matching(stored, days, day, "left_semi"), [key], changed.select(F.xxhash64(key)))
        result = surely.unionByName(_matching(perhaps, changed, key, "left_anti")).unionByName(new)
    if days.isEmpty():
        return None
    load = max(_loads(spark, f"{root}/rows"), default=0) + 1
    # Few files for small days, several for large ones.
    result.hint("rebalance", day).write.partitionBy(day).parquet(f"{root}/rows/load={load}")
    days.coalesce(1).write.parquet(f"{root}/days/load={load}")
    return load
