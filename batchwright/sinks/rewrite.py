"""Replace the rows of a published folder without a moment when they exist nowhere.

Spark's overwrite first deletes the old files, so a job stopped midway would lose them. The
new rows are therefore written to a staging folder first, and copied from there. Spark marks
a folder as complete with ``_SUCCESS`` only when all of its files are there: a target without
the mark was being replaced, and its rows are complete in the staging folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from batchwright.sources.landing import _fs_path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder has ended."""
    fs, marker = _fs_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def _copy(spark: SparkSession, staging: str, path: str) -> None:
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)


def rewrite_folder(spark: SparkSession, path: str, staging: str, affected: Callable[[DataFrame], DataFrame],
                   change: Callable[[DataFrame], DataFrame]) -> bool:
    """Replace the folder's rows by ``change(rows)`` if ``affected(rows)`` has any; says whether it did.

    A folder whose replacement was stopped is restored from ``staging`` first, which must be the
    same path then and now, outside the published root. The staging folder is deleted at the end,
    but for one that an earlier run had filled: it holds a copy of the new rows and is left to the caller.
    """
    if not is_complete(spark, path):
        if not is_complete(spark, staging):
            raise ValueError(f"{path} was not published completely; publish it again first")
        _copy(spark, staging, path)
    rows = spark.read.parquet(path)
    if affected(rows).isEmpty():
        return False
    change(rows).write.mode("overwrite").parquet(staging)
    _copy(spark, staging, path)
    fs, made = _fs_path(spark, staging)
    fs.delete(made, True)
    return True
