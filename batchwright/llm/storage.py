"""Intermediate tables of multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchwright.session import written


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared checkpoint folder and read back.

    Steps that are read more than once are computed once this way, and a lost
    executor costs a re-read of the files instead of a recomputation.
    """
    return written(df, purpose)
