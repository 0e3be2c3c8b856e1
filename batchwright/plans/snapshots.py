"""Differences between two published snapshots of a keyed table.

Per key, each snapshot contributes the *set* of its distinct rows over the
compared columns (NULL equal to NULL), so repeated rows inside one snapshot
never count as a change. A key is ``added`` (only in the new snapshot),
``removed`` (only in the old one) or ``changed`` (in both, with different
row sets).

The comparison is two distinct-row aggregates and one full outer join on
(key, row): every step is a hash shuffle with partial aggregation, never a
collection of a key's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.operators.cleaning import LINEAGE_COLUMNS


def snapshot_diff(old: DataFrame, new: DataFrame, key: Sequence[str],
                  ignore: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """(key..., change) for every key whose rows differ between ``old`` and ``new``."""
    cols = [c for c in new.columns if c not in ignore]
    row = F.struct(*[F.col(c) for c in cols if c not in key]).alias("_row")
    o = old.select(*[F.col(k) for k in key], row).distinct().withColumn("_in_old", F.lit(True))
    n = new.select(*[F.col(k) for k in key], row).distinct().withColumn("_in_new", F.lit(True))
    cond = None
    for c in [*key, "_row"]:
        eq = o[c].eqNullSafe(n[c])
        cond = eq if cond is None else cond & eq
    both = o.join(n, cond, "full_outer").select(
        *[F.coalesce(o[k], n[k]).alias(k) for k in key],
        F.coalesce(o["_in_old"], F.lit(False)).alias("_in_old"),
        F.coalesce(n["_in_new"], F.lit(False)).alias("_in_new"))
    per_key = both.groupBy(*key).agg(
        F.max(F.col("_in_old").cast("int")).alias("_old_any"),
        F.max(F.col("_in_new").cast("int")).alias("_new_any"),
        F.min((F.col("_in_old") & F.col("_in_new")).cast("int")).alias("_all_shared"))
    change = (F.when(F.col("_old_any") == 0, F.lit("added"))
              .when(F.col("_new_any") == 0, F.lit("removed"))
              .when(F.col("_all_shared") == 0, F.lit("changed")))
    return per_key.select(*key, change.alias("change")).where(F.col("change").isNotNull())
