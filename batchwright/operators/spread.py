"""Look up attributes for a key of which a few values hold much of a table.

A plain join sends all rows of a value to one task. Here the rows of such a value are dealt
over many tasks, and its row of attributes goes to each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WAYS = 64


def heavy_values(df: DataFrame, keys: Sequence[str], share: float = 0.01) -> dict[str, list]:
    """Values of each key with about ``share`` of all rows or more, from one pass with a sketch of fixed size."""
    most = int(1 / share) + 1
    sketches = [F.call_function("approx_top_k", F.col(k), F.lit(most), F.lit(20000)).alias(k) for k in keys]
    row = df.agg(F.count("*").alias("_rows"), *sketches).first()
    return {k: [i["item"] for i in row[k] or [] if i["item"] is not None and i["count"] >= share * row["_rows"]] for k in keys}


def spread_lookup(rows: DataFrame, attributes: DataFrame, key: str, heavy: Sequence, ways: int = WAYS) -> DataFrame:
    """``rows`` with the columns of ``attributes``, which must hold each ``key`` once; unknown keys get NULL.

    Rows of the ``heavy`` values are dealt over ``ways`` tasks by a hash of the whole row.
    """
    is_heavy = F.col(key).isin(list(heavy)) if heavy else F.lit(False)
    slot = F.when(is_heavy, F.pmod(F.xxhash64(*rows.columns), F.lit(ways))).otherwise(F.lit(0))
    slots = F.sequence(F.lit(0), F.when(is_heavy, F.lit(ways - 1)).otherwise(F.lit(0)))
    spread = attributes.withColumn("_slot", F.explode(slots))
    return rows.withColumn("_slot", slot.cast("int")).join(spread, [key, "_slot"], "left").drop("_slot")
