"""Order-dependent operators that stay balanced when one group is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task; when a single key (a walk-in customer, a best-selling product) holds a
large share of the table, that task holds it all. The operators here split
each key's rows further by a *bucket* that grows with the order (for example
the UTC day of a timestamp) and stitch the buckets back together exactly:

1. a window partitioned by ``(key, bucket)`` computes the result inside each
   bucket;
2. one partial aggregate per ``(key, bucket)`` summarises each bucket;
3. a window over those summaries (one row per key and bucket, so tiny next to
   the data) carries each bucket's predecessor summary forward;
4. an equi-join on ``(key, bucket)`` merges the carry into every row. The join
   is co-partitioned with step 1, so the large side is not shuffled again.

Only associative summaries (``max`` of a struct) are carried, so the result is
the same as the unsplit window for any bucketing that is non-decreasing in the
order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_max(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
               bucket: Column, value: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows before each row in its partition.

    Rows are ordered by ``order_by`` inside each ``partition_by`` group.
    ``inclusive`` includes the current row. NULL values are ignored by ``max``.
    ``bucket`` must be non-decreasing along ``order_by`` (e.g. the day of the
    first order column); it only decides how the work is split.
    """
    b = "_pm_bucket"
    v = "_pm_value"
    # Keys are wrapped in one-field structs: a struct is never NULL and compares
    # its NULL fields as equal, so a plain equi-join on them is null-safe and
    # uses exactly the window's partitioning (no second shuffle of the rows).
    keys = [f"_pm_p{i}" for i in range(len(partition_by))]
    keyed = (df.withColumns({k: F.struct(F.col(p).alias("v")) for k, p in zip(keys, partition_by)})
             .withColumn(b, bucket).withColumn(v, value))
    parts = [*keys, b]
    frame_end = Window.currentRow if inclusive else -1
    inner_w = Window.partitionBy(*parts).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, frame_end)
    inside = keyed.withColumn("_pm_inside", F.max(v).over(inner_w))

    summary = keyed.groupBy(*parts).agg(F.max(v).alias("_pm_bucket_max"))
    carry_w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*parts, F.max("_pm_bucket_max").over(carry_w).alias("_pm_carry"))

    joined = inside.join(carry, parts, "left")
    return (joined.withColumn(out, F.greatest(F.col("_pm_inside"), F.col("_pm_carry")))
            .drop(*parts, v, "_pm_inside", "_pm_carry"))
