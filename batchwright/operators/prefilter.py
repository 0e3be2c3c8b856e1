"""Keep wide rows out of a shuffle when only few of them can have a partner.

The wanted values are hashed into a map of bits of fixed size, which every task gets. A row whose
bit is not set surely has no partner; the others are compared exactly by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 64 million bits in words of 64: 24 MB at most, and few rows pass by chance until millions of values are wanted.
BITS = 1 << 26


def split_by_hash(df: DataFrame, columns: Sequence[str], wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``columns`` may hash to a value of ``wanted``, and rows that surely do not.

    ``wanted`` has one column of ``xxhash64`` values over columns of the same types. NULL equals NULL.
    """
    place = F.pmod(F.col("_hash"), F.lit(BITS))
    bit, word = F.pmod(place, F.lit(64)).cast("int"), F.shiftright(place, 6)
    words = (wanted.toDF("_hash").groupBy(word.alias("_word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits")))
    marked = (df.withColumn("_hash", F.xxhash64(*columns)).withColumn("_word", word)
              .join(F.broadcast(words), "_word", "left").withColumn("_set", F.coalesce(F.getbit("_bits", bit), F.lit(0))))
    return marked.where("_set = 1").select(*df.columns), marked.where("_set = 0").select(*df.columns)


def split_repeated(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``columns`` may occur in another row too, and rows where they surely do not.

    Only hashes are shuffled. ``df`` is read twice, so it must give the same rows each time.
    """
    hashes = df.select(F.xxhash64(*columns).alias("_hash")).groupBy("_hash").agg(F.count("*").alias("_rows"))
    return split_by_hash(df, columns, hashes.where("_rows > 1").select("_hash"))
