"""Rows that occur once stay out of the shuffle of whole rows, and no repeated one is lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from batchwright.operators.dedupe import conflicting_keys, drop_exact_duplicates, duplicate_row_stats
from batchwright.operators.prefilter import split_by_hash, split_repeated
from batchwright.operators.quality import duplicate_rows

ROWS = [("a", 1, 0.0), ("a", 1, -0.0), ("a", 2, 1.0), ("b", None, None), ("b", None, None), ("b", None, 2.0),
        (None, None, None), (None, None, None), ("c", 1, float("nan")), ("c", 1, float("nan")), ("d", 1, 1.0)]


def test_only_repeated_rows_are_grouped_whole(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4990, F.col("id")).otherwise(1).alias("id"), F.lit("x").alias("text"))
    repeated, single = split_repeated(rows, rows.columns)
    assert repeated.count() + single.count() == 5000
    assert repeated.where("id = 1").count() == 11 and repeated.count() < 50
    assert sorted(r.id for r in drop_exact_duplicates(rows).collect()) == list(range(4990))


def test_nulls_nans_and_zeros_repeat_as_in_distinct(spark):
    rows = spark.createDataFrame(ROWS, "k string, n int, v double")
    assert drop_exact_duplicates(rows).count() == rows.distinct().count() == 7
    assert tuple(duplicate_row_stats(rows).first()) == (11, 7, 4, 4)
    assert tuple(duplicate_row_stats(rows.limit(0)).first()) == (0, 0, 0, 0)
    assert duplicate_rows(rows, ["k", "n"]).count() == 9
    assert [(r.versions, r.rows) for r in conflicting_keys(rows, ["k", "n"]).collect()] == [(2, 3)]


def test_wanted_values_are_all_kept(spark):
    rows = spark.range(2000)
    perhaps, surely = split_by_hash(rows, ["id"], rows.where("id % 100 = 0").select(F.xxhash64("id")))
    assert {r.id for r in perhaps.collect()} >= set(range(0, 2000, 100)) and surely.count() > 1900
