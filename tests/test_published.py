"""Erasure, history and releases of published batches, each also after a run that stops midway."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from batchwright.plans import history
from batchwright.sinks.releases import visible_batches, visible_row_counts, write_release

# Made-up customers and sales.
CUSTOMERS = [(i, f"name {i}") for i in [*range(1, 30), 17]]
SALES = [(f"INV-{i}", i % 40, float(i)) for i in range(200)] + [("INV-x", None, 1.0)]


def contents(spark, root):
    return {(t, d): sorted(map(tuple, spark.read.parquet(f"{root}/{t}/batch_date={d}").collect()), key=str)
            for t in ("customers", "transactions") for d in ("2024-01-30", "2024-01-31")}


def test_history_gives_back_every_snapshot(spark, tmp_path):
    root, draw, snapshots = str(tmp_path / "history"), random.Random(5), {}
    days = [dt.date(2024, 1, d) for d in (1, 2, 4, 5, 9)]
    for day in days:
        rows = [(draw.randrange(8), draw.choice(["a", "b", None])) for _ in range(12)] if day != days[2] else []
        snapshots[day] = set(rows)
        for _ in range(1 + (day == days[3])):
            history.apply_snapshot(spark, root, spark.createDataFrame(rows, "id int, city string"), day)
    before = sorted(map(tuple, history.read_history(spark, root).collect()), key=str)
    history.apply_snapshot(spark, root, spark.createDataFrame(rows, "id int, city string"), days[-1])
    assert sorted(map(tuple, history.read_history(spark, root).collect()), key=str) == before
    for day in days:
        held = [r[:2] for r in before if r[2] <= day and (r[3] is None or r[3] > day)]
        assert len(held) == len(set(held)) and set(held) == snapshots[day]
    assert all((r[3] is None) == (r[:2] in snapshots[days[-1]]) for r in before if r[3] is None)
    assert len({(r[:2], r[2]) for r in before}) == len(before)
    with pytest.raises(ValueError, match="applied already"):
        history.apply_snapshot(spark, root, spark.createDataFrame(rows, "id int, city string"), days[0])
    with pytest.raises(ValueError, match="needs these columns"):
        history.apply_snapshot(spark, root, spark.createDataFrame([("x",)], "state string"), days[-1])


def test_a_snapshot_that_stopped_midway_is_ignored(spark, tmp_path):
    root = str(tmp_path / "history")
    for day, ids in ((1, [1, 2]), (2, [2, 3])):
        history.apply_snapshot(spark, root, spark.createDataFrame([(i,) for i in ids], "id int"), dt.date(2024, 1, day))
    os.remove(f"{root}/as_of=2024-01-02/_SUCCESS")
    assert sorted(r.id for r in history.read_history(spark, root).where("valid_to IS NULL").collect()) == [1, 2]


def test_readers_see_complete_releases_only(spark, tmp_path):
    root, day = str(tmp_path / "releases"), dt.date(2024, 1, 31)
    good, fails = spark.range(5), spark.range(3).withColumn("id", F.raise_error(F.lit("stopped on purpose")).cast("long"))

    def seen():
        return sorted((r.table_name, r.rows) for r in visible_row_counts(spark, root).collect())

    assert visible_batches(spark, root) == {}
    with pytest.raises(PySparkException, match="stopped on purpose"):
        write_release(spark, {"a": good, "b": fails}, root, day)
    assert seen() == []
    write_release(spark, {"a": good, "b": good}, root, day)
    assert seen() == [("a", 5), ("b", 5)]
    with pytest.raises(PySparkException, match="stopped on purpose"):
        write_release(spark, {"a": spark.range(9), "b": fails}, root, day)
    assert seen() == [("a", 5), ("b", 5)]
    write_release(spark, {"a": spark.range(2), "b": good}, root, day)
    assert seen() == [("a", 2), ("b", 5)]
