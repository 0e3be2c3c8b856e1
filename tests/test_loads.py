"""Loads of new and corrected groups into a table stored by day, also where a load stops midway."""

from __future__ import annotations

import datetime as dt
import os

from batchwright.sinks.loads import load_groups, read_loads

SCHEMA = "invoice string, line int, day date"


def day(n: int) -> dt.date:
    return dt.date(2024, 5, n)


def test_groups_are_replaced_whole_and_other_days_left_alone(spark, tmp_path):
    root = str(tmp_path / "table")

    def load(rows):
        return load_groups(spark, root, spark.createDataFrame(rows, SCHEMA), "invoice", "day")

    def present():
        return sorted((tuple(r) for r in read_loads(spark, root, "day").select("invoice", "line", "day").collect()), key=str)

    assert load([]) is None and read_loads(spark, root, "day") is None
    first = [("a", 1, day(1)), ("a", 1, day(1)), ("b", 1, day(1)), ("b", 2, day(2)), ("c", 1, day(3)), (None, 1, day(4)), ("d", 1, None)]
    assert load(first) == 1 and present() == sorted(first, key=str)
    # b moves and loses a line, c comes again as it is, e is new.
    change = [("b", 2, day(5)), ("c", 1, day(3)), ("e", 1, None)]
    want = sorted([r for r in first if r[0] != "b"] + [change[0], change[2]], key=str)

    # A load that stopped after some of its rows: its days were never listed.
    spark.createDataFrame([("b", 2, day(5)), ("e", 1, day(1))], SCHEMA).write.partitionBy("day").parquet(f"{root}/rows/load=2")
    assert present() == sorted(first, key=str)
    number = load(change)
    assert number == 3 and present() == want
    days = {name for name in os.listdir(f"{root}/rows/load={number}") if name.startswith("day=")}
    assert days == {"day=2024-05-01", "day=2024-05-05", "day=__HIVE_DEFAULT_PARTITION__"}
    assert load(change) is None and present() == want
