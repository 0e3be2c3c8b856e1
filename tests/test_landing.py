"""Landing folders: discovery rules and exact CSV round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType

from batchwright.contracts import TableContract, schema_of
from batchwright.sources import landing

SCHEMA: StructType = schema_of("id bigint, note string, amount double, day date, at timestamp")
CONTRACT = TableContract("notes", SCHEMA, required=("id",), key=("id",))


def test_discovery_is_flat_and_by_extension(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n")
    (tmp_path / "notes.txt").write_text("not a table\n")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "b.csv").write_text("x\n2\n")
    (tmp_path / "_hidden.csv").write_text("x\n3\n")
    found = landing.list_landing_tables(spark, str(tmp_path))
    assert list(found) == ["a"]
    empty = tmp_path / "empty"
    empty.mkdir()
    assert landing.list_landing_tables(spark, str(empty)) == {}
    with pytest.raises(FileNotFoundError):
        landing.list_landing_tables(spark, str(tmp_path / "missing"))


def test_awkward_values_round_trip(spark, tmp_path):
    # Made-up values with commas, quotes, tabs, U+00A0, outer spaces, empty text and NULLs.
    rows = [
        (1, 'a, "quoted" value', 1.5, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (2, "\ttab and nbsp ", -0.25, None, None),
        (3, "", None, dt.date(1999, 12, 31), dt.datetime(2023, 6, 1, 0, 0, 0, 1)),
        (4, None, 0.0, None, dt.datetime(2024, 12, 31, 23, 59, 59)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(str(tmp_path), "notes.csv")
    landing.write_csv_table(df.select(*reversed(df.columns)), path)
    back = landing.read_csv_with_contract(spark, path, CONTRACT)
    assert back.schema.simpleString() == SCHEMA.simpleString()
    assert sorted(back.collect()) == sorted(df.collect())


def test_header_mismatch_and_bad_values_fail(spark, tmp_path):
    (tmp_path / "bad_header.csv").write_text("id,Note,amount,day,at\n1,x,1.0,2024-01-01,2024-01-01T00:00:00Z\n")
    with pytest.raises(ValueError, match="Note"):
        landing.read_csv_with_contract(spark, str(tmp_path / "bad_header.csv"), CONTRACT)
    (tmp_path / "bad_value.csv").write_text("id,note,amount,day,at\n1,x,many,2024-01-01,2024-01-01T00:00:00Z\n")
    with pytest.raises(Exception):
        landing.read_csv_with_contract(spark, str(tmp_path / "bad_value.csv"), CONTRACT).collect()
    quarantined = landing.read_csv_with_quarantine(spark, str(tmp_path / "bad_value.csv"), CONTRACT)
    rows = quarantined.collect()
    assert rows[0].id == 1 and rows[0].amount is None and "many" in rows[0]._raw_record


def test_loaded_and_quarantined_rows_add_up(spark, tmp_path):
    # Made up for the test: the second id and the fourth amount are broken on purpose.
    path = tmp_path / "notes.csv"
    path.write_text("id,note,amount,day,at\n1,a,1.5,,\nx,b,2.5,,\n3,c,3.5,,\n4,d,?,,\n5,e,,,\n")
    loaded, bad = landing.load_with_quarantine(spark, str(path), CONTRACT, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert sorted(r.id for r in loaded.collect()) == [1, 3, 5]
    assert sorted(r._raw_record for r in bad.collect()) == ["4,d,?,,", "x,b,2.5,,"]
