"""Cleaning expressions on hand-made values, including awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchwright.functions import text
from batchwright.functions.time import utc_day, utc_month
from batchwright.operators import cleaning
from batchwright.retail.lookups import CITY_NAMES, COUNTRY_NAMES, GENDER_CODES


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("out")).first().out


@pytest.mark.parametrize("name,want", [
    (" Date Of-Birth ", "date_of_birth"), ("Price ($)", "price"), ("UnitPrice", "unitprice"),
    ("Discont", "discont"), ("a--b  c", "a_b_c"),
])
def test_snake_case(name, want):
    assert cleaning.snake_case(name) == want


def test_header_collisions_raise(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a-b` int")
    with pytest.raises(ValueError):
        cleaning.normalize_column_names(df)
    with pytest.raises(ValueError):
        cleaning.normalize_column_names(spark.createDataFrame([(1,)], "`($)` int"))


@pytest.mark.parametrize("value,want", [(" a   b ", "a b"), ("\tNA", " NA"), ("x y", "x y"), (None, None)])
def test_whitespace_form(spark, value, want):
    assert one(spark, text.whitespace_form, value) == want


@pytest.mark.parametrize("value,want", [("N/A", None), ("Unknown", None), ("", None), (" NA", " NA"), ("x", "x")])
def test_placeholders(spark, value, want):
    assert one(spark, text.null_if_placeholder, value) == want


@pytest.mark.parametrize("value,want", [
    (" dr.  ANN lee 3 ", "Dr Ann Lee"), ("jo-ann O'HARA", "Jo-ann O'hara"), ("José Müller", "Jos Mller"),
    ("王伟", ""),
])
def test_person_name(spark, value, want):
    assert one(spark, text.clean_person_name, value) == want


@pytest.mark.parametrize("value,want", [
    (" A. B@FAKE_Example.com ", "a.b@example.com"), ("fake_a@example.com", "fake_a@example.com"),
])
def test_email(spark, value, want):
    assert one(spark, text.clean_email, value) == want


@pytest.mark.parametrize("value,want", [
    ("(555) 010-0199", "+555+010-0199"), ("+63 900-000-0000", "+63+900-000-0000"), ("()", "+"), ("  ", None),
])
def test_phone(spark, value, want):
    assert one(spark, text.clean_phone, value) == want


@pytest.mark.parametrize("value,want", [("MÜNCHEN", "Munich"), ("上海", "Shanghai"), ("new YORK", "New York")])
def test_city(spark, value, want):
    assert one(spark, lambda c: text.lookup(text.title_words(c), CITY_NAMES), value) == want


@pytest.mark.parametrize("value,want", [("España", "Spain"), ("中国", "China"), ("deutschland", "deutschland")])
def test_country(spark, value, want):
    assert one(spark, lambda c: text.lookup(c, COUNTRY_NAMES), value) == want


@pytest.mark.parametrize("value,want", [("Female", "F"), ("m", "M"), ("MALE", "MALE"), ("Other", "Other")])
def test_gender(spark, value, want):
    assert one(spark, lambda c: text.lookup(c, GENDER_CODES), value) == want


@pytest.mark.parametrize("value,want", [(None, "Unknown"), ("  ", "Unknown"), (" red ", " red "), ("\t", "\t")])
def test_fill_blank(spark, value, want):
    assert one(spark, text.fill_blank, value) == want


@pytest.mark.parametrize("value,want", [(40.7127755, "40.712776"), (-0.0000005, "-0.000001"), (None, None)])
def test_coordinates(spark, value, want):
    df = spark.createDataFrame([(value,)], "latitude double")
    got = cleaning.cast_coordinates(df, ["latitude"]).first().latitude
    assert (None if got is None else str(got)) == want


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-01T23:30:00Z",)], "s string").select(F.to_timestamp("s").alias("t"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_day("t").alias("d"), utc_month("t").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert str(row.d) == "2024-03-01" and row.m == "2024-03"


def test_contact_normalisation(spark):
    # Made-up contact values for the test.
    assert one(spark, text.normalized_email, " A@Fake_x.com ") == "a@x.com"
    assert one(spark, text.normalized_email, "n/a") is None
    assert one(spark, lambda c: text.digits_only(c, 7), "+1 (555) 010") == "1555010"
    assert one(spark, lambda c: text.digits_only(c, 7), "12-34") is None


def test_lenient_casts(spark):
    df = spark.createDataFrame([("042", 12345.5), ("x", 1.0)], "customer_id string, latitude double")
    ids = [r.customer_id for r in cleaning.cast_columns(df, {"customer_id": "bigint"}, lenient=True).collect()]
    assert ids == [42, None]
    lat = [r.latitude for r in cleaning.cast_coordinates(df, ["latitude"], lenient=True).collect()]
    assert lat[0] is None and str(lat[1]) == "1.000000"
    with pytest.raises(Exception):
        cleaning.cast_coordinates(df, ["latitude"]).collect()
