"""Property checks: Spark cleaning expressions agree with small Python models on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchwright.functions import text
from batchwright.operators.cleaning import snake_case

WS = re.compile(r"[ \t\n\x0b\f\r]+")
ALPHABET = st.sampled_from(list("aB9 _-'.@()\t\n éZ") + ["n/a", "@fake_", "NA", "中"])
VALUES = st.lists(st.one_of(st.none(), st.lists(ALPHABET, max_size=12).map("".join)), min_size=1, max_size=40)


def model_form(v):
    return None if v is None else WS.sub(" ", v.replace(" ", " ").strip(" "))


def model_email(v):
    return None if v is None else re.sub(r"[ \t\n\x0b\f\r]+", "", v.strip(" ").lower()).replace("@fake_", "@")


def model_phone(v):
    if v is None:
        return None
    out = WS.sub("+", re.sub(r"[()]", " ", v.strip(" ")))
    return out or None


def model_blank(v):
    return "Unknown" if v is None or v.strip(" ") == "" else v


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


@settings(max_examples=15, deadline=None)
@given(VALUES)
def test_cleaners_match_models(spark, values):
    assert run(spark, values, text.whitespace_form) == [model_form(v) for v in values]
    assert run(spark, values, text.clean_email) == [model_email(v) for v in values]
    assert run(spark, values, text.clean_phone) == [model_phone(v) for v in values]
    assert run(spark, values, text.fill_blank) == [model_blank(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(VALUES)
def test_whitespace_form_twice_only_trims(spark, values):
    # Trimming happens before collapsing, so an outer tab survives one pass as
    # a space (the documented behaviour); a second pass only trims it.
    once = run(spark, values, text.whitespace_form)
    assert run(spark, once, text.whitespace_form) == [None if v is None else v.strip(" ") for v in once]


@given(st.text(alphabet="aZ9 _-$().\t", max_size=20))
def test_snake_case_is_idempotent(name):
    out = snake_case(name)
    assert snake_case(out) == out
    assert re.fullmatch(r"[a-z0-9_]*", out) and not out.startswith("_") and not out.endswith("_")
