"""Profiles and cleaning audits."""

from __future__ import annotations

from batchwright import sql
from batchwright.plans import profiling
from conftest import assert_same, duck


def test_placeholder_profile_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(profiling.placeholder_profile_job(spark, folder), duck(folder),
                    sql.statement("plans", "placeholder_profile"))


def test_column_profile_counts(spark, odd_dir):
    con = duck(odd_dir)
    rows = {(r.table_name, r.column_name): r for r in profiling.column_profile_job(spark, odd_dir).collect()}
    for table, column in [("customers", "email"), ("transactions", "quantity"), ("discounts", "category")]:
        want = con.execute(f'SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}") '
                           f"FROM {table}").fetchone()
        r = rows[(table, column)]
        assert (r.rows, r.nulls, r.distinct_values) == tuple(want)
    assert rows[("transactions", "quantity")].min_value == str(
        con.execute("SELECT min(quantity) FROM transactions").fetchone()[0])


def test_approx_profile_within_bounds(spark, mid_dir):
    exact = {(r.table_name, r.column_name): r for r in profiling.column_profile_job(spark, mid_dir).collect()}
    for r in profiling.approx_column_profile_job(spark, mid_dir).collect():
        e = exact[(r.table_name, r.column_name)]
        assert (r.rows, r.nulls) == (e.rows, e.nulls)
        if e.distinct_values < 100:
            assert r.distinct_estimate == e.distinct_values
        else:
            assert abs(r.distinct_estimate - e.distinct_values) <= 0.05 * e.distinct_values


def test_cleaning_changes_and_required_nulls(spark, small_dir):
    changes = {r.column_name: r for r in profiling.cleaning_change_report_job(spark, small_dir).collect()}
    assert changes["customer_id"].changed == 0
    assert changes["name"].changed > 0 and changes["email"].changed > 0
    assert changes["telephone"].to_null >= changes["name"].to_null >= 0
    req = profiling.required_after_cleaning_job(spark, small_dir).collect()
    for r in req:
        if r.table_name == "customers":
            assert r.nulls_curated >= r.nulls_raw
        else:
            assert r.nulls_curated == r.nulls_raw
    assert any(r.nulls_curated > r.nulls_raw for r in req if r.table_name == "customers")


def test_cleaning_audits_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        con = duck(folder)
        assert_same(profiling.cleaning_change_report_job(spark, folder), con,
                    sql.statement("plans", "cleaning_change_report"))
        assert_same(profiling.required_after_cleaning_job(spark, folder), con,
                    sql.statement("plans", "required_after_cleaning"))
