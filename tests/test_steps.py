"""Each cleaning step alone, against its SQL statement."""

from __future__ import annotations

import pytest

from batchwright import sql
from batchwright.plans import steps
from conftest import assert_same, duck

STEPS = ["normalize_column_names", "normalize_whitespace", "nullify_placeholders", "clean_person_name",
         "clean_email", "clean_phone", "standardize_city", "standardize_country", "standardize_gender",
         "clean_job_title", "fill_blank", "cast_coordinates", "cast_columns", "add_batch_metadata"]


@pytest.mark.parametrize("name", STEPS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_step_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job = getattr(steps, f"{name}_job")
    assert_same(job(spark, path), duck(path), sql.statement("plans", name))
