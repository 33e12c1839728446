"""Tests that every job with a SQL equivalent returns the same rows as its SQL file."""

import pytest

from starmart.jobs import discover_jobs
from tests.support import SQL_FILES, assert_matches_sql, read_library_sql, collect_rows

JOBS = discover_jobs()

# Jobs that generate surrogate keys, mapped to (key column, SQL file for the remaining columns).
SURROGATE_KEY_JOBS = {
    "load_dim_landing_page": ("landing_page_id", "viewed_pages"),
    "load_session_landing_pages": ("landing_page_id", "session_landing_pages"),
    "load_fact_refunded_items": ("return_id", "refunded_items"),
}


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_FILES])
def test_job_matches_sql(spark, any_dir, name):
    assert_matches_sql(JOBS[name](spark, any_dir), any_dir, read_library_sql(name))


@pytest.mark.parametrize("name", SURROGATE_KEY_JOBS)
def test_surrogate_key_job_matches_sql_and_has_unique_positive_ids(
    spark, any_dir, name
):
    id_column, sql_name = SURROGATE_KEY_JOBS[name]
    result_df = JOBS[name](spark, any_dir)
    assert_matches_sql(result_df.drop(id_column), any_dir, read_library_sql(sql_name))
    ids = [row[0] for row in collect_rows(result_df.select(id_column))]
    assert len(set(ids)) == len(ids)
    assert all(value > 0 for value in ids)


def test_every_sql_file_is_compared_with_a_job():
    assert set(SQL_FILES) <= {
        *JOBS,
        *[sql_name for _, sql_name in SURROGATE_KEY_JOBS.values()],
    }
