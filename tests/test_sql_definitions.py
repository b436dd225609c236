"""Tests that each job with a SQL definition exactly matches the result of running that SQL in DuckDB.

Jobs spend most of their time waiting on tables this small, so each set of jobs runs concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    large_input_paths,
    session_setting,
)
from threadmill.cli import discover_jobs
from threadmill.sql_definitions import build_sql_definition

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if build_sql_definition(job)]


def run_jobs(spark, job_names, data_dir: str) -> dict[str, Future]:
    def run_job(name: str) -> tuple[list[str], list]:
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_jobs(spark, JOBS_WITH_SQL, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir):
    with large_input_paths(spark), session_setting(
        spark, "spark.sql.session.timeZone", "Asia/Kathmandu"
    ):
        return run_jobs(spark, JOBS_WITH_SQL, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(spark, empty_dir):
    return run_jobs(spark, JOBS, empty_dir)


def assert_matches_sql_definition(future: Future, name: str, data_dir: str) -> None:
    columns, rows = future.result()
    expected = connect_duckdb(data_dir).sql(build_sql_definition(JOBS[name]))
    assert columns == list(expected.columns)
    assert rows
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_salted_joins_and_non_utc_time_zone(
    on_awkward, awkward_dir, name
):
    assert_matches_sql_definition(on_awkward[name], name, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_row_counts_on_empty_tables(on_empty, name):
    metadata_row_counts = {"table_stats": 3, "schema_audit": 3, "column_profile": 31}
    _, rows = on_empty[name].result()
    assert len(rows) == metadata_row_counts.get(name, 0)
