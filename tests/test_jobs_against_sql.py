"""Test that every job with a reference SQL query returns exactly the same result as that query."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablekeep.jobs import layers
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows, run_sql

MODULES = (
    "loading",
    "previews",
    "layers",
    "ingestion",
    "auditing",
    "quality",
    "monitoring",
)


def iter_jobs_with_sql():
    for module in MODULES:
        jobs = importlib.import_module(f"tablekeep.jobs.{module}")
        statements = vars(importlib.import_module(f"tablekeep.jobs.{module}_sql"))
        for name, job in inspect.getmembers(jobs, inspect.isfunction):
            if job.__module__ == jobs.__name__ and name.upper() in statements:
                yield pytest.param(job, statements[name.upper()], id=name)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    tests = [
        t for t in request.session.items if t.originalname == "test_job_matches_its_sql"
    ]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(job, spark, data_dir) for job in selected_jobs}


@pytest.mark.parametrize(("job", "sql"), list(iter_jobs_with_sql()))
def test_job_matches_its_sql(results, data_dir, job, sql):
    assert_matches_sql(results[job].result(), data_dir, sql)


def test_published_tables_are_complete_and_have_descriptions(spark, data_dir):
    actual = collect_sorted_rows(layers.publish_table(spark, data_dir))
    expected = []
    for schema, table in (
        ("stg_survey", "response_feed"),
        ("psa_survey", "response_store"),
    ):
        counts = run_sql(data_dir, f"SELECT count(*), count(COLUMNS(*)) FROM {table}")
        n_rows, *non_null_counts = counts.fetchall()[0]
        columns = enumerate(zip(counts.columns[1:], non_null_counts), start=1)
        expected += [
            (schema, "responses", name, pos, n_rows, n) for pos, (name, n) in columns
        ]
        assert_matches_sql(
            spark.table(f"{schema}.responses"), data_dir, f"FROM {table}"
        )
    assert [row[:6] for row in actual] == sort_rows(expected)
    assert all(row[6] and row[7] for row in actual)
