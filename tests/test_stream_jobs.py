"""Tests for the built-in streaming jobs against the edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tablekeep.jobs import streams, streams_sql
from tests.support import assert_matches_sql

SOURCES = {
    streams.stream_load: "response_feed",
    streams.stream_layered_load: "response_feed",
    streams.stream_deduplicate: "response_feed",
    streams.stream_checks: "response_feed",
    streams.stream_window_metrics: "response_feed",
    streams.stream_ingest_csv: "csv_lines",
}


@pytest.fixture(scope="module")
def results(spark, awkward_dir, tmp_path_factory):
    """Run the jobs concurrently, each on two micro-batches with shared keys and duplicate rows."""
    stream_sources = {}
    for table in set(SOURCES.values()):
        input_dir = tmp_path_factory.mktemp(table)
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        for part in range(2):
            pq.write_table(
                rows.take(list(range(part, len(rows), 2))),
                input_dir / f"{part}.parquet",
            )
        stream_sources[table] = streams.Inbox(str(input_dir), files_per_batch=1)
    with ThreadPoolExecutor(3) as pool:
        return {
            job: pool.submit(job, spark, awkward_dir, stream_sources[t])
            for job, t in SOURCES.items()
        }


@pytest.mark.parametrize("job", SOURCES)
def test_stream_job_matches_reference_sql(results, awkward_dir, job):
    assert_matches_sql(
        results[job].result(), awkward_dir, getattr(streams_sql, job.__name__.upper())
    )
