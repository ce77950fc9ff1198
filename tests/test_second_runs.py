"""Tests for rerunning the built-in jobs against a warehouse that already contains their tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tablekeep import Run, Warehouse, monitoring_log, run_checks
from tablekeep.jobs import (
    auditing,
    ingestion,
    layers,
    loading,
    loading_sql,
    monitoring,
    quality,
)
from tablekeep.jobs.service import KEY_COLUMNS, Service
from tablekeep.operators.learning import range_checks
from tablekeep.spec import KEY_HASH, TECHNICAL_COLUMNS
from tests.support import assert_matches_sql, collect_sorted_rows

# Rerunning these jobs leaves every table unchanged.
IDEMPOTENT_JOBS = [
    loading.full_load,
    loading.incremental_load,
    loading.full_refresh,
    loading.load_summary,
    loading.incremental_load_new_column,
    loading.incremental_load_untracked_columns,
    loading.incremental_load_partitioned,
    loading.partitioned_source_load,
    loading.quarantine_load,
    loading.merge_upsert,
    loading.backfill,
    loading.scheduled_runs_catch_up,
    loading.repair_load,
    loading.withdraw_delivery,
    layers.layered_load,
    layers.delta_handoff_load,
    layers.source_system_load,
    layers.snapshot_load,
    ingestion.ingest_json_deliveries,
    ingestion.csv_to_table_load,
    auditing.change_history,
    auditing.missed_rows,
    quality.learned_column_rules,
    monitoring.metrics_store_refresh,
    monitoring.monitor_source,
]
# These jobs process several intervals, so a rerun updates the audit columns of keys that change
# between intervals.
REPROCESSING_JOBS = [
    loading.reprocess_interval,
    layers.load_test_promote,
    layers.incremental_load_unfiltered,
    layers.warehouse_enriched_load,
    layers.summary_table_merge,
    ingestion.json_answers_load,
]


@pytest.fixture(scope="module")
def states(request, spark, awkward_dir, tmp_path_factory):
    """Snapshot the tables after each of two runs. Jobs run concurrently in isolated warehouses."""

    def get_isolated_warehouse(service: Service) -> Warehouse:
        job_dir = Path(service.data_dir).parent
        return Warehouse(spark, str(job_dir / "tables"), f"{job_dir.name}_", buckets=2)

    def run_twice(job, job_dir: Path) -> list[dict]:
        (job_dir / "data").symlink_to(awkward_dir)
        ignored_cols = TECHNICAL_COLUMNS if job in REPROCESSING_JOBS else ()
        snapshots = []
        for _ in range(2):
            job(spark, str(job_dir / "data"))
            table_names = [
                f"{job_dir.name}_{t.parent.name}.{t.name}"
                for t in job_dir.glob("tables/*/*")
            ]
            snapshots.append(
                {
                    name: collect_sorted_rows(spark.table(name).drop(*ignored_cols))
                    for name in table_names
                }
            )
        return snapshots

    tests = [test for test in request.session.items if "states" in test.fixturenames]
    jobs = [test.callspec.params["job"] for test in tests]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Service, "warehouse", property(get_isolated_warehouse))
        with ThreadPoolExecutor(6) as pool:
            return {
                job: pool.submit(run_twice, job, tmp_path_factory.mktemp("job"))
                for job in jobs
            }


@pytest.mark.parametrize("job", [*IDEMPOTENT_JOBS, *REPROCESSING_JOBS])
def test_job_rerun_leaves_tables_unchanged(states, job):
    first_snapshot, second_snapshot = states[job].result()
    assert first_snapshot and second_snapshot == first_snapshot


def test_backfill_rebuilds_table_loaded_by_another_job(
    spark, lasting_warehouse, awkward_dir
):
    loading.incremental_load(spark, awkward_dir)
    assert_matches_sql(
        loading.backfill(spark, awkward_dir), awkward_dir, loading_sql.BACKFILL
    )


def test_upsert_preserves_key_hashes_and_bucketing(
    spark, lasting_warehouse, awkward_dir
):
    columns = loading.incremental_load(spark, awkward_dir).columns
    loading.merge_upsert(spark, awkward_dir)
    table = lasting_warehouse.table("psa_survey.responses")
    assert (table.read().columns, table.hashed_key()) == (columns, list(KEY_COLUMNS))
    assert [c.name for c in spark.catalog.listColumns(table.name) if c.isBucket] == [
        KEY_HASH
    ]


def test_partitioned_load_rerun_reports_no_changes(
    spark, lasting_warehouse, awkward_dir
):
    n_touched = [
        loading.incremental_load_partitioned(spark, awkward_dir)
        .where("touched")
        .count()
        for _ in range(2)
    ]
    assert n_touched[0] > n_touched[1] == 0


def test_relearned_ranges_check_each_row_once(spark, lasting_warehouse, awkward_dir):
    for cutoff_date in ("2024-01-15", "2024-02-01"):
        quality.learned_column_rules(spark, awkward_dir, cutoff_date)
    feed_df = Service(spark, awkward_dir).feed
    results_log = monitoring_log(lasting_warehouse, "results")
    checks = range_checks(
        spark.table("monitoring.learned_ranges"), ["tenant"], ["amount"]
    )
    assert collect_sorted_rows(
        run_checks(feed_df, "feed", checks, Run(), results_log), "n_rows"
    ) == [(feed_df.count(),)]


def test_state_as_of_reads_persisted_history(spark, lasting_warehouse, awkward_dir):
    assert collect_sorted_rows(
        auditing.state_as_of(spark, awkward_dir)
    ) == collect_sorted_rows(auditing.state_as_of(spark, ""))
    assert len(lasting_warehouse.table("psa_survey.response_history").writes()) == 1
