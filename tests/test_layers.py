"""Test multi-table loads and recovery from interrupted runs."""

from dataclasses import replace
from datetime import datetime

import pytest

from tablekeep import (
    Layer,
    LoadSpec,
    Run,
    TableLoad,
    accepted_values,
    layered_load,
    load_source_system,
    load_test_promote,
    load_with_quarantine,
    monitoring_log,
    not_null,
)
from tests.model import SOURCE_SCHEMA, SPEC
from tests.support import collect_sorted_rows

MONDAY_RUN = Run("2024-01-01", "2024-01-02", "monday", run_ts=datetime(2024, 1, 2))
TUESDAY_RUN = Run("2024-01-02", "2024-01-03", "tuesday", run_ts=datetime(2024, 1, 3))
STATUS_ONLY_SPEC = LoadSpec(["id"], ["status"])
CHECKS = [not_null("id"), accepted_values("status", ["open", "closed"])]


@pytest.fixture
def layers(warehouse):
    return [
        Layer(warehouse.table("psa_s.t"), SPEC),
        Layer(warehouse.table("dwh_s.t"), STATUS_ONLY_SPEC),
    ]


def test_retry_after_failure_between_layers_propagates_rows(frame, layers):
    layered_load(
        frame(SOURCE_SCHEMA, [(1, "open", None, 1), (2, "open", None, 1)]),
        layers,
        MONDAY_RUN,
    )
    batch_df = frame(SOURCE_SCHEMA, [(2, "closed", None, 2), (3, "open", None, 1)])
    layered_load(batch_df, layers[:1], TUESDAY_RUN)

    upstream, downstream = layered_load(
        batch_df, layers, replace(TUESDAY_RUN, run_ts=datetime(2024, 1, 4))
    )
    assert (upstream.n_written, downstream.n_source_rows, downstream.n_written) == (
        0,
        2,
        2,
    )
    actual = collect_sorted_rows(layers[1].table.read(), "id", "status")
    assert actual == [(1, "open"), (2, "closed"), (3, "open")]


def test_new_layer_is_backfilled_with_all_rows(frame, layers):
    layered_load(frame(SOURCE_SCHEMA, [(1, "open", None, 1)]), layers[:1], MONDAY_RUN)
    layered_load(frame(SOURCE_SCHEMA, [(2, "open", None, 1)]), layers, TUESDAY_RUN)
    assert collect_sorted_rows(layers[1].table.read(), "id") == [(1,), (2,)]


def test_failed_table_load_is_isolated_and_completes_on_rerun(frame, warehouse):
    source_df = frame(SOURCE_SCHEMA, [(1, "open", None, 1)])
    valid_load = TableLoad(source_df, warehouse.table("psa_s.good"), STATUS_ONLY_SPEC)
    failing_load = TableLoad(
        source_df.union(source_df), warehouse.table("psa_s.bad"), STATUS_ONLY_SPEC
    )
    with pytest.raises(ExceptionGroup, match="psa_s.bad"):
        load_source_system([failing_load, valid_load], MONDAY_RUN)
    initial_writes = valid_load.table.writes()
    assert initial_writes and not failing_load.table.exists()

    counts = load_source_system(
        [replace(failing_load, source=source_df), valid_load], MONDAY_RUN
    )
    assert [count.n_written for count in counts.values()] == [1, 0]
    assert valid_load.table.writes() == initial_writes


def test_invalid_rows_are_quarantined_once_and_never_overwrite_valid_rows(
    frame, warehouse
):
    rows = [(1, "open", None, 1), *[(1, "garbled", None, 2)] * 2, (None, "?", "", 3)]
    table = warehouse.table("psa_s.t")
    quarantine = warehouse.log("stg_s.rejected")
    for run in (MONDAY_RUN, replace(MONDAY_RUN, run_ts=datetime(2024, 2, 1))):
        load_with_quarantine(
            frame(SOURCE_SCHEMA, rows),
            table,
            SPEC,
            CHECKS,
            run,
            quarantine,
            ["version"],
        )
        assert collect_sorted_rows(table.read(), "id", "status", "loaded_at") == [
            (1, "open", MONDAY_RUN.run_ts)
        ]
        assert collect_sorted_rows(
            quarantine.read(), "version", "failed_checks", "job_id"
        ) == [
            (2, ["status_accepted"], "monday"),
            (3, ["id_not_null", "status_accepted"], "monday"),
        ]


def test_check_failures_above_threshold_block_promotion(frame, warehouse, layers):
    results_log = monitoring_log(warehouse, "results")
    run_log = monitoring_log(warehouse, "counts")

    def load_batch(statuses, run):
        df = frame(
            SOURCE_SCHEMA,
            [(id_, status, None, 1) for id_, status in enumerate(statuses)],
        )
        check_results = load_test_promote(
            df, *layers, CHECKS, run, results_log, run_log, tolerated_percent=25
        )
        return collect_sorted_rows(check_results, "status", "promoted")

    assert load_batch(["open", "open", "open", "?"], MONDAY_RUN) == [
        ("pass", True),
        ("warn", True),
    ]
    assert load_batch(["open", "closed", "?", "?"], TUESDAY_RUN) == [
        ("error", False),
        ("pass", False),
    ]
    assert (
        collect_sorted_rows(layers[0].table.read(), "job_id")
        == [("monday",)] * 2 + [("tuesday",)] * 2
    )
    assert collect_sorted_rows(layers[1].table.read(), "job_id") == [("monday",)] * 4
    assert (results_log.read().count(), run_log.read().count()) == (4, 3)


@pytest.mark.parametrize(("status", "promoted"), [("open", True), ("?", False)])
def test_manual_retry_validates_and_promotes_rows_from_interrupted_run(
    frame, warehouse, layers, status, promoted
):
    logs = monitoring_log(warehouse, "results"), monitoring_log(warehouse, "counts")
    df = frame(SOURCE_SCHEMA, [(1, status, None, 1)])
    layered_load(df, layers[:1], MONDAY_RUN)
    check_results = load_test_promote(
        df, *layers, CHECKS, Run(MONDAY_RUN.start, MONDAY_RUN.end), *logs
    )
    assert set(collect_sorted_rows(check_results, "n_rows", "promoted")) == {
        (1, promoted)
    }
    assert layers[1].table.exists() == promoted
