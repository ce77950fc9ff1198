"""Tests for delta logs, downstream propagation and SCD Type 2 history from full snapshots."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tablekeep import (
    BY_CLOSING_DATE,
    LoadSpec,
    LoggedLayer,
    Run,
    hand_off,
    load_keeping_delta,
    load_snapshot,
)
from tests.support import collect_sorted_rows

SCHEMA = "id int, status string"
SPEC = LoadSpec(["id"], ["status"])


def make_run(day: int) -> Run:
    return Run(job_id=f"day_{day}", run_ts=datetime(2024, 1, day))


def stop(*_):
    raise RuntimeError("stopped")


@pytest.mark.parametrize("layout", ["table", "dated_table"])
def test_deltas_propagate_exactly_once_despite_failures_and_retries(
    frame, warehouse, monkeypatch, layout
):
    upstream, downstream = (
        LoggedLayer(
            getattr(warehouse, layout)(f"{s}.t"), SPEC, warehouse.log(f"{s}.deltas")
        )
        for s in ("psa", "dwh")
    )
    assert hand_off(upstream.deltas, downstream, make_run(1)) is None
    load_keeping_delta(frame(SCHEMA, [(1, "open"), (2, "open")]), upstream, make_run(1))
    assert hand_off(upstream.deltas, downstream, make_run(1)).n_inserted == 2

    closed_df = frame(SCHEMA, [(1, "closed"), (2, "closed")])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(upstream.table, "publish", stop)
        load_keeping_delta(closed_df, upstream, make_run(2))
    load_keeping_delta(frame(SCHEMA, [(1, "open")]), upstream, make_run(3))
    writes_before = upstream.table.writes()
    assert load_keeping_delta(closed_df, upstream, make_run(2)) is None
    assert not load_keeping_delta(
        frame(SCHEMA, [(1, "open")]), upstream, make_run(4)
    ).n_written
    assert (upstream.table.writes(), upstream.deltas.read().count()) == (
        writes_before,
        5,
    )

    assert hand_off(upstream.deltas, downstream, make_run(5)).n_source_rows == 3
    assert hand_off(upstream.deltas, downstream, make_run(6)) is None
    assert collect_sorted_rows(
        downstream.deltas.read().where("job_id = 'day_5'"), "id", "change_type"
    ) == [(2, "update")]
    for layer in (upstream, downstream):
        assert collect_sorted_rows(layer.table.read(), "id", "status") == [
            (1, "open"),
            (2, "closed"),
        ]


def test_snapshots_open_and_close_scd2_versions(frame, warehouse):
    history = warehouse.dated_table("s.history", dating=BY_CLOSING_DATE)
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    snapshots = [
        [(1, None), (2, "a"), (None, "a")],
        [(1, ""), (None, "a")],
        [(1, ""), (2, "a")],
    ]

    def apply_snapshot(index: int) -> int:
        return load_snapshot(
            frame(SCHEMA, snapshots[index]), days[index], history, SPEC
        )

    assert [apply_snapshot(0), apply_snapshot(1)] == [3, 3]
    earlier_files = set(history.read().inputFiles())
    assert [apply_snapshot(2), apply_snapshot(2), len(history.writes())] == [2, 0, 3]
    retained_files = earlier_files & set(history.read().inputFiles())
    assert {Path(file).parent.name for file in retained_files} == {
        "closed_on=2024-01-02"
    }
    with pytest.raises(ValueError, match="or later"):
        apply_snapshot(1)
    assert collect_sorted_rows(
        history.read(), "id", "version_no", "valid_from", "valid_to", "end_reason"
    ) == [
        (1, 1, days[0], days[1], "changed"),
        (1, 2, days[1], None, None),
        (2, 1, days[0], days[1], "vanished"),
        (2, 2, days[2], None, None),
        (None, 1, days[0], days[2], "vanished"),
    ]
