"""Tests that replaying multiple runs in one job matches loading each run separately."""

from dataclasses import replace
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tablekeep import Run, backfill, catch_up, load_table, monitoring_log, withdraw
from tests.model import COLUMNS, SOURCE_SCHEMA, SPEC, apply_run
from tests.support import sort_rows, collect_sorted_rows

DAYS = [datetime(2024, 3, day) for day in range(7, 14)]
CHANGELOG_SCHEMA = f"{SOURCE_SCHEMA}, modified timestamp_ntz, created timestamp_ntz, landed timestamp_ntz"


@pytest.fixture(scope="module")
def changelog():
    choice = Random(1).choice
    return [
        (
            choice([None, *range(40)]),
            choice([None, "open", "open"]),
            f"note {version}",
            version,
            choice([None, *DAYS]),
            choice([None, *DAYS]),
            choice(DAYS) + timedelta(hours=choice([0, 2.5, 23.9])),
        )
        for version in range(200)
    ]


def make_daily_run(day: datetime) -> Run:
    end = day + timedelta(days=1)
    return Run(str(day.date()), str(end.date()), "backfill", run_ts=end)


def test_backfill_matches_daily_loads(frame, warehouse, changelog):
    daily_table = warehouse.table("s.daily")
    backfill_table = warehouse.table("s.at_once")
    for day in DAYS[1:5]:
        daily_rows = [row for row in changelog if row[-1].date() == day.date()]
        load_table(
            frame(CHANGELOG_SCHEMA, daily_rows), daily_table, SPEC, make_daily_run(day)
        )
    backfill(
        frame(CHANGELOG_SCHEMA, changelog),
        backfill_table,
        SPEC,
        "landed",
        DAYS[1],
        DAYS[5],
    )
    assert backfill_table.read().columns == daily_table.read().columns
    assert collect_sorted_rows(backfill_table.read()) == collect_sorted_rows(
        daily_table.read()
    )


@pytest.mark.parametrize("layout", ["table", "dated_table"])
def test_backfill_resumes_from_existing_table(frame, warehouse, changelog, layout):
    table = getattr(warehouse, layout)("s.t")
    expected = {}
    backfill(frame(CHANGELOG_SCHEMA, changelog), table, SPEC, "landed", end=DAYS[2])
    backfill(frame(CHANGELOG_SCHEMA, changelog), table, SPEC, "landed", start=DAYS[2])
    assert not backfill(
        frame(CHANGELOG_SCHEMA, changelog), table, SPEC, "landed", start=DAYS[2]
    ).n_written
    assert len(table.writes()) == 2
    for day in DAYS:
        daily_rows = [row for row in changelog if row[-1].date() == day.date()]
        apply_run(expected, daily_rows, make_daily_run(day))
    assert collect_sorted_rows(table.read(), *COLUMNS) == sort_rows(expected.values())


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_catch_up_matches_scheduled_runs_and_is_idempotent(
    frame, warehouse, changelog, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    schedule = [(0, 1, 1), (0, 1, 3), (1, 4, 4), (5, 5, 5), (4, 6, 6), (0, 2, 6)]
    runs = [
        Run(
            DAYS[start].isoformat(),
            DAYS[end].isoformat(),
            f"job_{n}",
            f"actor_{n}",
            DAYS[run_day],
        )
        for n, (start, end, run_day) in enumerate(schedule)
    ]
    expected, n_read = {}, 0
    for run, (start, end, _) in zip(runs, schedule):
        source_rows = [
            r
            for r in changelog
            if r[-1] <= run.run_ts and set(r[4:6]) & set(DAYS[start:end])
        ]
        apply_run(expected, source_rows, run)
        n_read += len(source_rows)

    backlog_df = frame(
        """run_no bigint, data_interval_start string, data_interval_end string, job_id string,
           actor string, run_ts timestamp_ntz""",
        [
            (n, *vars(run).values())
            for n, run in enumerate([*runs, Run(end="2024-03-13")])
        ],
    )
    table = warehouse.table("s.t")
    rejected_runs_log = monitoring_log(warehouse, "refused_runs")
    spec = replace(SPEC, ts_cols=["modified", "created"])
    for _ in range(2):
        counts = catch_up(
            frame(CHANGELOG_SCHEMA, changelog),
            backlog_df,
            table,
            spec,
            "landed",
            rejected_runs_log,
        )
        assert counts.n_source_rows == n_read
        assert collect_sorted_rows(table.read(), *COLUMNS) == sort_rows(
            expected.values()
        )
        assert collect_sorted_rows(rejected_runs_log.read(), "run_no") == [(6,)]


@pytest.mark.parametrize("layout", ["table", "dated_table"])
def test_withdraw_restores_or_deletes_only_affected_keys(frame, warehouse, layout):
    table = getattr(warehouse, layout)("s.t")
    initial_rows = [
        (None, "open", None, 1),
        (None, "lost", "bad", 2),
        (2, "lost", "bad", 1),
        (2, "open", "", 2),
    ]
    source_df = frame(
        SOURCE_SCHEMA, [*initial_rows, (3, "open", None, 1), (4, "lost", "bad", 1)]
    )
    load_table(
        source_df.where("id IS DISTINCT FROM 4"), table, SPEC, make_daily_run(DAYS[0])
    )
    load_table(source_df, table, SPEC, make_daily_run(DAYS[1]))
    is_withdrawn = F.col("note") == "bad"
    run = Run(job_id="withdraw")
    assert [withdraw(source_df, is_withdrawn, table, SPEC, run) for _ in range(2)] == [
        2,
        0,
    ]
    assert len(table.writes()) == 3
    assert collect_sorted_rows(
        table.read(), "id", "status", "job_id", "created_ts"
    ) == [
        (2, "open", "backfill", DAYS[1]),
        (3, "open", "backfill", DAYS[1]),
        (None, "open", "withdraw", DAYS[1]),
    ]
