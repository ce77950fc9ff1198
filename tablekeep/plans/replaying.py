"""Backfill missed runs and roll back bad batches."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablekeep.functions.times import day_of
from tablekeep.operators.columns import add_key_hash
from tablekeep.operators.joins import lookup
from tablekeep.operators.merge import DELETE
from tablekeep.operators.replay import STEP, daily_runs, stage_runs
from tablekeep.operators.schedule import assign_runs, refused_runs, scheduled_runs
from tablekeep.operators.versions import get_latest_per_key
from tablekeep.plans.loading import (
    LoadCounts,
    apply_delta,
    find_delta,
    load_table,
    stage_and_write,
    read_with_key_hashes,
)
from tablekeep.sources.logs import LogTable
from tablekeep.sources.readers import Source, scan_source
from tablekeep.sources.scratch import CheckpointScope, temporarily
from tablekeep.sources.tables import Table
from tablekeep.spec import CHANGE_TYPE, KEY_HASH, LoadSpec, Run, parse_bound


def backfill(
    changelog: Source,
    target: Table,
    spec: LoadSpec,
    ts_col: str,
    start: str | date | None = None,
    end: str | date | None = None,
    *,
    job_id: str = "backfill",
    actor: str = "tablekeep",
    run_hour: int = 24,
    full_refresh: bool = False,
) -> LoadCounts:
    """Backfill the date range [start, end) from a change log, simulating one run per day.

    Each run reads the rows whose `ts_col` falls on its day, and is timestamped `run_hour` hours
    after the day begins. An omitted bound is unbounded. Counts are per key across all days.
    """
    df = scan_source(target.spark, changelog, spec.columns).where(
        F.col(ts_col).isNotNull()
    )
    if start is not None:
        df = df.where(F.col(ts_col) >= F.lit(parse_bound(start)))
    if end is not None:
        df = df.where(F.col(ts_col) < F.lit(parse_bound(end)))
    stage = partial(stage_runs, run_of_step=daily_runs(job_id, actor, run_hour))
    return stage_and_write(
        df.withColumn(STEP, day_of(ts_col)), stage, target, spec, full_refresh
    )


def catch_up(
    source: Source,
    runs: Source,
    target: Table,
    spec: LoadSpec,
    arrival_col: str,
    rejected_runs_log: LogTable,
) -> LoadCounts:
    """Replay a backlog of scheduled runs as if each had run on time; see `operators.schedule`.

    Runs with invalid date bounds are logged to `rejected_runs_log` and skipped. The target is
    written once, so an interrupted job leaves it unchanged.
    """
    if not spec.ts_cols:
        raise ValueError(
            "scheduled runs select rows by time, so the load needs ts_cols"
        )
    backlog_df = scan_source(target.spark, runs)
    rejected_df = refused_runs(backlog_df).withColumn("table_name", F.lit(target.name))
    rejected_runs_log.append_unseen(rejected_df, ["run_no", "table_name"])
    source_df = scan_source(target.spark, source, spec.columns)
    assigned_df = assign_runs(source_df, backlog_df, spec.ts_cols, arrival_col)
    stage = partial(stage_runs, run_of_step=scheduled_runs(backlog_df))
    return stage_and_write(assigned_df, stage, target, spec)


def repair(
    source: Source, missed_rows: Source, target: Table, spec: LoadSpec, run: Run
) -> LoadCounts:
    """Upsert the latest version from the full `source` for each key in `missed_rows`.

    Loading the missed rows directly could overwrite newer versions that were already loaded.
    """
    keys_df = scan_source(target.spark, missed_rows).select(*spec.key_cols).distinct()
    source_df = scan_source(target.spark, source, spec.columns)
    with temporarily(keys_df) as affected_keys_df:
        versions_df = lookup(source_df, affected_keys_df, spec.key_cols, "left_semi")
        return load_table(versions_df, target, replace(spec, ts_cols=()), run)


def withdraw(
    source: Source, batch_filter: Column, target: Table, spec: LoadSpec, run: Run
) -> int:
    """Roll back the source rows matching `batch_filter`, and return the number of keys changed.

    Each affected key in `target` is restored to its latest remaining version, or deleted if none
    remains. If that version is already stored, its audit columns are preserved, as are those of
    unaffected keys. The source is not modified, so `batch_filter` must also match previously
    withdrawn rows. Repeating the rollback is a no-op.
    """
    if not spec.order_by:
        raise ValueError("restoring a key's newest other version needs an order")
    spec = replace(spec, ts_cols=(), newer_only=False)
    source_df = scan_source(target.spark, source, spec.columns)
    is_withdrawn = batch_filter.eqNullSafe(True)
    with CheckpointScope() as checkpoints:
        affected_keys_df = checkpoints.write(
            source_df.where(is_withdrawn).select(*spec.key_cols).distinct()
        )
        remaining_df = lookup(
            source_df.where(~is_withdrawn), affected_keys_df, spec.key_cols, "left_semi"
        )
        restored_df = checkpoints.write(
            get_latest_per_key(remaining_df, spec.key_cols, spec.order_by)
        )
        deleted_keys_df = add_key_hash(
            affected_keys_df.subtract(restored_df.select(*spec.key_cols)), spec
        )
        removed_df = read_with_key_hashes(target, spec).join(
            deleted_keys_df.select(KEY_HASH), KEY_HASH, "left_semi"
        )
        with find_delta(restored_df, target, spec, run) as delta:
            deletes_df = removed_df.withColumn(CHANGE_TYPE, F.lit(DELETE))
            changes_df, metrics = checkpoints.write_with(
                delta.rows.unionByName(deletes_df, allowMissingColumns=True),
                n=F.count("*"),
            )
        if metrics["n"]:
            apply_delta(changes_df, target, spec)
    return metrics["n"]
