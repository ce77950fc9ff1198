"""Replay consecutive runs in one job, producing the same rows and metadata as one load per run.

The `STEP` column holds a compact value that identifies the run reading each source row and sorts in
execution order. Run metadata is attached only at the end, after deduplicating to one row per key.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.functions.times import at_hour
from tablekeep.operators.columns import stamp_audit_columns, stamp_load_metadata
from tablekeep.operators.merge import (
    HAS_INTERMEDIATE_CHANGE,
    N_SOURCE_ROWS,
    hash_and_deduplicate,
)
from tablekeep.operators.versions import get_latest_per_key
from tablekeep.spec import DATA_HASH, KEY_HASH, LoadSpec, run_struct

STEP = "_step"

# Takes (df, step_col, run_col) and adds each step's `run_struct` as `run_col`.
RunResolver = Callable[[DataFrame, str, str], DataFrame]


def daily_runs(job_id: str, actor: str, run_hour: int = 24) -> RunResolver:
    """Return a resolver for daily steps, each loaded `run_hour` hours after the day starts."""

    def attach_run(df: DataFrame, step_col: str, run_col: str) -> DataFrame:
        day = F.col(step_col)
        bounds = (day.cast("string"), F.date_add(day, 1).cast("string"))
        run = run_struct(at_hour(day, run_hour), *bounds, F.lit(job_id), F.lit(actor))
        return df.withColumn(run_col, run)

    return attach_run


def stage_runs(
    source: DataFrame, spec: LoadSpec, run_of_step: RunResolver
) -> DataFrame:
    """Stage rows from multiple runs, as `merge.stage_batch` does for a single run.

    Each key gets the values and metadata of the last run that changed it, and the creation audit
    columns of the first run that read it. Rows are deduplicated per run first, so the window
    processes at most one row per key and run, however many versions a key has.
    """
    if spec.newer_only or spec.insert_only:
        raise ValueError("newer_only and insert_only columns need one load per run")
    previous_hash = F.lag(DATA_HASH).over(Window.partitionBy(KEY_HASH).orderBy(STEP))
    deduplicated = hash_and_deduplicate(source, spec, per=[STEP])
    last_change = get_latest_per_key(
        deduplicated.withColumn(
            "_changes", ~F.col(DATA_HASH).eqNullSafe(previous_hash)
        ),
        key_cols=[KEY_HASH],
        order_by=["_changes", STEP],
        _first_step=F.min(STEP),
        _n_changes=F.count_if("_changes"),
        _n_read=F.sum(N_SOURCE_ROWS),
    )
    staged = last_change.withColumns(
        {
            HAS_INTERMEDIATE_CHANGE: F.col("_n_changes") > 1,
            N_SOURCE_ROWS: F.col("_n_read"),
        }
    ).drop("_changes", "_n_changes", "_n_read")
    staged = run_of_step(
        run_of_step(staged, STEP, "_last_run"), "_first_step", "_first_run"
    )
    staged = stamp_load_metadata(staged, F.col("_last_run"))
    staged = stamp_audit_columns(
        staged, F.col("_last_run"), created_in=F.col("_first_run")
    )
    return staged.drop(STEP, "_first_step", "_last_run", "_first_run")
