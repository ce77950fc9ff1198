"""Assign source rows to scheduled runs and report missed rows and coverage gaps.

Each run has `run_no`, `job_id`, `actor`, `data_interval_start`, `data_interval_end` and `run_ts`.
It covers the days in [start date, end date) and reads only rows that landed by `run_ts`.
Runs are exploded to one row per day so that source rows can be matched with an equi-join on date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.times import parse_bound_date, day_of
from tablekeep.operators.calendar import fill_missing_days
from tablekeep.operators.joins import lookup
from tablekeep.operators.replay import STEP, RunResolver
from tablekeep.sources.scratch import materialize
from tablekeep.spec import run_struct


def refused_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that cannot execute because an interval bound is not a valid date."""
    return runs.where(_interval_start_date().isNull() | _end().isNull())


def explode_run_days(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per `day` in its data interval."""
    days = F.sequence(_interval_start_date(), F.date_sub(_end(), 1))
    return runs.where(_interval_start_date() < _end()).withColumn(
        "day", F.explode(days)
    )


def assign_runs(
    source: DataFrame, runs: DataFrame, ts_cols: Sequence[str], landed_col: str
) -> DataFrame:
    """Return each source row once per run that reads it, with the run's sort key in `STEP`."""
    run_days = materialize(
        explode_run_days(runs).select(
            F.col("day").alias("_day"),
            _interval_start_date().alias("_first_day"),
            _step(),
        )
    )
    days = F.sort_array(F.array(*map(day_of, ts_cols)))
    exploded = source.select(
        "*", days.alias("_days"), F.posexplode(days).alias("_position", "_day")
    )
    # If a run covers several of a row's dates, match only the earliest to avoid duplicates.
    previous_date = F.get("_days", F.col("_position") - 1)
    is_earliest = previous_date.isNull() | (previous_date < F.col("_first_day"))
    matched = lookup(exploded, run_days, ["_day"], "inner")
    assigned = matched.where(is_earliest & (F.col(landed_col) <= F.col(STEP)["run_ts"]))
    return assigned.select(*source.columns, STEP)


def scheduled_runs(runs: DataFrame) -> RunResolver:
    """Return a resolver that maps each step from `assign_runs` to its run."""
    fields = ("run_ts", "data_interval_start", "data_interval_end", "job_id", "actor")
    by_step = runs.select(_step(), run_struct(*map(F.col, fields)))
    return lambda df, step_col, run_col: lookup(
        df, by_step.toDF(step_col, run_col), [step_col]
    )


def find_missed_rows(
    source: DataFrame, runs: DataFrame, ts_cols: Sequence[str], landed_col: str
) -> DataFrame:
    """Return the source rows that no run reads, with a `reason` column.

    The reason is 'no_timestamp' if all `ts_cols` are null, 'not_covered' if no run covers any of
    their dates, and 'landed_late' if every covering run started before the row arrived.
    """
    last_runs = materialize(explode_run_days(runs).groupBy("day").agg(F.max("run_ts")))
    rows = source
    for ts_col in ts_cols:
        by_day = last_runs.toDF("_day", f"_last_run_{ts_col}")
        days = source.select(day_of(ts_col).alias("_day"))
        rows = lookup(
            rows.withColumn("_day", day_of(ts_col)), by_day, ["_day"], keys_like=days
        )
    last_run_ts = F.array_max(F.array(*[f"_last_run_{ts_col}" for ts_col in ts_cols]))
    reason = (
        F.when(F.coalesce(*ts_cols).isNull(), "no_timestamp")
        .when(last_run_ts.isNull(), "not_covered")
        .when(last_run_ts < F.col(landed_col), "landed_late")
    )
    return rows.select(*source.columns, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def schedule_coverage(
    source: DataFrame, runs: DataFrame, ts_col: str, landed_col: str
) -> DataFrame:
    """Count runs, source rows and pending rows per day, from the first covered day to the last."""
    per_day = explode_run_days(runs).groupBy("day")
    schedule = per_day.agg(
        F.count("*").alias("n_runs"), F.max("run_ts").alias("last_run_ts")
    )
    calendar = materialize(fill_missing_days(schedule))
    rows = source.select(day_of(ts_col).alias("day"), landed_col)
    is_pending = F.coalesce(F.col(landed_col) > F.col("last_run_ts"), F.lit(True))
    volume = (
        lookup(rows, calendar, ["day"], "inner")
        .groupBy("day")
        .agg(F.count("*").alias("n_rows"), F.count_if(is_pending).alias("n_pending"))
    )
    n_runs = F.col("n_runs")
    coverage = F.when(n_runs == 0, "gap").when(n_runs == 1, "once").otherwise("overlap")
    daily_stats = calendar.join(volume, "day", "left").fillna(0)
    return daily_stats.select(
        "day",
        "n_runs",
        coverage.alias("coverage"),
        "last_run_ts",
        "n_rows",
        "n_pending",
    )


def _step() -> Column:
    return F.struct("run_ts", "run_no").alias(STEP)


def _interval_start_date() -> Column:
    return parse_bound_date(F.col("data_interval_start"))


def _end() -> Column:
    return parse_bound_date(F.col("data_interval_end"))
