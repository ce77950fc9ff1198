"""Jobs that load the current responses table."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.functions.statistics import money_sum
from tablekeep.functions.times import day_of, timestamp_literal
from tablekeep.jobs.service import (
    MARCH_1_RUN_TS,
    AMOUNT_RANGE,
    COLUMN_DOCS,
    FIRST_DELIVERY_RUN,
    KEY_COLUMNS,
    KEY_NOT_NULL,
    MAIN_COLUMNS,
    RESPONSES_LOAD_SPEC,
    SOURCE_TIME_COLUMNS,
    STATUS_ACCEPTED,
    VALUE_COLUMNS,
    WEEK_1_RUN,
    WEEK_2_RUN,
    Service,
    get_table_name,
)
from tablekeep.operators import merge
from tablekeep.operators.columns import stamp_audit_columns, stamp_load_metadata
from tablekeep.operators.intervals import with_source_dates
from tablekeep.operators.joins import join_on
from tablekeep.operators.schedule import find_missed_rows
from tablekeep.plans import replaying
from tablekeep.plans.checking import load_with_quarantine
from tablekeep.plans.loading import (
    apply_delta,
    find_delta,
    import_table,
    load_table,
    upsert_table,
)
from tablekeep.sources.catalog import Docs
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import CREATED_DATE
from tablekeep.sources.warehouse import PERSISTENT, RAW, STAGING
from tablekeep.spec import CHANGE_TYPE, KEY_HASH, Run

FIRST_LOAD = Run(actor="loader_a", run_ts=MARCH_1_RUN_TS)
REFRESH = Run("2024-02-29", "2024-03-01", "refresh", "loader_c", MARCH_1_RUN_TS)
FIRST_DAY = Run(
    "2024-01-01", "2024-01-02", "first_day", "dated_loader", datetime(2024, 1, 2, 1)
)
REDO_WEEK_1 = replace(WEEK_1_RUN, job_id="redo_1", run_ts=datetime(2024, 1, 16, 1))
REPAIR = Run(job_id="repair", actor="loader_b", run_ts=datetime(2024, 3, 2, 1))
OVERWRITE = Run(actor="loader_b", run_ts=MARCH_1_RUN_TS)
WITHDRAWAL = replace(REPAIR, job_id="withdraw")
NIGHTLY_RUNS = (
    Run(job_id="first_load", run_ts=datetime(2024, 2, 14, 1)),
    Run("2024-02-14", "2024-02-15", "night_1", run_ts=datetime(2024, 2, 15, 1)),
    Run("2024-02-15", "2024-02-16", "night_2", run_ts=MARCH_1_RUN_TS),
)


def full_load(spark: SparkSession, data_dir: str, run: Run = FIRST_LOAD) -> DataFrame:
    """Run the initial load, building the table from the latest version of every response."""
    service = Service(spark, data_dir)
    responses = service.responses(from_store=False)
    load_table(
        service.path("response_feed"),
        responses,
        replace(RESPONSES_LOAD_SPEC, ts_cols=()),
        run,
    )
    return responses.read()


def incremental_load(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """Merge the responses created or modified in the run's interval into the target table.

    This is the main job. Each row's audit columns identify the runs that created and last
    updated it.
    """
    service = Service(spark, data_dir)
    responses = service.responses()
    load_table(service.feed, responses, RESPONSES_LOAD_SPEC, run)
    return responses.read()


def full_refresh(spark: SparkSession, data_dir: str, run: Run = REFRESH) -> DataFrame:
    """Rebuild the table from the full feed, discarding existing rows and creation audit values."""
    service = Service(spark, data_dir)
    responses = service.responses()
    load_table(service.feed, responses, RESPONSES_LOAD_SPEC, run, full_refresh=True)
    return responses.read()


def load_summary(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """Run an incremental load and log the counts of read, inserted, updated and unchanged rows."""
    service = Service(spark, data_dir)
    run_log = service.monitoring("load_counts")
    counts = load_table(
        service.feed, service.responses(), RESPONSES_LOAD_SPEC, run, run_log=run_log
    )
    return counts.summary(spark, run)


def incremental_load_new_column(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """Add `channel` as a tracked column through schema evolution, without rebuilding the table."""
    service = Service(spark, data_dir)
    responses = service.responses()
    load_table(
        service.feed,
        responses,
        replace(RESPONSES_LOAD_SPEC, tracked_cols=[*VALUE_COLUMNS, "channel"]),
        run,
    )
    return responses.read().select(*MAIN_COLUMNS, "channel")


def incremental_load_untracked_columns(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """Track only status and amount, so redelivered files and edited notes don't trigger updates."""
    service = Service(spark, data_dir)
    responses = service.responses()
    spec = replace(
        RESPONSES_LOAD_SPEC,
        tracked_cols=["status", "amount"],
        carried_cols=["note", "file_name"],
    )
    load_table(service.feed, responses, spec, run)
    return responses.read().select(*MAIN_COLUMNS)


def incremental_load_partitioned(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DAY
) -> DataFrame:
    """Load one day into a table partitioned by creation date, and report the dates rewritten."""
    service = Service(spark, data_dir)
    docs = Docs(
        "The current state of each response, stored by creation date", COLUMN_DOCS
    )
    responses = service.warehouse.dated_table(
        get_table_name(PERSISTENT, "dated_responses"), docs
    )
    if not responses.exists():
        import_table(service.path("response_store"), responses, RESPONSES_LOAD_SPEC)
    change_type = F.col(CHANGE_TYPE)
    created_date = responses.dating.value()
    with find_delta(service.feed, responses, RESPONSES_LOAD_SPEC, run) as delta:
        if delta.counts.n_written:
            apply_delta(delta.rows, responses, RESPONSES_LOAD_SPEC)
        change_counts = materialize(
            delta.rows.groupBy(created_date).agg(
                F.count_if(change_type == merge.INSERT).alias("n_inserted"),
                F.count_if(change_type == merge.UPDATE).alias("n_updated"),
                F.lit(True).alias("touched"),
            )
        )
    by_date = responses.read().groupBy(created_date)
    totals = by_date.agg(
        F.count("*").alias("n_rows"), money_sum("amount").alias("amount_sum")
    )
    unchanged_defaults = {"n_inserted": 0, "n_updated": 0, "touched": False}
    return join_on(totals, change_counts, [CREATED_DATE], "left").fillna(
        unchanged_defaults
    )


def partitioned_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nightly from a growing raw table, pruning partitions that cannot match the interval.

    The raw table is partitioned by the later of a row's created and modified dates. A run can skip
    all partitions before its interval and still find rows that arrived weeks late or were modified
    again after the interval.
    """
    service = Service(spark, data_dir)
    spec = replace(
        RESPONSES_LOAD_SPEC, source_dates={"latest_date": SOURCE_TIME_COLUMNS}
    )
    raw = service.log(
        RAW, "dated_feed", "The feed, by its later date", by=list(spec.source_dates)
    )
    responses = service.table(
        PERSISTENT, "nightly_responses", "Responses as loaded night by night"
    )
    landed_ts = F.col("landed_ts")
    already_ingested = F.lit(False)
    for run in NIGHTLY_RUNS:
        has_landed = landed_ts <= timestamp_literal(run.run_ts)
        new_rows = service.feed.where(has_landed & ~already_ingested)
        raw.append(
            with_source_dates(new_rows, spec.source_dates), f"landed by {run.run_ts}"
        )
        load_table(
            raw.read().where(has_landed),
            responses,
            spec,
            run,
            full_refresh=not run.start,
        )
        already_ingested = has_landed
    return responses.read().select(*MAIN_COLUMNS)


def reprocess_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two weeks, then rerun the first, as when a past run is cleared in the scheduler.

    The last write wins, so the rerun's older values overwrite those of the second week.
    """
    service = Service(spark, data_dir)
    responses = service.responses()
    for run in (WEEK_1_RUN, WEEK_2_RUN, REDO_WEEK_1):
        load_table(service.feed, responses, RESPONSES_LOAD_SPEC, run)
    return responses.read().select(*MAIN_COLUMNS)


def quarantine_load(
    spark: SparkSession, data_dir: str, run: Run = FIRST_DELIVERY_RUN
) -> DataFrame:
    """Validate and load a delivery, quarantining invalid rows so they never replace valid ones."""
    service = Service(spark, data_dir)
    responses = service.responses()
    checks = [KEY_NOT_NULL, STATUS_ACCEPTED, AMOUNT_RANGE, service.survey_known()]
    quarantine = service.log(
        STAGING, "rejected_responses", "Delivered rows that broke a check"
    )
    load_with_quarantine(
        service.feed,
        responses,
        RESPONSES_LOAD_SPEC,
        checks,
        run,
        quarantine,
        ["record_id"],
    )
    return responses.read().select(*MAIN_COLUMNS)


def merge_upsert(spark: SparkSession, data_dir: str, run: Run = OVERWRITE) -> DataFrame:
    """Upsert the latest version of every response, overwriting matched rows even if unchanged."""
    service = Service(spark, data_dir)
    responses = service.responses()
    batch = stamp_audit_columns(
        stamp_load_metadata(service.current_responses([*VALUE_COLUMNS]), run), run
    )
    upsert_table(batch, responses, KEY_COLUMNS)
    audit_cols = ("created_ts", "created_by", "modified_ts", "modified_by")
    return responses.read().select(*KEY_COLUMNS, *VALUE_COLUMNS, *audit_cols)


def backfill(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Rebuild the table in one job, with the rows and audit values of one load per landing day."""
    service = Service(spark, data_dir)
    responses = service.responses(from_store=False)
    rebuild = partial(replaying.backfill, actor="loader_a", full_refresh=True)
    rebuild(service.feed, responses, RESPONSES_LOAD_SPEC, "landed_ts", start, end)
    return responses.read()


def scheduled_runs_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scheduler's backlog, including retries and gaps, as if each run were on time."""
    service = Service(spark, data_dir)
    responses = service.responses()
    rejected_runs_log = service.monitoring("refused_runs")
    runs = service.read("load_runs")
    replaying.catch_up(
        service.feed,
        runs,
        responses,
        RESPONSES_LOAD_SPEC,
        "landed_ts",
        rejected_runs_log,
    )
    return responses.read().drop(KEY_HASH, "loaded_at")


def repair_load(spark: SparkSession, data_dir: str, run: Run = REPAIR) -> DataFrame:
    """Load the latest version of each response that has a version missed by all scheduled runs."""
    service = Service(spark, data_dir)
    responses = service.responses()
    missed_rows = find_missed_rows(
        service.feed, service.read("load_runs"), SOURCE_TIME_COLUMNS, "landed_ts"
    )
    replaying.repair(service.feed, missed_rows, responses, RESPONSES_LOAD_SPEC, run)
    return responses.read().select(*MAIN_COLUMNS)


def withdraw_delivery(
    spark: SparkSession, data_dir: str, day: str = "2024-02-13"
) -> DataFrame:
    """Load the full feed, then roll back the rows that landed on `day` without a full refresh."""
    service = Service(spark, data_dir)
    responses = service.table(
        PERSISTENT, "corrected_responses", "Responses without a bad delivery"
    )
    if not responses.exists():
        load_table(
            service.feed,
            responses,
            RESPONSES_LOAD_SPEC,
            replace(FIRST_LOAD, job_id="first_load"),
        )
    is_withdrawn = day_of("landed_ts") == F.lit(day).cast("date")
    replaying.withdraw(
        service.feed, is_withdrawn, responses, RESPONSES_LOAD_SPEC, WITHDRAWAL
    )
    return responses.read().select(*MAIN_COLUMNS)
