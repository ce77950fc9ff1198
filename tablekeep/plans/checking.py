"""Run data quality checks and gate loads on their results."""

import functools
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.operators.checks import (
    FAILED_CHECKS,
    Check,
    count_failures,
    flag_failures,
    with_status,
)
from tablekeep.operators.merge import filter_incremental_source
from tablekeep.plans.layers import Layer, filter_by_run_interval
from tablekeep.plans.loading import LoadCounts, load_table
from tablekeep.plans.records import record
from tablekeep.sources.logs import LogTable
from tablekeep.sources.readers import Source, scan_source
from tablekeep.sources.scratch import materialize
from tablekeep.sources.tables import Table
from tablekeep.spec import LoadSpec, Run

# SQLSTATE classes for data exceptions, syntax or name errors, and errors raised explicitly in SQL.
_RULE_ERROR_SQLSTATE_CLASSES = ("22", "42", "P0")


def run_checks(
    source: Source,
    table_name: str,
    checks: Sequence[Check],
    run: Run,
    results: LogTable,
    tolerated_percent: float | None = None,
) -> DataFrame:
    """Evaluate `checks`, append one row per check to `results`, and return those rows.

    Failed checks are recorded without raising. A check that cannot be evaluated, such as a rule
    that divides by zero, does not raise either: it gets the status 'error' and null counts, and its
    `error_message` is stored in `results`.
    """
    source_df = scan_source(results.spark, source)
    suite_id = ",".join(check.name for check in checks)

    def record_results(counts_df: DataFrame) -> DataFrame:
        results_df = with_status(counts_df, tolerated_percent).select(
            F.lit(run.job_id).alias("job_id"), "*"
        )
        return record(results, results_df, table_name, run, part=suite_id).drop(
            "error_message"
        )

    try:
        return record_results(count_failures(source_df, checks))
    except PySparkException as error:
        if not _is_rule_error(error):
            raise
    return record_results(
        functools.reduce(
            DataFrame.unionByName, [_run_single_check(source_df, c) for c in checks]
        )
    )


def load_with_quarantine(
    source: Source,
    target: Table,
    spec: LoadSpec,
    checks: Sequence[Check],
    run: Run,
    quarantine: LogTable,
    record_key_cols: Sequence[str],
) -> LoadCounts:
    """Load only rows that pass all `checks`, so an invalid version never overwrites a valid one.

    Rejected rows go to `quarantine` with the job ID and their failed checks. They are deduplicated
    on `record_key_cols`, so a job quarantines each source row once despite redeliveries or reruns.
    """
    source_df = scan_source(target.spark, source, spec.columns)
    if target.exists():
        source_df = filter_incremental_source(source_df, spec, run)
    flagged_df = flag_failures(source_df, checks)
    is_valid = F.size(FAILED_CHECKS) == 0
    rejected_df = flagged_df.where(~is_valid).dropDuplicates(list(record_key_cols))
    quarantine.append_unseen(
        rejected_df.withColumn("job_id", F.lit(run.job_id)),
        [*record_key_cols, "job_id"],
    )
    return load_table(flagged_df.where(is_valid), target, spec, run)


def load_test_promote(
    source: Source,
    tested: Layer,
    guarded: Layer,
    checks: Sequence[Check],
    run: Run,
    results: LogTable,
    run_log: LogTable,
    tolerated_percent: float = 0,
) -> DataFrame:
    """Load `tested`, then promote the written rows to `guarded` unless a check has status 'error'.

    Failures never roll back the first write, so the rows can be inspected in place. Rows are
    selected by run interval, so a retry with a different job ID also validates and promotes them.
    Returns the check results with a `promoted` column.
    """
    load_table(source, tested.table, tested.spec, run, run_log=run_log)
    pending_df = _get_rows_pending_promotion(tested, guarded, run)
    results_df = run_checks(
        pending_df, tested.table.name, checks, run, results, tolerated_percent
    )
    should_promote = results_df.where(F.col("status") == "error").isEmpty()
    if should_promote:
        load_table(pending_df, guarded.table, guarded.spec, run, run_log=run_log)
    return results_df.withColumn("promoted", F.lit(should_promote))


def _get_rows_pending_promotion(tested: Layer, guarded: Layer, run: Run) -> DataFrame:
    """Return the rows written for the run interval, excluding those promoted by another job."""
    written_df = filter_by_run_interval(tested.table.read(), run)
    if not guarded.table.exists():
        return written_df
    version_key = F.struct(*guarded.spec.key_cols, "job_id", "loaded_at")
    promoted_df = filter_by_run_interval(guarded.table.read(), run).where(
        F.col("job_id") != run.job_id
    )
    return written_df.join(
        promoted_df.select(version_key.alias("_seen")),
        version_key == F.col("_seen"),
        "anti",
    )


def _run_single_check(df: DataFrame, check: Check) -> DataFrame:
    try:
        counts_df, message = materialize(count_failures(df, [check])), None
    except PySparkException as error:
        if not _is_rule_error(error):
            raise
        null_counts = [
            F.lit(None).cast("long").alias(name) for name in ("n_rows", "n_failed")
        ]
        single_row_df = df.sparkSession.range(1, numPartitions=1)
        counts_df = single_row_df.select(
            F.lit(check.name).alias("check_name"), *null_counts
        )
        message = str(error).strip().partition("\n")[0]
    return counts_df.withColumn("error_message", F.lit(message).cast("string"))


def _is_rule_error(error: PySparkException) -> bool:
    return (error.getSqlState() or "").startswith(_RULE_ERROR_SQLSTATE_CLASSES)
