"""Streaming data quality checks and metrics that count each batch exactly once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekeep.operators.checks import (
    FAILED_CHECKS,
    Check,
    UniqueCheck,
    count_failures,
    flag_failures,
    with_status,
)
from tablekeep.plans.loading import load_table
from tablekeep.session import using_setting
from tablekeep.sources.logs import LogTable
from tablekeep.sources.tables import Table
from tablekeep.spec import LoadSpec, Run
from tablekeep.streaming.arrivals import StreamRun, for_each_batch


@dataclass(frozen=True)
class CheckTables:
    """Output tables for streaming checks: cumulative results, per-batch counts and failed rows."""

    results: Table
    batch_counts: LogTable
    failures: LogTable


def stream_checks(
    stream_df: DataFrame,
    checks: Sequence[Check],
    group_cols: Sequence[str],
    tables: CheckTables,
    stream_config: StreamRun,
) -> StreamingQuery:
    """Validate incoming rows and maintain cumulative results per check and `group_cols`.

    Each batch's counts are appended under its job ID, then summed to produce the totals.
    """
    if any(isinstance(check, UniqueCheck) for check in checks):
        raise ValueError(
            "uniqueness cannot be judged batch by batch; test the stored table"
        )

    def check_batch(batch_df: DataFrame, run: Run) -> None:
        failures_df = flag_failures(batch_df, checks).where(F.size(FAILED_CHECKS) > 0)
        tables.failures.append(
            failures_df.withColumn("job_id", F.lit(run.job_id)), run.job_id
        )
        tables.batch_counts.append(
            count_failures(batch_df, checks, group_cols), run.job_id
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_failed")]
        totals_df = (
            tables.batch_counts.read()
            .groupBy(*group_cols, "check_name")
            .agg(*sum_exprs)
        )
        tables.results.replace(with_status(totals_df))

    return for_each_batch(stream_df, stream_config, check_batch)


def stream_metrics(
    stream_df: DataFrame,
    group_cols: Sequence[str],
    metrics: Mapping[str, Column],
    target: Table,
    stream_config: StreamRun,
    state_partitions: int = 16,
) -> StreamingQuery:
    """Maintain running aggregates in `target`, grouped by `group_cols` (e.g. tenant and hour).

    Spark's state store holds one row per group and emits the new totals for groups updated by a
    batch. Totals rather than deltas are upserted, so replays are idempotent. Size
    `state_partitions` for the number of groups: it is fixed when the stream first starts.
    """
    totals_df = stream_df.groupBy(*group_cols).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    spec = LoadSpec(key_cols=group_cols, tracked_cols=list(metrics))

    def merge_totals(batch_df: DataFrame, run: Run) -> None:
        load_table(batch_df, target, spec, run)

    with using_setting(
        stream_df.sparkSession, "spark.sql.shuffle.partitions", state_partitions
    ):
        return for_each_batch(
            totals_df, stream_config, merge_totals, output_mode="update"
        )
