"""Incremental refresh of aggregate tables to handle late-arriving data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.operators.joins import lookup
from tablekeep.plans.loading import LoadCounts, load_table
from tablekeep.sources.scratch import temporarily
from tablekeep.sources.tables import Table
from tablekeep.spec import LoadSpec, Run


def refresh_metrics(
    source_df: DataFrame,
    incoming_df: DataFrame,
    group_cols: Sequence[str],
    metrics: Mapping[str, Column],
    target: Table,
    run: Run,
) -> LoadCounts:
    """Recompute and upsert `n_records` and `metrics` for the groups present in `incoming_df`.

    `source_df` holds all rows to date, including `incoming_df`, and is deduplicated before
    aggregation. Recomputing whole groups keeps distinct counts exact and makes runs idempotent.
    A group is updated only if its record count has grown, so rerunning an old run cannot
    overwrite newer results. `first_job` is the run that inserted the group and `job_id` is the
    last run that added to it.
    """
    spec = LoadSpec(
        key_cols=group_cols,
        tracked_cols=["n_records", *metrics],
        carried_cols=["first_job"],
        insert_only=["first_job"],
        order_by=["n_records"],
        newer_only=True,
    )

    def upsert_metrics(df: DataFrame) -> LoadCounts:
        agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
        metrics_df = (
            df.distinct()
            .groupBy(*group_cols)
            .agg(F.count("*").alias("n_records"), *agg_exprs)
        )
        return load_table(
            metrics_df.withColumn("first_job", F.lit(run.job_id)), target, spec, run
        )

    if not target.exists():
        return upsert_metrics(source_df)
    with temporarily(incoming_df.select(*group_cols).distinct()) as affected_groups_df:
        return upsert_metrics(
            lookup(source_df, affected_groups_df, group_cols, "left_semi")
        )
