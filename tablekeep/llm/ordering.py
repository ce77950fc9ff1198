"""Compute global running totals and lag values without moving all rows to one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.sources.scratch import CheckpointScope


def with_global_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    scope: CheckpointScope,
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums of `totals`, excluding the current row, and lagged values of `previous`.

    `order_by` must uniquely identify each row. Rows are range-partitioned, and each partition's
    results are adjusted using a summary of the preceding partitions. The summary has one row per
    shuffle partition and is broadcast.
    """
    totals, previous = totals or {}, previous or {}
    partitioned = scope.write(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    summary = partitioned.groupBy("_range").agg(
        *[F.sum(amount).alias(name) for name, amount in totals.items()],
        *[
            F.max_by(value, F.struct(*order_by)).alias(name)
            for name, value in previous.items()
        ],
    )
    summary_window = Window.orderBy("_range")
    local_window = Window.partitionBy("_range").orderBy(*order_by)

    def sum_preceding(amount: Column, window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(amount).over(preceding_rows), F.lit(0))

    carry = F.struct(
        *[sum_preceding(F.col(name), summary_window).alias(name) for name in totals],
        *[F.lag(name).over(summary_window).alias(name) for name in previous],
    )
    local_df = partitioned.withColumns(
        {name: sum_preceding(amount, local_window) for name, amount in totals.items()}
        | {name: F.lag(value).over(local_window) for name, value in previous.items()}
        | {"_is_first": F.row_number().over(local_window) == 1}
    )
    joined = local_df.join(
        F.broadcast(summary.select("_range", carry.alias("_earlier"))), "_range"
    )
    preceding = F.col("_earlier")
    return joined.withColumns(
        {name: F.col(name) + preceding[name] for name in totals}
        | {
            name: F.when(F.col("_is_first"), preceding[name]).otherwise(F.col(name))
            for name in previous
        }
    ).drop("_range", "_earlier", "_is_first")
