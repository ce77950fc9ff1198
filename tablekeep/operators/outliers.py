"""Per-group outlier detection using z-scores.

A value's deviation from the mean is scaled by the group's count: count * value - sum. This is exact
for integers and decimals, so a value exactly at the threshold is kept however large the mean is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.statistics import exceeds_z_score
from tablekeep.operators.joins import lookup
from tablekeep.sources.scratch import CheckpointScope

_STAT_COLS = ("n_values", "n_kept", "lower_limit", "upper_limit", "_total")
_COUNT_TYPE = "decimal(15,0)"


def find_outliers(
    df: DataFrame, id_col: str, by: Sequence[str], col: str, z: float = 3.0
) -> DataFrame:
    """Return records more than `z` standard deviations from their group's mean.

    Duplicate rows are counted once.
    """
    rows = df.select(id_col, *by, col).where(F.col(col).isNotNull())
    with CheckpointScope() as checkpoints:
        counts = checkpoints.write(_count_values(rows.distinct(), by, col))
        stats = checkpoints.result(
            _with_scaled_stddev(
                counts, checkpoints.write(_compute_initial_stats(counts, by)), by
            )
        )
    outliers = lookup(rows, stats, by, "inner").where(_is_outlier(F.col(col), z))
    stddev = (F.col("_spread") / F.col("n_kept")).alias("group_stddev")
    return outliers.select(
        *rows.columns, _mean().alias("group_mean"), stddev
    ).distinct()


def compute_robust_limits(
    df: DataFrame, by: Sequence[str], col: str, z: float = 3.0
) -> DataFrame:
    """Compute each group's inlier range by sigma clipping until no outliers remain.

    Clipping is iterative because an extreme outlier inflates the standard deviation and masks
    smaller ones. Rows are pre-aggregated into value counts. Each iteration runs two aggregations
    over the groups that have not yet converged.
    """
    is_active = F.col("_shrank")
    with CheckpointScope() as checkpoints:
        counts = checkpoints.write(_count_values(df, by, col))
        stats, metrics = checkpoints.write_with(
            _compute_initial_stats(counts, by).withColumn("_shrank", F.lit(True)),
            n_open=F.count("*"),
        )
        while metrics["n_open"]:
            active_stats = checkpoints.write(
                _with_scaled_stddev(counts, stats.where(is_active), by)
            )
            inliers = _filter_inliers(counts, active_stats, by).where(
                ~_is_outlier(F.col("_value"), z)
            )
            clipped = inliers.groupBy(*by, "n_values").agg(
                (F.sum("_n") < F.max("n_kept")).alias("_shrank"), *_inlier_aggregates()
            )
            next_stats, metrics = checkpoints.write_with(
                stats.where(~is_active).unionByName(clipped),
                n_open=F.count_if(is_active),
            )
            checkpoints.release(stats, active_stats)
            stats = next_stats
        return checkpoints.result(stats).select(
            *by, *_STAT_COLS[:-1], _mean().alias("kept_mean")
        )


def _count_values(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    non_null = df.where(F.col(col).isNotNull())
    return non_null.groupBy(*by, F.col(col).alias("_value")).agg(
        F.count("*").alias("_n")
    )


def _compute_initial_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by).agg(F.sum("_n").alias("n_values"), *_inlier_aggregates())


def _inlier_aggregates() -> list[Column]:
    return [
        F.sum("_n").alias("n_kept"),
        F.min("_value").alias("lower_limit"),
        F.max("_value").alias("upper_limit"),
        F.sum(F.col("_value") * F.col("_n").cast(_COUNT_TYPE)).alias("_total"),
    ]


def _filter_inliers(
    counts: DataFrame, stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    is_inlier = F.col("_value").between(F.col("lower_limit"), F.col("upper_limit"))
    return lookup(counts, stats, by, "inner").where(is_inlier)


def _with_scaled_stddev(
    counts: DataFrame, stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add `_spread`, the sample standard deviation times the count (0 for a single value)."""
    sum_of_squares = F.sum(F.col("_n") * F.pow(_scaled_deviation(F.col("_value")), 2))
    scaled_stddev = F.sqrt(sum_of_squares / F.greatest(F.col("n_kept") - 1, F.lit(1)))
    return (
        _filter_inliers(counts, stats, by)
        .groupBy(*by, *_STAT_COLS)
        .agg(scaled_stddev.alias("_spread"))
    )


def _scaled_deviation(value: Column) -> Column:
    return (value * F.col("n_kept").cast(_COUNT_TYPE) - F.col("_total")).cast("double")


def _is_outlier(value: Column, z: float) -> Column:
    return exceeds_z_score(_scaled_deviation(value), F.lit(0.0), F.col("_spread"), z)


def _mean() -> Column:
    return F.col("_total").cast("double") / F.col("n_kept")
