"""Aggregates and comparisons that are robust to floating-point rounding error."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from tablekeep.functions.schemas import get_column_type

# Counts often lie exactly three standard deviations from their mean. This tolerance, far above
# double rounding error and far below any real difference, keeps such ties within the threshold.
_TIE_MARGIN = 1e-11

COUNT_METRICS = ("row_count", "distinct_count")


def statistic(df: DataFrame, name: str, col: str) -> Column:
    """Return the named aggregate of `col` as a double, for use in metrics and group checks.

    All aggregates except `row_count` and `null_rate` ignore nulls.
    """
    aggregates = {
        "row_count": lambda: F.count("*"),
        "null_rate": lambda: F.try_divide(
            F.count_if(F.col(col).isNull()), F.count("*")
        ),
        "distinct_count": lambda: F.count_distinct(col),
        "min": lambda: F.min(col),
        "max": lambda: F.max(col),
        "sum": lambda: F.sum(col),
        "mean": lambda: exact_mean(df, col),
        "stddev": lambda: F.stddev_samp(col),
    }
    if name not in aggregates:
        raise ValueError(
            f"unknown statistic {name!r}; choose from {sorted(aggregates)}"
        )
    return aggregates[name]().cast("double")


def money_sum(amount: Column | str) -> Column:
    """Sum two-decimal amounts as `decimal(38,2)`, which is wide enough to avoid overflow."""
    return F.sum(
        (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(28,2)")
    )


def exact_mean(df: DataFrame, col: str) -> Column:
    """Return the mean of `col` as a double, or null if it has no non-null values.

    Integers and decimals are summed exactly and divided once, so equal means give the same double
    regardless of row order or count. A constant series therefore stays constant.
    """
    dtype = get_column_type(df, col)
    if isinstance(dtype, FloatType | DoubleType):
        return F.avg(col)
    scale = dtype.scale if isinstance(dtype, DecimalType) else 0
    unscaled_sum = F.sum(F.col(col).cast(DecimalType(38, scale))) * F.lit(10**scale)
    return F.try_divide(unscaled_sum.cast("double"), F.count(col) * float(10**scale))


def exceeds_z_score(
    value: Column, mean: Column, stddev: Column, threshold: float
) -> Column:
    """Return whether `value` is strictly more than `threshold` standard deviations from `mean`."""
    return F.abs(value - mean) > stddev * (threshold * (1 + _TIE_MARGIN))


def with_moments(
    value_counts: Column, result_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Return `result_fn(count, mean, sample_stddev)` for an array of (value, n) structs.

    The moments are computed once with Welford's algorithm, however often `result_fn` uses them.
    Identical values give exactly that value as the mean and a standard deviation of 0. The
    standard deviation of a single observation is null.
    """

    def build_moments(n: Column, mean: Column, sum_sq_dev: Column) -> Column:
        return F.struct(n.alias("n"), mean.alias("mean"), sum_sq_dev.alias("squares"))

    def update_moments(acc: Column, item: Column) -> Column:
        n = acc["n"] + item["n"]
        delta = item["value"].cast("double") - acc["mean"]
        mean_delta = delta * (item["n"] / n)
        return build_moments(
            n, acc["mean"] + mean_delta, acc["squares"] + acc["n"] * delta * mean_delta
        )

    def finalize(acc: Column) -> Column:
        stddev = F.sqrt(F.try_divide(acc["squares"], acc["n"] - 1))
        return result_fn(acc["n"], acc["mean"], stddev)

    return F.aggregate(
        value_counts,
        build_moments(F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0)),
        update_moments,
        finalize,
    )
