"""Fit data quality expectations for row volumes and value ranges from historical data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.functions.quoting import identifier
from tablekeep.functions.times import is_weekend
from tablekeep.operators.checks import MatchCheck
from tablekeep.operators.joins import join_on
from tablekeep.operators.sketches import approx_quantiles


def fit_volume_model(
    volume: DataFrame,
    by: Sequence[str],
    until: date,
    half_life_days: float = 7,
    error_days: int = 28,
    coverage: float = 0.92,
) -> DataFrame:
    """Fit each group's expected row count and bounds from `calendar.daily_volume` before `until`.

    Returns one row per group and `is_weekend`. Weekly seasonality is shared across groups because
    small groups have too few rows to estimate their own; each group scales it by its own level.
    The bounds cover a `coverage` fraction of the group's last `error_days` days, so one or two
    past incidents do not widen them.
    """
    history = volume.where(F.col("day") < F.lit(until))
    daily_totals = history.groupBy("day").agg(F.sum("n_rows").alias("n_rows"))
    medians = daily_totals.agg(
        *[
            F.coalesce(
                F.median(F.when(day_filter, F.col("n_rows"))),
                F.median("n_rows"),
                F.lit(0.0),
            )
            for day_filter in (is_weekend("day"), ~is_weekend("day"))
        ]
    ).first()

    def get_seasonal_baseline(on_weekend: Column) -> Column:
        return F.greatest(
            F.when(on_weekend, medians[0]).otherwise(medians[1]), F.lit(1.0)
        )

    age_days = F.datediff(F.lit(until), "day")
    baseline = get_seasonal_baseline(is_weekend("day"))
    # Count noise grows with the square root of the count, so scale errors to compare across days.
    error = F.abs(F.col("n_rows") - F.col("_level") * baseline) / F.sqrt(baseline)
    error_quantile = F.percentile_approx(
        F.when(age_days <= error_days, error), coverage
    )
    fitted = (
        _with_smoothed_level(history, by, age_days / half_life_days, baseline)
        .groupBy(*by)
        .agg(F.max("_level").alias("_level"), error_quantile.alias("_spread"))
        .withColumn("is_weekend", F.explode(F.lit([False, True])))
    )
    expected = F.col("_level") * get_seasonal_baseline(F.col("is_weekend"))
    margin = F.col("_spread") * F.sqrt(get_seasonal_baseline(F.col("is_weekend")))
    estimates = {
        "expected": expected,
        "lower_bound": F.greatest(expected - margin, F.lit(0.0)),
        "upper_bound": expected + margin,
    }
    return fitted.select(
        *by, "is_weekend", *[F.round(v, 3).alias(n) for n, v in estimates.items()]
    )


def _with_smoothed_level(
    history: DataFrame, by: Sequence[str], half_lives: Column, baseline: Column
) -> DataFrame:
    """Add `_level`, the exponentially weighted ratio of each group's row count to `baseline`.

    Daily counts are capped well above the recent median so that a spike of redelivered rows is
    not mistaken for growth. Each group's first source row is excluded to avoid selection bias:
    its history only starts because of that row, so a one-off typo would appear to recur daily.
    """
    window = Window.partitionBy(*by)
    n_rows = F.col("n_rows")
    recent_median = (
        F.median(F.when(half_lives <= 2, n_rows / baseline)).over(window) * baseline
    )
    is_first_day = F.col("day") == F.min("day").over(window)
    capped_count = F.least(
        n_rows - is_first_day.cast("int"),
        1.5 * recent_median + 3 * F.sqrt(recent_median) + 2,
    )
    weight = F.pow(0.5, half_lives)
    level = F.sum(weight * F.col("_plausible")).over(window) / F.sum(
        weight * baseline
    ).over(window)
    return history.withColumn("_plausible", capped_count).withColumn("_level", level)


def score_volume(volume: DataFrame, model: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flag daily counts outside the bounds from `fit_volume_model`, dropping unmodeled groups."""
    daily_counts = volume.withColumn("is_weekend", is_weekend("day"))
    in_bounds = F.col("n_rows").between(F.col("lower_bound"), F.col("upper_bound"))
    scored = join_on(daily_counts, model, [*by, "is_weekend"]).withColumn(
        "is_anomaly", ~in_bounds
    )
    return scored.drop("is_weekend")


def fit_value_ranges(
    df: DataFrame, by: Sequence[str], cols: Sequence[str], tail: float = 0.005
) -> DataFrame:
    """Fit bounds at the `tail` and `1 - tail` quantiles for each group and `column_name`.

    Uses quantiles rather than min and max because historical data also contains errors.
    """
    numeric_df = df.select(*by, *[F.col(col).cast("double") for col in cols])
    unpivoted = numeric_df.unpivot(list(by), list(cols), "column_name", "value")
    quantiles = {"lower_bound": tail, "upper_bound": 1 - tail}
    ranges = approx_quantiles(unpivoted, [*by, "column_name"], "value", quantiles)
    return ranges.select(
        *by, "column_name", F.col("n_rows").alias("n_train"), *quantiles
    )


def range_checks(
    ranges: DataFrame, by: Sequence[str], cols: Sequence[str]
) -> list[MatchCheck]:
    """Convert the output of `fit_value_ranges` to checks named `<column>_learned_range`."""
    return [
        MatchCheck(
            f"{col}_learned_range",
            by,
            ranges.where(F.col("column_name") == col).select(
                *by, "lower_bound", "upper_bound"
            ),
            f"{identifier(col)} BETWEEN lower_bound AND upper_bound",
        )
        for col in cols
    ]
