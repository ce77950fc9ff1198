"""Detect anomalies in daily metrics against a rolling baseline.

These functions operate on one row per group and day, so the number of days bounds the group size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.functions.statistics import exceeds_z_score, with_moments
from tablekeep.functions.times import is_weekend
from tablekeep.operators.calendar import daily_volume

_ANOMALY_SCHEMA = "baseline_mean: double, baseline_stddev: double, is_anomaly: boolean"


@dataclass(frozen=True)
class AnomalyRule:
    """Flag values more than `z` standard deviations from the baseline mean.

    The baseline holds up to `lookback` preceding values. With fewer than `min_history` values,
    nothing is flagged. If the baseline is constant, any different value is flagged.
    """

    lookback: int = 14
    z: float = 3.0
    min_history: int = 7

    def verdict(self, value: Column, baseline: Column) -> Column:
        """Compute `baseline_mean`, `baseline_stddev` and `is_anomaly` from a baseline array."""

        def evaluate(n: Column, mean: Column, stddev: Column) -> Column:
            has_history = n >= self.min_history
            is_anomaly = (
                has_history & exceeds_z_score(value, mean, stddev, self.z)
            ).eqNullSafe(True)
            fields = F.struct(
                F.when(has_history, mean), F.when(has_history, stddev), is_anomaly
            )
            return fields.cast(f"struct<{_ANOMALY_SCHEMA}>")

        value_counts = F.transform(
            baseline, lambda v: F.struct(v.alias("value"), F.lit(1).alias("n"))
        )
        return with_moments(value_counts, evaluate)


def detect_metric_anomalies(
    series: DataFrame,
    by: Sequence[str],
    value_col: str,
    rule: AnomalyRule = AnomalyRule(),
) -> DataFrame:
    """Evaluate each `day` against its group's preceding rows, ignoring nulls in the baseline."""
    lookback_window = (
        Window.partitionBy(*by).orderBy("day").rowsBetween(-rule.lookback, -1)
    )
    with_baseline = series.withColumn(
        "_baseline", F.collect_list(value_col).over(lookback_window)
    )
    verdict = rule.verdict(F.col(value_col), F.col("_baseline"))
    return with_baseline.select(*series.columns, F.inline(F.array(verdict)))


def detect_volume_anomalies(
    df: DataFrame, ts_col: str, by: Sequence[str], rule: AnomalyRule = AnomalyRule()
) -> DataFrame:
    """Detect anomalies in each group's daily row count, including days with no rows.

    Weekdays and weekends use separate baselines.
    """
    volume = daily_volume(df, ts_col, by).rows.withColumn(
        "_is_weekend", is_weekend("day")
    )
    return detect_metric_anomalies(volume, [*by, "_is_weekend"], "n_rows", rule).drop(
        "_is_weekend"
    )


def detect_clean_baseline_anomalies(
    series: DataFrame,
    by: Sequence[str],
    value_col: str,
    rule: AnomalyRule = AnomalyRule(),
) -> DataFrame:
    """Like `detect_metric_anomalies`, but exclude flagged days from later baselines.

    This prevents one incident from masking the next. Each verdict depends on the previous ones,
    which a window frame cannot express, so each group's days are aggregated sequentially. Null
    values are dropped.
    """

    def make_state(baseline: Column, results: Column) -> Column:
        return F.struct(baseline.alias("baseline"), results.alias("judged"))

    def evaluate_day(acc: Column, current: Column) -> Column:
        baseline = acc["baseline"]
        verdict = rule.verdict(current["value"], baseline)
        new_baseline = F.slice(
            F.concat(F.array(current["value"]), baseline), 1, rule.lookback
        )
        results = F.concat(acc["judged"], F.array(verdict))
        return make_state(
            F.when(verdict["is_anomaly"], baseline).otherwise(new_baseline), results
        )

    day = F.struct("day", F.col(value_col).cast("double").alias("value"))
    non_null = series.where(F.col(value_col).isNotNull())
    groups = non_null.groupBy(*by).agg(F.sort_array(F.collect_list(day)).alias("_days"))
    initial_state = make_state(
        F.array().cast("array<double>"),
        F.array().cast(f"array<struct<{_ANOMALY_SCHEMA}>>"),
    )
    verdicts = F.aggregate(
        "_days", initial_state, evaluate_day, lambda acc: acc["judged"]
    )
    days = groups.select(
        *by, F.inline(F.arrays_zip("_days", verdicts)).alias("_day", "_verdict")
    )
    return days.select(
        *by, "_day.day", F.col("_day.value").alias(value_col), "_verdict.*"
    )
