"""Root cause analysis that attributes a shift in a daily metric to segments of a table.

Segment selection follows Bhagwan et al., "Adtributor: Revenue Debugging in Advertising Systems",
NSDI 2014: prefer a few segments from one breakdown that account for most of the change and
contribute disproportionately to their size.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.functions.times import day_of
from tablekeep.operators.anomalies import AnomalyRule
from tablekeep.operators.joins import lookup
from tablekeep.operators.ordered import RunningAggregate, in_order
from tablekeep.sources.scratch import materialize, temporarily

_ANOMALY_COLS = ("day", "metric", "metric_value", "baseline_mean")
# Both are in units of excess share (share of shift minus share of rows): the penalty for each
# doubling of the segment count, and the minimum for an explanation to count as localized.
_COMPLEXITY_PENALTY = 0.04
_LOCALIZATION_THRESHOLD = 0.3


def explain_anomalies(
    df: DataFrame,
    ts_col: str,
    dimensions: Sequence[str],
    metrics: Mapping[str, Column | None],
    scored_metrics: DataFrame,
    rule: AnomalyRule = AnomalyRule(),
    target_share: float = 0.67,
) -> DataFrame:
    """Return the segments of `df` that explain most of each anomaly in `scored_metrics`.

    `scored_metrics` is the output of `detect_metric_anomalies`, grouped by `metric` and using
    `rule`. `metrics` maps each metric to the expression it averages, or to None for the row count.
    A segment has values for the columns listed in its `dimensions`; its other dimension columns
    are null. The `contribution` values of all segments in a breakdown sum to the metric's
    deviation from its baseline mean.

    Each breakdown takes as many of its top contributors as needed to reach `target_share` of the
    shift. The breakdown whose `share_of_shift` most exceeds its `share_of_rows` is returned. If
    its `is_localized` is false, the shift is table-wide and no dimension explains it.
    """
    cells = materialize(_aggregate_cells(df, ts_col, dimensions, metrics))
    contributions = _compute_contributions(cells, dimensions, scored_metrics, rule)
    grouping_sets = [
        [*_ANOMALY_COLS, *subset]
        for size in range(1, len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouped_dimensions = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    segments = contributions.groupingSets(
        grouping_sets, *_ANOMALY_COLS, *dimensions
    ).agg(
        grouped_dimensions.alias("dimensions"),
        F.sum("contribution").alias("contribution"),
        F.round(F.greatest(F.sum("_rows_now"), F.sum("_rows_before")), 6).alias(
            "share_of_rows"
        ),
    )
    shift = F.col("metric_value") - F.col("baseline_mean")
    shares = segments.withColumn(
        "share_of_shift", F.round(F.col("contribution") / shift, 6)
    )
    result_cols = ("contribution", "share_of_shift", "share_of_rows", "is_localized")
    best = _select_best_breakdown(shares, dimensions, target_share)
    return best.select(
        *_ANOMALY_COLS, "dimensions", "segment_no", *dimensions, *result_cols
    )


def _aggregate_cells(
    df: DataFrame,
    ts_col: str,
    dimensions: Sequence[str],
    metrics: Mapping[str, Column | None],
) -> DataFrame:
    def aggregate_metric(name: str, value: Column | None) -> Column:
        total, n_values = (
            (F.count("*"), F.lit(None))
            if value is None
            else (F.sum(value), F.count(value))
        )
        return F.struct(
            F.lit(name).alias("metric"),
            total.cast("double").alias("_total"),
            n_values.cast("long").alias("_n_values"),
        )

    grouped = df.groupBy(day_of(ts_col).alias("_day"), *dimensions).agg(
        F.count("*").alias("_n_rows"),
        F.array(*[aggregate_metric(*m) for m in metrics.items()]).alias("_sums"),
    )
    return grouped.select("_day", *dimensions, "_n_rows", F.inline("_sums"))


def _compute_contributions(
    cells: DataFrame,
    dimensions: Sequence[str],
    scored_metrics: DataFrame,
    rule: AnomalyRule,
) -> DataFrame:
    """Compute each cell's contribution on the anomaly day minus its mean over the baseline days."""
    baseline_window = (
        Window.partitionBy("metric").orderBy("day").rowsBetween(-rule.lookback, -1)
    )
    n_days = F.count("metric_value").over(baseline_window)
    anomalies = scored_metrics.withColumn("_n_days", n_days).where("is_anomaly")
    days = F.explode(F.sequence(F.date_sub("day", rule.lookback), "day"))
    daily_counts = cells.groupBy("_day", "metric").agg(
        F.sum("_n_values").alias("_day_values"), F.sum("_n_rows").alias("_day_rows")
    )
    is_anomaly_day = F.col("_day") == F.col("day")
    weight = F.when(is_anomaly_day, 1.0).otherwise(-1 / F.col("_n_days"))
    total_rows = F.sum("_day_rows").over(
        Window.partitionBy("day", "metric", is_anomaly_day)
    )
    weights = materialize(
        anomalies.select(*_ANOMALY_COLS, "_n_days", days.alias("_day"))
        .join(daily_counts, ["_day", "metric"])
        .withColumns({"_weight": weight, "_all_rows": total_rows})
    )
    # Center on the baseline mean so that a segment with typical values contributes nothing.
    deviation = F.col("_total") - F.col("baseline_mean") * F.col("_n_values")
    daily_contribution = F.when(F.col("_n_values").isNull(), F.col("_total")).otherwise(
        F.try_divide(deviation, "_day_values")
    )
    share_of_rows = F.col("_n_rows") / F.col("_all_rows")
    return (
        lookup(cells, weights, ["_day", "metric"], "inner")
        .groupBy(*_ANOMALY_COLS, *dimensions)
        .agg(
            F.sum(F.col("_weight") * daily_contribution).alias("contribution"),
            F.sum(F.when(is_anomaly_day, share_of_rows)).alias("_rows_now"),
            F.sum(F.when(~is_anomaly_day, share_of_rows)).alias("_rows_before"),
        )
    )


def _select_best_breakdown(
    segments: DataFrame, dimensions: Sequence[str], target_share: float
) -> DataFrame:
    share = F.col("share_of_shift")
    breakdown_cols = ["day", "metric", "dimensions"]
    # Use decimals so that the running sum does not depend on how a large breakdown is sliced.
    decimal_share = share.cast("decimal(28,6)")
    with temporarily(
        segments.where(share > 0).withColumn("_negated", -share)
    ) as contributors:
        ranked = in_order(
            contributors, breakdown_cols, ["_negated", *dimensions]
        ).with_running(
            _n_before=RunningAggregate("sum", F.lit(1)),
            _share_before=RunningAggregate("sum", decimal_share),
        )
        top_segments = materialize(
            ranked.rows.where(
                F.coalesce("_share_before", F.lit(0)) < target_share
            ).withColumn("segment_no", F.coalesce("_n_before", F.lit(0)) + 1)
        )
    explained_share = F.least(F.sum(decimal_share).cast("double"), F.lit(1.0))
    excess_share = F.round(explained_share - F.sum("share_of_rows"), 5)
    sort_key = F.struct(
        -F.least(explained_share, F.lit(target_share)),
        F.log2(F.count("*")) * _COMPLEXITY_PENALTY - excess_share,
        F.length("dimensions"),
        "dimensions",
        (excess_share >= _LOCALIZATION_THRESHOLD).alias("is_localized"),
    )
    scored = top_segments.groupBy(*breakdown_cols).agg(sort_key.alias("_merits"))
    best = scored.groupBy("day", "metric").agg(F.min("_merits").alias("_best"))
    selected = materialize(
        best.select("day", "metric", "_best.dimensions", "_best.is_localized")
    )
    return lookup(top_segments, selected, breakdown_cols, "inner")
