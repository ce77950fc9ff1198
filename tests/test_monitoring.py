"""Tests for metrics, anomalies and outliers, checked against exact arithmetic on small series."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from tablekeep import Monitor, Run, monitor_source, monitoring_log
from tablekeep.jobs import monitoring, quality
from tablekeep.jobs.monitoring_sql import METRIC_ANOMALIES
from tablekeep.operators.anomalies import (
    detect_clean_baseline_anomalies,
    detect_metric_anomalies,
)
from tablekeep.operators.calendar import date_spine
from tablekeep.operators.explanation import explain_anomalies
from tablekeep.operators.metrics import table_metrics
from tablekeep.operators.outliers import find_outliers, compute_robust_limits
from tablekeep.plans.monitoring import get_metrics_store
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    collect_sorted_rows,
    run_sql,
)

FIRST_DAY = date(2024, 1, 1)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def expected_clipped_stats(key, amounts) -> tuple:
    retained = list(amounts)
    while len(retained) > 1:
        sample_mean, sample_variance = mean(map(Fraction, retained)), variance(
            map(Fraction, retained)
        )
        inliers = [
            x
            for x in retained
            if (Fraction(x) - sample_mean) ** 2 <= 9 * sample_variance
        ]
        if inliers == retained:
            break
        retained = inliers
    return (
        key,
        len(amounts),
        len(retained),
        min(retained),
        max(retained),
        float(mean(retained)),
    )


def expected_clean_baseline_results(key, values_by_date: dict) -> list[tuple]:
    inliers, rows = [], []
    for metric_date, value in sorted(values_by_date.items()):
        baseline = inliers[-14:]
        result = (None, None, False)
        if len(baseline) >= 7:
            sample_mean = mean(baseline)
            sample_variance = variance(baseline)
            result = (
                float(sample_mean),
                float(sample_variance) ** 0.5,
                (value - sample_mean) ** 2 > 9 * sample_variance,
            )
        rows.append((key, metric_date, float(value), *result))
        if not result[2]:
            inliers.append(value)
    return rows


def test_date_spine_uses_iso_weeks_across_year_boundary(spark):
    assert collect_sorted_rows(date_spine(spark, "2020-12-31", "2021-01-02T12:00")) == [
        (date(2020, 12, 31), 4, 53, 12, 4, 2020),
        (date(2021, 1, 1), 5, 53, 1, 1, 2021),
    ]
    assert date_spine(spark, "2021-01-02", "2021-01-01").isEmpty()


def test_metrics_include_empty_days_in_range(frame):
    event_ts = datetime(2024, 1, 2, 23, 59, 58, 500_000)
    out_of_range_rows = [
        (None, 5),
        (datetime(2023, 12, 31), 7),
        (datetime(2025, 1, 1), 9),
    ]
    source_df = frame(
        "at timestamp_ntz, x int", [(event_ts, 1), (event_ts, None), *out_of_range_rows]
    )
    metrics_df = table_metrics(
        source_df, "at", {"x": ["null_rate", "distinct_count"]}, (day(0), day(3))
    )
    series = defaultdict(list)
    for _, _, metric, value in collect_sorted_rows(metrics_df):
        series[metric].append(value)
    assert series == {
        "row_count": [0, 2, 0],
        "freshness_seconds": [172_800, 1.5, 86_401.5],
        "null_rate": [None, 0.5, None],
        "distinct_count": [0, 1, 0],
    }


def test_flags_only_values_beyond_three_sigma_with_sufficient_history(frame):
    unit_stddev_baseline = [1, 3, 1, 3, 1, 3, 2]
    cases = {
        "tie": ([*unit_stddev_baseline, 5], False),
        "beyond": ([*unit_stddev_baseline, 5.001], True),
        "short": ([1, 1, 1, None, 1, 1, 1, 99], False),
        "flat": ([0.1] * 8, False),
        "leaves_flat": ([*[0.1] * 7, 0.1000001], True),
        "null": ([*unit_stddev_baseline, None], False),
    }
    rows = [
        (name, day(n), x)
        for name, (values, _) in cases.items()
        for n, x in enumerate(values)
    ]
    scored_df = detect_metric_anomalies(
        frame("metric string, day date, x double", rows), ["metric"], "x"
    )
    last_day_df = scored_df.where(F.col("day") == day(7))
    assert dict(collect_sorted_rows(last_day_df, "metric", "is_anomaly")) == {
        name: case[1] for name, case in cases.items()
    }


def test_clean_baseline_prevents_anomaly_masking(frame):
    values = [*[10, 11] * 5, 1000, 10, 20]
    rows = [(None, day(n), x) for n, x in enumerate(values)]
    series_df = frame("shop int, day date, x double", rows)
    assert collect_sorted_rows(
        detect_metric_anomalies(series_df, ["shop"], "x").where("is_anomaly"), "x"
    ) == [(1000,)]
    expected = expected_clean_baseline_results(
        None, {day(n): Fraction(x) for n, x in enumerate(values)}
    )
    assert [row[2] for row in expected if row[-1]] == [1000, 20]
    assert_rows_equal(
        detect_clean_baseline_anomalies(series_df, ["shop"], "x"), expected
    )


def test_feed_clean_baselines_match_reference_model(spark, data_dir):
    sql = """
        SELECT survey_id, landed_ts::DATE, sum(amount), count(*)
        FROM response_feed WHERE amount IS NOT NULL GROUP BY ALL"""
    daily_means = defaultdict(dict)
    for key, metric_date, total, n in run_sql(data_dir, sql).fetchall():
        daily_means[key][metric_date] = Fraction(total) / n
    expected = [
        row
        for key, values in daily_means.items()
        for row in expected_clean_baseline_results(key, values)
    ]
    assert_rows_equal(monitoring.anomalies_clean_baseline(spark, data_dir), expected)


@pytest.mark.parametrize("centre", [0, 10**15 + 1])
def test_value_at_exactly_three_sigma_is_not_an_outlier(frame, centre):
    groups = {
        "tie": [*[0] * 17, 1, -1],
        "beyond": [*[0] * 18, 1, -1],
        "one": [5],
        "flat": [7] * 20,
    }
    rows = [
        (f"{key} {n}", key, centre + x)
        for key, values in groups.items()
        for n, x in enumerate(values)
    ]
    outliers_df = find_outliers(
        frame("id string, shop string, x long", rows * 2), "id", ["shop"], "x"
    )
    assert collect_sorted_rows(outliers_df, "id") == [("beyond 18",), ("beyond 19",)]


def test_sigma_clipping_is_exact_and_keeps_boundary_values_at_any_mean(frame):
    rng = Random(2)
    cents = {
        None: [
            *[int(rng.gauss(1000, 50)) for _ in range(300)],
            *[10**n for n in range(4, 18, 3)],
        ],
        1: [*[0] * 17, 1, -1],
        2: [1010] * 30,
        3: [-5],
        **{
            v: [*[v] * 17, v + 1, v - 1]
            for v in [2_000_010, *[7**n for n in range(7, 21)]]
        },
    }
    groups = {key: [Decimal(x) / 100 for x in values] for key, values in cents.items()}
    rows = [(key, x) for key, values in groups.items() for x in values] + [(4, None)]
    limits_df = compute_robust_limits(
        frame("shop long, x decimal(18,2)", rows), ["shop"], "x"
    )
    assert_rows_equal(
        limits_df, [expected_clipped_stats(*group) for group in groups.items()]
    )


def test_feed_robust_limits_match_reference_model(spark, data_dir):
    sql = """
        SELECT survey_id, list(amount) FROM (SELECT DISTINCT * FROM response_feed)
        WHERE amount IS NOT NULL GROUP BY 1"""
    expected = [
        expected_clipped_stats(*group) for group in run_sql(data_dir, sql).fetchall()
    ]
    assert_rows_equal(quality.robust_value_limits(spark, data_dir), expected)


def test_explanation_identifies_segment_with_injected_shift(frame):
    rows = []
    for n in range(12):
        for shop in ("a", "b", None):
            for channel in ("web", "app"):
                price = 500 if (n, shop, channel) == (9, None, "app") else 10
                rows += [(day(n), shop, channel, price)] * (
                    0 if (n, shop) == (11, "b") else 5
                )
    sales_df = frame("day date, shop string, channel string, price int", rows)
    daily_df = sales_df.groupBy("day").agg(
        F.count("*").alias("rows"), F.avg("price").alias("price")
    )
    series_df = daily_df.unpivot("day", ["rows", "price"], "metric", "metric_value")
    scored_df = detect_metric_anomalies(series_df, ["metric"], "metric_value")

    metrics = {"rows": None, "price": F.col("price")}
    explanations = collect_by_key(
        explain_anomalies(sales_df, "day", ["shop", "channel"], metrics, scored_df),
        "metric",
    )
    price = explanations["price"]
    volume = explanations["rows"]
    assert (price.day, price.dimensions) == (day(9), "shop,channel")
    assert (price.shop, price.channel, price.is_localized) == (None, "app", True)
    assert (volume.day, volume.dimensions, volume.shop) == (day(11), "shop", "b")
    assert (price.share_of_shift, volume.share_of_shift) == (1, 1)
    assert volume.contribution == pytest.approx(-10)


def test_explanation_returns_enough_segments_to_reach_coverage_threshold(frame):
    rows = [
        (day(n), shop, 10 + (n == 9 and shop < 30))
        for n in range(10)
        for shop in range(100)
    ]
    sales_df = frame("day date, shop int, price int", rows)
    series_df = sales_df.groupBy("day", F.lit("price").alias("metric")).agg(
        F.avg("price").alias("metric_value")
    )
    scored_df = detect_metric_anomalies(series_df, ["metric"], "metric_value")
    segments = explain_anomalies(
        sales_df, "day", ["shop"], {"price": F.col("price")}, scored_df
    ).collect()
    assert sorted((row.segment_no, row.shop) for row in segments) == [
        (n + 1, n) for n in range(21)
    ]
    assert sum(row.share_of_shift for row in segments) == pytest.approx(0.7, abs=1e-4)
    assert all(row.is_localized for row in segments)


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (monitoring.metric_anomalies, "metric_alerts"),
        (monitoring.tenant_volume_anomalies, "volume_alerts"),
    ],
)
def test_anomalies_are_persisted_as_alerts(
    spark, lasting_warehouse, sample_dir, job, log
):
    anomalies_df = job(spark, sample_dir).where("is_anomaly")
    assert (
        collect_sorted_rows(spark.table(f"monitoring.{log}"), *anomalies_df.columns)
        == collect_sorted_rows(anomalies_df)
        != []
    )


def test_incremental_monitoring_matches_single_run(frame, warehouse):
    timestamps = [datetime(2024, 1, n, 20, 0, 0, 250) for n in (*range(1, 10), 12, 12)]
    monitor = Monitor("at")
    metric_cols = ("day", "metric", "metric_value")

    def run_monitor(name: str, start: int, end: int) -> None:
        interval_df = frame(
            "at timestamp_ntz", [(ts,) for ts in timestamps if start < ts.day <= end]
        )
        monitor_source(
            interval_df, name, monitor, Run(str(day(start)), str(day(end))), warehouse
        )

    for args in (("whole", 0, 12), ("split", 0, 9), ("split", 9, 12), ("split", 9, 12)):
        run_monitor(*args)
    alerts_df = monitoring_log(warehouse, "alerts").read()
    single_run_rows, incremental_rows = (
        collect_sorted_rows(alerts_df.where(alerts_df.table_name == name), *metric_cols)
        for name in ("whole", "split")
    )
    assert single_run_rows == incremental_rows != []
    single_run_rows, incremental_rows = (
        collect_sorted_rows(get_metrics_store(warehouse, name).read(), *metric_cols)
        for name in ("whole", "split")
    )
    assert single_run_rows == incremental_rows


def test_all_feed_anomalies_are_explained_with_correct_contributions(spark, data_dir):
    anomalies = run_sql(
        data_dir, f"SELECT day, metric FROM ({METRIC_ANOMALIES}) WHERE is_anomaly"
    )
    segments = monitoring.anomaly_explanation(spark, data_dir).collect()
    assert {(row.day, row.metric) for row in segments} == set(anomalies.fetchall())

    feed = run_sql(data_dir, "SELECT landed_ts::DATE AS day, * FROM response_feed")
    rows_by_day = defaultdict(list)
    for values in feed.fetchall():
        rows_by_day[values[0]].append(dict(zip(feed.columns, values)))

    def compute_segment_component(segment, metric_date: date) -> float | None:
        rows = rows_by_day.get(metric_date, [])
        segment_mask = [
            all(row[d] == segment[d] for d in segment.dimensions.split(","))
            for row in rows
        ]
        if segment.metric == "row_count":
            return sum(segment_mask) if metric_date >= min(rows_by_day) else None
        is_amount_metric = segment.metric == "amount_mean"
        values = [
            row["amount"] if is_amount_metric else row["score"] is None for row in rows
        ]
        non_null = [
            (float(v), in_segment)
            for v, in_segment in zip(values, segment_mask)
            if v is not None
        ]
        deviations = [
            (value - segment.baseline_mean) * in_segment
            for value, in_segment in non_null
        ]
        return mean(deviations) if deviations else None

    for segment in segments:
        history = [
            compute_segment_component(segment, segment.day - timedelta(days=n))
            for n in range(1, 15)
        ]
        baseline = mean(value for value in history if value is not None)
        assert segment.contribution == pytest.approx(
            compute_segment_component(segment, segment.day) - baseline
        )
