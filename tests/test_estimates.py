"""Test that approximate results are within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tablekeep.jobs import monitoring
from tablekeep.jobs.monitoring_sql import (
    EXACT_DISTINCT_COUNTS,
    EXACT_ID_COUNTS,
    EXACT_WEEKLY_KEYS,
    SORTED_LAGS,
)
from tablekeep.operators import sketches
from tests.support import collect_by_key, collect_sorted_rows, run_sql


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = monitoring.approx_distinct_metrics(spark, data_dir)
    actual = {row[:2]: row[2:] for row in collect_sorted_rows(estimates)}
    for day, col, n_rows, *exact in run_sql(data_dir, EXACT_DISTINCT_COUNTS).fetchall():
        expected = [pytest.approx(n, rel=0.05, abs=2) if n else 0 for n in exact]
        assert actual.pop((day, col)) == (n_rows, *expected)
    assert not actual


def test_distinct_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    columns = ["DATE '2024-01-01' + int(id % 3) AS day", "id DIV 2 AS x"]
    df = spark.range(900_000).selectExpr(*columns)
    sketches_df = sketches.build_distinct_sketches(df, "day", ["x"])
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 33_000
    rolling_df = sketches.estimate_rolling_distinct(sketches_df, one=1, three=3)
    estimates = collect_sorted_rows(rolling_df, "day", "one", "three")
    assert [row[1] for row in estimates] == pytest.approx([300_000] * 3, rel=0.02)
    assert [row[2] for row in estimates] == pytest.approx(
        [300_000, 450_000, 450_000], rel=0.02
    )


def test_approx_lag_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    actual = collect_by_key(monitoring.approx_lag_quantiles(spark, data_dir), "tenant")
    for tenant, lags in run_sql(data_dir, SORTED_LAGS).fetchall():
        _, n, min_lag, max_lag, *estimates = actual.pop(tenant)
        assert (n, min_lag, max_lag) == (len(lags), lags[0], lags[-1])
        for p, lag in zip((0.5, 0.95, 0.99), estimates):
            tol = 0.002 * n + 1
            assert lag in lags
            assert (
                bisect_left(lags, lag) + 1 - tol
                <= p * n
                <= bisect_right(lags, lag) + tol
            )
    assert not actual


def test_approx_frequent_values_finds_all_frequent_ids(spark, data_dir):
    frequent_df = monitoring.approx_frequent_values(spark, data_dir)
    actual = {row[:2]: row[2:] for row in collect_sorted_rows(frequent_df)}
    for col, value, count, n_rows in run_sql(data_dir, EXACT_ID_COUNTS).fetchall():
        if count >= 0.01 * n_rows or (col, value) in actual:
            assert count >= 0.005 * n_rows
            assert actual.pop((col, value)) == (
                pytest.approx(count, abs=0.005 * n_rows),
                n_rows,
            )
    assert not actual


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value = "CASE WHEN id < 4000 THEN -1 WHEN id < 5900 THEN -2 WHEN id % 2 = 0 THEN id END AS x"
    actual = collect_sorted_rows(
        sketches.find_frequent_values(spark.range(400_000).selectExpr(value), ["x"])
    )
    assert actual == [("x", -1, pytest.approx(4000, abs=1000), 400_000)]


def test_new_key_estimates_are_within_five_percent(spark, data_dir):
    actual = collect_by_key(
        monitoring.approx_delta_estimate(spark, data_dir), "week_start"
    )
    for week, n_rows, n_keys, n_existing in run_sql(
        data_dir, EXACT_WEEKLY_KEYS
    ).fetchall():
        expected = [
            pytest.approx(n, abs=max(3, 0.05 * n_keys))
            for n in (n_keys, n_existing, n_keys - n_existing)
        ]
        assert tuple(actual.pop(week)) == (week, n_rows, *expected)
    assert not actual


def test_new_key_estimate_error_does_not_grow_with_target_size(spark):
    target = spark.range(0, 3_000_000, 3)
    source = spark.range(300_030).selectExpr(
        "id", "if(id < 30, 'small', 'large') AS week"
    )
    actual = collect_by_key(
        sketches.estimate_new_keys(source, target, ["id"], "week"), "week"
    )
    assert actual["small"][1:] == (30, 30, 10, 20)
    assert actual["large"][1:] == pytest.approx(
        (300_000, 300_000, 100_000, 200_000), abs=6000
    )
