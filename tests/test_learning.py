"""Test learned and suggested data quality checks against held-out data."""

from datetime import date, timedelta
from statistics import mean

import pytest

from tablekeep import Run, monitoring_log, run_checks
from tablekeep.jobs import monitoring, quality
from tablekeep.operators import learning
from tablekeep.operators.suggestions import suggest_checks
from tests.support import collect_by_key, collect_sorted_rows, run_sql


def test_volume_forecast_beats_mean_baseline_on_held_out_days(spark, sample_dir):
    sql = "SELECT tenant, landed_ts::DATE, count(*) FROM response_feed GROUP BY ALL"
    counts = {
        (tenant, day): n for tenant, day, n in run_sql(sample_dir, sql).fetchall()
    }
    first_day = min(day for _, day in counts)
    last_day = max(day for _, day in counts)
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    tenants = {tenant for tenant, day in counts if day in days[:-7]}
    means = {t: mean(counts.get((t, day), 0) for day in days[:-7]) for t in tenants}

    scored = monitoring.learned_volume_forecast(spark, sample_dir).collect()
    assert {row[:2] for row in scored} == {
        (t, day) for t in tenants for day in days[-7:]
    }
    for row in scored:
        assert row.n_rows == counts.get(row[:2], 0)
        assert 0 <= row.lower_bound <= row.expected <= row.upper_bound
        assert row.is_anomaly != (row.lower_bound <= row.n_rows <= row.upper_bound)
    baseline_mae = mean(abs(row.n_rows - means[row.tenant]) for row in scored)
    assert mean(abs(row.n_rows - row.expected) for row in scored) < baseline_mae
    assert mean(row.is_anomaly for row in scored) <= 0.2
    assert (
        mean(row.upper_bound - row.lower_bound for row in scored) <= 10 * baseline_mae
    )


def test_forecast_learns_weekly_seasonality_despite_spike_and_flags_outage(frame):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(42)]
    baseline = {day: 20 if day.weekday() >= 5 else 100 for day in days}
    anomalies = {days[32]: 50_000, days[37]: 0}
    counts = [(None, *day_count) for day_count in (baseline | anomalies).items()] + [
        (1, days[34], 1)
    ]
    volume_df = frame("shop int, day date, n_rows long", counts)
    model = learning.fit_volume_model(volume_df, ["shop"], until=days[35])
    assert collect_sorted_rows(model, "shop", "is_weekend", "expected") == [
        (1, False, 0),
        (1, True, 0),
        (None, False, pytest.approx(100, rel=0.1)),
        (None, True, pytest.approx(20, rel=0.1)),
    ]
    scored_df = learning.score_volume(volume_df.where("shop IS NULL"), model, ["shop"])
    assert collect_sorted_rows(scored_df.where("is_anomaly"), "day") == [
        (day,) for day in anomalies
    ]


def test_learned_ranges_exclude_only_extreme_values_and_count_holdout_violations(
    spark, data_dir
):
    actual = {
        row[:2]: row for row in quality.learned_column_rules(spark, data_dir).collect()
    }
    for col in ("amount", "score"):
        sql = f"""
            SELECT tenant, list({col}::DOUBLE) FILTER (landed_ts < DATE '2024-02-01') AS earlier,
                   coalesce(list({col}::DOUBLE) FILTER (landed_ts >= DATE '2024-02-01'), [])
            FROM response_feed WHERE {col} IS NOT NULL GROUP BY 1 HAVING earlier IS NOT NULL"""
        for tenant, train_values, test_values in run_sql(data_dir, sql).fetchall():
            _, _, n_train, n_test, low, high, n_violations, status = actual.pop(
                (tenant, col)
            )
            assert (n_train, n_test) == (len(train_values), len(test_values))
            for bound, sign in ((low, -1), (high, 1)):
                assert bound in train_values
                assert mean(sign * x > sign * bound for x in train_values) <= 0.01
                assert mean(sign * x >= sign * bound for x in train_values) >= 0.001
            assert n_violations == sum(not low <= x <= high for x in test_values)
            assert status == ("fail" if n_violations * 20 > n_test else "pass")
    assert not actual


def test_persisted_ranges_can_be_run_as_checks(frame, warehouse):
    train_df = frame("shop string, x int", [("a", 1), ("a", 5), (None, 100)])
    ranges = learning.fit_value_ranges(train_df, ["shop"], ["x"])
    ranges_table = warehouse.publish_table(ranges, "monitoring.ranges")
    test_df = frame(
        "shop string, x int",
        [("a", 5), ("a", 6), ("a", None), (None, 5), ("unseen", 0)],
    )
    checks = learning.range_checks(ranges_table.read(), ["shop"], ["x"])
    results = run_checks(
        test_df, "sales", checks, Run(), monitoring_log(warehouse, "results")
    )
    assert collect_sorted_rows(results, "check_name", "n_failed") == [
        ("x_learned_range", 2)
    ]


def test_suggest_checks_infers_constraints_despite_invalid_rows(frame):
    shop_rows = [(1000 + n, [], None) for n in range(50)]
    shops = frame("shop_no bigint, tags array<int>, unused string", shop_rows)
    orders = [
        (
            n,
            1000 + n % 50,
            ["new", "paid"][n % 2],
            f"u{n % 100}@example.org",
            n % 5 + 1,
            n / 7,
        )
        for n in range(10_000, 10_396)
    ]
    orders += [
        (10_000, 7, "#?", "none", 99, -1.0),
        *[(20_000 + n, *[None] * 5) for n in range(3)],
    ]
    schema = (
        "id bigint, seller bigint, state string, email string, stars int, price double"
    )
    checks = collect_by_key(
        suggest_checks({"shops": shops, "orders": frame(schema, orders)}), "check_name"
    )

    expected = {
        "id_unique": ("UNIQUE (id)", 2),
        "shop_no_unique": ("UNIQUE (shop_no)", 0),
        "seller_in_shops_shop_no": ("seller IN shops.shop_no", 1),
        "state_accepted": ("`state` IN ('new', 'paid')", 1),
        "stars_range": ("`stars` >= 1 AND `stars` <= 5", 1),
        "price_range": ("`price` >= 0", 1),
        "tags_not_null": ("`tags` IS NOT NULL", 0),
    }
    assert {
        name: (checks[name].rule, checks[name].n_failed) for name in expected
    } == expected
    assert "@" in checks["email_pattern"].rule
    assert {row.check_name for row in checks.values() if "key" in row.kind} <= set(
        expected
    )
    assert not [name for name in checks if name.startswith("unused")]


def test_suggested_accepted_values_cover_all_categories_including_rare_ones(frame):
    states = ["new"] * 5000 + ["paid"] * 4918 + ["refunded"] * 80 + ["disputed", "PAID"]
    rows = [
        (state, f"region{n % 13}", f"name{n % 900}") for n, state in enumerate(states)
    ]
    orders = frame("state string, region string, name string", rows)
    checks = collect_by_key(suggest_checks({"orders": orders}), "check_name")
    assert (
        checks["state_accepted"].rule
        == "`state` IN ('disputed', 'new', 'paid', 'refunded')"
    )
    region_check = checks["region_accepted"]
    assert (region_check.rule.count("'region"), region_check.n_failed) == (13, 0)
    assert "name_accepted" not in checks


def test_suggested_accepted_values_include_singletons_at_high_cardinality(spark):
    orders = spark.range(0, 40_000, 1, 2).selectExpr(
        "'c' || (id % 250) AS code", "'p' || if(id < 39000, id % 1500, id) AS part"
    )
    checks = collect_by_key(suggest_checks({"orders": orders}), "check_name")
    code_check = checks["code_accepted"]
    part_check = checks["part_accepted"]
    assert (code_check.rule.count("'c"), code_check.n_failed) == (250, 0)
    assert (part_check.kind, part_check.n_rows, part_check.n_failed) == (
        "accepted_values",
        40_000,
        0,
    )
    assert "'p0'" not in part_check.rule and "part_pattern" in checks
    sql = f"SELECT part FROM VALUES ('p0'), ('p39999'), ('other') AS t(part) WHERE {part_check.rule}"
    assert collect_sorted_rows(spark.sql(sql)) == [("p0",), ("p39999",)]


def test_suggested_checks_include_known_keys_of_sample_tables(spark, sample_dir):
    assert set(
        collect_sorted_rows(
            quality.suggest_checks(spark, sample_dir), "table_name", "check_name"
        )
    ) >= {
        ("response_feed", "record_id_unique"),
        ("response_feed", "status_accepted"),
        ("response_feed", "survey_id_in_surveys_survey_id"),
        ("response_feed", "contact_id_in_contact_exports_contact_id"),
        ("contact_exports", "export_date_contact_id_unique"),
        ("contact_exports", "email_pattern"),
        ("surveys", "survey_id_not_null"),
    }
