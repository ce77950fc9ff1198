from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablekeep import (
    ForeignKeyCheck,
    MatchCheck,
    RowCheck,
    Run,
    UniqueCheck,
    accepted_values,
    in_range,
    matches,
    monitoring_log,
    not_null,
    run_checks,
)
from tablekeep.jobs import quality
from tablekeep.operators.checks import (
    count_failures,
    failing_rows,
    incidents,
    with_status,
)
from tablekeep.operators.group_checks import GroupCheck, check_groups
from tablekeep.operators.relationships import count_relationship_failures
from tests.support import get_final_plan, collect_sorted_rows

SCHEMA = "n int, code string, amount int, parent int"
ROWS = [
    (1, "ab", 0, 1),
    (2, "ab\n", 10, 1),
    (3, "it's", 11, 9),
    (4, None, None, None),
    (5, None, -1, None),
]


@pytest.fixture
def checks_with_failures(frame):
    parents_df = frame("id bigint", [(1,), (1,), (None,)])
    limits_df = frame("parent int, most int", [(1, 5), (None, -5)])
    return [
        (not_null("code"), {4, 5}),
        (accepted_values("code", ["ab", "it's"]), {2}),
        (matches("code", "[a-z]+|x"), {2, 3}),
        (in_range("amount", 0, 10), {3, 5}),
        (RowCheck("nothing_fails", "amount < 100"), set()),
        (UniqueCheck("parent_unique", ["parent"]), {1, 2}),
        (UniqueCheck("pair_unique", ["parent", "code"]), set()),
        (
            ForeignKeyCheck("parent is known (v1.0)", ["parent"], parents_df, ["id"]),
            {3},
        ),
        (MatchCheck("within_limit", ["parent"], limits_df, "amount <= most"), {2, 5}),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_failure_counts_match_failing_rows(
    frame, checks_with_failures, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = frame(SCHEMA, ROWS)
    checks = [check for check, _ in checks_with_failures]
    expected_failures = {
        (check.name, n)
        for check, failing_ids in checks_with_failures
        for n in failing_ids
    }
    assert (
        set(collect_sorted_rows(failing_rows(df, checks), "check_name", "n"))
        == expected_failures
    )
    expected_counts = {
        (check.name, 5, len(failing_ids)) for check, failing_ids in checks_with_failures
    }
    assert set(collect_sorted_rows(count_failures(df, checks))) == expected_counts


def test_all_checks_pass_on_empty_table(frame, checks_with_failures):
    checks = [check for check, _ in checks_with_failures]
    counts_df = count_failures(frame(SCHEMA, []), checks)
    assert collect_sorted_rows(counts_df, "n_rows", "n_failed") == [(0, 0)] * len(
        checks
    )


def test_row_checks_share_one_scan_with_column_pruning(spark, frame, tmp_path):
    frame(SCHEMA, ROWS).write.parquet(str(tmp_path / "t"))
    checks = [not_null("code"), in_range("amount", 0), matches("code", "a")]
    plan = get_final_plan(
        count_failures(spark.read.parquet(str(tmp_path / "t")), checks)
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<code:string,amount:int>" in plan


@pytest.mark.parametrize("checks", [[], [not_null("n"), not_null("n")]])
def test_rejects_empty_suite_or_duplicate_check_names(frame, checks):
    with pytest.raises(ValueError, match="different names"):
        count_failures(frame(SCHEMA, ROWS), checks)


def test_with_status_rejects_group_column_named_status(frame):
    counts_df = count_failures(
        frame("status string", [("x",)]), [not_null("status")], by=["status"]
    )
    with pytest.raises(ValueError, match="rename"):
        with_status(counts_df)


def test_check_results_are_appended_idempotently(frame, warehouse):
    results_log = monitoring_log(warehouse, "check_results")
    first_run = Run(job_id="first")
    for rows, run in (
        (ROWS, first_run),
        (ROWS, first_run),
        (ROWS[:1], Run(job_id="second")),
    ):
        run_checks(frame(SCHEMA, rows), "orders", [not_null("code")], run, results_log)
    assert collect_sorted_rows(
        results_log.read(), "job_id", "table_name", "status"
    ) == [
        ("first", "orders", "fail"),
        ("second", "orders", "pass"),
    ]


def test_one_run_supports_multiple_suites_per_table(frame, warehouse):
    results_log = monitoring_log(warehouse, "check_results")
    run = Run()
    for check in (not_null("n"), not_null("code")):
        result_df = run_checks(frame(SCHEMA, ROWS), "orders", [check], run, results_log)
        assert collect_sorted_rows(result_df, "check_name") == [(check.name,)]


def test_check_errors_are_recorded_without_affecting_other_checks(frame, warehouse):
    duplicate_keys_df = frame("parent int, most int", [(1, 5), (1, 6)])
    suite = [
        not_null("code"),
        RowCheck("ratio", "n / amount < 1000"),
        RowCheck("misspelt", "amuont > 0"),
        MatchCheck("ambiguous", ["parent"], duplicate_keys_df, "amount <= most"),
    ]
    results_log = monitoring_log(warehouse, "check_results")
    result_df = run_checks(
        frame(SCHEMA, ROWS).repartition(2), "orders", suite, Run(), results_log
    )
    assert collect_sorted_rows(result_df, "check_name", "n_failed", "status") == [
        ("ambiguous", None, "error"),
        ("code_not_null", 2, "fail"),
        ("misspelt", None, "error"),
        ("ratio", None, "error"),
    ]
    messages = dict(
        collect_sorted_rows(results_log.read(), "check_name", "error_message")
    )
    assert (
        "DIVIDE_BY_ZERO" in messages["ratio"]
        and "repeated key" in messages["ambiguous"]
    )


def test_relationship_check_uses_one_scan_per_table_and_one_join(
    spark, frame, tmp_path, no_broadcasts
):
    parents = [(1, 5), (2, 5), (2, 5), (3, None), (None, 9), (None, 9)]
    children = [
        (1, 1, 4),
        (1, 1, 5),
        (1, None, 4),
        (1, None, None),
        (3, 1, 0),
        (7, 1, 0),
        (None, 1, 0),
    ]
    frame("id int, day int", parents).write.parquet(str(tmp_path / "parents"))
    frame("id int, no int, day int", children).write.parquet(str(tmp_path / "children"))
    tables = (
        spark.read.parquet(str(tmp_path / name)) for name in ("parents", "children")
    )
    counts_df = count_relationship_failures(*tables)
    assert collect_sorted_rows(counts_df) == [
        ("child", "after_parent", 7, 2),
        ("child", "key_unique", 7, 2),
        ("child", "parent_known", 7, 1),
        ("parent", "has_children", 6, 2),
        ("parent", "key_unique", 6, 2),
    ]
    plan = get_final_plan(counts_df)
    assert [plan.count(node) for node in ("FileScan", "Join", "Exchange")] == [2, 1, 4]


def test_relationship_check_avoids_collecting_lists_per_key(spark, no_broadcasts):
    parents_df = spark.range(300).selectExpr("id", "2 AS day")
    children_df = spark.range(1200).selectExpr(
        "id % 300 AS key", "id % 900 AS no", "id % 7 AS day"
    )
    counts_df = count_relationship_failures(parents_df, children_df)
    assert [row[3] for row in collect_sorted_rows(counts_df)] == [344, 600, 0, 0, 0]
    assert "ObjectHashAggregate" not in get_final_plan(counts_df)


@pytest.mark.parametrize(
    "key", ["id", "concat('k', id)", "if(id IS NULL, NULL, struct(id))"]
)
def test_relationship_check_counts_each_duplicate_and_allows_nulls(frame, key):
    parents_df = frame("id int, day int", [(1, 5), (1, 7), (2, 5), (None, 9)] * 2)
    child_rows = [
        (1, 1, 4),
        (1, 2, 6),
        (1, None, None),
        (7, None, 0),
        (None, 1, 0),
        (None, None, None),
    ]
    parents_df = parents_df.selectExpr(key, "day")
    children_df = frame("id int, no int, day int", child_rows * 2).selectExpr(
        key, "no", "day"
    )

    def collect_counts(*tables):
        return [
            row[2:] for row in collect_sorted_rows(count_relationship_failures(*tables))
        ]

    assert collect_counts(parents_df, children_df) == [
        (12, 2),
        (12, 4),
        (12, 2),
        (8, 2),
        (8, 6),
    ]
    assert collect_counts(parents_df.limit(0), children_df) == [
        (12, 0),
        (12, 4),
        (12, 8),
        (0, 0),
        (0, 0),
    ]
    assert collect_counts(parents_df, children_df.limit(0)) == [
        (0, 0),
        (0, 0),
        (0, 0),
        (8, 6),
        (8, 6),
    ]


def test_failing_rows_are_partitioned_by_check_name(
    spark, lasting_warehouse, awkward_dir
):
    failures_df = quality.failing_rows(spark, awkward_dir)
    stored_df = spark.table("monitoring.failing_rows").withColumn(
        "file", F.input_file_name()
    )
    assert collect_sorted_rows(stored_df, *failures_df.columns) == collect_sorted_rows(
        failures_df
    )
    assert all(
        f"/check_name={name}/" in file
        for name, file in collect_sorted_rows(stored_df, "check_name", "file")
    )


def test_consecutive_failing_days_form_one_incident(frame):
    failed_by_day = {1: 6, 2: 9, 3: 5, 4: 6, 6: 7}
    rows = [("c", None, date(2024, 1, day), 100, n) for day, n in failed_by_day.items()]
    daily_df = frame(
        "check_name string, shop string, day date, n_rows long, n_failed long", rows
    )
    actual = collect_sorted_rows(
        incidents(daily_df, ["shop"], 5), "first_day", "last_day", "n_failed", "is_open"
    )
    assert [(first.day, last.day, *rest) for first, last, *rest in actual] == [
        (1, 2, 15, False),
        (4, 4, 6, False),
        (6, 6, 7, True),
    ]


def test_group_checks_use_inclusive_bounds_and_report_no_data(frame):
    amounts = {None: ["0.01", "0.02", None], "a": ["1", "1", "9"], "b": [None]}
    rows = [
        (shop, text and Decimal(text))
        for shop, texts in amounts.items()
        for text in texts
    ]
    checks = [
        GroupCheck("middle", "median", "amount", 1, 2),
        GroupCheck("size", "row_count", low=3),
    ]
    result_df = check_groups(
        frame("shop string, amount decimal(18,2)", rows), ["shop"], checks
    )
    assert set(collect_sorted_rows(result_df)) == {
        (None, "middle", 0.015, "fail"),
        (None, "size", 3, "pass"),
        ("a", "middle", 1, "pass"),
        ("a", "size", 3, "pass"),
        ("b", "middle", None, "no_data"),
        ("b", "size", 1, "fail"),
    }
