"""Tests for merge semantics, using hand-computed expected results."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablekeep import LoadSpec, Run
from tablekeep.operators import merge
from tablekeep.operators.columns import exclude_columns
from tablekeep.operators.versions import get_latest_per_key
from tablekeep.spec import TECHNICAL_COLUMNS
from tests.support import collect_by_key, collect_sorted_rows

SOURCE_SCHEMA = """
    tenant string, id bigint, status string, amount decimal(18,2), note string, file_name string,
    created_ts timestamp_ntz, modified_ts timestamp_ntz"""
SPEC = LoadSpec(
    key_cols=["tenant", "id"],
    tracked_cols=["status", "amount", "note", "file_name"],
    ts_cols=["modified_ts", "created_ts"],
)
RUN_A = Run("2024-01-01", "2024-01-02", "run_a", "loader_a", datetime(2024, 1, 2, 1))
RUN_B = Run("2024-01-02", "2024-01-03", "run_b", "loader_b", datetime(2024, 1, 3, 1))
DAY_1 = datetime(2024, 1, 1, 8)
DAY_2 = datetime(2024, 1, 2, 12)


def row(id_, **changes):
    defaults = {
        "tenant": None if id_ == 8 else "t",
        "id": id_,
        "status": "open",
        "amount": Decimal(10),
        "note": None,
        "file_name": "f1.csv",
        "created_ts": DAY_1,
        "modified_ts": DAY_1,
    }
    return tuple((defaults | changes).values())


SECOND_BATCH = [
    row(1),
    row(2, status="closed", modified_ts=datetime(2024, 1, 2)),
    row(3, modified_ts=DAY_2),
    row(4, file_name="f2.csv", modified_ts=DAY_2),
    row(5, note="", modified_ts=datetime(2024, 1, 2, 23, 59, 59, 999_999)),
    row(6, status="closed", modified_ts=datetime(2024, 1, 3)),
    row(8, amount=Decimal(11), modified_ts=DAY_2),
    row(9, created_ts=DAY_2, modified_ts=None),
    row(10, created_ts=None, modified_ts=None),
]


@pytest.fixture(scope="module")
def stored(spark, frame):
    loaded_df = merge.full_load(
        frame(SOURCE_SCHEMA, map(row, range(1, 9))), SPEC, RUN_A
    )
    return spark.createDataFrame(loaded_df.toArrow(), loaded_df.schema)


@pytest.fixture(scope="module")
def delivery(frame):
    return frame(SOURCE_SCHEMA, SECOND_BATCH)


def written_ids(df):
    return {r.id for r in df.collect() if r.job_id == "run_b"}


def test_full_load_inserts_all_rows_with_audit_columns(delivery):
    result_df = merge.full_load(delivery, SPEC, Run(actor="me", run_ts=DAY_2))
    assert result_df.columns == [*SPEC.columns, *TECHNICAL_COLUMNS]
    audit_values = collect_sorted_rows(result_df, *list(TECHNICAL_COLUMNS)[1:])
    assert audit_values == [(DAY_2, "", "", "manual_run", DAY_2, "me", DAY_2, "me")] * 9


def test_incremental_load_upserts_only_new_and_changed_rows(stored, delivery):
    before = collect_by_key(stored, "id")
    after = collect_by_key(merge.incremental_load(delivery, stored, SPEC, RUN_B), "id")
    assert set(after) == set(range(1, 10))
    assert all(after[id_] == before[id_] for id_ in (1, 3, 6, 7))
    source_by_id = {values[1]: values[:6] for values in SECOND_BATCH}
    for id_, insert_run in {2: RUN_A, 4: RUN_A, 5: RUN_A, 8: RUN_A, 9: RUN_B}.items():
        assert after[id_][:6] == source_by_id[id_]
        assert after[id_][7:11] == (RUN_B.run_ts, "2024-01-02", "2024-01-03", "run_b")
        assert after[id_][11:] == (
            insert_run.run_ts,
            insert_run.actor,
            RUN_B.run_ts,
            "loader_b",
        )


def test_incremental_load_is_idempotent(stored, delivery):
    first_df = merge.incremental_load(delivery, stored, SPEC, RUN_B)
    later_run = replace(RUN_B, run_ts=datetime(2025, 1, 1))
    rerun_df = merge.incremental_load(delivery, first_df, SPEC, later_run)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(first_df)


def test_intraday_interval_reads_no_rows(stored, delivery):
    intraday_run = replace(
        RUN_B, start="2024-01-02T06:00:00", end="2024-01-02T18:00:00"
    )
    assert collect_sorted_rows(
        merge.incremental_load(delivery, stored, SPEC, intraday_run)
    ) == collect_sorted_rows(stored)


def test_incremental_load_requires_interval_bounds(stored, delivery):
    with pytest.raises(ValueError, match="interval bound"):
        merge.incremental_load(delivery, stored, SPEC, Run())


@pytest.mark.parametrize("broadcast_limit", ["10m", "256"])
def test_change_previews_match_load_results(
    stored, delivery, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    changes_df = merge.detect_changes(delivery, stored, SPEC, RUN_B)
    assert collect_sorted_rows(
        changes_df, "id", "change_type", "status", "old_status"
    ) == [
        (2, "update", "closed", "open"),
        (4, "update", "open", "open"),
        (5, "update", "open", "open"),
        (8, "update", "open", "open"),
        (9, "insert", "open", None),
    ]
    classified_df = merge.classify(delivery, stored, SPEC, RUN_B)
    assert collect_sorted_rows(merge.load_summary(classified_df, RUN_B)) == [
        ("run_b", 6, 6, 1, 4, 1, 3, 9)
    ]
    audit_values = collect_by_key(merge.resolve_modified(classified_df, SPEC), "id")
    assert audit_values[3][2:] == ("unchanged", RUN_A.run_ts, "loader_a")
    assert audit_values[2][2:] == ("update", RUN_B.run_ts, "loader_b")


def test_duplicate_key_fails_load_unless_order_by_is_set(frame, stored):
    duplicate_key_df = frame(
        SOURCE_SCHEMA, [*SECOND_BATCH, row(2, status="newest", modified_ts=DAY_2)]
    )
    with pytest.raises(PySparkException, match=r'repeated key \{"tenant":"t","id":2\}'):
        merge.incremental_load(duplicate_key_df, stored, SPEC, RUN_B).count()
    ordered_spec = replace(SPEC, order_by=["modified_ts"])
    assert (
        collect_by_key(
            merge.incremental_load(duplicate_key_df, stored, ordered_spec, RUN_B), "id"
        )[2].status
        == "newest"
    )


def test_carried_column_is_written_but_does_not_trigger_update(stored, delivery):
    spec = replace(SPEC, tracked_cols=["status"], carried_cols=["file_name"])
    resent_df = delivery.withColumn("file_name", F.lit("again.csv"))
    result_df = merge.incremental_load(resent_df, stored, spec, RUN_B)
    assert {r.id for r in result_df.collect() if r.file_name == "again.csv"} == {2, 9}


def test_new_column_is_appended_and_treated_as_null_in_target(stored, delivery):
    spec = replace(SPEC, tracked_cols=[*SPEC.tracked_cols, "channel"])
    evolved_df = delivery.withColumn("channel", F.when(F.col("id") == 3, "web"))
    result_df = merge.incremental_load(evolved_df, stored, spec, RUN_B)
    assert result_df.columns == [*stored.columns, "channel"]
    assert written_ids(result_df) == {2, 3, 4, 5, 8, 9}


def test_column_dropped_from_source_keeps_target_values(stored, delivery):
    result_df = merge.incremental_load(delivery.drop("amount"), stored, SPEC, RUN_B)
    assert written_ids(result_df) == {2, 4, 5, 9}
    assert dict(collect_sorted_rows(result_df, "id", "amount")) == dict.fromkeys(
        range(1, 9), 10
    ) | {9: None}


@pytest.mark.parametrize("spec", [SPEC, LoadSpec(["id"], ["statsu"])])
def test_rejects_missing_key_or_unknown_column(stored, delivery, spec):
    with pytest.raises(ValueError, match="the source lacks"):
        merge.incremental_load(delivery.drop("tenant"), stored, spec, RUN_B)


def test_column_matching_is_case_insensitive(stored, delivery):
    uppercase_df = stored.toDF(*map(str.upper, stored.columns))
    result_df = merge.incremental_load(delivery, uppercase_df, SPEC, RUN_B)
    assert result_df.columns == uppercase_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        merge.incremental_load(delivery, stored, SPEC, RUN_B)
    )


def test_rejects_column_type_change(stored, delivery):
    double_amount_df = delivery.withColumn("amount", F.col("amount").cast("double"))
    with pytest.raises(ValueError, match="amount arrives as double"):
        merge.incremental_load(double_amount_df, stored, SPEC, RUN_B)


def test_upsert_overwrites_with_nulls_and_preserves_null_insert_only_values(frame):
    schema = "a string, b int, value string, creator string"
    target_df = frame(schema, [(None, None, "old", None), ("x", 1, "kept", "first")])
    batch_df = frame(schema, [(None, None, None, "second"), (None, 1, "new", "second")])
    assert set(
        collect_sorted_rows(
            merge.merge_upsert(target_df, batch_df, ["a", "b"], ["creator"])
        )
    ) == {
        (None, None, None, None),
        ("x", 1, "kept", "first"),
        (None, 1, "new", "second"),
    }
    with pytest.raises(PySparkException, match="repeated key"):
        merge.merge_upsert(target_df, batch_df.union(batch_df), ["a", "b"]).collect()


def test_latest_per_key_returns_whole_row_and_breaks_ties_deterministically(frame):
    rows = [
        (1, None, {"a": 9}),
        (1, 2, None),
        (2, 1, {"a": 1}),
        (2, 1, {"a": 2}),
        (None, None, {}),
    ]
    results = [
        collect_sorted_rows(
            get_latest_per_key(
                frame("k int, v int, m map<string,int>", input_rows), ["k"], ["v"]
            )
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1]
    assert [results[0][0], results[0][2]] == [(1, 2, None), (None, None, {})]


def test_exclude_columns_rejects_unknown_column(delivery):
    assert "note" not in exclude_columns(delivery, ["NOTE"]).columns
    with pytest.raises(ValueError, match="cannot exclude"):
        exclude_columns(delivery, ["nite"])
