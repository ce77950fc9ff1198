"""Tests for table loads: results, file layout and query plans."""

import uuid
from dataclasses import replace
from datetime import UTC, date, datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablekeep import Docs, LoadCounts, LoadSpec, Run, load_table, monitoring_log
from tablekeep.operators.intervals import with_source_dates
from tablekeep.operators.merge import filter_incremental_source
from tablekeep.plans.loading import import_table
from tablekeep.plans.refreshing import refresh_metrics
from tablekeep.sources.tables import CREATED_DATE, Table
from tests.model import COLUMNS, SOURCE_SCHEMA, SPEC, apply_run
from tests.support import (
    arrow_table,
    collect_by_key,
    get_final_plan,
    sort_rows,
    collect_sorted_rows,
    get_scan_metric,
)


def make_run(day: int) -> Run:
    return Run(
        job_id=f"day_{day}", actor=f"actor_{day}", run_ts=datetime(2024, 1, day, 1)
    )


def make_source_rows(ids, status="open"):
    return [(id_, status, None, 1) for id_ in ids]


@pytest.fixture(params=["table", "dated_table"])
def new_table(request, warehouse):
    """Return a factory for empty tables, parametrized by layout."""
    table_factory = getattr(warehouse, request.param)
    return lambda **options: table_factory(f"psa_shop.t{uuid.uuid4().hex}", **options)


TEXTS = st.sampled_from([None, "", "N"])
BATCHES = st.lists(
    st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), TEXTS, TEXTS), max_size=8),
    min_size=2,
    max_size=3,
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@example(
    deliveries=[
        [],
        [(1, "", None), (None, None, "")],
        [(1, "", "N"), (None, "N", None)],
    ]
)
@given(deliveries=BATCHES)
def test_load_sequence_matches_reference_model(spark, frame, new_table, deliveries):
    table, expected = new_table(), {}
    for day, batch in enumerate(deliveries, start=1):
        rows = [(*values, version) for version, values in enumerate(batch)]
        load_table(frame(SOURCE_SCHEMA, rows), table, SPEC, make_run(day))
        apply_run(expected, rows, make_run(day))
    assert collect_sorted_rows(table.read(), *COLUMNS) == sort_rows(expected.values())
    assert collect_sorted_rows(
        spark.table(table.name).drop(CREATED_DATE)
    ) == collect_sorted_rows(table.read())


def test_load_reports_counts_and_rerun_publishes_nothing(frame, warehouse, new_table):
    table = new_table()
    run_log = monitoring_log(warehouse, "load_counts")
    load_table(
        frame(SOURCE_SCHEMA, make_source_rows([1, 2, 3, 4])),
        table,
        SPEC,
        make_run(1),
        run_log=run_log,
    )
    batch_df = frame(
        SOURCE_SCHEMA, make_source_rows([1, 1, 5]) + make_source_rows([2], "closed")
    )
    counts = load_table(batch_df, table, SPEC, make_run(2), run_log=run_log)
    assert counts == LoadCounts(
        4, n_inserted=1, n_updated=1, n_unchanged=1, n_not_read=2
    )
    paths_before = sorted(Path(table.path.removeprefix("file:")).iterdir())
    assert load_table(batch_df, table, SPEC, make_run(3)) == LoadCounts(4, 0, 0, 3, 2)
    assert sorted(Path(table.path.removeprefix("file:")).iterdir()) == paths_before
    assert collect_sorted_rows(run_log.read(), "job_id", "n_read", "n_rows_after") == [
        ("day_1", 4, 4),
        ("day_2", 3, 5),
    ]


def test_load_skips_write_when_nothing_changed(frame, new_table, monkeypatch):
    table = new_table()
    load_table(frame(SOURCE_SCHEMA, make_source_rows([1])), table, SPEC, make_run(1))
    assert (
        load_table(
            frame(SOURCE_SCHEMA, make_source_rows([1, 2])), table, SPEC, make_run(1)
        ).n_inserted
        == 1
    )
    monkeypatch.setattr(
        table, "write", lambda *_: pytest.fail("the repeat wrote files")
    )
    for run in (make_run(1), make_run(2)):
        counts = load_table(
            frame(SOURCE_SCHEMA, make_source_rows([2])), table, SPEC, run
        )
        assert counts == LoadCounts(
            1, n_inserted=0, n_updated=0, n_unchanged=1, n_not_read=1
        )


def test_full_refresh_replaces_table_atomically(spark, frame, new_table):
    table = new_table(docs=Docs("Orders", {"status": "How far it is"}))
    load_table(frame(SOURCE_SCHEMA, make_source_rows([1, 2])), table, SPEC, make_run(1))
    unordered_spec = replace(SPEC, order_by=())
    with pytest.raises(Exception, match="repeated key"):
        load_table(
            frame(SOURCE_SCHEMA, make_source_rows([3, 3])),
            table,
            unordered_spec,
            make_run(2),
            full_refresh=True,
        )
    assert collect_sorted_rows(spark.table(table.name), "id") == [(1,), (2,)]

    load_table(
        frame(SOURCE_SCHEMA, make_source_rows([2])),
        table,
        SPEC,
        make_run(3),
        full_refresh=True,
    )
    assert collect_sorted_rows(spark.table(table.name), "id", "created_by") == [
        (2, "actor_3")
    ]
    assert spark.catalog.getTable(table.name).description == "Orders"
    comments = {
        column.name: column.description
        for column in spark.catalog.listColumns(table.name)
    }
    assert comments["status"] == "How far it is"
    assert comments["created_by"]


def test_source_accepts_table_name_or_path(frame, tmp_path, warehouse):
    frame(SOURCE_SCHEMA, make_source_rows([1])).write.parquet(str(tmp_path / "raw"))
    source_table = warehouse.publish_table(
        frame(SOURCE_SCHEMA, make_source_rows([2])), "raw_shop.orders"
    )
    table = warehouse.table("psa_shop.orders")
    for source in (str(tmp_path / "raw"), source_table.name):
        load_table(source, table, SPEC, Run())
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,)]


def test_load_merges_schemas_across_source_files(tmp_path, warehouse):
    (tmp_path / "raw").mkdir()
    pq.write_table(arrow_table("id int", [(1,)]), tmp_path / "raw" / "day_1.parquet")
    pq.write_table(
        arrow_table("id int, x int", [(2, 7)]), tmp_path / "raw" / "day_2.parquet"
    )
    table = warehouse.table("psa_shop.orders")
    load_table(str(tmp_path / "raw"), table, LoadSpec(["id"], ["x"]), Run())
    assert collect_sorted_rows(table.read(), "id", "x") == [(1, None), (2, 7)]


@pytest.mark.parametrize("copied", [False, True])
def test_migrated_table_preserves_audit_columns_and_recomputes_hashes(
    frame, tmp_path, new_table, copied
):
    schema = (
        "ID int, STATUS string, TECH_KEY_HASH string, CREATED_TS timestamp, EXTRA int"
    )
    path = str(tmp_path / "existing")
    existing_rows = [
        (1, "open", "x", datetime(2020, 1, 1, tzinfo=UTC), 5),
        (2, "open", "y", None, 6),
    ]
    frame(schema, existing_rows).write.parquet(path)
    table = new_table() if copied else new_table(adopts=path)
    if copied:
        import_table(path, table, SPEC)
    load_table(
        frame(SOURCE_SCHEMA, make_source_rows([1], "closed")), table, SPEC, make_run(1)
    )
    load_table(
        frame(SOURCE_SCHEMA, make_source_rows([2], "lost")), table, SPEC, make_run(2)
    )
    assert collect_sorted_rows(table.read(), "id", "status", "created_ts", "extra") == [
        (1, "closed", datetime(2020, 1, 1), 5),
        (2, "lost", None, 6),
    ]


def test_key_change_requires_full_refresh(frame, new_table):
    table = new_table()
    source_df = frame(SOURCE_SCHEMA, make_source_rows([1]))
    load_table(source_df, table, SPEC, Run())
    rekeyed_spec = replace(SPEC, key_cols=["id", "version"])
    with pytest.raises(ValueError, match="is keyed by"):
        load_table(source_df, table, rekeyed_spec, Run())
    load_table(source_df, table, rekeyed_spec, Run(), full_refresh=True)
    assert load_table(source_df, table, rekeyed_spec, Run()).n_unchanged == 1


def test_hashes_are_recomputed_after_manual_edit(frame, new_table):
    table = new_table()
    load_table(frame(SOURCE_SCHEMA, make_source_rows([1])), table, SPEC, Run())
    table.replace(table.read().withColumn("id", F.lit(2)))
    load_table(frame(SOURCE_SCHEMA, make_source_rows([1, 2])), table, SPEC, Run())
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,)]


def test_layout_change_requires_full_refresh(spark, frame, warehouse):
    bucketed_table = warehouse.table("psa_shop.t")
    dated_table = warehouse.dated_table("psa_shop.t")
    source_df = frame(SOURCE_SCHEMA, make_source_rows([1]))
    load_table(source_df, bucketed_table, SPEC, Run())
    with pytest.raises(ValueError, match="another layout"):
        load_table(source_df, dated_table, SPEC, Run())
    load_table(source_df, dated_table, SPEC, Run(), full_refresh=True)
    assert spark.table(dated_table.name).select("created_date").count() == 1
    with pytest.raises(ValueError, match="another layout"):
        bucketed_table.read()


def test_dated_table_rejects_partition_column_name_collision(frame, warehouse):
    source_df = frame("id int, created_date date", [(1, date(2020, 1, 1))])
    with pytest.raises(ValueError, match="rename that column"):
        load_table(
            source_df,
            warehouse.dated_table("s.t"),
            LoadSpec(["id"], ["created_date"]),
            Run(),
        )


def test_newer_only_ignores_stale_versions(frame, new_table):
    spec = LoadSpec(
        ["id"], ["status", "version"], order_by=["version"], newer_only=True
    )
    table = new_table()
    first_batch = [
        (1, "a", None, 5),
        (2, "a", None, 5),
        (3, "a", None, None),
        (4, "a", None, 5),
    ]
    second_batch = [
        (1, "b", None, 4),
        (2, "b", None, 6),
        (3, "b", None, 0),
        (4, "b", None, None),
    ]
    for rows in (first_batch, second_batch):
        load_table(frame(SOURCE_SCHEMA, rows), table, spec, Run())
    assert collect_sorted_rows(table.read(), "id", "status") == [
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (4, "a"),
    ]


@pytest.mark.parametrize("shuffle_partitions", ["2", "200"])
def test_merge_shuffles_source_but_not_target(
    frame, tmp_path, warehouse, set_conf, shuffle_partitions
):
    plans = []

    class PlanCapturingTable(Table):
        def write(self, draft, df):
            super().write(draft, df)
            plans.append(get_final_plan(df))

    set_conf("spark.sql.shuffle.partitions", shuffle_partitions)
    source_path, table = str(tmp_path / "raw"), PlanCapturingTable(
        **vars(warehouse.table("psa_shop.orders"))
    )
    source_df = frame(SOURCE_SCHEMA, make_source_rows(range(50))).withColumn(
        "day", F.lit(date(2024, 1, 1))
    )
    source_df.write.parquet(source_path)
    spec = replace(SPEC, ts_cols=["day"])
    run = Run("2024-01-01", "2024-01-02")
    load_table(source_df.where("id < 30"), table, spec, run)
    load_table(source_path, table, spec, run)

    source_plan, target_plan = plans[1].split("FileScan")[:2]
    assert source_plan.count("Exchange") == (1 if shuffle_partitions == "2" else 2)
    assert "partial_max" in source_plan
    assert "Exchange" not in target_plan and "Sort" not in target_plan
    assert "GreaterThanOrEqual(day,2024-01-01)" in target_plan
    assert len(table.read().inputFiles()) == warehouse.buckets


def test_bucket_count_persists_until_overridden(frame, warehouse):
    for day, (buckets, expected) in enumerate([(2, 2), (None, 2), (5, 5)], start=1):
        table = replace(warehouse, buckets=buckets).table("psa_shop.orders")
        load_table(
            frame(SOURCE_SCHEMA, make_source_rows(range(60), str(day))),
            table,
            SPEC,
            make_run(day),
        )
        assert len(table.read().inputFiles()) == expected
        assert collect_sorted_rows(table.read(), "status") == [(str(day),)] * 60


@pytest.mark.parametrize("broadcast_limit", ["10m", "256", "-1"])
def test_dated_table_rewrites_only_changed_partitions(
    spark, frame, warehouse, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    table = warehouse.dated_table("psa_shop.orders")
    load_table(frame(SOURCE_SCHEMA, make_source_rows([1, 2])), table, SPEC, make_run(1))
    load_table(frame(SOURCE_SCHEMA, make_source_rows([3, 4])), table, SPEC, make_run(2))
    files_before = set(table.read().inputFiles())

    channel = F.when(F.col("id") == 3, "web")
    evolved_df = frame(SOURCE_SCHEMA, make_source_rows([1, 3, 5])).withColumn(
        "channel", channel
    )
    load_table(
        evolved_df,
        table,
        replace(SPEC, tracked_cols=["status", "channel"]),
        make_run(3),
    )
    unchanged_files = files_before & set(table.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {
        "created_date=2024-01-01"
    }
    assert {Path(file).parent.name for file in files_before - unchanged_files} == {
        "created_date=2024-01-02"
    }
    rows = collect_by_key(spark.table(table.name), "id")
    assert {
        id_: (row.created_date.day, row.job_id, row.channel)
        for id_, row in rows.items()
    } == {
        1: (1, "day_1", None),
        2: (1, "day_1", None),
        3: (2, "day_3", "web"),
        4: (2, "day_2", None),
        5: (3, "day_3", None),
    }


def test_dated_load_reads_payload_columns_only_from_matching_partitions(
    frame, warehouse
):
    table = warehouse.dated_table("psa_shop.orders")
    for day in (1, 2):
        load_table(
            frame(SOURCE_SCHEMA, make_source_rows([day])), table, SPEC, make_run(day)
        )
    # Give a payload column in the first partition an incompatible type so any read of it fails.
    [file] = Path(table.path.removeprefix("file:")).glob(
        "*/created_date=2024-01-01/*.parquet"
    )
    partition_data = pq.ParquetFile(file).read()
    pq.write_table(
        partition_data.drop_columns("status").append_column("status", [[1.5]]), file
    )
    file.with_name(f".{file.name}.crc").unlink()
    counts = load_table(
        frame(SOURCE_SCHEMA, make_source_rows([2], "closed")), table, SPEC, make_run(3)
    )
    assert counts == LoadCounts(
        1, n_inserted=0, n_updated=1, n_unchanged=0, n_not_read=1
    )


@pytest.mark.parametrize(
    ("source_dates", "n_opened"),
    [
        ({"latest": ["modified", "created"]}, 2),
        ({"m": ["modified"], "c": ["created"]}, 9),
        ({"m": ["modified"]}, 5),
    ],
)
def test_source_partitions_outside_interval_are_pruned(
    spark, frame, tmp_path, set_conf, source_dates, n_opened
):
    timestamps = [
        None,
        *[datetime(year, 1, 1, 23) for year in (1970, 2023, 2024, 2099)],
    ]
    source_df = frame(
        "modified timestamp_ntz, created timestamp_ntz",
        list(product(timestamps, timestamps)),
    )
    with_source_dates(source_df, source_dates).write.partitionBy(*source_dates).parquet(
        str(tmp_path / "raw")
    )
    spec = replace(SPEC, ts_cols=source_df.columns)
    run = Run("2024-01-01", "2024-01-02")
    set_conf("spark.sql.adaptive.enabled", "false")
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    filtered_df = filter_incremental_source(
        raw_df, replace(spec, source_dates=source_dates), run
    ).select(*source_df.columns)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        filter_incremental_source(source_df, spec, run)
    )
    assert get_scan_metric(filtered_df, "numPartitions") == n_opened
    assert ("PartitionFilters: []" in get_final_plan(filtered_df)) == (
        source_dates.keys() == {"m"}
    )


def test_replayed_metrics_refresh_does_not_double_count_or_revert(frame, warehouse):
    schema = "record int, day int, who int"
    store = warehouse.table("monitoring.metrics")
    early_df = frame(schema, [(1, 1, 7), (2, None, 7), (2, None, 7)])
    late_df = frame(schema, [(3, None, 7), (4, 2, 8)])
    first_run = (early_df, early_df, "first")
    second_run = (early_df.union(late_df), late_df, "second")
    for cumulative_df, batch_df, job_id in (
        first_run,
        second_run,
        second_run,
        first_run,
    ):
        aggregations = {"n_people": F.count_distinct("who")}
        refresh_metrics(
            cumulative_df, batch_df, ["day"], aggregations, store, Run(job_id=job_id)
        )
    assert collect_sorted_rows(
        store.read(), "day", "n_records", "n_people", "first_job", "job_id"
    ) == [
        (1, 1, 1, "first", "first"),
        (2, 1, 1, "second", "second"),
        (None, 2, 1, "first", "second"),
    ]


def test_two_order_batches_produce_expected_counts(spark, warehouse, sample_dir):
    """The second batch modifies existing orders based on the last digit of the order key."""
    orders_df = spark.read.parquet(f"{sample_dir}/orders.parquet").selectExpr(
        "* EXCEPT (o_orderdate)",
        "'orders.csv' AS file_name",
        "o_orderdate AS created",
        "o_orderdate AS modified",
        "if(o_orderdate < DATE '2000-01-01', o_orderkey % 10, -1) AS digit",
    )
    update_exprs = {
        "o_orderstatus": "if(digit IN (0, 2), 'X', o_orderstatus)",
        "file_name": "if(digit = 3, 'resent.csv', file_name)",
        "o_orderpriority": "if(digit = 5, NULL, o_orderpriority)",
        "modified": """
            coalesce(to_timestamp_ntz(CASE digit
                WHEN 0 THEN '2000-01-15' WHEN 1 THEN '2000-01-15' WHEN 2 THEN '2000-02-01'
                WHEN 3 THEN '2000-01-01' WHEN 5 THEN '2000-01-31 23:59:59' END), modified)""",
    }
    second_batch_df = orders_df.where("digit <> 4").withColumns(
        {c: F.expr(sql) for c, sql in update_exprs.items()}
    )
    tracked_cols = ["o_orderstatus", "o_totalprice", "o_orderpriority", "file_name"]
    spec = LoadSpec(["o_orderkey"], tracked_cols, ts_cols=["modified", "created"])
    table = warehouse.table("psa_shop.orders")
    assert (
        load_table(orders_df.where("digit >= 0"), table, spec, Run()).n_inserted
        == 11_326
    )
    counts = load_table(second_batch_df, table, spec, Run("2000-01-01", "2000-02-01"))
    assert counts == LoadCounts(
        4716, 194, n_updated=3381, n_unchanged=1141, n_not_read=6804
    )
