"""Tests for table publishing and reader isolation from incomplete writes."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablekeep import Docs, Warehouse
from tablekeep.jobs import layers
from tablekeep.jobs.service import WAREHOUSE_CONFIG_KEY
from tablekeep.operators.audit import describe_table
from tablekeep.sources.logs import prune_by_value_ranges
from tablekeep.sources.scratch import (
    CheckpointScope,
    materialize,
    create_scratch_folder,
    temporarily,
)
from tests.support import collect_sorted_rows, get_scan_metric


def test_publish_table_registers_data_and_descriptions_in_catalog(
    spark, frame, warehouse
):
    docs = Docs("The shop's orders", {"ID": "Order number"})
    warehouse.publish_table(spark.range(5), "psa_shop.orders")
    df = frame("id int, note string", [(1, ""), (1, ""), (2, None)])
    table = warehouse.publish_table(df, "psa_shop.orders", docs)
    assert collect_sorted_rows(spark.table(table.name)) == collect_sorted_rows(df)
    assert [
        row[1:] for row in collect_sorted_rows(describe_table(spark, table.name))
    ] == [
        ("orders", "id", 1, 3, 3, "The shop's orders", "Order number"),
        ("orders", "note", 2, 3, 2, "The shop's orders", ""),
    ]


def test_read_and_replace_without_docs_preserve_descriptions(spark, warehouse):
    warehouse.publish_table(spark.range(1), "s.t", Docs("Numbers"))
    table_without_docs = warehouse.table("s.t")
    table_without_docs.replace(table_without_docs.read())
    assert spark.catalog.getTable(table_without_docs.name).description == "Numbers"


def test_overwriting_table_from_itself_keeps_earlier_dataframes_valid(spark, warehouse):
    table = warehouse.publish_table(spark.range(2), "s.t")
    original_df = table.read()
    table.replace(original_df.select((F.col("id") + 10).alias("id")))
    assert collect_sorted_rows(spark.table(table.name)) == [(10,), (11,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]


def test_failed_or_unpublished_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.publish_table(spark.range(2), "s.t")
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(99).where(F.assert_true(F.col("id") < 98, "broken").isNull())
        )
    table.write(table.draft(), spark.range(7))
    assert table.read().count() == spark.table(table.name).count() == 2
    table.replace(spark.range(3))
    assert table.read().count() == 3


def test_existing_tables_are_registered_when_missing_from_catalog(spark, warehouse):
    warehouse.publish_table(spark.range(4), "s.t")
    warehouse.log("s.log").append(spark.range(2), "first")
    reopened_warehouse = replace(warehouse, prefix=f"later_{warehouse.prefix}")
    for table, n_rows in (
        (reopened_warehouse.table("s.t"), 4),
        (reopened_warehouse.log("s.log"), 2),
    ):
        assert table.read().count() == spark.table(table.name).count() == n_rows


def test_replace_rejects_table_created_outside_tablekeep(spark, warehouse):
    table = warehouse.table("s.theirs")
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="did not create"):
        table.replace(spark.range(1))
    spark.catalog.refreshTable(table.name)
    assert spark.table(table.name).count() == 3
    assert not list(Path(warehouse.root).glob("s/theirs/table_version=*"))


@pytest.fixture
def statements(spark, monkeypatch):
    """Capture the SQL statements passed to `spark.sql`."""
    captured, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda sql: captured.append(sql) or original_sql(sql)
    )
    return captured


@pytest.mark.parametrize("layout", ["table", "dated_table"])
def test_adding_columns_and_descriptions_preserves_catalog_entry(
    spark, warehouse, statements, layout
):
    make_table = getattr(warehouse, layout)
    df = spark.range(1).withColumn("created_ts", F.localtimestamp())
    make_table("s.t").replace(df)
    table = make_table("s.t", Docs("Numbers", {"id": "A number", "x": "Another"}))
    table.replace(df.withColumn("x", F.lit(7)))
    assert not [sql for sql in statements if sql.startswith("DROP")]
    assert collect_sorted_rows(spark.table(table.name), "id", "x") == [(0, 7)]
    assert spark.catalog.getTable(table.name).description == "Numbers"
    comments = {
        column.name: column.description
        for column in spark.catalog.listColumns(table.name)
    }
    assert (comments["id"], comments["x"]) == ("A number", "Another")


def test_append_registers_only_new_partition(spark, warehouse, statements):
    log = warehouse.log("s.log")
    for entry_id in range(3):
        log.append(spark.range(1), str(entry_id))
    assert [sql.count("PARTITION (") for sql in statements if " ADD " in sql] == [
        1,
        1,
        1,
    ]


def test_scratch_warehouse_cannot_replace_persistent_table(
    spark, set_conf, lasting_warehouse, awkward_dir
):
    lasting_warehouse.publish_table(spark.range(3), "psa_survey.responses")
    with pytest.raises(ValueError, match="a lasting table"):
        scratch_warehouse = Warehouse(spark, create_scratch_folder(spark, "trial").path)
        scratch_warehouse.publish_table(spark.range(1), "psa_survey.responses")
    set_conf(WAREHOUSE_CONFIG_KEY, "")
    published_df = layers.publish_table(spark, awkward_dir)
    assert set(collect_sorted_rows(published_df, "schema_name")) == {
        ("psa_survey",),
        ("stg_survey",),
    }
    assert spark.table("psa_survey.responses").count() == 3


def test_reading_unwritten_table_raises_file_not_found(warehouse):
    for table in (
        warehouse.table("s.a"),
        warehouse.dated_table("s.b"),
        warehouse.log("s.c"),
    ):
        assert not table.exists()
        with pytest.raises(FileNotFoundError, match="has not been written"):
            table.read()


@pytest.mark.parametrize("name", ["orders", "a.b.c", "../x.y", "a.b`c"])
def test_rejects_malformed_table_name(warehouse, name):
    with pytest.raises(ValueError, match="schema.table"):
        warehouse.table(name)


def test_warehouse_supports_paths_with_spaces(spark, tmp_path, warehouse):
    warehouse_with_spaces = Warehouse(
        spark, str(tmp_path / "my data"), warehouse.prefix
    )
    assert (
        warehouse_with_spaces.publish_table(spark.range(2), "s.t").read().count() == 2
    )
    log = warehouse_with_spaces.log("s.log")
    assert (
        log.append(spark.range(3), "first").count()
        == spark.table(log.name).count()
        == 3
    )


def test_staging_view_exposes_source_without_copying_data(spark, tmp_path, warehouse):
    spark.range(3).write.parquet(str(tmp_path / "raw"))
    view_from_path = warehouse.staging_view(str(tmp_path / "raw"), "stg_shop.orders")
    view_from_name = warehouse.staging_view(view_from_path, "stg_shop.again")
    assert collect_sorted_rows(spark.table(view_from_name)) == [(0,), (1,), (2,)]
    assert spark.catalog.getTable(view_from_path).tableType == "VIEW"
    assert not list(Path(warehouse.root).rglob("*.parquet"))


def test_staging_view_includes_new_source_columns(spark, warehouse):
    raw = warehouse.publish_table(spark.range(1), "raw_shop.orders")
    view = warehouse.staging_view(raw.name, "stg_shop.orders")
    raw.replace(spark.range(1).withColumn("channel", F.lit("web")))
    assert collect_sorted_rows(spark.table(view)) == [(0, "web")]


def test_log_append_is_idempotent_and_supports_additive_schema_evolution(
    spark, frame, warehouse
):
    log = warehouse.log("s.log")
    log.append(frame("id int", [(1,)]), "first")
    assert collect_sorted_rows(log.append(frame("id int", [(9,)]), "first")) == [(1,)]
    log.append(frame("note string, id int", [("x", 2)]), "second")
    assert collect_sorted_rows(log.read()) == [(1, None), (2, "x")]
    assert collect_sorted_rows(
        spark.table(log.name), "id", "note"
    ) == collect_sorted_rows(log.read())
    with pytest.raises(ValueError, match="stored as int"):
        log.append(frame("id string", [("3",)]), "third")


def test_append_unseen_skips_existing_keys(frame, warehouse):
    log = warehouse.log("s.log")
    schema = "file string, line int"
    initial_rows = [("a", 1), ("z", 1), (None, 1)]
    assert log.append_unseen(frame(schema, []), ["file", "line"]) == 0
    assert log.append_unseen(frame(schema, initial_rows), ["file", "line"]) == 3
    overlapping_df = frame(schema, [("a", 1), ("a", 2), (None, 1)])
    assert log.append_unseen(overlapping_df, ["file", "line"]) == 1
    writes_before = log.writes()
    assert log.append_unseen(overlapping_df, ["file", "line"]) == 0
    assert log.writes() == writes_before
    assert set(collect_sorted_rows(log.read())) == {*initial_rows, ("a", 2)}


def test_partitioned_log_preserves_edge_case_values_and_column_order(
    spark, frame, warehouse
):
    log = warehouse.log("s.log", partition_by=["name"])
    rows = [("007", 1), ("a/b=c %", 2), (None, 3)]
    assert (
        collect_sorted_rows(log.append(frame("name string, n int", rows), "first"))
        == rows
    )
    assert (
        collect_sorted_rows(log.read())
        == collect_sorted_rows(spark.table(log.name), "name", "n")
        == rows
    )


def test_late_arriving_key_does_not_trigger_full_scan(
    spark, frame, warehouse, set_conf
):
    log = warehouse.log("s.log")
    log.append(spark.range(0, 100_000, 1, 20), "history")
    set_conf("spark.sql.adaptive.enabled", "false")
    pruned_df = prune_by_value_ranges(
        frame("id long", [(7,), (99_999,), (100_000,)]), log.read(), "id"
    )
    assert collect_sorted_rows(pruned_df) == [(7,), (99_999,)]
    assert get_scan_metric(pruned_df, "numOutputRows") <= 10_000


def test_new_log_supports_concurrent_appends(spark, warehouse):
    log = warehouse.log("s.log")
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(lambda n: log.append(spark.range(n, n + 1), f"run {n}"), range(4))
        )
    assert (
        collect_sorted_rows(log.read())
        == collect_sorted_rows(spark.table(log.name), "id")
        == [(0,), (1,), (2,), (3,)]
    )


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folder_uses_shared_checkpoint_dir_on_cluster():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert create_scratch_folder(cluster_session, "x").path.startswith(
        "hdfs:///shared/tablekeep/x-"
    )
    assert create_scratch_folder(
        make_stub_session("local[2]", {}), "x"
    ).path.startswith("file:///")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_stub_session("yarn", {}), "x")


def test_temporary_materialization_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with temporarily(materialized_df) as temp_df:
        files = [Path(uri.removeprefix("file:")) for uri in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == 3


def test_checkpoint_scope_deletes_intermediates_and_keeps_result(spark):
    with CheckpointScope() as scope:
        first_df = scope.write(spark.range(3))
        second_df = scope.write(first_df.distinct())
        files = [
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (first_df, second_df)
        ]
        scope.release(first_df)
        assert [file.exists() for file in files] == [False, True]
        result_df = scope.result(second_df.where("id > 0"))
    assert not files[1].exists() and result_df.count() == 2
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
