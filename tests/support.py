"""Test helpers for building small DataFrames, comparing results and reading Spark metrics."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_table(ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df_factory(spark):
    return lambda ddl, rows: spark.createDataFrame(
        arrow_table(ddl, rows), StructType.fromDDL(ddl)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda r: repr([v for v in r if not isinstance(v, float)])
    )


def collect_sorted_rows(df: DataFrame, *cols: str) -> list[tuple]:
    return sort_rows((df.select(*cols) if cols else df).collect())


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_rows_equal(df: DataFrame, expected) -> None:
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_metric(df: DataFrame, name: str) -> int:
    """Return a metric of the first file scan. `df` must have been collected with AQE disabled."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(name).value()


def measure_input_rows(spark, action) -> int:
    """Run `action` and return the number of rows its stages read from files."""
    _marker, *stages = _run_and_get_stages(spark, action)
    return sum(stage.inputRecords() for stage in stages)


def measure_shuffle_rows(spark, action) -> int:
    """Run `action` and return the number of shuffle records its stages write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def measure_shuffle_bytes(spark, action) -> int:
    """Run `action` and return the number of compressed shuffle bytes its stages write."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark, action) -> list:
    context = spark.sparkContext._jsc.sc()

    def run_marker_job() -> list[int]:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        latest_job = context.statusStore().jobsList(None).head()
        return list(map(int, latest_job.stageIds().mkString(" ").split()))

    [start_id] = run_marker_job()
    action()
    [end_id] = run_marker_job()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, range(start_id, end_id)
    )
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
