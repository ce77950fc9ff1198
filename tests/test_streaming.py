"""Tests that streaming output is unaffected by batch boundaries, restarts and batch replays."""

import uuid
from collections import Counter
from datetime import date, datetime
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablekeep import (
    LoadSpec,
    Run,
    StreamRun,
    UniqueCheck,
    ingest_folder,
    load_table,
    not_null,
    read_arrivals,
    stream_load,
)
from tablekeep.operators.parsing import parse_csv_lines
from tablekeep.plans.ingestion import IngestionConfig
from tablekeep.plans.loading import apply_delta, import_table, load_batch
from tablekeep.session import shuffle_partitions
from tablekeep.sources.scratch import materialize
from tablekeep.streaming.loads import (
    SummaryTable,
    IncrementalTotals,
    stream_deduplicate,
    stream_ingest,
)
from tablekeep.streaming.monitors import CheckTables, stream_checks, stream_metrics
from tests.support import (
    arrow_table,
    assert_rows_equal,
    measure_shuffle_bytes,
    collect_sorted_rows,
    measure_input_rows,
    measure_shuffle_rows,
)

SCHEMA = "version int, id int, status string"
SPEC = LoadSpec(["id"], ["status", "version"], order_by=["version"])
RECORDS = [
    (n, [None, 1, 2, 3, 3][n % 5], ["open", None, "closed"][n % 3]) for n in range(23)
]


class FileStreamSource:
    """A streaming input directory that is read one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, schema: str = SCHEMA):
        self.spark = spark
        self.schema = schema
        self.folder = base_dir / "inbox"
        self.how = StreamRun(str(base_dir / "progress"))
        self.folder.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            pq.write_table(
                arrow_table(self.schema, rows), self.folder / f"{uuid.uuid4()}.parquet"
            )

    def stream(self):
        return read_arrivals(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


def shuffle_into_batches(rows, seed=0):
    rows = Random(seed).sample(rows, len(rows))
    return rows[0::3], rows[1::3], rows[2::3]


def run_with_restart(monkeypatch, source, batches, start_query, table, method_name):
    """Fail the query right after its first call to `method_name` on `table`, then restart it.

    The first two batches are written before the failure and the rest before the restart.
    """
    original_method = getattr(table, method_name)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError("stopped")

    source.deliver(*batches[:2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(table, method_name, call_then_fail)
        start_query().awaitTermination()
    source.deliver(*batches[2:])
    start_query().awaitTermination()


@pytest.mark.parametrize(
    ("layout", "seed"), [("table", 0), ("table", 1), ("dated_table", 2)]
)
def test_target_and_summary_reflect_latest_versions(
    monkeypatch, inbox, warehouse, layout, seed
):
    table = getattr(warehouse, layout)("psa_s.t")
    summary = SummaryTable(
        warehouse.table("dwh_s.t"), lambda df: df.groupBy("status").count()
    )

    def start_query():
        return stream_load(inbox.stream(), table, SPEC, inbox.how, [summary])

    run_with_restart(
        monkeypatch,
        inbox,
        shuffle_into_batches(RECORDS, seed),
        start_query,
        table,
        "publish",
    )
    latest_records = {record[1]: record for record in RECORDS}.values()
    assert_rows_equal(table.read().select("version", "id", "status"), latest_records)
    assert_rows_equal(
        summary.table.read(), Counter(record[2] for record in latest_records).items()
    )
    assert set(collect_sorted_rows(table.read(), "created_by")) == {("stream_loader",)}


def test_replayed_batch_refreshes_summary_without_rewriting_target(
    monkeypatch, inbox, warehouse
):
    table = warehouse.table("psa_s.t")
    summary = SummaryTable(warehouse.table("dwh_s.t"), lambda df: df.groupBy().count())

    def start_query():
        return stream_load(inbox.stream(), table, SPEC, inbox.how, [summary])

    run_with_restart(monkeypatch, inbox, [RECORDS], start_query, table, "publish")
    assert len(table.writes()) == 1
    assert collect_sorted_rows(summary.table.read()) == [(4,)]


def test_small_batch_rewrites_and_reaggregates_only_affected_partitions(
    monkeypatch, frame, inbox, warehouse
):
    table = warehouse.dated_table("psa_s.t")
    for day in (1, 2):
        load_table(
            frame(SCHEMA, [(0, day, "open")]),
            table,
            SPEC,
            Run(run_ts=datetime(2024, 1, day)),
        )
    totals = IncrementalTotals(
        *map(warehouse.table, ["dwh_s.t", "dwh_s.parts"]),
        ["status"],
        {"n": F.count("*")},
    )
    totals.follow(table)
    files_before = set(table.read().inputFiles())
    original_read = table.read
    dates_read = []

    def start_query():
        return stream_load(inbox.stream(), table, SPEC, inbox.how)

    run_with_restart(
        monkeypatch,
        inbox,
        [[(1, 2, None)], [(2, 2, "closed")]],
        start_query,
        table,
        "publish",
    )
    unchanged_files = files_before & set(table.read().inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == [
        "created_date=2024-01-01"
    ]
    monkeypatch.setattr(
        table, "read", lambda dates: dates_read.append(dates) or original_read(dates)
    )
    totals.follow(table)
    assert dates_read == [{date(2024, 1, 2)}]
    assert collect_sorted_rows(totals.table.read()) == [("closed", 1), ("open", 1)]


def test_large_batch_shuffles_existing_versions_and_rows_once_each(
    spark, frame, inbox, warehouse, no_broadcasts
):
    table = warehouse.dated_table("psa_s.t")
    existing_rows = [(1, n, "open") for n in range(1000)]
    load_table(
        frame(SCHEMA, existing_rows), table, SPEC, Run(run_ts=datetime(2024, 1, 1))
    )
    batch = [(2 * (n % 2), n, "closed") for n in range(950, 1050)]
    inbox.deliver(batch)

    def run_load():
        stream_load(inbox.stream(), table, SPEC, inbox.how).awaitTermination()

    assert (
        len(existing_rows)
        < measure_shuffle_rows(spark, run_load)
        <= 2 * (len(existing_rows) + len(batch))
    )
    latest_by_id = {record[1]: record for record in sorted(existing_rows + batch)}
    assert_rows_equal(
        table.read().select("version", "id", "status"), latest_by_id.values()
    )


def test_first_batch_of_dated_table_is_shuffled_once(spark, inbox, warehouse):
    table = warehouse.dated_table("psa_s.t")
    batch = [(1, n, "open") for n in range(1000)]
    inbox.deliver(batch)

    def run_load():
        stream_load(inbox.stream(), table, SPEC, inbox.how).awaitTermination()

    assert measure_shuffle_rows(spark, run_load) == len(batch)
    assert_rows_equal(table.read().select("version", "id", "status"), batch)


def test_change_detection_shuffles_fewer_bytes_than_full_key_hashes(
    spark, frame, inbox, warehouse, no_broadcasts
):
    table = warehouse.dated_table("psa_s.t")
    existing_rows = [(1, n, "open") for n in range(5000)]
    load_table(
        frame(SCHEMA, existing_rows), table, SPEC, Run(run_ts=datetime(2024, 1, 1))
    )
    inbox.deliver(existing_rows)

    def run_load():
        stream_load(inbox.stream(), table, SPEC, inbox.how).awaitTermination()

    assert 0 < measure_shuffle_bytes(spark, run_load) < 2 * 32 * len(existing_rows)
    assert len(table.writes()) == 1


@pytest.mark.parametrize(
    ("keys", "n_distinct"),
    [
        ("double('0.0'), double('-0.0'), double('NaN'), NULL", 3),
        ("map('a', 1, 'b', 2), map('b', 2, 'a', 1), map('a', NULL), NULL", 3),
        ("'N', 'n', '', NULL", 4),
    ],
)
def test_load_batch_matches_and_hashes_edge_case_keys_like_load_table(
    spark, warehouse, no_broadcasts, keys, n_distinct
):
    table = warehouse.dated_table("psa_s.t")
    expected_table = warehouse.table("psa_s.wanted")
    columns = [
        "int(id) AS version",
        f"array({keys})[int(id % 4)] AS id",
        "'open' AS status",
    ]
    for day, version_range in enumerate([(2, 5), (5, 8)], start=1):
        batch_df = spark.range(*version_range).selectExpr(*columns)
        run = Run(run_ts=datetime(2024, 1, day))
        load_batch(batch_df, table, SPEC, run)
        load_table(batch_df, expected_table, SPEC, run)
    assert table.read().count() == n_distinct
    assert sorted(table.read().toJSON().collect()) == sorted(
        expected_table.read().toJSON().collect()
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_apply_delta_gives_same_rows_with_and_without_broadcast(
    frame, warehouse, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    table, expected_table = map(warehouse.dated_table, ["psa_s.t", "psa_s.wanted"])
    first_run, second_run = (Run(run_ts=datetime(2024, 1, day)) for day in (1, 2))
    load_table(
        frame(SCHEMA, [(0, None, "open"), (0, 1, "open")]), table, SPEC, first_run
    )
    load_table(frame(SCHEMA, [(0, 2, "open")]), table, SPEC, second_run)
    load_table(
        frame(SCHEMA, [(1, None, None), (0, 1, "open"), (1, 3, "new")]),
        expected_table,
        SPEC,
        first_run,
    )
    change_type = F.when(F.col("id") == 3, "insert").otherwise("update")
    upserts_df = (
        expected_table.read()
        .where("version = 1")
        .withColumn("change_type", change_type)
    )
    deletes_df = table.read().where("id = 2").withColumn("change_type", F.lit("delete"))
    apply_delta(materialize(upserts_df.union(deletes_df)), table, SPEC)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        expected_table.read()
    )


def make_dated_table(spark, warehouse, day_expr: str, n_rows: int):
    """Create a table partitioned by creation date.

    `day_expr` is a SQL expression for the day of January 2024 on which each row was created.
    """
    created_ts_expr = f"make_timestamp_ntz(2024, 1, {day_expr}, 0, 0, 0) AS created_ts"
    df = spark.range(n_rows).selectExpr(
        "id", "'open' AS status", "0 AS version", created_ts_expr
    )
    table = warehouse.dated_table("psa_s.t")
    import_table(df, table, SPEC)
    return table


def as_closed_updates(df):
    return df.withColumns({"status": F.lit("closed"), "change_type": F.lit("update")})


def test_large_delta_scans_existing_rows_once(spark, warehouse, no_broadcasts):
    table = make_dated_table(spark, warehouse, "1 + id % 2", 1000)
    delta_df = materialize(as_closed_updates(table.read().where("id < 100")))
    assert (
        measure_input_rows(spark, lambda: apply_delta(delta_df, table, SPEC))
        <= 1000 + 2 * 100
    )
    assert Counter(collect_sorted_rows(table.read(), "status")) == {
        ("open",): 900,
        ("closed",): 100,
    }


def test_skewed_partition_rewrite_balances_tasks_and_limits_file_count(
    spark, warehouse, no_broadcasts, set_conf
):
    table = make_dated_table(
        spark, warehouse, "if(id % 5 > 0, 1, nullif(2 + id % 4, 2))", 40_000
    )
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    apply_delta(
        materialize(as_closed_updates(table.read().where("id < 100"))), table, SPEC
    )
    rows_per_file = [
        n
        for _, n in collect_sorted_rows(
            table.read().groupBy(F.input_file_name()).count()
        )
    ]
    n_tasks, n_dates = shuffle_partitions(spark), 5
    assert sum(rows_per_file) == 40_000
    assert len(rows_per_file) < n_tasks + n_dates
    assert max(rows_per_file) < 1.15 * 40_000 / n_tasks


@pytest.mark.parametrize("changed", [[], [None], [None, 1, 2]])
def test_large_delta_handles_null_keys_duplicate_keys_and_null_dates(
    frame, warehouse, no_broadcasts, changed
):
    day = datetime(2024, 1, 1)
    key_timestamps = [(None, None), (1, day), (1, day), (2, None), (3, day), (3, day)]
    table = warehouse.dated_table("psa_s.t")
    rows = [(0, key, None, ts) for key, ts in key_timestamps]
    import_table(frame(f"{SCHEMA}, created_ts timestamp_ntz", rows), table, SPEC)
    keys_df = frame("key int", [(key,) for key in changed])
    matched_df = (
        table.read().join(keys_df, F.col("id").eqNullSafe(F.col("key"))).drop("key")
    )
    apply_delta(as_closed_updates(matched_df.distinct()), table, SPEC)
    unchanged_rows = [(key, None) for key, _ in key_timestamps if key not in changed]
    assert_rows_equal(
        table.read().select("id", "status"),
        unchanged_rows + [(key, "closed") for key in changed],
    )


def make_totals(warehouse, group_col: str) -> IncrementalTotals:
    return IncrementalTotals(
        *map(warehouse.table, ["dwh_s.t", "dwh_s.parts"]),
        [group_col],
        {"n": F.count("*")},
    )


@pytest.mark.parametrize(
    ("n_changed_dates", "n_read"), [(1, 50 + 100 + 100), (2, 100 + 100)]
)
def test_totals_read_previous_partial_aggregates_only_for_unchanged_dates(
    spark, warehouse, n_changed_dates, n_read
):
    table = make_dated_table(spark, warehouse, "nullif(id % 2, 0)", 100)
    totals = make_totals(warehouse, "id")
    totals.follow(table)
    apply_delta(
        as_closed_updates(table.read().where(F.col("id") < n_changed_dates)),
        table,
        SPEC,
    )
    assert measure_input_rows(spark, lambda: totals.follow(table)) <= n_read
    assert_rows_equal(totals.table.read(), [(n, 1) for n in range(100)])


def test_totals_handle_empty_batches_null_keys_duplicates_and_unversioned_partials(
    frame, warehouse
):
    table = warehouse.dated_table("psa_s.t")
    totals = make_totals(warehouse, "status")

    def load_and_get_totals(day, batch):
        load_batch(
            frame(SCHEMA, batch), table, SPEC, Run(run_ts=datetime(2024, 1, day))
        )
        totals.follow(table)
        return dict(collect_sorted_rows(totals.table.read()))

    assert load_and_get_totals(1, []) == {}
    assert load_and_get_totals(2, [(0, None, None), (0, 1, "open")] * 2) == {
        None: 1,
        "open": 1,
    }
    totals.parts.replace(totals.parts.read().limit(0))
    assert load_and_get_totals(3, [(0, 2, None)]) == {None: 2, "open": 1}
    assert load_and_get_totals(4, [(1, 1, None)]) == {None: 3}


def test_ingest_folder_ingests_each_file_once_and_preserves_line_numbers(
    monkeypatch, inbox, warehouse, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    raw = warehouse.log("raw_s.t")
    quarantine = warehouse.log("raw_s.bad")
    config = IngestionConfig(
        parse_csv_lines, "n int NOT NULL", raw, quarantine, has_header=True
    )
    ingest = partial(ingest_folder, str(inbox.folder), config, inbox.how.checkpoint)
    ingest("nothing yet")
    lines = {n: str(n) for n in range(1, 1001)} | {
        1: "n",
        300: "",
        777: "made-up\rjunk",
    }
    (inbox.folder / "a b.csv").write_bytes("\r\n".join(lines.values()).encode())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(quarantine, "append_unseen", lambda *_: 1 / 0)
        ingest("first")
    ingest("first")
    (inbox.folder / "a b.csv").write_text("changed since\n" * 2000)
    (inbox.folder / "c.csv").write_text("n\n2\n")
    ingest("second")
    valid_rows = [
        ("a b.csv", n, "first", n) for n in range(2, 1001) if n not in (300, 777)
    ]
    assert_rows_equal(raw.read(), [*valid_rows, ("c.csv", 2, "second", 2)])
    assert collect_sorted_rows(quarantine.read(), "line_no", "raw_line") == [
        (300, ""),
        (777, lines[777]),
    ]


def test_stream_deduplicate_stages_each_record_once(monkeypatch, inbox, warehouse):
    staging = warehouse.log("stg_s.t")

    def start_query():
        return stream_deduplicate(inbox.stream(), staging, ["version"], inbox.how)

    batches = shuffle_into_batches(RECORDS * 2)
    run_with_restart(monkeypatch, inbox, batches, start_query, staging, "append_unseen")
    assert_rows_equal(staging.read(), RECORDS)


def test_failure_between_raw_and_quarantine_writes_loses_no_lines(
    monkeypatch, spark, tmp_path, warehouse
):
    source = FileStreamSource(
        spark, tmp_path, "file_name string, line_no int, raw_line string"
    )
    config = IngestionConfig(
        parse_csv_lines, "n int", warehouse.log("raw_s.t"), warehouse.log("raw_s.bad")
    )
    lines = [("f", n, str(n) if n % 2 else "made-up junk") for n in range(12)]

    def start_query():
        return stream_ingest(source.stream(), config, source.how)

    batches = shuffle_into_batches(lines * 2)
    run_with_restart(
        monkeypatch, source, batches, start_query, config.raw, "append_unseen"
    )
    assert_rows_equal(config.raw.read().select("n"), [(n,) for n in range(1, 12, 2)])
    assert_rows_equal(
        config.quarantine.read().select("line_no"), [(n,) for n in range(0, 12, 2)]
    )


def test_stream_checks_do_not_double_count_replayed_batches(
    monkeypatch, inbox, warehouse
):
    tables = CheckTables(
        warehouse.table("m.results"), *map(warehouse.log, ["m.parts", "m.bad"])
    )

    def start_query():
        stream_df = inbox.stream().withColumn("state", F.col("status"))
        return stream_checks(stream_df, [not_null("id")], ["state"], tables, inbox.how)

    run_with_restart(
        monkeypatch,
        inbox,
        shuffle_into_batches(RECORDS),
        start_query,
        tables.results,
        "replace",
    )
    invalid_records = [record for record in RECORDS if record[1] is None]
    row_counts, failure_counts = (
        Counter(record[2] for record in rows) for rows in (RECORDS, invalid_records)
    )
    expected = [
        (state, "id_not_null", n, failure_counts[state], "fail")
        for state, n in row_counts.items()
    ]
    assert_rows_equal(tables.results.read(), expected)
    assert_rows_equal(
        tables.failures.read().select("version", "id", "status"), invalid_records
    )
    with pytest.raises(ValueError, match="batch by batch"):
        stream_checks(inbox.stream(), [UniqueCheck("u", ["id"])], [], tables, inbox.how)


def test_stream_metrics_do_not_double_count_replayed_batches(
    monkeypatch, inbox, warehouse
):
    table = warehouse.table("m.metrics")

    def start_query():
        return stream_metrics(
            inbox.stream(), ["id"], {"n_rows": F.count("*")}, table, inbox.how
        )

    run_with_restart(
        monkeypatch, inbox, shuffle_into_batches(RECORDS), start_query, table, "publish"
    )
    assert_rows_equal(
        table.read().select("id", "n_rows"), Counter(r[1] for r in RECORDS).items()
    )


def test_running_stream_loads_csv_files_with_source_file_names(spark, inbox, warehouse):
    table = warehouse.table("psa_s.t")
    spec = LoadSpec(["id"], ["version", "file"], order_by=["version"])
    schema = "id int, version int"
    stream_df = read_arrivals(spark, str(inbox.folder), schema, "csv", file_col="file")
    (inbox.folder / "first.csv").write_text("id,version\n1,1\n")
    query = stream_load(
        stream_df, table, spec, StreamRun(inbox.how.checkpoint, every="1 second")
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(table.read(), "id", "file") == [(1, "first.csv")]
