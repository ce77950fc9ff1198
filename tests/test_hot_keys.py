"""Test that operators return exact results and distribute work across tasks under data skew."""

import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekeep.jobs import previews
from tablekeep.operators.deliveries import find_sequence_gaps
from tablekeep.operators.group_checks import exact_median
from tablekeep.operators.history import build_change_history, state_as_of
from tablekeep.operators.joins import find_hot_keys, prefilter_by_key_bitmap, lookup
from tablekeep.operators.links import resolve_chains
from tablekeep.operators.ordered import RunningAggregate, in_order
from tests.support import assert_rows_equal, get_final_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark, set_conf):
    """Return 24,000 rows where one third have a null key and one third have key 1."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.expr("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id % 500 END")
    value = F.nullif(F.xxhash64("id") % 7, F.lit(0))
    return spark.range(0, 24_000, 1, 8).select(
        "id", key.alias("key"), value.alias("value")
    )


def max_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_broadcast_lookup(frame, skewed, set_conf, how):
    lookup_df = frame(
        "key bigint, name string",
        [(None, "a"), (1, "b"), (1, "c"), (2, "d"), (-1, "e")],
    )
    broadcast_df = lookup(skewed, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_final_plan(broadcast_df)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    salted_df = lookup(skewed, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_final_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(broadcast_df)
    null_key_partitions = (
        salted_df.select("key", F.spark_partition_id()).where("key IS NULL").distinct()
    )
    assert null_key_partitions.count() >= 4


@pytest.mark.parametrize(("n_keys", "most_kept"), [(100, 2000), (50_000, 100_000)])
def test_bitmap_prefilter_has_no_false_negatives(spark, set_conf, n_keys, most_kept):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "4k")
    table_df, keys_df = (
        spark.range(n).selectExpr("nullif(id, 0) AS key") for n in (100_000, n_keys)
    )
    filtered_df = prefilter_by_key_bitmap(table_df, keys_df, ["key"])
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() <= most_kept


def test_hot_keys_are_found_in_one_pass(spark, skewed):
    n_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda key: n_read.add(1) or key, "long").asNondeterministic()
    hot_keys_df = find_hot_keys(skewed.withColumn("key", counting_udf("key")), ["key"])
    assert collect_sorted_rows(hot_keys_df, "key") == [(1,), (None,)]
    assert n_read.value == 24_000


def test_change_history_shuffles_non_hot_keys_once_and_compares_hashes(
    spark, skewed, tmp_path, no_broadcasts
):
    skewed.write.parquet(str(tmp_path / "log"))
    changelog = spark.read.parquet(str(tmp_path / "log"))
    plan = get_final_plan(
        build_change_history(changelog, ["key"], ["value"], F.col("id"), ["id"])
    )
    non_hot_plan, _ = plan.split("FileScan", 1)
    assert non_hot_plan.count("Exchange hashpartitioning") == 1
    assert "_payload, _payload" in non_hot_plan


def test_latest_per_key_uses_partial_aggregation_before_shuffle(
    spark, sample_dir, no_broadcasts
):
    plan = get_final_plan(previews.latest_per_key(spark, sample_dir))
    payload_plan, _ = plan.split("FileScan", 1)
    assert (payload_plan.count("Exchange"), payload_plan.count("partial_max")) == (1, 1)
    assert plan.count("FileScan") == 2


def test_running_aggregates_match_window_functions_without_partition_skew(skewed):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.orderBy(F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)
    baseline_df = skewed.select(
        "*",
        F.sum(value).over(preceding),
        F.max(value).over(preceding),
        F.min(value).over(following),
    )
    result = in_order(skewed.union(skewed), ["key"], ["id"]).with_running(
        total=RunningAggregate("sum", value),
        high=RunningAggregate("max", value),
        low=RunningAggregate("min", value, later=True),
    )
    assert collect_sorted_rows(result.rows) == collect_sorted_rows(baseline_df)
    assert (
        max_partition_fraction(result.rows) < 0.25 < max_partition_fraction(baseline_df)
    )


def test_hot_key_history_has_contiguous_validity_intervals(frame):
    rng, start = Random(3), datetime(2024, 1, 1)
    changelog = [
        (
            rng.choice([None, None, rng.randrange(50)]),
            {"s": rng.choice([None, 1, 1, 1])},
            ts,
            n,
        )
        for n in range(6000)
        for ts in [
            rng.choice([None, *[start + timedelta(minutes=rng.randrange(4000))] * 20])
        ]
    ]
    states_by_key = defaultdict(dict)
    for key, state, ts, _ in changelog:
        if ts:
            states_by_key[key][ts] = state
    expected = []
    for key, states in states_by_key.items():
        versions = [(None, "nothing yet"), *sorted(states.items())]
        changes = [new for old, new in pairwise(versions) if new[1] != old[1]]
        intervals = enumerate(pairwise([*changes, (None, None)]), start=1)
        expected += [
            (key, n, state, valid_from, valid_to)
            for n, ((valid_from, state), (valid_to, _)) in intervals
        ]

    changelog_df = frame(
        "key int, state map<string,int>, at timestamp_ntz, n int", changelog
    )
    history = build_change_history(changelog_df, ["key"], ["state"], F.col("at"), ["n"])
    assert_rows_equal(history, expected)
    as_of_ts = next(
        valid_from for key, n, _, valid_from, _ in expected if key is None and n == 100
    )
    expected_snapshot = [
        row for row in expected if row[3] <= as_of_ts < (row[4] or datetime.max)
    ]
    assert_rows_equal(state_as_of(history, as_of_ts), expected_snapshot)


def test_median_is_exact_for_large_groups(frame):
    rng = Random(5)
    groups = {
        None: [rng.randrange(10**6) for _ in range(4000)],
        1: [rng.randrange(3000) for _ in range(3001)],
        2: [1, 1, 2, 2],
        3: [7],
    }
    df = frame(
        "key int, x int", [(key, x) for key, xs in groups.items() for x in [*xs, None]]
    )
    expected = [(key, float(statistics.median(xs))) for key, xs in groups.items()]
    assert_rows_equal(exact_median(df, ["key"], "x"), expected)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, warehouse, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    created_ts = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(if(id < 100, 1, 0)) AS created_ts"
    table = warehouse.dated_table("psa_shop.orders")
    table.replace(spark.range(0, 100_000, 1, 8).selectExpr("id", created_ts))
    file_counts = Counter(Path(file).parent.name for file in table.read().inputFiles())
    assert file_counts["created_date=2024-01-01"] >= 4
    assert file_counts["created_date=2024-01-02"] == 1
    assert table.read().count() == 100_000


def test_finds_sequence_gaps_within_and_across_blocks(frame):
    missing = {*range(1, 3), 8191, 8192, 9000, *range(16_000, 33_000)}
    rows = [("a", n) for n in range(-2, 34_000) if n not in missing] + [
        ("b", 1),
        ("b", 1),
    ]
    assert_rows_equal(
        find_sequence_gaps(frame("file string, n int", rows), ["file"], "n"),
        [
            ("a", 1, 2, 2),
            ("a", 8191, 8192, 2),
            ("a", 9000, 9000, 1),
            ("a", 16_000, 32_999, 17_000),
        ],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_resolves_chains_of_any_depth(frame, set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    links = {n: n + 1 for n in range(300)} | {300: None, 400: 400, 500: 501, 501: -1}
    links |= {600: 601, 601: 602, 602: 603, 603: 601} | dict.fromkeys(
        range(1000, 3000), 17
    )

    def traverse_chain(id_):
        for n_hops in range(len(links) + 1):
            if links.get(id_) is None:
                return ("ok" if id_ in links else "dangling"), id_, n_hops
            id_ = links[id_]
        return "cycle", None, None

    chains = resolve_chains(
        frame("id bigint, next bigint", links.items()), "id", "next"
    )
    assert_rows_equal(chains, [(id_, *traverse_chain(id_)) for id_ in links])
