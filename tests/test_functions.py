from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import md5

import pytest

from tablekeep.functions import times
from tablekeep.functions.hashing import surrogate_key
from tablekeep.functions.quoting import identifier, literal
from tablekeep.functions.statistics import exact_mean


def hashes(df):
    return [row[0] for row in df.select(surrogate_key(df, df.columns)).collect()]


def test_hashes_follow_the_documented_encoding(frame):
    encodings = {
        ("a|b", Decimal("0.5"), 7): "3:a|b|4:0.50|1:7",
        (None, Decimal("-12"), None): "N|6:-12.00|N",
        ("", Decimal(0), -1): "0:|4:0.00|2:-1",
        ("N", None, 0): "1:N|N|1:0",
        (
            " é🙂",
            Decimal("9999999999999999.99"),
            1,
        ): "3: é🙂|19:9999999999999999.99|1:1",
    }
    df = frame("text string, amount decimal(18,2), n bigint", encodings)
    assert hashes(df) == [md5(text.encode()).hexdigest() for text in encodings.values()]


@pytest.mark.parametrize(
    ("dtype", "values"),
    [
        (
            "array<string>",
            [None, [], [None], [""], ["N"], ["a", "b"], ["b", "a"], ["a|1:b"]],
        ),
        (
            "array<array<int>>",
            [[[1], [2]], [[1, 2]], [[1, 2], []], [[1, 2], None], [[None]]],
        ),
        (
            "struct<a:string,b:string>",
            [None, (None, None), ("x", None), (None, "x"), ("", "x")],
        ),
        (
            "map<string,int>",
            [None, {}, {"a": None}, {"a": 1}, {"a": 1, "b": 2}, {"a": 2, "b": 1}],
        ),
        ("binary", [None, b"", b"\xfe", b"\xff"]),
        ("double", [None, 0.0, 0.1 + 0.2, 0.3, float("nan"), float("inf")]),
    ],
)
def test_different_values_hash_differently(frame, dtype, values):
    actual = hashes(frame(f"`odd name` {dtype}", [(value,) for value in values]))
    assert None not in actual
    assert len(set(actual)) == len(values)


@pytest.mark.parametrize(
    ("dtype", "values"),
    [
        ("map<string,int>", [{"a": 1, "b": 2}, {"b": 2, "a": 1}]),
        ("double", [0.0, -0.0]),
    ],
)
def test_equal_values_have_equal_hashes(frame, dtype, values):
    assert len(set(hashes(frame(f"x {dtype}", [(value,) for value in values])))) == 1


def test_hashes_do_not_depend_on_session_config(frame, set_conf):
    row = (
        datetime(2024, 3, 10, 7, tzinfo=UTC),
        datetime(2024, 3, 10, 2, 30),
        Decimal("1e-9"),
    )
    df = frame("instant timestamp, wall timestamp_ntz, tiny decimal(20,10)", [row])
    before = hashes(df)
    set_conf("spark.sql.session.timeZone", "Asia/Kolkata")
    set_conf("spark.sql.ansi.enabled", "false")
    assert hashes(df) == before


@pytest.mark.parametrize(
    "moment",
    [datetime(2024, 3, 10, 2, 30, 1, 700_000), datetime(1969, 12, 31, 23, 59, 59, 1)],
)
def test_timestamp_arithmetic_uses_wall_clock_time(spark, moment):
    ts = times.timestamp_literal(moment)
    second_start, hour_start, week_start = (
        spark.range(1)
        .select(
            times.from_whole_seconds(times.to_whole_seconds(ts)),
            times.truncate_to_hour(ts),
            times.week_start(ts),
        )
        .first()
    )
    assert second_start == moment.replace(microsecond=0)
    assert hour_start == moment.replace(minute=0, second=0, microsecond=0)
    assert week_start == date.fromisocalendar(*moment.isocalendar()[:2], 1)


def test_exact_mean_is_identical_across_group_sizes(frame):
    rows = [(size, Decimal("10.10")) for size in range(1, 30) for _ in range(size)]
    df = frame("size int, amount decimal(18,2)", rows)
    assert {
        row[1] for row in df.groupBy("size").agg(exact_mean(df, "amount")).collect()
    } == {10.1}


@pytest.mark.parametrize(
    "value",
    [
        'it\'s \\ "x"\n',
        "${env:HOME}",
        -3,
        Decimal("1.50"),
        True,
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
    ],
)
def test_quoted_literals_and_identifiers_round_trip(spark, value):
    row = spark.sql(f"SELECT {literal(value)} AS {identifier('a`b.c')}").first()
    assert row["a`b.c"] == value
