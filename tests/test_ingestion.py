"""Test ingestion of raw lines and files. The malformed lines are synthetic test data."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tablekeep import ingest_files
from tablekeep.operators.parsing import parse_csv_lines, parse_json_lines
from tablekeep.plans.ingestion import IngestionConfig, ingest_lines
from tests.support import collect_by_key, collect_sorted_rows

LONG_TEXT = 'ab"' * 40_000
CSV_SCHEMA = "id bigint, amount decimal(5,2), note string, at timestamp_ntz"
CSV_LINES = {
    "1,2.5,x,2024-03-10 02:30:00": (
        1,
        Decimal("2.50"),
        "x",
        datetime(2024, 3, 10, 2, 30),
    ),
    '"-1","999.990"," a,""b"" \\",': (-1, Decimal("999.99"), ' a,"b" \\', None),
    ',"","",': (None, None, None, None),
    ",,\t🙂 ,": (None, None, "\t🙂 ", None),
    ',,"' + LONG_TEXT.replace('"', '""') + '",': (None, None, LONG_TEXT, None),
    "": "bad_shape",
    "1,,": "bad_shape",
    "1,,,,": "bad_shape",
    '1,,"cut,': "bad_shape",
    '1,,"a"b,': "bad_shape",
    '1,,,,"cut': "bad_shape",
    "id,amount,note,at": "bad_value",
    " 1,,,": "bad_value",
    "1.0,,,": "bad_value",
    "9223372036854775808,,,": "bad_value",
    ",1.005,,": "bad_value",
    ",1000,,": "bad_value",
    ",1e1,,": "bad_value",
    ",.,,": "bad_value",
    ",,,2023-02-29 00:00:00": "bad_value",
    ",,,2024-01-01 24:00:00": "bad_value",
    ",,,2024-01-01T00:00:00": "bad_value",
    ",,,2024-01-01 00:00:00\n": "bad_value",
}

JSON_SCHEMA = """
    id int NOT NULL, ok boolean, day date, price decimal(4,2), items array<struct<a:string>>"""
JSON_LINES = {
    ' {"items":[{"a":"\\u00e9 ","b":1},{}],"new":1,"id":1} ': (
        1,
        *[None] * 3,
        [("é ",), (None,)],
    ),
    '{"id":2,"ok":false,"OK":5,"day":"2024-02-29","price":1.5,"items":null}': (
        2,
        False,
        date(2024, 2, 29),
        Decimal("1.50"),
        None,
    ),
    json.dumps({"id": 3, "items": [{"a": LONG_TEXT}]}): (
        3,
        None,
        None,
        None,
        [(LONG_TEXT,)],
    ),
    "": "bad_json",
    "null": "bad_json",
    '[{"id":1}]': "bad_json",
    '{"id":1': "bad_json",
    '{"id":1,}': "bad_json",
    "{'id':1}": "bad_json",
    '{"id":1}{"id":2}': "bad_json",
    '{"id":1},2]': "bad_json",
    "{}": "bad_value",
    '{"id":"1"}': "bad_value",
    '{"id":1.0}': "bad_value",
    '{"id":2147483648}': "bad_value",
    '{"id":1,"ok":1}': "bad_value",
    '{"id":1,"day":"2023-02-29"}': "bad_value",
    '{"id":1,"price":1.005}': "bad_value",
    '{"id":1,"items":{}}': "bad_value",
    '{"id":1,"items":[null]}': "bad_value",
    '{"id":1,"items":["a"]}': "bad_value",
    '{"id":1,"items":[{"a":1}]}': "bad_value",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "schema", "expected"),
    [
        (parse_csv_lines, CSV_SCHEMA, CSV_LINES),
        (parse_json_lines, JSON_SCHEMA, JSON_LINES),
    ],
    ids=["csv", "json"],
)
def test_parser_returns_values_or_rejection_reason(
    frame, set_conf, parse, schema, expected, ansi
):
    set_conf("spark.sql.ansi.enabled", ansi)
    lines_df = frame("raw_line string", [(line,) for line in expected]).repartition(2)
    for line, (_, outcome, reason, *values) in collect_by_key(
        parse(lines_df, schema), "raw_line"
    ).items():
        if isinstance(expected[line], str):
            assert (line, outcome, set(values)) == (line, expected[line], {None})
            assert reason
        else:
            assert (outcome, reason, tuple(values)) == ("ok", None, expected[line])


def test_ingest_lines_deduplicates_within_and_across_batches(frame, warehouse):
    raw = warehouse.log("raw_s.rows")
    quarantine = warehouse.log("raw_s.rejected")
    schema = "id int NOT NULL, note string"
    config = IngestionConfig(parse_csv_lines, schema, raw, quarantine, has_header=True)
    first_batch = [
        ("a", 1, "id,note"),
        ("a", 2, "1,x"),
        ("a", 2, "1,x"),
        ("a", 3, ",y"),
    ]
    for lines in (first_batch, [*first_batch, ("b", 2, "1,x")]):
        ingest_lines(
            frame("file_name string, line_no int, raw_line string", lines), config
        )
    assert collect_sorted_rows(raw.read()) == [("a", 2, 1, "x"), ("b", 2, 1, "x")]
    assert collect_sorted_rows(quarantine.read()) == [
        ("a", 3, ",y", "bad_value", "id is no int")
    ]


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("csv", 'id,note\n1," a,""b""\nc\\"\n2,\n'),
        ("json", '{"note":" a,\\"b\\"\\nc\\\\","id":1}\n{"id":2,"new":0}\n'),
    ],
)
def test_ingest_files_applies_schema_and_adds_file_name(
    spark, tmp_path, file_format, content
):
    file_name = f"día 1+2%.{file_format}"
    (tmp_path / file_name).write_text(content)
    df = ingest_files(spark, str(tmp_path), file_format, "id int, note string")
    assert collect_sorted_rows(df) == [
        (1, ' a,"b"\nc\\', file_name),
        (2, None, file_name),
    ]


@pytest.mark.parametrize("content", ["id,note\nx,y\n", "note,id\n1,2\n"])
def test_ingest_files_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="a.csv"):
        ingest_files(spark, str(tmp_path), "csv", "id int, note string").collect()
