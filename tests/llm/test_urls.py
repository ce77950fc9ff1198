"""Tests for URL allow and block rules. All URLs are made up for the tests."""

import hashlib
from itertools import count

import pytest

from tablekeep.llm import queries, queries_sql
from tablekeep.llm.urls import classify_urls, create_url_rules
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    collect_sorted_rows,
)

PAGES_SCHEMA = "page_id long, url string, host string, rule string, id string"
RULES_SCHEMA = "host string, path string, verdict string"
CASES = [
    (
        "https://a.example.net/en/1?x=/de/#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("HTTP://EXAMPLE.NET/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?q=/en/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://É.Org/fr/http://net/", "É.org", "/fr/http://net/", "org/fr/", "allow"),
    (
        "x://" + "a." * 9000 + "net/" + "b/" * 9000,
        "a." * 9000 + "net",
        "/" + "b/" * 9000,
        "net/",
        "block",
    ),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(frame, rows):
    return frame(PAGES_SCHEMA, [(*row, "other", "other", "other") for row in rows])


@pytest.mark.parametrize(
    "limit", ["10m", "64", "-1"], ids=["broadcast", "bitmap", "shuffle"]
)
def test_edge_case_urls_get_same_verdicts_across_join_strategies(
    spark, frame, set_conf, limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", limit)
    rows = [(i, case[0]) for i, case in enumerate(CASES)]
    pages_df = make_pages_df(frame, [*rows, rows[0], (1, None), (None, "http://net/")])
    classified_df = classify_urls(pages_df, create_url_rules(spark, queries.URL_RULES))
    assert_rows_equal(classified_df, [(i, *case[1:]) for i, case in enumerate(CASES)])
    assert "Python" not in get_final_plan(classified_df)


def test_tie_break_prefers_longer_host_then_block_rule(frame):
    rules = [
        ("a.b", "/", "allow"),
        ("b", "/cd", "block"),
        ("X", None, "allow"),
        ("x", "", "block"),
    ]
    pages_df = make_pages_df(
        frame, [(1, "s://a.b/cd"), (2, "s://x"), (3, "s://y/"), (4, None)]
    )
    classified_df = classify_urls(
        pages_df,
        frame(RULES_SCHEMA, [*rules, (None, "", "allow"), ("", "", "allow")]),
        "block",
    )
    assert collect_sorted_rows(classified_df, "page_id", "rule", "verdict") == [
        (1, "a.b/", "allow"),
        (2, "x", "block"),
        (3, None, "block"),
        (4, None, "block"),
    ]


def test_hash_prefix_collision_does_not_match_rule(spark, frame):
    hosts_by_prefix = {}
    for number in count():
        host = f"h{number}"
        blocked_host = hosts_by_prefix.setdefault(
            hashlib.sha256(f"{host}#/".encode()).digest()[:4], host
        )
        if blocked_host != host:
            break
    pages_df = make_pages_df(frame, [(1, f"s://{blocked_host}/"), (2, f"s://{host}/")])
    classified_df = classify_urls(
        pages_df, create_url_rules(spark, [("block", f"{blocked_host}/")])
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]


def test_handles_empty_tables_and_rejects_invalid_verdicts(spark, frame):
    pages_df = make_pages_df(frame, [(1, "s://net/")])
    assert collect_sorted_rows(
        classify_urls(pages_df, create_url_rules(spark, [])), "verdict"
    ) == [("allow",)]
    assert classify_urls(
        make_pages_df(frame, []), create_url_rules(spark, queries.URL_RULES)
    ).isEmpty()
    with pytest.raises(ValueError, match="neither"):
        classify_urls(pages_df, frame(RULES_SCHEMA, [("net", "/", None)]))


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), sample_dir, queries_sql.URL_VERDICTS
    )
