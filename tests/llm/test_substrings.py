"""Tests for difference-cover suffix sorting and substring deduplication."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablekeep.llm import queries
from tablekeep.llm.difference_cover import build_suffix_array
from tablekeep.llm.substrings import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.samples import (
    make_corpus_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    texts_by_doc_id,
)
from tests.support import assert_rows_equal, collect_by_key, collect_sorted_rows


def remove_flagged_bytes(text: str, flags: bytearray) -> bytes:
    return bytes(
        byte for byte, is_flagged in zip(text.encode(), flags) if not is_flagged
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=20), st.integers(1, 6))
def test_suffix_array_matches_naive_sort(pattern, n_repeats):
    symbols = pattern * n_repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(("min_bytes", "shard_bytes"), [(100, 600), (13, 50_000)])
def test_frequent_passages_and_edge_cases_match_brute_force(
    frame, set_conf, min_bytes, shard_bytes
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(min_bytes)
    passage = generate_text(rng, 60, "fr")
    original = generate_text(rng, 80, "ru")
    at_min, below_min, split = (
        generate_text(rng, 40)[:n] for n in (min_bytes, min_bytes - 1, min_bytes)
    )
    excerpts = [passage[rng.randrange(9) : rng.randint(70, 110)] for _ in range(80)]
    texts = [
        *[
            generate_text(rng, 9) + excerpt + generate_text(rng, 9)
            for excerpt in excerpts
        ],
        *[apply_random_edits(rng, original, 3) for _ in range(20)],
        *[
            f"[{at_min}]",
            f"({at_min})",
            f"[{below_min}]",
            f"({below_min})",
            split[:7],
            split[7:],
            split,
        ],
        *["ab" * 300, "line\n" * 90, "ba" * 70],
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    texts = texts_by_doc_id(rows)
    results = collect_by_key(
        remove_repeated_substrings(make_corpus_df(frame, rows), min_bytes, shard_bytes),
        "doc_id",
    )
    assert results.keys() == texts.keys()
    for doc_id, flags in brute_force.flag_repeated_bytes(texts, min_bytes).items():
        row = results[doc_id]
        assert list(map(tuple, row.spans)) == brute_force.find_true_runs(flags)
        assert (row.n_bytes, row.kept) == (
            len(flags),
            remove_flagged_bytes(texts[doc_id], flags),
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["empty", "short"]
)
def test_texts_shorter_than_min_bytes_are_unchanged(frame, rows):
    expected = [
        (i, len(text), [], text.encode()) for i, text in texts_by_doc_id(rows).items()
    ]
    assert_rows_equal(remove_repeated_substrings(make_corpus_df(frame, rows)), expected)


def test_query_matches_brute_force(spark, sample_dir):
    texts = texts_by_doc_id(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            len(flags),
            sum(flags),
            len(brute_force.find_true_runs(flags)),
            hashlib.sha256(remove_flagged_bytes(texts[doc_id], flags)).hexdigest(),
        )
        for doc_id, flags in brute_force.flag_repeated_bytes(texts, 100).items()
    ]
    assert_rows_equal(queries.removed_substrings(spark, sample_dir), expected)
