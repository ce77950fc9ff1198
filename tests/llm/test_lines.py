"""Tests for the line-level suffix array and line deduplication."""

import random
from os.path import commonprefix

import pytest

from tablekeep.llm.line_suffixes import build_suffix_array
from tablekeep.llm.lines import deduplicate_lines
from tablekeep.sources.scratch import CheckpointScope
from tests.llm import brute_force
from tests.llm.samples import make_corpus_df, edge_case_rows, texts_by_doc_id
from tests.support import assert_rows_equal, collect_by_key


def test_suffix_ranks_and_lcp_match_naive_sort(frame, many_ranges):
    rng = random.Random(1)
    sequences = [
        rng.choices([1, 2, 3], [6, 2, 1], k=rng.randint(1, 25)) for _ in range(30)
    ]
    sequences += [sequences[0], [1] * 20]
    rows = [
        (d, i, s[i], len(s) - i) for d, s in enumerate(sequences) for i in range(len(s))
    ]
    sorted_suffixes = sorted((sequences[d][i:], d, i) for d, i, _, _ in rows)
    expected = [
        (
            d,
            i,
            rank,
            len(commonprefix([suffix, sorted_suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, d, i) in enumerate(sorted_suffixes)
    ]
    with CheckpointScope() as checkpoints:
        suffix_array_df = build_suffix_array(
            frame("doc_id long, line_no int, line_id long, length int", rows),
            checkpoints,
        )
        assert_rows_equal(
            suffix_array_df.select("doc_id", "line_no", "place", "lcp"), expected
        )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 40), (3, 12)])
def test_repeated_runs_and_edge_cases_match_brute_force(
    frame, no_broadcasts, min_lines, min_chars
):
    rng = random.Random(min_lines)
    common_lines = [
        "",
        "ok",
        "a short line",
        "another line, a bit longer",
        "x" * 39,
        "y" * 38,
    ]
    rows = [
        (
            i,
            "\n".join(
                rng.choice([*common_lines, f"only in {i} at {k}"])
                for k in range(rng.randint(1, 12))
            ),
        )
        for i in range(80)
    ]
    rows += edge_case_rows()
    texts = texts_by_doc_id(rows)
    actual = collect_by_key(
        deduplicate_lines(make_corpus_df(frame, rows), min_lines, min_chars), "doc_id"
    )
    assert actual.keys() == texts.keys()
    for doc_id, flags in brute_force.flag_repeated_lines(
        texts, min_lines, min_chars
    ).items():
        row, lines = actual[doc_id], texts[doc_id].split("\n")
        assert (row.text or "") == "\n".join(
            line for line, is_removed in zip(lines, flags) if not is_removed
        )
        assert (row.n_lines, row.n_removed) == (len(flags), sum(flags))
        spans = [(run.first_line, run.first_line + run.n_lines) for run in row.runs]
        assert spans == brute_force.find_true_runs(flags)
        for run in row.runs:
            assert (run.source_doc_id, run.source_line) < (doc_id, run.first_line)
            assert (
                texts[run.source_doc_id].split("\n")[run.source_line]
                == lines[run.first_line]
            )
    assert actual[9000].text is None and actual[9006].text == "a new beginning"
    assert actual[9006].original.runs == "other"


def test_removes_frequent_short_footers_and_keeps_coincidental_repeats(frame):
    # The footers are synthetic.
    footers = ["All rights reserved."] * 3 + [
        "Sign in",
        "版权所有",
        "example.org/terms",
    ] * 30
    coincidental_repeats = ["The.", "", "* * *"] * 30 + ["So it is."] * 2
    middle_lines = footers + coincidental_repeats
    rows = [(i, f"above {i}\n{line}\nbelow {i}") for i, line in enumerate(middle_lines)]
    actual = collect_by_key(deduplicate_lines(make_corpus_df(frame, rows)), "doc_id")
    for (i, text), line in zip(rows, middle_lines):
        first_doc_id = middle_lines.index(line)
        if line in footers and i > first_doc_id:
            assert (actual[i].text, actual[i].runs) == (
                f"above {i}\nbelow {i}",
                [(1, 1, first_doc_id, 1)],
            )
        else:
            assert (actual[i].text, actual[i].runs) == (text, [])


def test_empty_corpus_has_no_lines(frame):
    assert deduplicate_lines(make_corpus_df(frame, [])).isEmpty()
