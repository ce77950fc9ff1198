"""Tests for benchmark decontamination. All questions are synthetic."""

import random

import pytest

from tablekeep.llm import decontamination, queries
from tablekeep.llm.decontamination import find_contamination, flag_contamination
from tests.llm.samples import (
    make_corpus_df,
    edge_case_rows,
    generate_text,
    texts_by_doc_id,
)
from tests.support import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string, doc_id long"
QUESTION_TEMPLATE = (
    "{} walks {} to school and then buys {} apples from {}. If {} eats {} of them on the way, "
    "how many apples does {} bring to {} in the evening?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "3 miles", 12, "Ann", "he", 5, "Tom", "Ann"
)
VARIANT_QUESTION = QUESTION_TEMPLATE.format(
    "Émile Roy", "4.5km", "twenty", "Li", "she", 7, "Émile Roy", "Li"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Bo", "2 feet", 9, "Cy", "he", 4, "Di", "Ed"
)
SHORT_QUESTION = "which planet has the most moons"


@pytest.mark.parametrize("limit", ["10m", "-1"], ids=["broadcast", "shuffle"])
def test_detects_only_copies_and_consistent_variants(frame, set_conf, limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", limit)
    rng = random.Random(1)
    passages = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", " \n“"),
        VARIANT_QUESTION,
        INCONSISTENT_QUESTION,
        SHORT_QUESTION,
        "eats 5 of them on the way, how many apples",
        "Yes.",
        "1 Aa 2 Bb 3 Cc 4 Dd 5 Ee 6 Ff 7 Gg 8",
    ]
    rows = [
        (i, f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}")
        for i, passage in enumerate(passages)
    ]
    rows += [
        (20, f"{generate_text(rng, 200_000)} {VARIANT_QUESTION}"),
        (21, "which planet has"),
        (22, "the most moons"),
    ]
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, "Yes."),
        (4, None),
        (5, ""),
        (None, SHORT_QUESTION),
    ]
    items.append((6, "9 Zz 8 Yy 7 Xx 6 Ww 5 Vv 4 Uu 3 Tt 2"))
    benchmark_df = frame(BENCHMARK_SCHEMA, [(*item, 0) for item in items])
    matches_df = find_contamination(
        make_corpus_df(frame, [*rows, *edge_case_rows()]), benchmark_df
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (0, 1, 1.0, False),
        (1, 1, 1.0, False),
        (2, 1, 1.0, True),
        (4, 2, 1.0, False),
        (20, 1, 1.0, True),
    ]


def test_fully_matches_variants_of_questions_with_many_slots(frame):
    questions = [
        (
            "Tom drives 60 km in 2 hours. What is his speed?",
            "Ann drives 90 miles in 3 hours. What is her speed?",
        ),
        (
            "Tom buys 3 kg at 4 dollars and Ann buys 5 kg at 6 dollars. How much do they pay?",
            "Bo buys 7 lb at 2 euros and Cy buys 9 lb at 8 euros. How much do they pay?",
        ),
        (
            "Who ran the farthest? Tom 3 km, Ann 4 km, Bo 5 km",
            "Who ran the farthest? Cy 6 miles, Di 7 miles, Flo 8 miles",
        ),
        (
            "The loads: Tom 1 kg, Ann 2 kg, Bo 3 kg, Cy 4 kg. Who wins?",
            "The loads: Di 5 lb, Flo 6 lb, Gil 7 lb, Hal 8 lb. Who wins?",
        ),
        ("Tom owes Ann 3 dollars, Bo 4 dollars", "Cy owes Di 5 euros, Flo 6 euros"),
        ("Add 3 kg 200 g to 4 kg 900 g", "Add 5 lb 2 oz to 6 lb 9 oz"),
        ("Convert 5 feet 3 inches to cm", "Convert 6 yards 2 feet to cm"),
    ]
    non_matches = [
        "Ann sleeps 90 minutes in 3 days. What is her speed?",
        "Bo buys 7 lb at 7 euros and Bo buys 7 oz at 7 yen. How much do they pay?",
        "Di 5 lb, Flo 6 lb, Gil 7 lb, Hal 8 lb, Ida 9 lb",
        "Add 5 lb 2 oz or 6 lb 9 oz",
    ]
    rng = random.Random(3)
    variants = [variant for _, variant in questions]
    rows = list(enumerate(variants + non_matches))
    rows += [
        (100 + i, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
        for i, text in rows
    ]
    benchmark_df = frame(
        BENCHMARK_SCHEMA, [(i, item, 0) for i, (item, _) in enumerate(questions)]
    )
    matches_df = find_contamination(make_corpus_df(frame, rows), benchmark_df)
    assert sorted(map(tuple, matches_df.collect())) == [
        (id_offset + i, i, 1.0, True)
        for id_offset in (0, 100)
        for i in range(len(questions))
    ]


def test_aligns_shared_passage_once_per_benchmark_item(frame, monkeypatch):
    rng = random.Random(2)
    match_counts = []
    original_alignments = decontamination._alignments

    def alignments_spy(matches_df):
        match_counts.append(matches_df.count())
        return original_alignments(matches_df)

    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    preamble = generate_text(rng, 15)
    items = [(i, f"{preamble} {generate_text(rng, 15, 'de')}", 0) for i in range(200)]
    rows = [
        (i, f"{generate_text(rng, i % 20)} {preamble} {generate_text(rng, 20)}")
        for i in range(1000)
    ]
    flagged_df = flag_contamination(
        make_corpus_df(frame, rows), frame(BENCHMARK_SCHEMA, items)
    )
    assert collect_sorted_rows(flagged_df.groupBy(*flagged_df.columns[1:]).count()) == [
        (True, 200, 0.5, False, 1000)
    ]
    n_representations, n_windows = 2, 8
    assert match_counts == [n_representations * n_windows * len(items)]


def test_empty_tables_yield_no_contamination(frame):
    flagged_df = flag_contamination(
        make_corpus_df(frame, edge_case_rows()), frame(BENCHMARK_SCHEMA, [])
    )
    assert sorted(map(tuple, flagged_df.collect())) == [
        (doc_id, False, 0, 0.0, False) for doc_id in texts_by_doc_id(edge_case_rows())
    ]
    assert flag_contamination(
        make_corpus_df(frame, []), frame(BENCHMARK_SCHEMA, [(1, ORIGINAL_QUESTION, 0)])
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    docs_df, benchmark_df = (
        queries.read_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    item_words = [text.split() for (text,) in collect_sorted_rows(benchmark_df, "text")]
    item_texts = [" ".join(words) for words in item_words]
    ngrams = [
        " ".join(words[i : i + 6])
        for words in item_words
        for i in range(len(words) - 5)
    ]
    texts = {
        i: " ".join(text.split())
        for i, text in collect_sorted_rows(docs_df, "doc_id", "text")
    }
    flags = dict(
        collect_sorted_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
    )
    exact_match_ids = [
        i for i, text in texts.items() if any(item in text for item in item_texts)
    ]
    assert exact_match_ids and all(flags[i] for i in exact_match_ids)
    assert all(any(ngram in texts[i] for ngram in ngrams) for i in texts if flags[i])
