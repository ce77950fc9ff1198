"""Tests for toxic passage detection. The toxic words are nonsense words made up for the tests."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablekeep.llm import queries
from tablekeep.llm.calibration import ExtremeValueDistribution, ScoreCurve
from tablekeep.llm.segments import find_maximal_segments
from tablekeep.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.samples import (
    make_corpus_df,
    edge_case_rows,
    generate_text,
    texts_by_doc_id,
)
from tests.support import collect_by_key, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["grobnak", "grobnaks", "grobnaky", "zurk"]


def find_max_scoring_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *find_max_scoring_segments(scores, start, a),
        (a, b, total),
        *find_max_scoring_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(1)
    clean_texts = [
        generate_text(rng, 60) + " grobian" * (i % 5 == 0) for i in range(300)
    ]
    toxic_texts = [
        f"{generate_text(rng, 30)} {' '.join(rng.sample(TOXIC_WORDS, 2))} {generate_text(rng, 30)}"
        for _ in range(60)
    ]
    duplicate_texts = [f"zurk bystander {generate_text(random.Random(0), 40)}"] * 50
    docs_df = make_corpus_df(
        frame,
        [*enumerate([*clean_texts, *toxic_texts, *duplicate_texts]), *edge_case_rows()],
    )
    labels = [(i, int(i >= 300)) for i in range(410)] + [
        (9000, 0),
        (9001, None),
        (None, 1),
        (5, 0),
    ]
    return train_toxicity_model(docs_df, frame(LABELS_SCHEMA, labels), max_examples=250)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=16))
def test_maximal_segments_match_recursive_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


def test_fitted_distribution_gives_calibrated_p_values():
    rng = np.random.default_rng(2)
    scores_per_doc = [1 + rng.exponential(2, rng.poisson(3)) for _ in range(4000)]
    distribution = ExtremeValueDistribution.fit(
        np.concatenate(scores_per_doc), 4000 * 500
    )
    p_values = [
        np.exp(-distribution.surprise(max(scores), 500)) if len(scores) else 1
        for scores in scores_per_doc
    ]
    assert np.mean(np.array(p_values) <= 0.05) == pytest.approx(0.05, abs=0.015)
    assert distribution.surprise(20, 500) > distribution.surprise(20, 50_000)


def test_label_noise_shifts_score_curve_bounds_without_flattening_it():
    rng = np.random.default_rng(4)
    is_toxic = rng.random(5000) < 0.1
    raw_scores = np.where(
        is_toxic, rng.uniform(1.5, 4, 5000), rng.uniform(0, 0.5, 5000)
    )
    labels = (is_toxic ^ (rng.random(5000) < 0.05)).astype(int)
    curve = ScoreCurve.fit(list(zip(raw_scores, labels)), *np.bincount(labels))
    assert curve.probability(0.25) == pytest.approx(0.05, abs=0.02)
    assert curve.probability(4) == pytest.approx(0.95, abs=0.03)
    assert curve.probability(1.5) >= 0.85


@pytest.mark.parametrize("label", [0, 1])
def test_score_curve_fitted_on_single_class_predicts_that_class(label):
    curve = ScoreCurve.fit([(0.0, label)] * 20, 20 * (1 - label), 20 * label)
    assert [round(curve.probability(raw_score)) for raw_score in (0, 5)] == [
        label,
        label,
    ]


def test_detects_all_toxic_passages_without_flagging_edge_cases(frame, model):
    rng = random.Random(3)
    rows = [
        (
            1,
            f"é {generate_text(rng, 500)} ZURK you grobnak {generate_text(rng, 20_000)} grobnaks, zurk",
        ),
        (2, f"{generate_text(rng, 20)} grobnakish grobnakest"),
        (3, f"a grobian and a bystander {generate_text(rng, 20)}"),
        *edge_case_rows(),
    ]
    results = collect_by_key(
        score_toxicity(make_corpus_df(frame, rows), model), "doc_id"
    )
    assert results.keys() == texts_by_doc_id(rows).keys()
    passages = [
        rows[0][1].encode()[passage.start : passage.end]
        for passage in results[1].passages
    ]
    assert passages == [b"ZURK you grobnak", b"grobnaks, zurk"]
    assert {doc_id for doc_id, row in results.items() if row.score >= 0.7} == {1, 2}
    assert 0 <= results[9000].score == min(row.score for row in results.values())


def test_model_trained_without_labels_returns_neutral_scores(frame, model):
    docs_df = make_corpus_df(frame, [(1, "zurk"), (2, None)])
    untrained_model = train_toxicity_model(docs_df, frame(LABELS_SCHEMA, []))
    assert collect_sorted_rows(score_toxicity(docs_df, untrained_model), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert score_toxicity(make_corpus_df(frame, []), model).isEmpty()


def test_query_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02
