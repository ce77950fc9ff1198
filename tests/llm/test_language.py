"""Tests for language identification."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablekeep.llm import queries
from tablekeep.llm.language import codewords, identify_languages, train_language_model
from tests.llm.samples import (
    SYLLABLES,
    make_corpus_df,
    edge_case_rows,
    generate_text,
    texts_by_doc_id,
)
from tests.support import collect_by_key

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(frame):
    rng, languages = random.Random(1), list(SYLLABLES)
    rows = [
        (i, generate_text(rng, 80, languages[i % 4]), languages[i % 4])
        for i in range(200)
    ]
    invalid_rows = [
        (900, None, "xx"),
        (901, "123", "xx"),
        (902, "no label", None),
        (None, "no id", "xx"),
    ]
    return train_language_model(
        frame(LABELLED_SCHEMA, [*rows, *invalid_rows]), max_examples=30
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(
    n_languages,
):
    codebook = codewords(n_languages)
    assert all(
        2 * (a != b).sum() >= codebook.shape[1] for a, b in combinations(codebook, 2)
    )
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_any_single_classifier_error(model):
    for language_index, codeword in enumerate(model.codewords):
        single_bit_flips = codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.losses(single_bit_flips).argmin(axis=1) == language_index).all()


def test_classifies_unseen_texts_and_edge_cases(frame, model):
    rng = random.Random(2)
    rows = [
        *((i, generate_text(rng, 12, lang)) for i, lang in enumerate(SYLLABLES)),
        *edge_case_rows(),
    ]
    predictions = collect_by_key(
        identify_languages(make_corpus_df(frame, rows), model), "doc_id"
    )
    assert (
        model.languages == tuple(sorted(SYLLABLES))
        and predictions.keys() == texts_by_doc_id(rows).keys()
    )
    for doc_id, lang in [*enumerate(SYLLABLES), (9005, "en")]:
        assert (predictions[doc_id].lang_pred, predictions[doc_id].is_ambiguous) == (
            lang,
            False,
        )
    assert {i for i, row in predictions.items() if row.lang_pred == "und"} == {
        9000,
        9001,
        9002,
        9009,
    }
    assert tuple(predictions[9000])[1:] == ("und", 0, None, True)
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert predictions[9003].score == predictions[2**63 - 1].score


def test_mixed_language_text_is_ambiguous_at_some_ratios(model):
    rng = random.Random(3)
    mixed_texts = [
        f"{generate_text(rng, n, 'de')} {generate_text(rng, 400 - n, 'fr')}"
        for n in range(0, 401, 5)
    ]
    predictions = model.decode(pa.array(mixed_texts), min_lead=0.15).to_pylist()
    ambiguous = [row for row in predictions if row["is_ambiguous"]]
    assert 0 < len(ambiguous) < len(predictions) / 3
    assert all(
        {row["lang_pred"], row["runner_up"]} == {"de", "fr"} for row in ambiguous
    )


@pytest.mark.parametrize(
    ("languages", "expected"),
    [([], ("und", True)), (["en"], ("en", False)), (["b", "a"], ("a", True))],
    ids=["none", "one", "tie"],
)
def test_handles_degenerate_training_sets(frame, languages, expected):
    fitted_model = train_language_model(
        frame(LABELLED_SCHEMA, [(i, "same", lang) for i, lang in enumerate(languages)])
    )
    [row] = fitted_model.decode(pa.array(["same"]), min_lead=0.15).to_pylist()
    assert (row["lang_pred"], row["is_ambiguous"]) == expected


def test_empty_corpus_has_no_predictions(frame, model):
    assert identify_languages(make_corpus_df(frame, []), model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.98
