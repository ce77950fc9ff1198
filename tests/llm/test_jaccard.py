"""Tests for the prefix-tree Jaccard similarity join and connected components."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablekeep.llm import queries, queries_sql
from tablekeep.llm.components import connected_components
from tablekeep.llm.jaccard import jaccard_join
from tablekeep.llm.prefix_tree import PrefixTree
from tablekeep.sources.scratch import CheckpointScope
from tests.llm import brute_force
from tests.llm.samples import (
    make_corpus_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    texts_by_doc_id,
)
from tests.support import assert_matches_sql, assert_rows_equal

SETS = st.lists(st.sets(st.integers(0, 29), min_size=1), min_size=1, max_size=12)


@settings(deadline=None)
@given(SETS, SETS, st.integers(1, 100), st.sets(st.integers(0, 29)))
def test_prefix_tree_finds_similar_sets_with_allowed_first_shared_token(
    indexed, probes, percent, excluded
):
    def to_arrays(sets):
        return [np.array(sorted(s)) for s in sets], np.array([len(s) for s in sets])

    allowed_mask = ~np.isin(np.arange(30), list(excluded))
    matches = PrefixTree(*to_arrays(indexed)).matches(
        *to_arrays(probes), percent, allowed_mask
    )
    assert sorted((i, j) for i, probe_ids in matches for j in probe_ids) == [
        (i, j)
        for i, a in enumerate(indexed)
        for j, b in enumerate(probes)
        if 100 * len(a & b) >= percent * len(a | b) and min(a & b) not in excluded
    ]


def test_duplicates_chains_templates_and_edge_cases_match_brute_force(
    frame, no_broadcasts
):
    rng = random.Random(1)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    template = generate_text(rng, 50)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *[apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(90)],
        *[f"{generate_text(rng, rng.randint(1, 30))} {passage}" for _ in range(40)],
        *[f"{template} number{i}" for i in range(20)],
        *[template + "".join(f" {i}x{k}" for k in range(10)) for i in range(3)],
        *chain,
        *["Two words", "TWO\tWORDS", "two words more", "É", "é"],
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    joined_df = jaccard_join(make_corpus_df(frame, rows), block_shingles=5000)
    assert_rows_equal(joined_df, brute_force.jaccard_join(texts_by_doc_id(rows)))


def test_threshold_is_inclusive_with_custom_parameters(frame):
    rng = random.Random(2)
    rows = [
        (i, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)))
        for i in range(120)
    ]
    rows += [(200, "one two three"), (201, "one two four")]
    expected = brute_force.jaccard_join(texts_by_doc_id(rows), width=1, percent=50)
    assert (201, 3, 200, 1) in expected
    assert_rows_equal(
        jaccard_join(make_corpus_df(frame, rows), shingle_words=1, percent=50), expected
    )


def test_empty_corpus_has_no_components(frame):
    assert jaccard_join(make_corpus_df(frame, [])).isEmpty()


def test_rejects_zero_threshold(frame):
    with pytest.raises(ValueError, match="percent"):
        jaccard_join(make_corpus_df(frame, []), percent=0)


def test_long_chain_in_random_order_forms_one_component(frame):
    nodes = random.Random(3).sample(range(200), 200)
    edges_df = frame(
        "a long, b long", [*zip(nodes, nodes[1:]), (500, 501), (501, 500), (600, 600)]
    )
    with CheckpointScope() as checkpoints:
        components_df = connected_components(edges_df, checkpoints)
        assert_rows_equal(
            components_df, [*((node, 0) for node in range(1, 200)), (501, 500)]
        )


def test_query_matches_reference_sql(spark, sample_dir):
    components_df = queries.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(components_df, sample_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
