"""Tests for SimHash fingerprints and Hamming distance search."""

import math
import random
import re
import string
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tablekeep.llm.simhash import (
    fingerprints,
    find_hamming_neighbours,
    find_near_duplicates,
)
from tablekeep.sources.scratch import CheckpointScope
from tests.llm.samples import (
    make_corpus_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    texts_by_doc_id,
)
from tests.support import assert_rows_equal, get_final_plan, collect_sorted_rows

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return int.from_bytes((bits % 2**64).to_bytes(8), signed=True)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str) -> int:
    words = re.split(
        rf"[\s{re.escape(string.punctuation)}]+", text.lower(), flags=re.ASCII
    )
    bit_sums = [0] * 64
    for word, n in Counter(words).items():
        length = min(len(word), 12)
        code = (16 * xxh64_intdigest(word.encode(), 42) + length) % 2**64
        word_hash, weight = xxh64_intdigest(code.to_bytes(8, "little"), 42), int(
            length * (1 + math.log(n))
        )
        bit_sums = [
            v + (weight if word_hash >> bit & 1 else -weight)
            for bit, v in enumerate(bit_sums)
        ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def generate_clustered_fingerprints(rng: random.Random, n: int) -> list[int]:
    centres = [0, -1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(n)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_on_edge_cases(frame):
    rows = [(1, "tied vote"), (2, "Word, word; WORD and more"), *edge_case_rows()]
    result_df = fingerprints(make_corpus_df(frame, rows), keep=["hash"])
    assert_rows_equal(
        result_df,
        [
            (i, "other", reference_simhash(text))
            for i, text in texts_by_doc_id(rows).items()
        ],
    )
    assert "Python" not in get_final_plan(result_df)


def test_hamming_distance_is_small_for_edits_and_large_for_unrelated_text(frame):
    rng = random.Random(1)
    text = generate_text(rng, 800)
    rows = enumerate(
        [text, apply_random_edits(rng, text, 3), generate_text(rng, 800, "fr")]
    )
    original, edited, unrelated = (
        value
        for _, value in collect_sorted_rows(fingerprints(make_corpus_df(frame, rows)))
    )
    assert distance(original, edited) <= 3 and distance(original, unrelated) >= 20


def test_neighbour_counts_match_brute_force(frame, no_broadcasts):
    simhashes = dict(enumerate(generate_clustered_fingerprints(random.Random(2), 300)))
    neighbours = {
        i: [j for j, b in simhashes.items() if distance(a, b) <= 3]
        for i, a in simhashes.items()
    }
    result_df = find_near_duplicates(
        frame(
            FINGERPRINT_SCHEMA,
            [*simhashes.items(), (0, simhashes[0]), (900, None), (None, 0)],
        )
    )
    expected = [
        (i, simhashes[i], len(neighbours[i]) - 1, min(neighbours[i])) for i in simhashes
    ]
    assert_rows_equal(result_df, [*expected, (900, None, 0, 900)])


@pytest.mark.parametrize(("radius", "n_blocks"), [(0, 1), (3, 4), (5, 7)])
def test_each_neighbour_is_listed_once_across_tables_and_pages(frame, radius, n_blocks):
    values = set(generate_clustered_fingerprints(random.Random(3), 200))
    df = frame("fingerprint long", [(value,) for value in values])
    with CheckpointScope() as checkpoints:
        rows = find_hamming_neighbours(
            df, checkpoints, radius, n_blocks, page_size=5
        ).collect()
    pairs = sorted(
        (row.fingerprint, neighbour.fingerprint)
        for row in rows
        for neighbour in row.neighbours
    )
    assert pairs == sorted(
        (a, b) for a in values for b in values if 0 < distance(a, b) <= radius
    )


def test_empty_corpus_has_no_fingerprints(frame):
    assert find_near_duplicates(fingerprints(make_corpus_df(frame, []))).isEmpty()
