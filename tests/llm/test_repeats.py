"""Tests for repeated feature detection with single-hop and multi-hop shuffles."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablekeep.llm import repeats
from tablekeep.llm.batches import get_segment_ids
from tablekeep.llm.repeats import Features, find_repeated_features
from tablekeep.llm.words import Words
from tests.llm.samples import generate_text

CORPUS_SCHEMA = "doc_id long, text string"


def make_word_feature_extractor(with_positions: bool):
    """Return an extractor that keys words by their first eight bytes, with positions as optional values."""

    def extract(texts):
        words = Words.between_spaces(texts)
        positions = (
            np.arange(len(words.starts)) - words.bounds[get_segment_ids(words.bounds)]
        )
        keys = words.heads(8).view(np.int64)
        return Features(words.bounds, keys, positions if with_positions else None)

    return extract


def count_bucket_entries(batches) -> Counter:
    """Count the entries sent to each bucket, ignoring block boundaries and order."""
    table = pa.Table.from_batches(batches)
    counts = Counter()
    for i, block in enumerate(table.select(["bucket", "kind"]).to_pylist()):
        columns = filter(len, repeats._unpack_blocks(table[i : i + 1], block["kind"]))
        counts.update(
            (block["bucket"], block["kind"], *entry) for entry in zip(*columns)
        )
    return counts


@pytest.mark.parametrize(
    ("fan_out", "with_places"),
    [(8, True), (3, False), (2, True)],
    ids=["one hop", "two hops", "three hops"],
)
def test_repeated_features_are_independent_of_hop_count(frame, fan_out, with_places):
    rng = random.Random(1)
    rows = [
        (i, f"{'hot ' * (i % 3)}{generate_text(rng, i % 40)}") for i in range(-100, 200)
    ]
    rows += [(-(2**63), "twice twice once"), (2**63 - 1, generate_text(rng, 5000))]
    keys_by_doc = {
        doc_id: [int.from_bytes(word[:8], "little") for word in text.encode().split()]
        for doc_id, text in rows
    }
    key_counts = Counter(key for keys in keys_by_doc.values() for key in keys)

    def get_expected_repeats(keys: list[int]) -> list[int]:
        return sorted(
            i if with_places else key
            for i, key in enumerate(keys)
            if key_counts[key] > 1
        )

    docs_df = frame(CORPUS_SCHEMA, rows).repartition(12, "doc_id")
    repeats_df = find_repeated_features(
        docs_df, make_word_feature_extractor(with_places), fan_out
    )
    assert sorted(map(tuple, repeats_df.collect())) == sorted(
        (doc_id, len(keys), get_expected_repeats(keys))
        for doc_id, keys in keys_by_doc.items()
    )


def test_relay_limits_block_count_and_forwards_hot_key_twice_regardless_of_input_order():
    rng = np.random.default_rng(2)
    radix = 10
    hot_key = 7
    input_blocks = [
        repeats._pack_blocks(
            repeats._UNDECIDED,
            repeats._ShuffleHop(sender=0, digit=0, radix=1),
            doc_ids=np.full(100, doc_id),
            keys=np.append(rng.integers(100, 1 << 60, 98), [hot_key, hot_key]),
            values=np.arange(100),
        )
        for doc_id in range(50)
    ]
    hop = repeats._ShuffleHop(sender=43, digit=1, radix=radix)
    output, output_from_reversed = (
        list(repeats._relay_blocks(pa.Table.from_batches(blocks), hop))
        for blocks in (input_blocks, input_blocks[::-1])
    )
    assert all(len(blocks) <= radix for blocks in output)
    assert (
        count_bucket_entries(output) == count_bucket_entries(output_from_reversed)
        and count_bucket_entries(output).total() == 5000
    )
    assert {bucket for bucket, *_ in count_bucket_entries(output)} == set(
        range(3, 100, radix)
    )
    undecided_keys = [
        key
        for _, kind, _, key, *_ in count_bucket_entries(output)
        if kind == repeats._UNDECIDED
    ]
    assert undecided_keys.count(hot_key) == 2


def test_rejects_fan_out_of_one(frame):
    with pytest.raises(ValueError, match="fan_out"):
        find_repeated_features(
            frame(CORPUS_SCHEMA, []), make_word_feature_extractor(False), fan_out=1
        )
