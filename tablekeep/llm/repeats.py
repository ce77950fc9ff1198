"""Find the hashed features that occur more than once in a corpus.

Most features are unique and cannot contribute to a match. There are as many features as words, too
many for one row each, so they are shuffled as blocks of packed integers. Features are first
bucketed by key, and the duplicates are then bucketed by document.

Splitting a batch across millions of buckets would degrade to one feature per block. Bucket ids are
therefore expressed in a radix of at most `fan_out`, and each shuffle (hop) sets one digit, as in a
radix sort. By default, one hop handles about 32 GB of text and two hops handle 256 TB.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tablekeep.llm.batches import (
    TextBuffer,
    to_binary_array,
    to_list_array,
    get_segment_ids,
    find_run_bounds,
    iter_text_batches,
)
from tablekeep.llm.words import mix64
from tablekeep.llm.workers import Batches, map_batches
from tablekeep.session import shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 1 << 22
_TEXT_BYTES_PER_CALL = 1 << 18
_FEATURES_PER_FLUSH = 1 << 19
_BLOCK_SCHEMA = "bucket int, kind byte, doc_ids binary, keys binary, values binary"
_UNDECIDED, _REPEATED, _COUNT = range(3)


class Features(NamedTuple):
    """The 64-bit feature `keys` of a batch of texts, with per-text `bounds` and optional `values`."""

    bounds: np.ndarray
    keys: np.ndarray
    values: np.ndarray | None = None


class _ShuffleHop(NamedTuple):
    """A shuffle from bucket `sender` to buckets whose base-`radix` ids differ only at `digit`."""

    sender: int
    digit: int
    radix: int


def find_repeated_features(
    corpus: DataFrame, extract_fn: Callable[[TextBuffer], Features], fan_out: int = 8192
) -> DataFrame:
    """Return `doc_id`, `n_features` and the features with duplicate keys (`repeated`) per document.

    `repeated` holds the feature values, or the keys if there are no values, in ascending order. The
    bucket count scales with the corpus size, so each bucket fits in memory. Even for a hot key, a
    bucket receives at most two copies per sender, since further copies are known duplicates.
    `fan_out` limits the number of buckets each sender writes to and does not affect the result.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    n_bytes = corpus.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_partitions = shuffle_partitions(corpus.sparkSession)
    n_buckets = n_partitions * (n_bytes // (n_partitions * _TEXT_BYTES_PER_BUCKET) + 1)
    n_hops = next(n for n in count(1) if fan_out**n >= n_buckets)
    radix = min(math.ceil(n_buckets ** (1 / n_hops)), fan_out)

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        return blocks.repartitionById(n_partitions, "bucket").groupBy("bucket")

    def build_blocks(batches: Batches) -> Batches:
        for chunks in _extract_features(batches, extract_fn):
            first_id = chunks[0][0][:1].view(np.uint64)
            yield from _partition_features(
                chunks, _ShuffleHop(mix64(first_id).item() % radix**n_hops, 0, radix)
            )

    def run_hop(
        blocks: DataFrame,
        route_fn: Callable[[pa.Table, _ShuffleHop], Batches],
        digit: int,
    ) -> DataFrame:
        def route_bucket(bucket: pa.Table) -> pa.Table:
            sender = bucket["bucket"][0].as_py()
            return pa.Table.from_batches(
                route_fn(bucket, _ShuffleHop(sender, digit, radix))
            )

        return group_by_bucket(blocks).applyInArrow(route_bucket, _BLOCK_SCHEMA)

    # Row order determines which copies of a key are sent, so sort to make retries deterministic.
    blocks = map_batches(
        corpus.sortWithinPartitions("doc_id"), build_blocks, _BLOCK_SCHEMA
    )
    for digit in range(1, n_hops):
        blocks = run_hop(blocks, _relay_blocks, digit)
    blocks = run_hop(blocks, _resolve_duplicates, n_hops - 1)
    for digit in reversed(range(n_hops - 1)):
        blocks = run_hop(blocks, _relay_blocks, digit)
    output_schema = "doc_id long, n_features long, repeated array<long>"
    return group_by_bucket(blocks).applyInArrow(_aggregate_by_document, output_schema)


def _extract_features(
    batches: Batches, extract_fn: Callable[[TextBuffer], Features]
) -> Iterator[list[tuple[np.ndarray, Features]]]:
    """Extract features in chunks that fit the CPU cache, buffering up to the flush threshold."""
    chunks, n_features = [], 0
    for batch, texts in iter_text_batches(batches, _TEXT_BYTES_PER_CALL):
        features = extract_fn(texts)
        chunks.append((batch["doc_id"].to_numpy(), features))
        n_features += len(features.keys) + len(texts)
        if n_features >= _FEATURES_PER_FLUSH:
            yield chunks
            chunks, n_features = [], 0
    if chunks:
        yield chunks


def _partition_features(
    chunks: list[tuple[np.ndarray, Features]], hop: _ShuffleHop
) -> Batches:
    counts = np.concatenate([np.diff(features.bounds) for _, features in chunks])
    yield _pack_blocks(
        _COUNT, hop, np.concatenate([ids for ids, _ in chunks]), values=counts
    )

    doc_ids = np.concatenate(
        [ids[get_segment_ids(features.bounds)] for ids, features in chunks]
    )
    keys = np.concatenate([features.keys for _, features in chunks])
    has_values = chunks[0][1].values is not None
    values = (
        np.concatenate([features.values for _, features in chunks])
        if has_values
        else None
    )
    yield from _combine_and_route(hop, doc_ids, keys, values)


def _combine_and_route(
    hop: _ShuffleHop, doc_ids: np.ndarray, keys: np.ndarray, values: np.ndarray | None
) -> Batches:
    """Route up to two copies of each feature by key, and any remaining copies by document id."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_extra_copy = np.zeros(len(keys), bool)
    is_extra_copy[order[2:][sorted_keys[2:] == sorted_keys[:-2]]] = True
    payload = keys if values is None else values
    pending = ~is_extra_copy
    yield _pack_blocks(
        _REPEATED, hop, doc_ids[is_extra_copy], values=payload[is_extra_copy]
    )
    yield _pack_blocks(
        _UNDECIDED,
        hop,
        doc_ids[pending],
        keys[pending],
        None if values is None else values[pending],
    )


def _relay_blocks(blocks: pa.Table, hop: _ShuffleHop) -> Batches:
    """Merge the blocks in an intermediate bucket and repartition them by the next digit."""
    for kind in (_COUNT, _REPEATED):
        doc_ids, _, values = _unpack_blocks(blocks, kind)
        yield _pack_blocks(kind, hop, doc_ids, values=values)
    doc_ids, keys, values = _unpack_blocks(blocks, _UNDECIDED)
    # Block order is nondeterministic, so sort to ensure a retried task selects the same copies.
    order = np.lexsort((values, keys, doc_ids) if len(values) else (keys, doc_ids))
    yield from _combine_and_route(
        hop, doc_ids[order], keys[order], values[order] if len(values) else None
    )


def _resolve_duplicates(blocks: pa.Table, hop: _ShuffleHop) -> Batches:
    """Find the duplicate features in a key bucket and route them by document id.

    Routing from here sets digits in reverse order, so blocks already routed by document id keep
    their current bucket.
    """
    doc_ids, keys, values = _unpack_blocks(blocks, _UNDECIDED)
    order = np.argsort(keys)
    counts = np.diff(find_run_bounds(keys[order]))
    duplicate_idx = np.sort(order[np.repeat(counts > 1, counts)])
    payload = (values if len(values) else keys)[duplicate_idx]
    duplicates = _pack_blocks(_REPEATED, hop, doc_ids[duplicate_idx], values=payload)
    yield duplicates
    yield from blocks.filter(pc.field("kind") != _UNDECIDED).cast(
        duplicates.schema
    ).to_batches()


def _pack_blocks(
    kind: int,
    hop: _ShuffleHop,
    doc_ids: np.ndarray,
    keys: np.ndarray | None = None,
    values: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack one row per next-hop bucket, routing by `keys` if given and by `doc_ids` otherwise."""
    stride = hop.radix**hop.digit
    digits = (
        mix64((doc_ids if keys is None else keys).view(np.uint64)) // stride % hop.radix
    )
    # A stable sort preserves runs of equal ids, which compress very well in the shuffle.
    order = np.argsort(digits.astype(np.min_scalar_type(hop.radix)), kind="stable")
    bounds = find_run_bounds(digits[order])
    digit_deltas = (
        digits[order[bounds[:-1]]].astype(np.int32) - hop.sender // stride % hop.radix
    )

    def pack_column(array: np.ndarray | None) -> pa.Array:
        if array is None:
            return pa.nulls(len(bounds) - 1, pa.binary())
        return to_binary_array(array[order], bounds)

    return pa.record_batch(
        {
            "bucket": hop.sender + digit_deltas * stride,
            "kind": np.full(len(bounds) - 1, kind, np.int8),
            "doc_ids": pack_column(doc_ids),
            "keys": pack_column(keys),
            "values": pack_column(values),
        }
    )


def _aggregate_by_document(blocks: pa.Table) -> pa.Table:
    doc_ids, _, counts = _unpack_blocks(blocks, _COUNT)
    feature_doc_ids, _, values = _unpack_blocks(blocks, _REPEATED)
    doc_order = np.argsort(doc_ids)
    order = np.lexsort((values, feature_doc_ids))
    bounds = np.append(
        np.searchsorted(feature_doc_ids[order], doc_ids[doc_order]),
        len(feature_doc_ids),
    )
    return pa.table(
        {
            "doc_id": doc_ids[doc_order],
            "n_features": counts[doc_order],
            "repeated": to_list_array(values[order], bounds),
        }
    )


def _unpack_blocks(blocks: pa.Table, kind: int) -> list[np.ndarray]:
    """Return the document ids, keys and values from all blocks of the given kind."""
    filtered = blocks.filter(pc.field("kind") == kind)
    return [_numbers(filtered[name]) for name in ("doc_ids", "keys", "values")]


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_numpy()), np.int64)
