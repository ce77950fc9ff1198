"""Exact substring deduplication across a corpus using sharded suffix arrays.

Suffixes only need to be sorted together if they share their first `min_bytes` bytes (their window).
Identical windows have the same anchor: their minimizer, or the n-gram with the smallest hash. Spark
therefore partitions suffixes into shards by anchor, and each shard is sorted with the
difference-cover algorithm (`difference_cover`). Comparing adjacent prefixes then identifies
duplicate windows, and the first occurrence is kept.

Consecutive windows with the same anchor are shuffled together as one substring, called a piece.
Pieces with a unique anchor are never shuffled, identical pieces are deduplicated, and hot anchors
are split using more of their context. Hashes are used only for partitioning; equality is always
checked on the bytes.
"""

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.batches import (
    TextBuffer,
    lengths_to_bounds,
    to_list_array,
    get_segment_ids,
    ranges,
    find_run_bounds,
)
from tablekeep.llm.corpus import documents
from tablekeep.llm.difference_cover import compare_adjacent_prefixes, build_suffix_array
from tablekeep.llm.repeats import Features, find_repeated_features
from tablekeep.llm.words import GOLDEN_GAMMA, window_hashes
from tablekeep.llm.workers import Batches, map_batches
from tablekeep.sources.scratch import CheckpointScope

# A run of windows is packed into one integer: start, count (16 bits), anchor offset (16 bits).
_START_SHIFT = 32
_COUNT_SHIFT = 16
_FIELD = 0xFFFF
_POSITION_MASK = np.uint64((1 << 32) - 1)
_MAX_WINDOW_BYTES = 1 << 14
_MAX_SHARD_BYTES = 1 << 19
_CLEANED_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, removed byte `spans` and `kept` bytes.

    A UTF-8 byte is removed if it lies in a substring of `min_bytes` bytes that also starts earlier,
    either in a document with a smaller id or in the same document (overlaps included). Substrings
    are matched against the original input and never cross documents. A span may end mid-character.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Among
    identical texts, the one with the smallest id is kept. An empty corpus returns no rows. See
    `corpus` for the handling of null ids, duplicate rows and extra columns. `shard_bytes` limits
    the size of each suffix array and does not affect the result.
    """
    if (
        not 8 <= min_bytes <= _MAX_WINDOW_BYTES
        or not 1 <= shard_bytes <= _MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"need 8 to {_MAX_WINDOW_BYTES} min_bytes, 1 to {_MAX_SHARD_BYTES} shard_bytes"
        )
    corpus = documents(docs)
    repeated_anchors = find_repeated_features(
        corpus, partial(_extract_anchors, min_bytes=min_bytes)
    )
    with CheckpointScope() as checkpoints:
        candidates = checkpoints.write(
            repeated_anchors.where(F.size("repeated") > 0).select("doc_id", "repeated")
        )
        pieces = _extract_pieces(
            corpus.join(candidates.hint("shuffle_hash"), "doc_id"), min_bytes
        )
        first_windows = _find_first_windows(pieces, min_bytes, shard_bytes, checkpoints)
        first_windows_by_doc = (
            first_windows.repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list("run").alias("firsts"))
        )
        runs_by_doc = checkpoints.result(
            candidates.join(first_windows_by_doc, "doc_id", "left")
        )
    docs_with_runs = corpus.join(runs_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return map_batches(
        docs_with_runs,
        lambda batches: (_remove_duplicate_spans(b, min_bytes) for b in batches),
        _CLEANED_SCHEMA,
    )


def _anchor_bytes(min_bytes: int) -> int:
    return 8 * max(min_bytes // 24, 1)


def _n_anchor_offsets(min_bytes: int) -> int:
    return min_bytes - _anchor_bytes(min_bytes) + 1


def _extract_anchors(texts: TextBuffer, min_bytes: int) -> Features:
    """Return one feature per run of windows, with the anchor hash as key and the run as value."""
    mixed = texts.eight_bytes() * GOLDEN_GAMMA
    mixed ^= mixed >> 32
    ngram_hashes = (
        window_hashes(mixed, _anchor_bytes(min_bytes) // 8, step=8) * GOLDEN_GAMMA
    )
    # Store the position in the low bits so that ties resolve to the leftmost n-gram.
    minimizers = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width, n_offsets = 1, _n_anchor_offsets(min_bytes)
    while width < n_offsets:
        step = min(width, n_offsets - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    n_windows = np.maximum(np.diff(texts.bounds) - min_bytes, 0)
    windows = ranges(texts.bounds[:-1], n_windows)
    run_bounds = find_run_bounds(minimizers[windows])
    starts = windows[run_bounds[:-1]]
    anchors = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    bounds = np.searchsorted(starts, texts.bounds)
    doc_offsets = starts - texts.bounds[get_segment_ids(bounds)]
    return Features(
        bounds,
        ngram_hashes[anchors],
        _encode_run(doc_offsets, np.diff(run_bounds)) + anchors - starts,
    )


def _encode_run(
    start: np.ndarray | Column, n_windows: np.ndarray | Column
) -> np.ndarray | Column:
    return start * (1 << _START_SHIFT) + n_windows * (1 << _COUNT_SHIFT)


def _extract_pieces(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Extract each run of windows as a `piece`, with its `start` and relative `anchor` offset."""
    runs = candidates.select(
        "doc_id", F.col("text").cast("binary").alias("bytes"), "repeated"
    )
    runs = runs.select("doc_id", "bytes", F.explode("repeated").alias("run"))
    start = F.shiftright("run", _START_SHIFT).cast("int")
    n_windows = F.shiftright("run", _COUNT_SHIFT).bitwiseAND(_FIELD).cast("int")
    return runs.select(
        "doc_id",
        start.alias("start"),
        F.col("run").bitwiseAND(_FIELD).cast("int").alias("anchor"),
        F.substring("bytes", start + 1, n_windows + min_bytes - 1).alias("piece"),
    )


def _find_first_windows(
    pieces: DataFrame, min_bytes: int, shard_bytes: int, checkpoints: CheckpointScope
) -> DataFrame:
    """Return the first occurrence of each distinct window in `pieces`, as `doc_id` and `run`."""
    results = []
    band_width = _n_anchor_offsets(min_bytes)
    while band_width:
        unique_pieces = checkpoints.write(
            _split_and_deduplicate_pieces(pieces, min_bytes, band_width)
        )
        key_sizes = unique_pieces.groupBy("key").agg(
            F.count("*").alias("n"), F.sum(F.length("piece")).alias("n_bytes")
        )
        is_hot = (F.col("n_bytes") > shard_bytes) & F.lit(band_width > 1)
        shared_keys, metrics = checkpoints.write_with(
            key_sizes.where("n > 1").select("key", is_hot.alias("is_hot")),
            n_hot=F.count_if("is_hot"),
        )
        flagged_pieces = checkpoints.write(
            unique_pieces.join(shared_keys.hint("shuffle_hash"), "key", "left")
        )
        checkpoints.release(unique_pieces, shared_keys)
        full_run = _encode_run(F.col("start"), F.length("piece") - min_bytes + 1)
        results.append(
            flagged_pieces.where("is_hot IS NULL").select(
                "doc_id", full_run.alias("run")
            )
        )
        shards = (
            flagged_pieces.where("NOT is_hot")
            .repartition("key")
            .sortWithinPartitions("key")
        )
        sort_shards = partial(
            _sort_shards, min_bytes=min_bytes, shard_bytes=shard_bytes
        )
        results.append(
            checkpoints.write(map_batches(shards, sort_shards, "doc_id long, run long"))
        )
        pieces = flagged_pieces.where("is_hot")
        band_width = max(band_width // 4, 1) if metrics["n_hot"] else 0
    return reduce(DataFrame.union, results)


def _split_and_deduplicate_pieces(
    pieces: DataFrame, min_bytes: int, band_width: int
) -> DataFrame:
    """Split pieces so the anchor offset varies by less than `band_width` across a piece's windows.

    `key` hashes the bytes common to all windows in a band: just the anchor for the widest band, and
    the whole window for a width of one. Only the first occurrence of identical pieces is kept.
    """
    anchor = F.col("anchor")
    last_window = F.length("piece") - min_bytes
    min_offset = anchor - last_window
    offsets = F.sequence(
        min_offset - min_offset % band_width, anchor, F.lit(band_width)
    )
    banded = pieces.withColumn("offset", F.explode(offsets))
    common_start = anchor - F.col("offset")
    first = F.greatest(common_start - band_width + 1, F.lit(0))
    last = F.least(common_start, last_window)
    common_bytes = F.substring("piece", common_start + 1, min_bytes - band_width + 1)
    # Encode the position as one fixed-width number so each task can use partial hash aggregation.
    position = (
        F.col("doc_id").cast("decimal(19,0)") * (1 << 32) + F.col("start") + first
    )
    first_occurrences = banded.groupBy(
        F.xxhash64("offset", common_bytes).alias("key"),
        F.substring("piece", first + 1, last - first + min_bytes).alias("piece"),
        (anchor - first).alias("anchor"),
    ).agg(F.min("doc_id").alias("doc_id"), F.min(position).alias("position"))
    start = F.pmod("position", F.lit(1 << 32)).cast("int")
    return first_occurrences.withColumn("start", start).drop("position")


def _sort_shards(batches: Batches, min_bytes: int, shard_bytes: int) -> Batches:
    """Shard key-sorted pieces at key boundaries and yield each shard's first-occurrence windows."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        key_starts = find_run_bounds(pieces["key"].to_numpy())[:-1]
        shard_starts = key_starts[
            find_run_bounds(
                TextBuffer.of(pieces["piece"]).bounds[key_starts] // shard_bytes
            )[:-1]
        ]
        for start, end in pairwise(shard_starts):
            yield _find_first_windows_in_shard(pieces[start:end], min_bytes)
        pending = [pieces[shard_starts[-1] :]]
    for pieces in pending:
        yield _find_first_windows_in_shard(pieces, min_bytes)


def _find_first_windows_in_shard(
    pieces: pa.RecordBatch, min_bytes: int
) -> pa.RecordBatch:
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    shard = TextBuffer.of(pieces["piece"])
    is_window = np.zeros(len(shard.data), bool)
    is_window[ranges(shard.bounds[:-1], np.diff(shard.bounds) - min_bytes)] = True
    suffixes = build_suffix_array(shard.as_bytes().astype(np.int64) + 1)
    windows = suffixes[is_window[suffixes]]
    group_starts = np.flatnonzero(
        ~compare_adjacent_prefixes(shard.data, windows, min_bytes)
    )
    first_windows = np.sort(np.minimum.reduceat(windows, group_starts))
    run_bounds = find_run_bounds(first_windows - np.arange(len(first_windows)))
    starts = first_windows[run_bounds[:-1]]
    piece_indices = np.searchsorted(shard.bounds, starts, "right") - 1
    doc_offsets = (
        pieces["start"].to_numpy()[piece_indices] + starts - shard.bounds[piece_indices]
    )
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(piece_indices),
            "run": _encode_run(doc_offsets, np.diff(run_bounds)),
        }
    )


def _remove_duplicate_spans(docs: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    n_bytes, spans, cleaned_texts = [], [], []
    for text, candidate_runs, first_runs in zip(
        docs["text"].cast(pa.binary()), docs["repeated"], docs["firsts"]
    ):
        runs = [
            run_list.values.to_numpy()
            for run_list in (candidate_runs, first_runs)
            if run_list.is_valid
        ]
        edges = (
            _find_duplicate_span_edges(np.concatenate(runs), min_bytes) if runs else []
        )
        data, bounds = text.as_py(), [0, *edges, None]
        n_bytes.append(len(data))
        spans.append(edges)
        cleaned_texts.append(
            b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    flat_edges = pa.array(spans, pa.list_(pa.int64())).flatten().to_numpy()
    span_structs = pa.StructArray.from_arrays(
        [flat_edges[::2], flat_edges[1::2]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": pa.array(n_bytes, pa.int64()),
            "spans": to_list_array(
                span_structs, lengths_to_bounds([len(edges) // 2 for edges in spans])
            ),
            "kept": pa.array(cleaned_texts, pa.binary()),
        }
    )


def _find_duplicate_span_edges(runs: np.ndarray, min_bytes: int) -> list[int]:
    """Return alternating start and end offsets of the bytes covered by duplicate windows.

    A duplicate is a candidate window that is not a first occurrence. Every first occurrence is also
    a candidate, so the duplicates are the windows that appear in `runs` exactly once.
    """
    starts = runs >> _START_SHIFT
    edges = np.sort(np.concatenate([starts, starts + (runs >> _COUNT_SHIFT & _FIELD)]))
    bounds = find_run_bounds(edges)
    edges = edges[bounds[:-1][np.diff(bounds) % 2 == 1]]
    edges[1::2] += min_bytes - 1
    keep_mask = np.ones(len(edges), bool)
    keep_mask[1:-1:2] = keep_mask[2::2] = edges[2::2] > edges[1:-1:2]
    return edges[keep_mask].tolist()
