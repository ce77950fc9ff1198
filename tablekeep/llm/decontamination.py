"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Items and documents are normalised to templates (see `templates`), split into overlapping windows
and joined on the window hash. Matches with the same offset between document and item position form
an alignment. An alignment is accepted if its slots are consistent: equal values in the item map to
equal values in the document, and distinct values stay distinct. A bounded-size Bloom filter drops
nearly all non-matching corpus windows before the join, which scales to any benchmark size.
Documents with identical matching windows are deduplicated, so a copied passage is aligned once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekeep.llm.batches import lengths_to_bounds, to_list_array, iter_row_slices
from tablekeep.llm.corpus import documents, hash_128
from tablekeep.llm.templates import SymbolSequences, encode_words_and_templates
from tablekeep.llm.words import mix64, make_span_hasher, window_hashes
from tablekeep.llm.workers import Batches, map_batches
from tablekeep.sources.scratch import CheckpointScope

_WINDOWS = "id long, is_template boolean, n_tokens long, position long, hash long, slots array<long>"
_WINDOW_KEY = ["is_template", "hash"]
_BITS_PER_WINDOW = 512
_MOST_BITMAP_WORDS = 1 << 22
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a document to a benchmark item.

    Each window has `window` tokens. A window with fewer than `min_words` literal (non-slot) words
    is extended with context until it has that many, and the context must match too. An item with
    fewer literal words in total is a single window. An item with none is only matched verbatim.

    Consistent alignments must cover `min_tokens` of the item, or all of a shorter item. Items below
    `min_item_tokens` are skipped because they could match by chance. `min_consistency` is the
    threshold for slot consistency: the smaller of the two sides' distinct slot value counts divided
    by the number of distinct value pairs. A one-to-one mapping scores 1.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 6
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window:
            raise ValueError("min_item_tokens must lie between 1 and window")

    @property
    def min_words(self) -> int:
        """Literal words required to avoid chance matches: half the window size, rounded up."""
        return (self.window + 1) // 2


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) where a document matches a benchmark item's `text`.

    `coverage` is the fraction of the item that matched. `is_reparameterised` is true if only the
    template matched, not the literal wording. Thresholds are inclusive.

    Null and empty texts never match, and long texts are not truncated. An empty corpus or benchmark
    returns no rows. Items with a null id are dropped; one id may have several texts. See `corpus`
    for how null ids, duplicate rows and extra columns in `docs` are handled.
    """
    with CheckpointScope() as checkpoints:
        candidates, leaks = _find_candidates_and_leaks(
            documents(docs), benchmark, rules, checkpoints
        )
        return checkpoints.result(
            candidates.join(checkpoints.write(leaks), "look").drop("look")
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Summarise contamination per document: `doc_id`, `contaminated`, `n_items` and the best match.

    Prefer this to `find_contamination` for filtering, as it avoids materialising a row for every
    copy of a passage and every item it matches.
    """
    corpus = documents(docs)
    with CheckpointScope() as checkpoints:
        candidates, leaks = _find_candidates_and_leaks(
            corpus, benchmark, rules, checkpoints
        )
        summary = leaks.groupBy("look").agg(
            F.lit(True).alias("contaminated"),
            F.count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            F.bool_and("is_reparameterised").alias("is_reparameterised"),
        )
        flagged = checkpoints.result(
            candidates.join(checkpoints.write(summary), "look").drop("look")
        )
    return (
        corpus.select("doc_id").join(flagged, "doc_id", "left").fillna(0).fillna(False)
    )


def _find_candidates_and_leaks(
    corpus: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules,
    checkpoints: CheckpointScope,
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate document's fingerprint (`look`) and the leaked items per fingerprint.

    A candidate is a document that shares at least one window with the benchmark.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long").alias("id"), "text")
        .dropna()
        .distinct()
    )
    item_windows, metrics = checkpoints.write_with(
        _extract_windows(items, rules),
        n=F.count("*"),
        widths=F.collect_set(F.size("slots")),
    )
    bloom_filter = _WindowBloomFilter.of(
        item_windows, metrics["n"], tuple(metrics["widths"])
    )
    doc_windows = _extract_windows(
        corpus.withColumnRenamed("doc_id", "id"), rules, bloom_filter
    )
    candidates = checkpoints.write(
        _group_windows_by_document(
            doc_windows.join(item_windows, _WINDOW_KEY, "left_semi")
        )
    )
    distinct_hits = candidates.dropDuplicates(["look"]).select("look", F.inline("hits"))
    matches = distinct_hits.join(
        item_windows.withColumnRenamed("id", "item_id"), _WINDOW_KEY
    )
    return candidates.drop("hits"), _aggregate_leaks(_alignments(matches), rules)


def _group_windows_by_document(windows: DataFrame) -> DataFrame:
    """Collect each document's windows into `hits` and hash them into the fingerprint `look`.

    Positions are relative to the document's first window with the same `is_template` value.
    """
    first_position = F.min("position").over(Window.partitionBy("id", "is_template"))
    position = (F.col("position") - first_position).alias("doc_position")
    hit = F.struct(*_WINDOW_KEY, position, F.col("slots").alias("doc_slots"))
    return (
        windows.repartition("id")
        .select(F.col("id").alias("doc_id"), hit.alias("hit"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("hit")).alias("hits"))
        .withColumn("look", hash_128("hits"))
    )


@dataclass(frozen=True)
class _WindowBloomFilter:
    """A Bloom filter (at most 32 MB) of benchmark window hashes, plus the window widths in use."""

    widths: tuple[int, ...]
    words: np.ndarray

    @classmethod
    def of(
        cls, windows: DataFrame, n_windows: int, widths: tuple[int, ...]
    ) -> _WindowBloomFilter:
        n_words = min(
            1 << (n_windows * _BITS_PER_WINDOW // 64).bit_length(), _MOST_BITMAP_WORDS
        )
        word_bits = windows.groupBy(
            F.expr(f"(hash >>> 12) & {n_words - 1}").alias("word")
        ).agg(
            F.bit_or(
                F.expr("1L << int(hash & 63) | 1L << int((hash >>> 6) & 63)")
            ).alias("bits")
        )
        word_bits = word_bits.toArrow()
        words = np.zeros(n_words, np.int64)
        words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
        return cls(widths, words.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        word = self.words[(hashes >> 12).view(np.int64) & len(self.words) - 1]
        return word >> (hashes & 63) & word >> (hashes >> 6 & 63) & 1 == 1


def _extract_windows(
    texts: DataFrame, rules: MatchRules, bloom_filter: _WindowBloomFilter | None = None
) -> DataFrame:
    """Extract benchmark item windows or, given `bloom_filter`, document windows that pass it."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], _BATCH_BYTES):
                for is_template, sequences in zip(
                    (False, True), encode_words_and_templates(batch["text"][row_slice])
                ):
                    yield from _iter_window_batches(
                        batch["id"][row_slice],
                        sequences,
                        is_template,
                        rules,
                        broadcast_filter.value,
                    )

    return map_batches(texts, extract_partition, _WINDOWS)


def _iter_window_batches(
    ids: pa.Array,
    sequences: SymbolSequences,
    is_template: bool,
    rules: MatchRules,
    bloom_filter: _WindowBloomFilter | None,
) -> Iterator[pa.RecordBatch]:
    n_tokens = np.diff(sequences.bounds)
    item_widths = None if bloom_filter else _get_window_widths(sequences, rules)
    widths = (
        bloom_filter.widths
        if bloom_filter
        else np.unique(item_widths[item_widths > 0]).tolist()
    )
    for width, positions, starts, ends, hashes in _iter_hashed_windows(
        sequences, widths, rules
    ):
        candidates = (
            np.flatnonzero(bloom_filter.passes(hashes))
            if bloom_filter
            else np.arange(len(hashes))
        )
        text_idx = np.searchsorted(sequences.bounds, starts[candidates], "right") - 1
        is_valid = ends[candidates] <= sequences.bounds[text_idx + 1]
        if not bloom_filter:
            is_valid &= item_widths[text_idx] == width
            is_valid &= (_count_words(sequences, starts, ends) >= rules.min_words) | (
                n_tokens[text_idx] == width
            )
        positions = positions[candidates[is_valid]]
        hashes = hashes[candidates[is_valid]]
        text_idx = text_idx[is_valid]
        slots = sequences.values[positions[:, None] + np.arange(width)]
        yield pa.record_batch(
            {
                "id": ids.take(text_idx),
                "is_template": np.full(len(positions), is_template),
                "n_tokens": n_tokens[text_idx],
                "position": positions - sequences.bounds[text_idx],
                "hash": hashes.view(np.int64),
                "slots": to_list_array(
                    slots.ravel().view(np.int64), np.arange(len(positions) + 1) * width
                ),
            }
        )


def _count_words(
    sequences: SymbolSequences, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    cumulative_words = lengths_to_bounds(sequences.values == 0)
    return cumulative_words[ends] - cumulative_words[starts]


def _get_window_widths(sequences: SymbolSequences, rules: MatchRules) -> np.ndarray:
    """Return the window width for each item, or 0 if the item has no windows."""
    n_tokens = np.diff(sequences.bounds)
    n_words = _count_words(sequences, sequences.bounds[:-1], sequences.bounds[1:])
    widths = np.where(
        n_words < rules.min_words, n_tokens, np.minimum(n_tokens, rules.window)
    )
    return widths * ((n_tokens >= rules.min_item_tokens) & (n_words > 0))


def _iter_hashed_windows(
    sequences: SymbolSequences, widths: Sequence[int], rules: MatchRules
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (window width, window positions, span starts, span ends, span hashes).

    A slot-dense window also gets one extended span for each way to take its missing literal words
    from the left and right context. Any enclosing passage with enough literal words therefore
    contains one of these spans.
    """
    is_word = sequences.values == 0
    word_positions = np.flatnonzero(is_word)
    cumulative_words = lengths_to_bounds(is_word)
    dense_starts = np.flatnonzero(
        cumulative_words[rules.window :] - cumulative_words[: -rules.window]
        < rules.min_words
    )
    hash_spans = make_span_hasher(sequences.symbols) if len(dense_starts) else None
    for width in widths:
        if width <= rules.window:
            positions = np.arange(len(is_word) - width + 1)
            yield width, positions, positions, positions + width, mix64(
                window_hashes(sequences.symbols, width)[: len(positions)]
            )
        elif hash_spans:
            positions = dense_starts[dense_starts + width <= len(is_word)]
            yield width, positions, positions, positions + width, mix64(
                hash_spans(positions, positions + width)
            )
    if hash_spans and rules.window in widths:
        for n_left in range(rules.min_words + 1):
            start_word = cumulative_words[dense_starts] - n_left
            end_word = start_word + rules.min_words
            is_valid = (
                (start_word >= 0)
                & (cumulative_words[dense_starts + rules.window] <= end_word)
                & (end_word <= len(word_positions))
            )
            positions = dense_starts[is_valid]
            starts = np.minimum(positions, word_positions[start_word[is_valid]])
            ends = np.maximum(
                positions + rules.window, word_positions[end_word[is_valid] - 1] + 1
            )
            hashes = mix64(
                mix64(hash_spans(starts, ends)) + (positions - starts).astype(np.uint64)
            )
            yield rules.window, positions, starts, ends, hashes


def _collect_array_union(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(arrays)))


def _alignments(matches: DataFrame) -> DataFrame:
    """Group matches into alignments, with matched item tokens (`covers`) and slot `consistency`."""
    slot_pairs = F.zip_with(
        "slots", "doc_slots", lambda a, b: F.when(a == 0, a).otherwise(F.xxhash64(a, b))
    )
    n_item_values, n_doc_values, n_slot_pairs = (
        F.size(_collect_array_union(F.array_remove(values, 0)))
        for values in ("slots", "doc_slots", slot_pairs)
    )
    consistency = F.try_divide(F.least(n_item_values, n_doc_values), n_slot_pairs)
    offset = F.col("doc_position") - F.col("position")
    return matches.groupBy("look", "item_id", "is_template", "n_tokens", offset).agg(
        _collect_array_union(
            F.sequence("position", F.col("position") + F.size("slots") - 1)
        ).alias("covers"),
        F.coalesce(consistency, F.lit(1.0)).alias("consistency"),
    )


def _aggregate_leaks(alignments: DataFrame, rules: MatchRules) -> DataFrame:
    return (
        alignments.where(F.col("consistency") >= rules.min_consistency)
        .groupBy("look", "item_id", "is_template", "n_tokens")
        .agg(F.size(_collect_array_union("covers")).alias("n_covered"))
        .where(F.col("n_covered") >= F.least("n_tokens", F.lit(rules.min_tokens)))
        .groupBy("look", "item_id")
        .agg(
            F.max(F.col("n_covered") / F.col("n_tokens")).alias("coverage"),
            F.bool_and("is_template").alias("is_reparameterised"),
        )
    )
