"""Pack documents into training sequences so that similar documents share a context window.

Each document's distinct tokens are hashed to signs in a few dimensions, giving a random projection
of its token vector. Documents are range-sorted by the Hilbert key of that projection, concatenated
in that order, and split at every multiple of the sequence length.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    get_segment_ids,
    ranges,
    iter_row_slices,
    iter_text_batches,
)
from tablekeep.llm.corpus import documents
from tablekeep.llm.hilbert import compute_hilbert_keys
from tablekeep.llm.ordering import with_global_running_totals
from tablekeep.llm.tokenizing import ENCODING_BATCH_BYTES, Vocabulary
from tablekeep.llm.words import GOLDEN_GAMMA, mix64
from tablekeep.llm.workers import Batches, map_batches
from tablekeep.sources.scratch import CheckpointScope

_ENCODED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Return one row per document piece, with its position in a training sequence.

    Each document is encoded as its token ids followed by `end_id`, for a total of `doc_tokens`. A
    piece stores `length` tokens beginning at `start` as little-endian uint32 `ids`, and is placed
    at `offset` in sequence `sequence_id`. Every sequence except the last is full.

    Null and empty texts encode to just `end_id`. Long texts span consecutive sequences. Ties on
    `curve_key` are broken by document id. An empty corpus returns no rows. See `corpus` for the
    handling of null ids, duplicate rows and extra columns.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 16:
        raise ValueError(
            "sequence_length must be positive, and dimensions between 1 and 16"
        )
    vocabulary = Vocabulary.from_file(docs.sparkSession, tokenizer_path, end_id)
    id_type = vocabulary.id_type

    def encode_batches(batches: Batches) -> Batches:
        signs = _build_token_signs(vocabulary.size, dimensions)
        for batch, texts in iter_text_batches(batches, ENCODING_BATCH_BYTES):
            ids, bounds = vocabulary.encode(texts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": _compute_curve_keys(ids, bounds, signs),
                    "doc_tokens": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds),
                }
            )

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_row_slices(batch["ids"]):
                yield _split_into_pieces(batch[row_slice], id_type, sequence_length)

    with CheckpointScope() as scope:
        encoded = scope.result(
            map_batches(documents(docs), encode_batches, _ENCODED_SCHEMA)
        )
        with_offsets = with_global_running_totals(
            encoded.drop("ids"),
            ["curve_key", "doc_id"],
            scope,
            totals={"at": F.col("doc_tokens")},
        )
        offsets = scope.result(with_offsets.select("doc_id", "at"))
    return map_batches(
        encoded.join(offsets.hint("shuffle_hash"), "doc_id"),
        split_batches,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return `ids`, `n_tokens`, `doc_ids` and `offsets` for each sequence from `pack_documents`.

    A sequence is padded to `sequence_length` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_pads = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_pads.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_token_signs(vocab_size: int, dimensions: int) -> np.ndarray:
    hashes = mix64(np.arange(1, vocab_size + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    bits = hashes[:, None] >> np.arange(dimensions, dtype=np.uint64) & 1
    return bits.astype(np.int32) * 2 - 1


def _compute_curve_keys(
    ids: np.ndarray, bounds: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    points = np.empty((len(bounds) - 1, signs.shape[1]))
    for point, (start, end) in zip(points, pairwise(bounds)):
        tokens = np.sort(ids[start:end].astype(np.int32))
        tokens = tokens[np.append(True, tokens[1:] != tokens[:-1])]
        point[:] = np.einsum("ij->j", signs.take(tokens, axis=0)) / np.sqrt(len(tokens))
    # Coordinates are roughly standard normal, so this logistic transform makes them nearly uniform.
    uniform = 0.5 + 0.5 * np.tanh(0.85 * points)
    bits = min(63 // signs.shape[1], 16)
    return compute_hilbert_keys(
        np.minimum(uniform * (1 << bits), (1 << bits) - 1), bits
    )


def _split_into_pieces(
    batch: pa.RecordBatch, id_type: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    doc_starts = batch["at"].to_numpy()
    doc_tokens = batch["doc_tokens"].to_numpy()
    doc_ends = doc_starts + doc_tokens
    n_pieces = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_idx = get_segment_ids(lengths_to_bounds(n_pieces))
    sequence_ids = ranges(doc_starts // sequence_length, n_pieces)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": batch["curve_key"].take(doc_idx),
            "ids": to_binary_array(ids.astype("<u4"), lengths_to_bounds(lengths)),
        }
    )
