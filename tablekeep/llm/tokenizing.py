"""Tokenize texts with a `tokenizers` file, caching token ids to avoid re-encoding words."""

from __future__ import annotations

import functools
import json
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tablekeep.llm.batches import (
    TextBuffer,
    to_binary_array,
    lengths_to_bounds,
    flatten_binary_column,
)
from tablekeep.llm.word_cache import WordCache

ENCODING_BATCH_BYTES = 1 << 22
_REMEMBERED_WORDS = 1 << 21
_WORDS_PER_CALL = 64


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors, and the end-of-document token id."""

    definition: Broadcast
    end_id: int
    size: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        """Load a `tokenizers` JSON file. Relative paths are resolved against `$TOKENIZER_DIR`."""
        if not 0 <= end_id < 1 << 31:
            raise ValueError(
                f"end_id must be a non-negative 32-bit integer, not {end_id}"
            )
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        max_token_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            max(max_token_id, end_id) + 1,
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text bounds."""
        ids, bounds = _get_encoder(self.definition.value, self.id_type).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str, id_type: np.dtype) -> _TextEncoder:
    # Spark allocates one core per task, so the library must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder_cls = (
        _CachingWordEncoder
        if _is_plain_byte_level_bpe(json.loads(definition))
        else _TextEncoder
    )
    return encoder_cls(tokenizer, id_type)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, where a word's token ids do not depend on its context."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in definition["added_tokens"]
        )
        and not set("".join(added_tokens)) & set(" \n.,")
    )


class _TextEncoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        self.tokenizer, self.id_type = tokenizer, id_type

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self.ids_of(texts.data[start : end - 1])
            for start, end in pairwise(texts.bounds)
        ]
        return np.concatenate(ids_per_text), lengths_to_bounds(
            [len(ids) for ids in ids_per_text]
        )

    def ids_of(self, text: bytes) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)


class _CachingWordEncoder(_TextEncoder):
    """Encoder that splits texts at pre-tokenizer boundaries and tokenizes only uncached words.

    Each worker has a bounded word cache. The token ids do not depend on the cache contents.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        super().__init__(tokenizer, id_type)
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
        self.known = WordCache(_REMEMBERED_WORDS, id_type)

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        split_offsets = _find_word_boundaries(texts)
        words = to_binary_array(texts.as_bytes(), split_offsets).dictionary_encode()
        first_words = np.searchsorted(split_offsets, texts.bounds)
        indices_without_separators = np.delete(
            words.indices.to_numpy(), first_words[1:] - 1
        )
        ids, word_bounds = flatten_binary_column(
            self._look_up(words.dictionary).take(indices_without_separators)
        )
        bounds = word_bounds[first_words - np.arange(len(first_words))]
        return ids.view(self.id_type), bounds // self.id_type.itemsize

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        is_cached, cached_ids = self.known.find(distinct_words)
        if is_cached.all():
            return cached_ids
        uncached_words = distinct_words.filter(~is_cached)
        new_ids = self._encode_words(uncached_words)
        self.known.remember(uncached_words, new_ids)
        indices = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words, batching adjacent ones when concatenation preserves their boundary."""
        data, bounds = flatten_binary_column(words)
        concatenated = TextBuffer.single(data.tobytes())
        is_batch_start = ~np.isin(
            bounds, _find_word_boundaries(concatenated), kind="table"
        )
        is_batch_start[::_WORDS_PER_CALL] = is_batch_start[-1] = True
        batch_ranges = pairwise(bounds[is_batch_start].tolist())
        ids = np.concatenate(
            [self.ids_of(concatenated.data[start:end]) for start, end in batch_ranges]
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_bounds(self.token_bytes[ids]), bounds)
        )


def _find_word_boundaries(texts: TextBuffer) -> np.ndarray:
    """Return the offsets that no byte-level token can span, regardless of context.

    These are text boundaries, a space or line feed after a character known not to be whitespace,
    and a period or comma after an ASCII letter.
    """
    data = texts.as_bytes()
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last, second_last, third_last = (
        data.take(whitespace_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    is_boundary[whitespace_offsets] = (
        ((last > 0x20) & (last < 0x7F))
        | ((second_last >= 0xC3) & (second_last <= 0xDF))
        | ((third_last >= 0xE4) & (third_last <= 0xEF))
    )
    punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lowercase = data.take(punctuation_offsets - 1, mode="clip") | 0x20
    is_boundary[punctuation_offsets] = (prev_lowercase >= ord("a")) & (
        prev_lowercase <= ord("z")
    )
    is_boundary[texts.bounds] = is_boundary[texts.bounds[1:] - 1] = True
    return np.flatnonzero(is_boundary)
