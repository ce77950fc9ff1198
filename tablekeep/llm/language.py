"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. For every bit, a linear classifier over hashed byte n-grams separates
the languages with a 1 from those with a 0. The prediction is the language whose codeword minimises
the loss against the classifier margins, with each bit weighted by its reliability for that
language (Escalera, Pujol and Radeva, "On the decoding process in ternary error-correcting output
codes"). A prediction is ambiguous if the runner-up's loss is almost as low.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeep.llm.batches import TextBuffer, iter_row_slices, iter_text_batches
from tablekeep.llm.corpus import documents, deduplicate_by_id
from tablekeep.llm.workers import Batches, map_batches, ship_package
from tablekeep.sources.scratch import CheckpointScope

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LETTER_PATTERN = r"\p{L}"

_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
_BATCH_BYTES = 1 << 18
# Lowercase ASCII letters and map all other ASCII characters to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b >= 0x80 or bytes([b]).isalpha() else 0x20 for b in range(256)
).lower()
# Weight of the all-language background distribution used to smooth each language's n-gram rates.
_SMOOTHING = 0.02
# Shrink margins towards zero as if each text had this many extra uninformative bytes.
_NEUTRAL_BYTES = 8
_MAX_MARGIN = 2.0
_SHARPNESS = 4
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, is_ambiguous boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model: codewords (language by bit, 1 or -1), n-gram weights and bit reliabilities."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    gram_weights: np.ndarray
    bit_weights: np.ndarray

    def identify(
        self, spark: SparkSession, text: Column | str, min_lead: float = 0.15
    ) -> Column:
        """Return a struct column of `lang_pred`, `score` (0 to 1), `runner_up` and `is_ambiguous`.

        A prediction is ambiguous unless its loss is below the runner-up's by at least the fraction
        `min_lead`. The result is `und`, ambiguous and scored 0 if the text is null or has no
        letters, or if the model has no languages. Ties are broken by language sort order.
        """
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            chunks = [
                texts[row_slice] for row_slice in iter_row_slices(texts, _BATCH_BYTES)
            ]
            return pa.concat_arrays(
                [broadcast_model.value.decode(chunk, min_lead) for chunk in chunks]
            )

        return identify_language(text)

    def margins(self, texts: TextBuffer) -> np.ndarray:
        """Return each classifier's margin for each text, about 1 or -1 for a typical text."""
        sums = np.zeros((len(self.gram_weights), len(texts)))
        for buckets in _iter_ngram_buckets(texts):
            for total, weights in zip(sums, self.gram_weights):
                total += np.add.reduceat(weights.take(buckets), texts.bounds[:-1])
        n_grams = len(_NGRAM_SIZES) * (np.diff(texts.bounds) + _NEUTRAL_BYTES)
        return np.clip(sums / n_grams, -_MAX_MARGIN, _MAX_MARGIN).T

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each text against each codeword."""
        positive_weights, negative_weights = (
            self.bit_weights * (self.codewords == sign) for sign in (1, -1)
        )
        return np.einsum("tb,lb->tl", np.exp(-margins), positive_weights) + np.einsum(
            "tb,lb->tl", np.exp(margins), negative_weights
        )

    def decode(self, texts: pa.Array, min_lead: float) -> pa.StructArray:
        """Predict languages for a batch of texts. See `identify` for the output fields."""
        n_languages = len(self.languages)
        losses = np.full((len(texts), n_languages + 2), np.inf)
        losses[:, :n_languages] = self.losses(self.margins(TextBuffer.of(texts)))
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, LETTER_PATTERN), False
        )
        is_undetermined = ~has_letter.to_numpy(zero_copy_only=False) | (
            n_languages == 0
        )
        losses[is_undetermined] = 1
        best, runner_up = np.argsort(losses, axis=1, kind="stable")[:, :2].T
        loss_ratios = losses.min(axis=1, keepdims=True) / losses
        labels = pa.array([*self.languages, None, UNDETERMINED], pa.string())
        fields = {
            "lang_pred": labels.take(np.where(is_undetermined, n_languages + 1, best)),
            "score": np.where(
                is_undetermined, 0, 1 / (loss_ratios**_SHARPNESS).sum(axis=1)
            ),
            "runner_up": labels.take(np.where(is_undetermined, n_languages, runner_up)),
            "is_ambiguous": is_undetermined
            | (loss_ratios[np.arange(len(texts)), runner_up] > 1 - min_lead),
        }
        return pa.record_batch(fields).to_struct_array()


def train_language_model(
    labelled: DataFrame, max_examples: int = 5000
) -> LanguageModel:
    """Fit the classifiers on the full `text` of documents with a `lang` and at least one letter.

    Languages with more than `max_examples` documents are downsampled to about that many by id hash.
    Counting is distributed, and the driver collects one count per language and hash bucket. With no
    examples, the model has no languages. Raises `ValueError` above `MAX_LANGUAGES` languages.
    """
    docs = deduplicate_by_id(labelled.select("doc_id", "text", "lang")).where(
        "lang IS NOT NULL"
    )
    doc_counts = dict(docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    doc_count_map = F.create_map(
        *[F.lit(part) for entry in doc_counts.items() for part in entry]
    )
    sample_bucket = F.pmod(
        F.xxhash64("doc_id"), doc_count_map.cast("map<string,long>")[F.col("lang")]
    )
    sample = docs.where(
        (sample_bucket < max_examples) & F.col("text").rlike(LETTER_PATTERN)
    ).select("lang", "text")
    with CheckpointScope() as checkpoints:
        examples = checkpoints.write(sample)
        model = _fit_classifiers(*_count_ngrams(examples))
        return replace(model, bit_weights=_estimate_bit_reliability(model, examples))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.15
) -> DataFrame:
    """Return `doc_id` and the `LanguageModel.identify` fields, using each document's full text.

    An empty corpus returns no rows. See `corpus` for how null ids, duplicate rows and extra columns
    are handled.
    """
    prediction = model.identify(docs.sparkSession, "text", min_lead)
    return (
        documents(docs)
        .select("doc_id", prediction.alias("found"))
        .select("doc_id", "found.*")
    )


def codewords(n_languages: int) -> np.ndarray:
    """Build codewords with a pairwise Hamming distance of at least half their length.

    Uses an exhaustive code for up to five languages, and the rows of a Hadamard matrix otherwise.
    """
    rows = np.arange(n_languages)
    if n_languages <= 5:
        rows = (1 << rows) >> 1
    columns = np.arange(1, 1 << int(rows.max(initial=1)).bit_length())
    return 1 - 2 * (np.bitwise_count(rows[:, None] & columns) & 1).astype(np.int8)


def _iter_ngram_buckets(texts: TextBuffer) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash buckets of the n-grams ending at each byte."""
    spaces = 0x20202020
    data = b"   " + texts.data.translate(_BYTE_NORMALIZATION_TABLE)
    ngrams = np.ndarray(len(texts.data), "<u4", data, strides=(1,)).copy()
    for offset in range(2):
        # Left-pad each text with spaces in place of bytes from the previous text in the batch.
        positions = (texts.bounds[:-1] + offset)[np.diff(texts.bounds) > offset]
        padding_mask = np.uint32(0xFFFFFF >> 8 * offset)
        ngrams[positions] = ngrams[positions] & ~padding_mask | spaces & padding_mask
    for n_bytes in _NGRAM_SIZES:
        hashed = (ngrams >> 8 * (4 - n_bytes)) * np.uint32(0x9E3779B1)
        yield (hashed >> 32 - _BUCKET_BITS).astype(np.intp)


def _count_ngrams(examples: DataFrame) -> tuple[tuple[str, ...], np.ndarray]:
    def count_partition(batches: Batches) -> Batches:
        counts = defaultdict(lambda: np.zeros(_N_BUCKETS, np.int64))
        for batch, _ in iter_text_batches(batches):
            for lang in batch["lang"].unique():
                texts = TextBuffer.of(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                for buckets in _iter_ngram_buckets(texts):
                    counts[lang.as_py()] += np.bincount(buckets, minlength=_N_BUCKETS)
        for lang, bucket_counts in counts.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero)),
                    "bucket": nonzero,
                    "n": bucket_counts[nonzero],
                }
            )

    partial_counts = map_batches(
        examples, count_partition, "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), _N_BUCKETS))
    lang_idx = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_idx, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return tuple(languages.to_pylist()), counts


def _fit_classifiers(languages: tuple[str, ...], counts: np.ndarray) -> LanguageModel:
    """Fit one binary classifier per bit and return a model with uniform initial bit weights.

    N-gram weights are the log ratios of the two classes' n-gram rates, shifted and scaled so that
    the hardest language in each class has a margin of 1.
    """
    code_matrix = codewords(len(languages))
    weights = np.zeros((code_matrix.shape[1], _N_BUCKETS), np.float32)
    if len(languages) > 1:
        rates = counts / counts.sum(axis=1, keepdims=True)
        smoothed = rates + _SMOOTHING * (rates.mean(axis=0) + 1 / _N_BUCKETS)
        for bit, is_positive in enumerate(code_matrix.T > 0):
            log_ratios = np.log(
                smoothed[is_positive].mean(axis=0) / smoothed[~is_positive].mean(axis=0)
            )
            mean_scores = rates @ log_ratios
            low = mean_scores[~is_positive].max()
            high = mean_scores[is_positive].min()
            weights[bit] = (log_ratios - (high + low) / 2) / max((high - low) / 2, 0.01)
    return LanguageModel(
        languages,
        code_matrix,
        weights,
        np.full(code_matrix.shape, 1 / code_matrix.shape[1]),
    )


def _estimate_bit_reliability(model: LanguageModel, examples: DataFrame) -> np.ndarray:
    """Estimate each bit's accuracy for each language, normalised to sum to 1 per language."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def count_correct(batches: Batches) -> Batches:
        local_model = broadcast_model.value
        n_correct = np.zeros(local_model.codewords.shape, np.int64)
        for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
            lang_idx = pc.index_in(
                batch["lang"], pa.array(local_model.languages)
            ).to_numpy()
            np.add.at(
                n_correct,
                lang_idx,
                local_model.margins(texts) * local_model.codewords[lang_idx] > 0,
            )
        yield pa.record_batch(
            {"cell": np.arange(n_correct.size), "n": n_correct.ravel()}
        )

    partial_counts = map_batches(examples, count_correct, "cell long, n long")
    n_correct = np.ones(model.codewords.shape)
    for cell, n in partial_counts.groupBy("cell").sum("n").collect():
        n_correct.flat[cell] += n
    return n_correct / n_correct.sum(axis=1, keepdims=True)
