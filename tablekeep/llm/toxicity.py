"""Score documents by their toxic passages, even when these are a small fraction of the text.

Each word's score is its log-odds (`log_odds`) minus a small penalty, and one linear scan finds all
maximal scoring segments (`segments`). An extreme value distribution fitted on the clean examples
identifies the statistically significant segments, and their evidence is mapped to the document's
score (`calibration`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablekeep.llm.batches import TextBuffer, iter_text_batches
from tablekeep.llm.calibration import (
    MIN_SCORE,
    SIGNIFICANCE,
    ExtremeValueDistribution,
    ScoreCurve,
)
from tablekeep.llm.corpus import documents
from tablekeep.llm.log_odds import Lexicon, learn_lexicon, extract_lowercase_words
from tablekeep.llm.segments import Segment, find_maximal_segments
from tablekeep.llm.words import mix64
from tablekeep.llm.workers import Batches, map_batches
from tablekeep.sources.scratch import CheckpointScope

# Subtracted from each word's score, so a passage ends after about 100 consecutive neutral words.
_WORD_PENALTY = 0.05
_CALIBRATION_SCHEMA = "toxic int, n_words long, scores array<double>"
_SCORE_SCHEMA = (
    "score double, n_words long, "
    "passages array<struct<start:long,end:long,log_odds:double,p_value:double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A log-odds lexicon, the null distribution of passage scores, and a calibration curve."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    curve: ScoreCurve

    def judge(self, n_words: int, passages: Sequence[Segment]) -> dict:
        """Return a text's toxicity score, word count and statistically significant passages."""
        evidence = self.law.evidence([passage.score for passage in passages], n_words)
        with_p_values = [
            (*p, math.exp(-self.law.surprise(p.score, n_words))) for p in passages
        ]
        return {
            "score": self.curve.probability(evidence),
            "n_words": n_words,
            "passages": [
                passage for passage in with_p_values if passage[-1] <= SIGNIFICANCE
            ],
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    prior_strength: float = 1.0,
    max_terms: int = 500_000,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    At most `max_examples` per label are sampled by a hash of the id, and near duplicates among them
    count once. Calibration uses leave-one-out scores. Null labels are ignored, and a document with
    conflicting labels is treated as toxic. With no labels, every text scores 0.5.
    """
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with CheckpointScope() as checkpoints:
        labels, label_counts = checkpoints.write_with(
            labels,
            clean=F.count_if(F.col("toxic") == 0),
            toxic=F.count_if(F.col("toxic") == 1),
        )
        clean_labels, toxic_labels = (
            _sample_labels(
                labels.where(F.col("toxic") == label), label_counts[name], max_examples
            )
            for label, name in enumerate(("clean", "toxic"))
        )
        sample = documents(docs).join(
            F.broadcast(clean_labels.union(toxic_labels)), "doc_id"
        )
        examples = checkpoints.write(_drop_near_duplicates(sample))
        lexicon = learn_lexicon(examples, prior_strength, max_terms)
        calibration_rows = _score_leave_one_out_passages(examples, lexicon).collect()
    clean_rows = [row for row in calibration_rows if not row.toxic]
    null_distribution = ExtremeValueDistribution.fit(
        [score for row in clean_rows for score in row.scores],
        sum(row.n_words for row in clean_rows),
    )
    points = [
        (null_distribution.evidence(row.scores, row.n_words), row.toxic)
        for row in calibration_rows
    ]
    return ToxicityModel(
        lexicon,
        null_distribution,
        ScoreCurve.fit(points, label_counts["clean"], label_counts["toxic"]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, `score` (0 to 1), `n_words` and significant `passages`.

    A passage is the UTF-8 byte range [`start`, `end`). Null and empty texts have no passages and
    get the lowest score. Long texts are not truncated, and identical texts get the same score. An
    empty corpus returns no rows. See `corpus` for the handling of null ids, duplicate rows and
    extra columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = to_arrow_schema(StructType.fromDDL(_SCORE_SCHEMA))

    def score_partition(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches):
            predictions = [
                broadcast_model.value.judge(*result)
                for result in _find_passages(texts, broadcast_model.value.lexicon)
            ]
            yield pa.RecordBatch.from_pylist(predictions, schema).add_column(
                0, "doc_id", batch["doc_id"]
            )

    return map_batches(
        documents(docs), score_partition, f"doc_id long, {_SCORE_SCHEMA}"
    )


def _find_passages(
    texts: TextBuffer, lexicon: Lexicon, held_out_label: int | None = None
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield each text's word count and its maximal scoring segments as byte ranges."""
    words = extract_lowercase_words(texts)
    scores = lexicon.log_odds(words, held_out_label) - _WORD_PENALTY
    for text_start, (first, end) in zip(texts.bounds, pairwise(words.bounds.tolist())):
        starts = words.starts[first:end] - text_start
        ends = starts + words.lengths[first:end]
        segments = (
            s for s in find_maximal_segments(scores[first:end]) if s.score >= MIN_SCORE
        )
        yield end - first, [
            Segment(starts[s.start], ends[s.end - 1], s.score) for s in segments
        ]


def _sample_labels(labels: DataFrame, n_labels: int, max_examples: int) -> DataFrame:
    """Sample by id hash, prefiltering so only about `max_examples` rows reach the final limit."""
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(n_labels, 1)))
    return (
        labels.where(hash_bucket < max_examples)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash so heavily duplicated texts don't bias the lexicon."""

    def add_min_hash(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches):
            shingles, bounds = extract_lowercase_words(texts).shingles(5)
            hashes = mix64(shingles).view(np.int64)
            min_hashes = [
                hashes[start:end].min() if start < end else 0
                for start, end in pairwise(bounds)
            ]
            yield batch.append_column("min_hash", pa.array(min_hashes, pa.int64()))

    hashed_sample = map_batches(
        sample.select("toxic", "text"),
        add_min_hash,
        "toxic int, text string, min_hash long",
    )
    return (
        hashed_sample.groupBy("toxic", "min_hash")
        .agg(F.min("text").alias("text"))
        .drop("min_hash")
    )


def _score_leave_one_out_passages(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = examples.sparkSession.sparkContext.broadcast(lexicon)
    schema = to_arrow_schema(StructType.fromDDL(_CALIBRATION_SCHEMA))

    def score_partition(batches: Batches) -> Batches:
        for batch, _ in iter_text_batches(batches):
            for label in (0, 1):
                texts = TextBuffer.of(batch.filter(pc.field("toxic") == label)["text"])
                calibration_rows = [
                    {
                        "toxic": label,
                        "n_words": n_words,
                        "scores": [p.score for p in passages],
                    }
                    for n_words, passages in _find_passages(
                        texts, broadcast_lexicon.value, label
                    )
                ]
                yield pa.RecordBatch.from_pylist(calibration_rows, schema)

    return map_batches(examples, score_partition, _CALIBRATION_SCHEMA)
