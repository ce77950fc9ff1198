"""Estimate per-word toxicity log-odds with hierarchical Dirichlet priors.

Each word maps to a chain of terms: its 4-, 5-, 6- and 7-byte prefixes, then the full word. A term's
toxic document rate has a Dirichlet prior centred on the previous term's rate, or on the base rate
across all terms for the first. An unseen inflection therefore backs off to its stem, while a common
non-toxic word overrides the prior. The chain starts at the first statistically significant term.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.batches import (
    TextBuffer,
    get_segment_ids,
    find_run_bounds,
    iter_text_batches,
)
from tablekeep.llm.words import Words, mix64
from tablekeep.llm.workers import Batches, map_batches
from tablekeep.sources.scratch import CheckpointScope

_PREFIX_BYTES = (4, 5, 6, 7)
_NO_TERM = 0
_MIN_LOG_ODDS = 1.0
_TERM_COUNTS_SCHEMA = "stem long, term long, n_toxic long, n_docs long"


def extract_lowercase_words(texts: TextBuffer) -> Words:
    """Extract words, lowercasing only ASCII and Latin-1 letters to preserve byte offsets."""
    data = texts.ascii_lower().as_bytes().copy()
    latin1_idx = np.flatnonzero(data == 0xC3) + 1
    data[latin1_idx[data[latin1_idx] < 0x9F]] |= 0x20
    return Words.alphanumeric(TextBuffer(data.tobytes(), texts.bounds))


@dataclass(frozen=True)
class Lexicon:
    """Sorted `terms` with their total and toxic document frequencies in the training examples."""

    terms: np.ndarray
    n_toxic: np.ndarray
    n_docs: np.ndarray
    base_share: float
    least_evidence: float
    prior_strength: float

    def log_odds(self, words: Words, held_out_label: int | None = None) -> np.ndarray:
        """Return the log-odds of each word.

        When scoring training examples, pass their label as `held_out_label` to get leave-one-out
        estimates.
        """
        chains, inverse = _build_term_chains(words)
        base_rate = self.base_share
        rates = np.full(chains.shape[1], base_rate)
        support = np.zeros(chains.shape[1])
        known = np.flatnonzero(self.terms[self._places(chains[0])] == chains[0])
        for terms in chains[:, known]:
            term_idx = self._places(terms)
            in_lexicon = (self.terms[term_idx] == terms) & (terms != _NO_TERM)
            n_toxic = (self.n_toxic[term_idx] - (held_out_label or 0)) * in_lexicon
            n_docs = (self.n_docs[term_idx] - (held_out_label is not None)) * in_lexicon
            is_active = support[known] > 0
            is_active |= _is_significant(
                np, n_toxic, n_docs, base_rate, self.least_evidence
            )
            prior = self.prior_strength * rates[known]
            posterior = (n_toxic + prior) / (n_docs + self.prior_strength)
            rates[known] = np.where(is_active, posterior, base_rate)
            support[known] = np.maximum(support[known], n_toxic * is_active)
        # Terms in a chain count the same examples, so cap the rate at what one term can support.
        rates = np.clip(
            rates, base_rate, np.maximum(1 - 0.5 / (support + 1), base_rate)
        )
        return (np.log(rates / (1 - rates)) - math.log(base_rate / (1 - base_rate)))[
            inverse
        ]

    def _places(self, terms: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)


def learn_lexicon(
    examples: DataFrame, prior_strength: float, max_terms: int
) -> Lexicon:
    """Count terms in examples with `text` and `toxic` columns; keep stems with a significant term.

    Collects at most `max_terms` terms: significant terms first, then the most frequent.
    """
    partial_counts = map_batches(examples, _count_terms, _TERM_COUNTS_SCHEMA)
    aggregated = partial_counts.groupBy("stem", "term").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_docs").alias("n_docs")
    )
    with CheckpointScope() as scope:
        counts, totals = scope.write_with(
            aggregated,
            n_terms=F.count("*"),
            n_toxic=F.sum("n_toxic"),
            n_docs=F.sum("n_docs"),
        )
        base_rate = ((totals["n_toxic"] or 0) + 1) / ((totals["n_docs"] or 0) + 2)
        # Correct for multiple testing: about one in n terms has a likelihood ratio of n by chance.
        min_llr = math.log(totals["n_terms"] + 2)
        is_significant = _is_significant(
            F, F.col("n_toxic"), F.col("n_docs"), base_rate, min_llr
        )
        candidates = counts.join(
            counts.where(is_significant).select("stem"), "stem", "left_semi"
        )
        ranked = candidates.orderBy(is_significant.desc(), F.desc("n_docs"), "term")
        top_terms = ranked.limit(max_terms).toArrow()
    terms, n_toxic, n_docs = (
        np.append(top_terms[name].to_numpy(), _NO_TERM)
        for name in ("term", "n_toxic", "n_docs")
    )
    order = np.argsort(terms)
    return Lexicon(
        terms[order], n_toxic[order], n_docs[order], base_rate, min_llr, prior_strength
    )


def _is_significant(backend, n_toxic, n_docs, base_rate: float, min_llr: float):
    """Run a log-likelihood ratio (LLR) test for a toxic rate well above `base_rate`.

    `backend` is either `numpy` or `pyspark.sql.functions`.
    """
    rate = (n_toxic + 0.01) / (n_docs + 0.02)
    toxic_llr = backend.log(rate / base_rate)
    clean_llr = backend.log((1 - rate) / (1 - base_rate))
    llr = n_toxic * toxic_llr + (n_docs - n_toxic) * clean_llr
    return (llr >= min_llr) & (toxic_llr - clean_llr >= _MIN_LOG_ODDS)


def _build_term_chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a term matrix (levels by distinct words) and each input word's column index."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    lengths = np.maximum(words.lengths[unique_idx], _PREFIX_BYTES[0])
    prefixes = [
        mix64(words.heads(n, unique_idx)) * (lengths >= n) for n in _PREFIX_BYTES
    ]
    return np.stack([*prefixes, encoded.dictionary.to_numpy()]).view(np.int64), inverse


def _count_terms(batches: Batches) -> Batches:
    for batch, texts in iter_text_batches(batches):
        words = extract_lowercase_words(texts)
        chains, inverse = _build_term_chains(words)
        encoded = pa.array(chains.ravel()).dictionary_encode()
        terms = encoded.dictionary.to_numpy()
        term_codes = encoded.indices.to_numpy().astype(np.int64).reshape(chains.shape)
        stems = np.empty_like(terms)
        stems[term_codes] = chains[0]
        pairs = np.sort(
            term_codes[:, inverse] * len(texts) + get_segment_ids(words.bounds), None
        )
        term_idx, doc_idx = np.divmod(pairs[find_run_bounds(pairs)[:-1]], len(texts))
        is_toxic = batch["toxic"].to_numpy()[doc_idx] == 1
        counts = {
            "stem": stems,
            "term": terms,
            "n_toxic": np.bincount(term_idx[is_toxic], minlength=len(terms)),
            "n_docs": np.bincount(term_idx, minlength=len(terms)),
        }
        yield pa.record_batch(counts).filter(terms != _NO_TERM)
