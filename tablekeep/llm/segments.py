"""Find all maximal scoring segments of a sequence in linear time.

See Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences".
"""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open index range [`start`, `end`) and its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, ordered by position.

    Segments never have a zero-sum prefix or suffix. Only positive scores are visited, and each
    candidate's `lower` points to the nearest preceding candidate with a smaller `total_before`.
    """
    totals = np.concatenate([[0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    stack: list[_Candidate] = []
    for i, before, after in zip(
        positive_idx.tolist(),
        totals[positive_idx].tolist(),
        totals[positive_idx + 1].tolist(),
    ):
        start, prev_idx = i, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx].total_before >= before:
                prev_idx = stack[prev_idx].lower
            if prev_idx < 0 or stack[prev_idx].total_after >= after:
                break
            to_merge = stack[prev_idx]
            del stack[prev_idx:]
            start = to_merge.start
            before = to_merge.total_before
            prev_idx = to_merge.lower
        stack.append(_Candidate(start, i + 1, before, after, prev_idx))
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in stack]
