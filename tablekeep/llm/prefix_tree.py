"""A prefix tree of sorted sets for batched set similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from tablekeep.llm.batches import lengths_to_bounds, get_segment_ids

_MAX_MATRIX_CELLS = 1 << 25
_FIRST_EDGE = 16


@dataclass
class _Node:
    """A tree node with its incoming edge and the subtree statistics used for pruning."""

    edge: np.ndarray
    least_size: int
    most_remaining: int
    ending: np.ndarray
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A compressed trie of token sets, each an ascending array of small integers.

    A set's size may exceed its stored token count, as tokens known to have no match can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self.sizes = sizes
        order = np.array(
            sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        )
        lengths = np.array([len(sets[i]) for i in order])
        lcp = np.array(
            [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(order)], int
        )
        self.roots: list[_Node] = []
        stack = [(self.roots, 0, len(order), 0)] if sets else []
        while stack:
            siblings, low, high, depth = stack.pop()
            # Split long edges at increasing depths so that non-matching probes are pruned early.
            end = min(
                lcp[low : high - 1].min(initial=lengths[low]), 4 * depth + _FIRST_EDGE
            )
            child_start = low + np.count_nonzero(lengths[low:high] == end)
            node = _Node(
                edge=sets[order[low]][depth:end],
                least_size=sizes[order[low:high]].min(),
                most_remaining=lengths[low:high].max() - end,
                ending=order[low:child_start],
            )
            siblings.append(node)
            if child_start < high:
                splits = (
                    child_start + 1 + np.flatnonzero(lcp[child_start : high - 1] == end)
                )
                stack += [
                    (node.children, *span, end)
                    for span in pairwise([child_start, *splits, high])
                ]

    def matches(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold_pct: int,
        first_token_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) with Jaccard similarity of at least `threshold_pct`.

        A pair is only returned if `first_token_mask` is true for its first shared token.
        """
        batch_size = max(_MAX_MATRIX_CELLS // len(first_token_mask), 1)
        for i in range(0, len(probes), batch_size):
            batch = _ProbeBatch(
                probes[i : i + batch_size], sizes[i : i + batch_size], first_token_mask
            )
            for set_idx, probe_idx in self._traverse(batch, threshold_pct):
                yield set_idx, i + probe_idx

    def _traverse(
        self, probes: _ProbeBatch, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (100 + threshold_pct) * overlap >= threshold_pct * (
                probes.sizes[active] + size
            )

        all_probes = np.arange(len(probes.sizes))
        stack = [(root, all_probes, np.zeros_like(all_probes)) for root in self.roots]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.edge):
                active, overlap = probes.follow(node.edge, active, overlap)
                remaining = np.minimum(
                    probes.n_after(node.edge[-1], active), node.most_remaining
                )
                can_match = meets_threshold(
                    overlap + remaining, active, node.least_size
                )
                active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for set_idx in node.ending:
                    yield set_idx, active[
                        meets_threshold(overlap, active, self.sizes[set_idx])
                    ]
                stack += [(child, active, overlap) for child in node.children]


class _ProbeBatch:
    """A batch of probe sets searched together, stored as a token-by-probe membership matrix."""

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        first_token_mask: np.ndarray,
    ) -> None:
        self.sizes = sizes
        self.may_lead = first_token_mask
        self.bounds = lengths_to_bounds([len(tokens) for tokens in sets])
        probe_idx = get_segment_ids(self.bounds)
        token_ids = np.concatenate(sets)
        self.holds = np.zeros((len(first_token_mask), len(sets)), np.uint8)
        self.holds[token_ids, probe_idx] = 1
        self.places = probe_idx * len(first_token_mask) + token_ids

    def follow(
        self, edge: np.ndarray, active: np.ndarray, overlap: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update overlaps along `edge` and drop probes whose first shared token is masked out."""
        hits = self.holds[edge]
        edge_overlap = hits.sum(axis=0, dtype=np.min_scalar_type(len(edge)))[active]
        keep_mask = (overlap > 0) | (edge_overlap == 0)
        if not keep_mask.all():
            keep_mask[~keep_mask] = self.may_lead[
                edge[hits[:, active[~keep_mask]].argmax(axis=0)]
            ]
        return active[keep_mask], (overlap + edge_overlap)[keep_mask]

    def n_after(self, token: int, active: np.ndarray) -> np.ndarray:
        """Count the tokens greater than `token` in each active probe."""
        positions = self.places.searchsorted(
            active * len(self.may_lead) + token, "right"
        )
        return self.bounds[active + 1] - positions


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    return np.flatnonzero(a[:min_length] != b[:min_length]).min(initial=min_length)
