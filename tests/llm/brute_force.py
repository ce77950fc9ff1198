"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby


def shingle_set(text: str, width: int = 5) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def jaccard_join(
    texts: dict[int, str], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    edges = []
    for (a, x), (b, y) in combinations(shingles.items(), 2):
        overlap = len(x & y)
        if overlap and 100 * overlap >= percent * (len(x) + len(y) - overlap):
            edges.append((a, b))
    component_ids = connected_components(shingles, edges)
    return [
        (i, len(shingles[i]), component_ids[i], sum(i in edge for edge in edges))
        for i in shingles
    ]


def find_true_runs(flags) -> list[tuple[int, int]]:
    runs, start = [], 0
    for flag, group in groupby(flags):
        end = start + len(list(group))
        if flag:
            runs.append((start, end))
        start = end
    return runs


def flag_repeated_bytes(texts: dict[int, str], min_bytes: int) -> dict[int, bytearray]:
    seen, flags = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        flags[doc_id] = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                flags[doc_id][start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
    return flags


def flag_repeated_lines(
    texts: dict[int, str], min_lines: int, min_chars: int
) -> dict[int, list[bool]]:
    """Flag repeated lines by matching each suffix against a trie of all earlier suffixes."""
    counts = Counter(line for text in texts.values() for line in text.split("\n"))
    boilerplate = {
        line
        for line, n in counts.items()
        if len(re.findall(r"[一-鿿]|[^\W_]+", line)) > 1
        and (n - 1) * (len(line) + 1) >= min_chars
    }
    trie, flags = {}, {}
    for doc_id, text in texts.items():
        lines = text.split("\n") if text else []
        flags[doc_id] = [False] * len(lines)
        for start in range(len(lines)):
            node, n_matched = trie, 0
            for line in lines[start:]:
                n_matched += line in node
                node = node.setdefault(line, {})
            matched = lines[start : start + n_matched]
            n_chars = sum(len(line) + 1 for line in matched)
            if n_matched >= min_lines and (
                n_chars >= min_chars or boilerplate.intersection(matched)
            ):
                flags[doc_id][start : start + n_matched] = [True] * n_matched
    return flags
