"""Exact Jaccard similarity self-join on word n-grams, using prefix trees.

1. Drop shingles that occur in only one document. They still count towards the set size.
2. Collapse documents that are now identical, such as copies or a template with varying ids, into
   one set.
3. Order shingles globally by ascending frequency. Two sets can only match if their prefixes (their
   first few shingles) overlap.
4. Assign each prefix shingle a leader, the lowest set id with that shingle in its prefix, and
   shuffle each set to its leaders.
5. Index and probe each leader's group with a prefix tree (`prefix_tree`). A pair is counted only by
   the leader of its first shared shingle. Large groups are split into tiles of bounded size.
6. Emit link counts and a spanning forest per tile instead of all pairs, then merge the forests into
   connected components.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.llm.batches import TextBuffer, lengths_to_bounds, find_run_bounds
from tablekeep.llm.components import connected_components
from tablekeep.llm.corpus import documents, hash_128
from tablekeep.llm.prefix_tree import PrefixTree
from tablekeep.llm.repeats import Features, find_repeated_features
from tablekeep.llm.words import Words
from tablekeep.sources.scratch import CheckpointScope

# Even a small set has a fixed overhead: a column in the tile's matrix and a path in its tree.
_MIN_WEIGHT = 256


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = 400_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Each document is represented as its set of `shingle_words`-word shingles, after lowercasing A-Z
    and splitting on ASCII whitespace; a shorter text is a single shingle. Two documents are linked
    if their Jaccard similarity is at least `percent` per cent (inclusive). `component_id` is the
    lowest id in the connected component, and `n_links` counts the directly linked documents.
    Shingles are compared by 64-bit hash.

    Null texts and texts without words have no shingles or links. Long texts are not truncated. An
    empty corpus returns no rows. See `corpus` for how null ids, duplicate rows and extra columns
    are handled. `block_shingles` limits memory per task and does not affect the result.
    """
    if shingle_words < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    shingled = find_repeated_features(
        documents(docs), partial(_build_shingle_sets, width=shingle_words)
    )
    can_link = F.size("repeated") >= _min_overlap("n_features", percent)
    fingerprint = F.when(can_link, hash_128("n_features", "repeated"))
    with CheckpointScope() as checkpoints:
        shingled = checkpoints.write(shingled.withColumn("look", fingerprint))
        classes = checkpoints.write(_build_equivalence_classes(shingled, percent))
        sets = checkpoints.write(
            _build_ordered_sets(shingled, classes, percent, checkpoints)
        )
        tiles = _assign_tiles(sets, percent, block_shingles, checkpoints).groupBy(
            "leader", "stored", "probing"
        )
        tile_results = checkpoints.write(
            tiles.applyInArrow(
                lambda tile: _join_tile(tile, percent),
                "set_id long, n_links long, root long",
            )
        )
        roots = connected_components(tile_results.select("set_id", "root"), checkpoints)
        degrees = tile_results.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        class_links = classes.join(degrees, "set_id", "left").join(
            roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        members = shingled.join(class_links, "look").select(
            "doc_id",
            F.col("n_features").alias("n_shingles"),
            F.when(
                F.col("n_links").isNull() & (F.col("n_inner_links") == 0),
                F.col("doc_id"),
            )
            .otherwise(F.coalesce("root", "set_id"))
            .alias("component_id"),
            (F.col("n_inner_links") + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        )
        singletons = shingled.where("look IS NULL").select(
            "doc_id", "n_features", "doc_id", F.lit(0)
        )
        return checkpoints.result(members.union(singletons))


def _build_shingle_sets(texts: TextBuffer, width: int) -> Features:
    hashes, bounds = Words.between_spaces(texts.ascii_lower()).shingles(width)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    return Features(lengths_to_bounds(is_new[:-1])[bounds], hashes[is_new[:-1]])


def _min_overlap(size_col: str, percent: int) -> Column:
    """Return the minimum number of shingles a set must share with another to link to it."""
    return F.greatest(F.expr(f"({size_col} * {percent} + 99) DIV 100"), F.lit(1))


def _build_equivalence_classes(shingled: DataFrame, percent: int) -> DataFrame:
    """Return one row per group of documents with the same set size and repeated shingles."""
    classes = (
        shingled.where("look IS NOT NULL")
        .groupBy("look")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("n_docs"),
            F.max("n_features").alias("size"),
            F.max(F.size("repeated").cast("long")).alias("n_shared"),
        )
    )
    are_linked = (100 + percent) * F.col("n_shared") >= 2 * percent * F.col("size")
    return classes.withColumn(
        "n_inner_links", F.when(are_linked, F.col("n_docs") - 1).otherwise(0)
    )


def _build_ordered_sets(
    shingled: DataFrame, classes: DataFrame, percent: int, checkpoints: CheckpointScope
) -> DataFrame:
    """Return each class that can still link, with its shared shingles by ascending frequency."""
    representatives = shingled.join(
        classes, F.col("doc_id") == F.col("set_id"), "left_semi"
    )
    postings = checkpoints.write(representatives.select("doc_id", "repeated")).select(
        F.col("doc_id").alias("set_id"), F.explode("repeated").alias("shingle")
    )
    counts = postings.groupBy("shingle").agg(F.count("*").alias("n_sets"))
    ordered = (
        postings.join(checkpoints.write(counts.where("n_sets > 1")), "shingle")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("tokens")
        )
    )
    with_sizes = ordered.join(classes.select("set_id", "size", "n_docs"), "set_id")
    return with_sizes.where(F.size("tokens") >= _min_overlap("size", percent)).select(
        "set_id",
        "size",
        "n_docs",
        "tokens.n_sets",
        F.col("tokens.shingle").alias("shingles"),
    )


def _assign_tiles(
    sets: DataFrame, percent: int, block_shingles: int, checkpoints: CheckpointScope
) -> DataFrame:
    """Replicate each set to its tiles. A tile is a pair of blocks within one leader's group."""
    prefix_length = F.size("shingles") - _min_overlap("size", percent).cast("int") + 1
    prefixes = sets.select(
        "set_id",
        F.greatest(F.size("shingles"), F.lit(_MIN_WEIGHT)).alias("weight"),
        F.explode(F.slice("shingles", 1, prefix_length)).alias("shingle"),
    )
    leaders = prefixes.groupBy("shingle").agg(
        F.min("set_id").alias("leader"), F.count("*").alias("n")
    )
    members = checkpoints.write(
        prefixes.join(checkpoints.write(leaders.where("n > 1")), "shingle")
        .groupBy("leader", "set_id", "weight")
        .agg(F.collect_list("shingle").alias("led"))
    )
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    )
    assignments = members.join(checkpoints.write(block_counts), "leader").select(
        "leader",
        "set_id",
        "led",
        F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"),
    )
    tile_keys = {
        "stored": F.least("block", "other"),
        "probing": F.greatest("block", "other"),
    }
    return assignments.withColumns(tile_keys).join(sets, "set_id")


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the tile-local `n_links` and `root` (lowest connected set id) of each linked set."""
    set_ids, sizes, n_docs, block_ids = (
        tile[name].to_numpy() for name in ("set_id", "size", "n_docs", "block")
    )
    sets, is_leader_token = _rank_tokens(tile)
    sides = [tile[side][0].as_py() for side in ("stored", "probing")]
    build_rows, probe_rows = (np.flatnonzero(block_ids == side) for side in sides)
    is_diagonal = sides[0] == sides[1]
    tree = PrefixTree([sets[i] for i in build_rows], sizes[build_rows])
    n_links = np.zeros_like(set_ids)
    roots = set_ids.copy()
    for row, matches in tree.matches(
        [sets[i] for i in probe_rows], sizes[probe_rows], percent, is_leader_token
    ):
        row, neighbours = (
            build_rows[row],
            probe_rows[matches[matches > row] if is_diagonal else matches],
        )
        n_links[row] += n_docs[neighbours].sum()
        n_links[neighbours] += n_docs[row]
        if (roots[neighbours] != roots[row]).any():
            roots_to_merge = np.append(roots[neighbours], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"set_id": set_ids, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _rank_tokens(tile: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the tile's sets as ranks in the global order, and a mask of its leader's ranks."""
    shingles, n_sets, leader_shingles = (
        tile[name].combine_chunks() for name in ("shingles", "n_sets", "led")
    )
    hashes = shingles.flatten().to_numpy()
    hash_order = np.argsort(hashes)
    bounds = find_run_bounds(hashes[hash_order])
    first_idx = hash_order[bounds[:-1]]
    ranks = np.empty_like(first_idx)
    tokens = np.empty_like(hash_order)
    ranks[np.argsort(n_sets.flatten().to_numpy()[first_idx], kind="stable")] = (
        np.arange(len(first_idx))
    )
    tokens[hash_order] = np.repeat(ranks, np.diff(bounds))
    is_leader_token = np.zeros(len(ranks), bool)
    is_leader_token[
        ranks[np.searchsorted(hashes[first_idx], leader_shingles.flatten().to_numpy())]
    ] = True
    return np.split(tokens, np.cumsum(shingles.value_lengths())[:-1]), is_leader_token
