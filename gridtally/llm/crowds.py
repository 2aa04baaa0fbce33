"""Exact similarity join fallback for posting lists that still span multiple components.

These lists can be arbitrarily large, so they are pruned with filters that never drop a true link.
Prefix filtering: the rarest shingle that two linked documents share is in both of their prefixes.
Positional filtering: from that position on, each has enough shingles left to reach the required
overlap (Xiao et al., 2008). Documents are therefore regrouped by prefix shingle. Each pruned group
is split into blocks, and a task compares a pair of blocks (a tile), unless both belong to a single
component or their size bounds rule out a match. It returns a spanning forest instead of all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridtally.llm import corpus
from gridtally.llm.arrays import RaggedArray
from gridtally.llm.batches import map_texts
from gridtally.llm.likeness import SimilarityConfig
from gridtally.llm.words import build_shingle_sets
from gridtally.sources.scratch import Materializer

BLOCK_SHINGLES = 1 << 17

# Each document counts as at least this many shingles, which limits the documents per block.
_MIN_WEIGHT = 128
_COLUMNS_PER_BATCH = 2048


def find_links_in_posting_lists(
    postings: DataFrame,
    docs: DataFrame,
    config: SimilarityConfig,
    block_shingles: int,
    store: Materializer,
) -> DataFrame:
    """Return pairs of components that have linked documents in the same posting list.

    `postings` has the columns key, row and component; `docs` has row and text.
    """
    candidates = postings.join(
        store(_find_cross_component_values(postings, "key")), "key", "semi"
    )
    candidates = store(candidates.select("row", "component").distinct())
    if candidates.isEmpty():
        return candidates
    texts = docs.select("row", "text").join(
        corpus.broadcast_if_small(candidates), "row"
    )
    groups = _deduplicate_groups(
        store(_build_prefix_postings(texts, config, store)), store
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile.combine_chunks().to_batches()[0], config)

    tiles = _assign_tiles(groups, block_shingles, store).join(texts, "row")
    tiles = tiles.select("key", "block", "component", "text", inline("tiles"))
    return store(
        tiles.groupBy("key", "low", "high").applyInArrow(compare_tile, "a long, b long")
    )


def _find_cross_component_values(
    df: DataFrame, column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the values of `column` that occur in more than one component."""
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    return (
        df.groupBy(column)
        .agg(spans_components, *extra_aggs)
        .where("mixed")
        .drop("mixed")
    )


def _build_prefix_postings(
    texts: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Index each row by its rarest cross-component shingles, with the shingle as `key`.

    `reach` is the size of the largest set that the row can match if that shingle is the rarest
    one the two share.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
        passthrough = {name: batch[name] for name in ("row", "component")}
        return passthrough | {
            "size": shingle_sets.sizes,
            "keys": shingle_sets.to_arrow(),
        }

    shingle_sets = store(
        map_texts(
            texts,
            shingle_batch,
            "row long, component long, size long, keys array<long>",
        )
    )
    shingles = shingle_sets.withColumn("key", explode("keys")).drop("keys")
    shared_shingles = store(
        _find_cross_component_values(shingles, "key", count("*").alias("holders"))
    )
    rarest_first = sort_array(collect_list(struct("holders", "key")))["key"].alias(
        "keys"
    )
    sorted_sets = (
        shingles.join(shared_shingles, "key")
        .groupBy("row", "component", "size")
        .agg(rarest_first)
    )

    size, percent = col("size"), config.percent
    prefix_length = greatest(
        F.size("keys") - ceil(size * percent / 100) + 1, lit(0)
    ).cast("int")
    max_overlap = (F.size("keys") - col("place")).cast("long")
    max_match_size = floor(max_overlap * (100 + percent) / percent) - size
    prefixes = sorted_sets.select(
        "*", posexplode(F.slice("keys", 1, prefix_length)).alias("place", "key")
    )
    return prefixes.select(
        "key", "row", "component", "size", max_match_size.alias("reach")
    )


def _deduplicate_groups(postings: DataFrame, store: Materializer) -> DataFrame:
    """Drop postings that cannot match, and keep one cross-component group per set of members.

    Each member keeps its maximum `reach` across the merged groups.
    """
    min_sizes = store(postings.groupBy("key").agg(F.min("size").alias("smallest")))
    postings = store(postings.join(min_sizes, "key").where("reach >= smallest"))
    group_hashes = store(
        _find_cross_component_values(
            postings, "key", bit_xor(xxhash64("row")).alias("members")
        )
    )
    groups = postings.join(group_hashes, "key").groupBy(
        "members", "row", "component", "size"
    )
    return store(
        groups.agg(F.max("reach").alias("reach")).withColumnRenamed("members", "key")
    )


def _assign_tiles(
    postings: DataFrame, block_shingles: int, store: Materializer
) -> DataFrame:
    """Assign each posting a `block` within its group, plus that block's `tiles` (low, high).

    Similar postings are co-located by bucketing on large component, then on reach and size.
    The window runs only over bucket totals, and tiles are selected at the block level.
    """
    weight = F.sum(greatest("size", lit(_MIN_WEIGHT))).alias("weight")
    large_components = (
        postings.groupBy("key", "component")
        .agg(weight)
        .where(col("weight") > block_shingles)
    )
    large_components = store(
        large_components.select("key", "component", col("component").alias("large"))
    )
    postings = postings.join(large_components, ["key", "component"], "left").fillna(
        {"large": -1}
    )
    postings = postings.withColumn("roomy", col("reach") >= col("size"))

    bucket_key = ["key", "large", "roomy", "size"]
    offset = F.sum("weight").over(
        Window.partitionBy("key").orderBy(bucket_key[1:])
    ) - col("weight")
    buckets = store(
        postings.groupBy(bucket_key).agg(weight).withColumn("before", offset)
    )
    block = floor((col("before") + pmod(xxhash64("row"), "weight")) / block_shingles)
    assigned = store(postings.join(buckets, bucket_key).withColumn("block", block))

    single_component = when(
        F.min("component") == F.max("component"), F.min("component")
    )
    block_stats = assigned.groupBy("key", "block").agg(
        single_component, F.min("size"), F.max("reach")
    )
    left, right = (
        block_stats.toDF("key", "block", "only", "size", "reach").alias(side)
        for side in "ab"
    )
    block_pairs = left.join(right, "key").where(
        "(a.only = b.only) IS NOT TRUE AND a.size <= b.reach AND b.size <= a.reach"
    )
    tile = expr("(least(a.block, b.block) AS low, greatest(a.block, b.block) AS high)")
    tiles = block_pairs.groupBy("key", "a.block").agg(collect_list(tile).alias("tiles"))
    return assigned.select("key", "block", "row").join(tiles, ["key", "block"])


def _find_tile_links(tile: pa.RecordBatch, config: SimilarityConfig) -> pa.Table:
    blocks = tile["block"].to_numpy()
    sets = build_shingle_sets(tile["text"], config.shingle_words)
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    overlaps = _compute_intersection_sizes(sets.take(left), sets.take(right))
    rows, columns = np.nonzero(
        config.links(overlaps, sets.sizes[left, None], sets.sizes[right])
    )
    component_ids, nodes = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = _find_component_roots(
        len(component_ids), nodes[left[rows]], nodes[right[columns]]
    )
    non_root = roots != np.arange(len(component_ids))
    return pa.table({"a": component_ids[non_root], "b": component_ids[roots[non_root]]})


def _compute_intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    common = np.intersect1d(left.values, right.values)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        columns = common[start : start + _COLUMNS_PER_BATCH]
        counts += (
            _build_incidence_matrix(left, columns)
            @ _build_incidence_matrix(right, columns).T
        ).astype(np.int64)
    return counts


def _build_incidence_matrix(sets: RaggedArray, columns: np.ndarray) -> np.ndarray:
    sets = sets.where((sets.values >= columns[0]) & (sets.values <= columns[-1]))
    positions = np.searchsorted(columns, sets.values)
    found = columns[positions] == sets.values
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    matrix[sets.owners[found], positions[found]] = 1
    return matrix


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
