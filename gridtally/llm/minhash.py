"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one canonical row and signature.
2. That row is indexed under each (coordinate, value) pair. Two documents collide once per shared
   posting list, and a true match is expected to reach `SimilarityConfig.collisions` collisions.
3. Prefix filtering therefore lets a document skip its `collisions - 1` longest posting lists. Only
   the remaining lists generate candidates, and the skipped lists are probed for those alone.
4. Pairs with enough collisions are verified on their full shingle sets, and the matches are
   grouped into connected components.

Posting lists are never expanded into all pairs. Members are first compared only with the list's
most typical members (its heads), which resolves a near-duplicate group of any size in linear work.
Lists that still span several components are compared exhaustively in `crowds`, so no match is lost.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from gridtally.llm import corpus
from gridtally.llm.arrays import RaggedArray, mix64
from gridtally.llm.batches import map_texts
from gridtally.llm.corpus import DOCUMENT_KEY
from gridtally.llm.crowds import BLOCK_SHINGLES, find_links_in_posting_lists
from gridtally.llm.likeness import SimilarityConfig
from gridtally.llm.words import count_intersection, build_shingle_sets
from gridtally.operators.components import connected_components
from gridtally.sources.scratch import Materializer, materialize

HEADS = 2


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    heads: int = HEADS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, kept and text_hash for each input row.

    `component_id` is the minimum doc_id in the row's connected component, and `kept` marks rows
    with that id. `heads` and `block_shingles` only affect performance, never the result.

    Rows with a null text or no words match nothing. Neither do rows with a null id, which are kept
    and have a null component. Duplicate rows get the same result, and rows that only share an id
    are evaluated on their own texts. Texts are never truncated. Other columns are ignored, and
    empty input produces no rows.
    """
    with corpus.stored_steps(docs.sparkSession) as store:
        sketches = store(corpus.add_row_id(_compute_sketches(docs, likeness)))
        canonical_rows = store(
            corpus.get_canonical_rows(sketches.where("n_shingles > 0"))
        )
        candidate_keys = _find_candidate_rows(
            corpus.filter_canonical_sketches(sketches, canonical_rows, store),
            likeness,
            store,
        )
        metadata = sketches.select("row", "n_shingles", *DOCUMENT_KEY)
        candidates = store(
            corpus.join_texts(store(candidate_keys.join(metadata, "row")), docs)
        )
        components = _find_components(
            candidates, likeness, heads, block_shingles, store
        )
        return materialize(
            _assign_component_ids(sketches, canonical_rows, components, store)
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all columns unchanged.

    Rows with the same id and text are deduplicated to one.
    """
    doc_counts = (
        find_near_duplicate_groups(docs, likeness)
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    duplicates = materialize(doc_counts.where("NOT kept OR count > 1"))
    unique_docs = corpus.filter_by_document_keys(docs, duplicates, "anti")
    kept_duplicates = duplicates.where("kept")
    if kept_duplicates.isEmpty():
        return unique_docs
    return unique_docs.union(
        corpus.filter_by_document_keys(docs, kept_duplicates, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(batch["text"], likeness.shingle_words)
        sums = [
            sets.reduce(np.add),
            RaggedArray(mix64(sets.values), sets.bounds).reduce(np.add),
        ]
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "content": RaggedArray.of_rows(np.column_stack(sums)).to_binary(),
            "n_shingles": sets.sizes,
            "signature": RaggedArray.of_rows(likeness.signatures(sets)).to_arrow(),
        }

    schema = "doc_id long, text_hash long, content binary, n_shingles long, signature array<long>"
    return map_texts(corpus.select_keyed_texts(docs), sketch_batch, schema)


def _find_candidate_rows(
    sketches: DataFrame, likeness: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return rows in enough shared posting lists, with those lists' `keys`, shortest list first."""
    postings = sketches.select("row", explode("signature").alias("key"))
    list_lengths = store(postings.groupBy("key").count().where("count > 1"))
    by_length = sort_array(collect_list(struct("count", "key")))
    rows = postings.join(list_lengths, "key").groupBy("row")
    rows = rows.agg(by_length["key"].alias("keys"), F.sum("count").alias("typicality"))
    return rows.where(size("keys") >= likeness.collisions)


def _find_components(
    candidates: DataFrame,
    likeness: SimilarityConfig,
    heads: int,
    block_shingles: int,
    store: Materializer,
) -> DataFrame:
    prefix = F.slice("keys", 1, size("keys") - likeness.collisions + 1)
    postings = candidates.select("row", "typicality", explode(prefix).alias("key"))
    rank = row_number().over(
        Window.partitionBy("key").orderBy(desc("typicality"), "row")
    )
    head_postings = store(postings.withColumn("rank", rank).where(col("rank") <= heads))

    head_pairs = postings.join(
        head_postings.select("key", col("row").alias("head")), "key"
    )
    pairs = head_pairs.where("row != head").select(
        least("row", "head").alias("row_a"), greatest("row", "head").alias("row_b")
    )
    components = connected_components(
        _verify_candidate_pairs(pairs.distinct(), candidates, likeness), store
    )

    remaining = postings.join(head_postings, ["key", "row"], "anti")
    remaining = remaining.join(
        components.withColumnRenamed("node", "row"), "row", "left"
    )
    remaining = remaining.select(
        "key", "row", coalesce("component", "row").alias("component")
    )
    new_edges = find_links_in_posting_lists(
        store(remaining), candidates, likeness, block_shingles, store
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges), store)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return pairs with enough collisions (skipped lists included) that pass the Jaccard check."""

    def join_both_sides(rows: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            values = candidates.select("row", column).toDF(
                f"row_{side}", f"{column}_{side}"
            )
            rows = rows.join(values, f"row_{side}")
        return rows

    collisions = size(array_intersect("keys_a", "keys_b"))
    likely_pairs = join_both_sides(pairs, "keys").where(
        collisions >= likeness.collisions
    )
    texts = join_both_sides(likely_pairs.select("row_a", "row_b"), "text")
    return map_texts(
        texts, partial(_filter_similar_pairs, likeness), "row_a long, row_b long"
    )


def _filter_similar_pairs(likeness: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    sets_a = build_shingle_sets(batch["text_a"], likeness.shingle_words)
    sets_b = build_shingle_sets(batch["text_b"], likeness.shingle_words)
    overlaps = np.array(
        [count_intersection(sets_a[i], sets_b[i]) for i in range(len(sets_a))]
    )
    is_match = pa.array(likeness.links(overlaps, sets_a.sizes, sets_b.sizes))
    return {name: batch[name].filter(is_match) for name in ("row_a", "row_b")}


def _assign_component_ids(
    sketches: DataFrame,
    canonical_rows: DataFrame,
    components: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Label each component with its minimum doc_id and propagate it to its members' duplicates."""
    members = canonical_rows.join(sketches.select("row", "doc_id"), "row")
    members = members.join(components.withColumnRenamed("node", "row"), "row", "left")
    members = store(members.withColumn("component", coalesce("component", "row")))
    min_ids = store(members.groupBy("component").agg(F.min("doc_id").alias("least")))
    ids_by_content = members.join(min_ids, "component").select("content", "least")
    component_id = when(col("doc_id").isNotNull(), coalesce("least", "doc_id"))
    return sketches.join(ids_by_content, "content", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )
