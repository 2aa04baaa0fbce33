"""Detect benchmark items inside documents with size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near 0 even if the document contains
the item, so the search estimates containment instead: the fraction of an item's smallest shingle
hashes (its bottom-k MinHash sketch) that also occur in the document.

Items are partitioned by size in powers of two, and each partition has its own sketch size. It
slightly exceeds the number of missing shingles allowed for the partition's largest item, so a
document that contains an item is guaranteed several sketch hits. For each partition, a document's
sketch is its smallest hashes, up to the largest hash in that partition's index. Candidates are then
verified on the full shingle sets. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, octet_length, pmod, xxhash64

from gridtally.llm import corpus
from gridtally.llm.arrays import HashSet, RaggedArray, build_ranges
from gridtally.llm.batches import map_texts
from gridtally.llm.corpus import DOCUMENT_KEY
from gridtally.llm.words import SHINGLE_WORDS, count_intersection, build_shingle_sets
from gridtally.sources.scratch import materialize

MIN_CONTAINMENT_PERCENT = 80
BLOCK_BYTES = 16 << 20

# Extra hashes per sketch, beyond the number that are allowed to be missing.
_SPARE_HASHES = 3


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    percent: int = MIN_CONTAINMENT_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return document-item pairs where the document has at least `percent` of the item's shingles.

    `items` has item_id and text. The output columns are doc_id, item_id, item_shingles,
    shared_shingles, containment and text_hash. Items are indexed in blocks of about `block_bytes`,
    each requiring one scan of the documents. Each result is materialized before the next block is
    indexed, so memory use does not grow with the benchmark.

    Null texts and texts without words match nothing. An item shorter than one shingle never matches
    inside a longer text, only a document of exactly the same words. Null ids are preserved. Items
    are deduplicated, while duplicate documents each produce their own rows. Texts are never
    truncated. Other columns are ignored, and the result is empty if either input is empty.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"{percent} is no percentage of an item")
    items = items.select(col("item_id").cast("long"), col("text").cast("string"))
    items = items.where(length("text") > 0).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    block_matches = [
        materialize(
            _find_item_matches(
                docs, items.where(block_id == i).toArrow(), percent, shingle_words
            )
        )
        for i in range(n_blocks)
    ]
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    return reduce(DataFrame.union, block_matches).select(
        "doc_id",
        "item_id",
        "item_shingles",
        "shared_shingles",
        containment,
        "text_hash",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, percent: int = MIN_CONTAINMENT_PERCENT
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving all columns unchanged."""
    contaminated_keys = materialize(
        find_contamination(docs, items, percent).select(DOCUMENT_KEY).distinct()
    )
    return corpus.filter_by_document_keys(docs, contaminated_keys, "anti")


class _SizePartition:
    """An inverted index of the sketches of items that have at most `max_size` shingles."""

    def __init__(
        self, items: RaggedArray, item_indices: np.ndarray, max_size: int, percent: int
    ):
        sizes = items.sizes[item_indices]
        sketch_sizes = np.minimum(
            sizes, max_size * (100 - percent) // 100 + _SPARE_HASHES
        )
        positions = build_ranges(items.bounds[item_indices], sketch_sizes)
        hashes = items.values[positions.values]
        self.hashes, counts = np.unique(hashes, return_counts=True)
        self.postings = RaggedArray.of_sizes(
            positions.owners[np.argsort(hashes)], counts
        )
        self.hits_needed = sketch_sizes - sizes * (100 - percent) // 100
        self.members = item_indices

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Return indices of items with enough sketch hits in a document's sorted shingle hashes."""
        sketch = shingles[: np.searchsorted(shingles, self.hashes[-1], "right")]
        positions = np.searchsorted(self.hashes, sketch)
        positions = positions[self.hashes[positions] == sketch]
        if not len(positions):
            return positions
        hit_items, hit_counts = np.unique(
            self.postings.take(positions).values, return_counts=True
        )
        return self.members[hit_items[hit_counts >= self.hits_needed[hit_items]]]


class _ItemIndex:
    """A size-partitioned index over a block of items, with full shingle sets for verification."""

    def __init__(self, items: RaggedArray, percent: int):
        self.items, self.percent = items, percent
        non_empty = np.flatnonzero(items.sizes)
        exponents = np.ceil(np.log2(items.sizes[non_empty])).astype(int)
        self.partitions = [
            _SizePartition(
                items, non_empty[exponents == exponent], 1 << exponent, percent
            )
            for exponent in np.unique(exponents).tolist()
        ]
        sketches = [partition.hashes for partition in self.partitions]
        self.indexed = HashSet(np.concatenate([np.zeros(0, np.uint64), *sketches]))

    def matches(self, docs: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, shared shingle count) for each verified match."""
        probes = self.indexed.members_among(docs)
        for doc_idx in np.flatnonzero(probes.sizes):
            for partition in self.partitions:
                for item_idx in partition.candidates(probes[doc_idx]):
                    overlap = count_intersection(self.items[item_idx], docs[doc_idx])
                    if 100 * overlap >= self.percent * len(self.items[item_idx]):
                        yield doc_idx, item_idx, overlap


def _find_item_matches(
    docs: DataFrame, items: pa.Table, percent: int, shingle_words: int
) -> DataFrame:
    item_ids = items["item_id"].combine_chunks()
    index = _ItemIndex(
        build_shingle_sets(items["text"].combine_chunks(), shingle_words), percent
    )
    item_sizes = index.items.sizes

    def search_batch(batch: pa.RecordBatch) -> dict:
        matches = list(index.matches(build_shingle_sets(batch["text"], shingle_words)))
        doc_indices, item_indices, overlaps = (
            np.array(matches, np.int64).reshape(-1, 3).T
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "text_hash": batch["text_hash"].take(doc_indices),
            "item_id": item_ids.take(item_indices),
            "item_shingles": item_sizes[item_indices],
            "shared_shingles": overlaps,
        }

    schema = "doc_id long, text_hash long, item_id long, item_shingles long, shared_shingles long"
    return map_texts(corpus.select_keyed_texts(docs), search_batch, schema)
