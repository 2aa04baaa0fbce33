"""Sequence packing of tokenised documents using sum-of-squares bin packing (Csirik et al.).

A document is split only if it exceeds the context window. Its last chunk is placed to minimise the
sum, over all fill levels, of the squared number of partially filled sequences. This keeps sequences
open at many fill levels, so later chunks tend to find an exact fit.

The algorithm is sequential, so chunks are hash-partitioned into shards of bounded size, each with
its own fill-level array. Only chunk lengths are shuffled to the shards; the token ids stay where
they were written.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from gridtally.llm import corpus
from gridtally.llm.arrays import RaggedArray, build_ranges
from gridtally.llm.batches import limit_arrow_batch_size, slices
from gridtally.llm.tokens import Encoder
from gridtally.sources.scratch import materialize

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
CHUNKS_PER_SHARD = 50_000

_ENCODE_BYTES = 1 << 20


def tokenise_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each document, append `eos_id` and split the token ids into chunks.

    Returns doc_id, start, length, doc_tokens and ids. Every chunk except a document's last fills a
    window. `ids` holds little-endian uint32 values. `tokenizer_file` is read on the driver and
    shipped to the tasks.

    A null or empty text produces one chunk containing only `eos_id`. Texts are never truncated.
    Rows with a null or duplicate id are chunked like any other. Other columns are ignored, and
    empty input produces no rows.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_definition)
            for row_slice in slices(batch["text"], size=_ENCODE_BYTES):
                token_ids = encoder.encode(batch["text"][row_slice])
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], token_ids, window, eos_id
                )
        del encoder
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return corpus.select_id_and_text(docs).mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame,
    window: int = WINDOW_TOKENS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`. Sequences fill contiguously from offset 0.

    `chunks` must have doc_id, start and length. Other columns are preserved, but any previous
    assignment is replaced. Each shard packs its chunks in doc_id order, and ties go to the fuller
    sequence.
    """
    rows = chunks.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    rows = materialize(corpus.add_row_id(rows))
    n_chunks = rows.count()
    n_shards = max(1, ceil(n_chunks / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        bin_ids, offsets = pack_by_sum_of_squares(shard["length"].to_pylist(), window)
        sequence_ids = bin_ids * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = rows.select("row", "piece.doc_id", "piece.start", "piece.length")
    lengths = lengths.withColumn("shard", pmod(xxhash64("row"), lit(n_shards)))
    assignments = lengths.groupBy("shard").applyInArrow(
        pack_shard, "row long, sequence_id long, offset long"
    )
    placed = rows.join(
        corpus.broadcast_if_small(materialize(assignments), n_chunks), "row"
    )
    return placed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    placed: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with n_tokens, its chunks' doc_ids and offsets, and padded `ids`.

    A sequence is padded to `window` unless its length is a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        concat(token_ids, padding).alias("ids"),
    )


def pack_by_sum_of_squares(
    lengths: list[int], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in order into bins of size `window`, returning their bin ids and offsets."""
    bins_by_level: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares when a bin leaves or enters each fill level. Empty and full bins
    # are not counted, and leaving a level that has no bins has infinite cost.
    leave_cost = np.full(window + 1, np.inf)
    enter_cost = np.ones(window + 1)
    leave_cost[0] = enter_cost[window] = 0
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    n_bins = 0
    for index, length in enumerate(lengths):
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {window}"
            )
        costs = leave_cost[: window - length + 1] + enter_cost[length:]
        level = window - length - int(costs[::-1].argmin())
        bin_id = bins_by_level[level].pop() if level else n_bins
        n_bins += not level
        bin_ids[index], offsets[index] = bin_id, level
        bins_by_level[level + length].append(bin_id)
        for changed_level in {level, level + length} - {0, window}:
            count = len(bins_by_level[changed_level])
            leave_cost[changed_level] = 1 - 2 * count if count else np.inf
            enter_cost[changed_level] = 1 + 2 * count
    return bin_ids, offsets


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: list[np.ndarray], window: int, eos_id: int
) -> pa.RecordBatch:
    sizes = np.array([len(ids) for ids in token_ids])
    flat_ids = np.insert(np.concatenate(token_ids), np.cumsum(sizes), eos_id).astype(
        "<u4", copy=False
    )
    docs = RaggedArray.of_sizes(flat_ids, sizes + 1)
    chunk_indices = build_ranges(0, sizes // window + 1)
    doc_indices = chunk_indices.owners
    starts = window * chunk_indices.values
    chunks = RaggedArray(
        flat_ids, np.append(docs.bounds[doc_indices] + starts, len(flat_ids))
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": chunks.sizes,
            "doc_tokens": docs.sizes[doc_indices],
            "ids": chunks.to_binary(),
        }
    )
