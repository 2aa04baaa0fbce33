"""Shared helpers for corpus operators: row keys, materialization and training samples."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    struct,
    transform,
    translate,
    xxhash64,
)

from gridtally.session import setting
from gridtally.sources.scratch import Materializer, scratch_tables

# Composite key that identifies a document, even when its id is reused with a different text.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Broadcast threshold. A hash table with this many entries takes about 100 MB.
BROADCAST_ENTRIES = 1_000_000


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a step as a table in the shared scratch directory.

    If an executor is lost, only tasks of the current step are rerun. A step's shuffle files are
    cleaned up as soon as it is written, and the tables are deleted when the context exits.
    """
    with (
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        scratch_tables(spark) as store,
    ):
        yield store


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long"), to_valid_utf8(col("text")).alias("text")
    )


def to_valid_utf8(text: Column) -> Column:
    """Cast a column to string, substituting the replacement character for invalid UTF-8."""
    return make_valid_utf8(text.cast("string"))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the document key, the text and any `extra_columns`."""
    text = col("text").cast("string")
    text_hash = xxhash64(text).alias("text_hash")
    return docs.select(col("doc_id").cast("long"), text_hash, text, *extra_columns)


def add_row_id(sketches: DataFrame) -> DataFrame:
    """Add a unique `row` id. It is arbitrary, and stable only once the rows are materialized."""
    return sketches.withColumn("row", monotonically_increasing_id())


def get_canonical_rows(sketches: DataFrame) -> DataFrame:
    """Return the `row` with the lowest `doc_id` per `content` digest, deduplicating map-side."""
    with_ids = sketches.where(col("doc_id").isNotNull())
    return with_ids.groupBy("content").agg(min_by("row", "doc_id").alias("row"))


def filter_canonical_sketches(
    sketches: DataFrame, canonical_rows: DataFrame, store: Materializer
) -> DataFrame:
    """Keep the materialized sketches in `canonical_rows`. Duplicates are few, so anti-join those."""
    duplicates = store(sketches.select("row").join(canonical_rows, "row", "anti"))
    return sketches.join(broadcast_if_small(duplicates), "row", "anti")


def broadcast_if_small(df: DataFrame, n_entries: int | None = None) -> DataFrame:
    """Broadcast a materialized DataFrame if it is small enough, to avoid shuffling corpus text.

    Size is the row count, or `n_entries` if given, where an entry is a few integers. Above
    `BROADCAST_ENTRIES` the join shuffles both sides, with the same result.
    """
    size = df.count() if n_entries is None else n_entries
    return broadcast(df) if size <= BROADCAST_ENTRIES else df


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the document text onto a materialized DataFrame with unique document keys."""
    texts = select_keyed_texts(docs).dropDuplicates(DOCUMENT_KEY)
    return texts.join(
        broadcast_if_small(df.select(DOCUMENT_KEY)), DOCUMENT_KEY, "semi"
    ).join(df, DOCUMENT_KEY)


def filter_by_document_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a null-safe semi or anti join against materialized document keys."""
    keyed_docs = select_keyed_texts(docs, struct("*").alias("document"))
    join_condition = [keyed_docs[name].eqNullSafe(keys[name]) for name in DOCUMENT_KEY]
    return keyed_docs.join(broadcast_if_small(keys), join_condition, how).select(
        "document.*"
    )


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, by the CRC-32 of its id. Null ids always are."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic uniform sample of at most `limit` distinct ids."""
    ids = df.select(col("doc_id").cast("long")).dropna().distinct()
    return ids.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: func(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
