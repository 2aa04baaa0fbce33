"""Cross-document substring deduplication using difference-cover anchors.

Hashing every window would shuffle one row per word. Instead, short anchors are hashed only at the
word positions of a difference cover. If two documents share a window, at any offsets, both have
an anchor at the same position within it. Only shared anchors are expanded to the full windows
around them, and each window is compared with its earliest occurrence. Both steps use an
aggregation with a map-side combine followed by a join, so a passage that appears in a million
documents does not generate pairwise comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from gridtally.llm import corpus
from gridtally.llm.arrays import RaggedArray, build_ranges
from gridtally.llm.batches import map_texts, make_text_udf
from gridtally.llm.corpus import DOCUMENT_KEY
from gridtally.llm.words import TokenizedBatch
from gridtally.sources.scratch import Materializer, materialize

WINDOW_WORDS = 50


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose differences cover every residue. The default is a perfect difference set."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period or not set(self.residues) <= differences:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def count_below(self, limits: np.ndarray) -> np.ndarray:
        """Count the cover positions below each limit."""
        periods, remainders = np.divmod(limits, self.period)
        return periods * len(self.residues) + np.searchsorted(
            sorted(self.residues), remainders
        )

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Return the cover positions at the given zero-based indices."""
        periods, remainders = np.divmod(indices, len(self.residues))
        return periods * self.period + np.sort(self.residues)[remainders]


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    cover: DifferenceCover = DifferenceCover(),
) -> DataFrame:
    """Return doc_id, text_hash and `spans` for documents that repeat an earlier one's window.

    A window is `window` consecutive words, and a document is earlier if its id is smaller. `spans`
    lists the zero-based `first` and `last` word index of each range covered by repeated windows.
    Windows are compared by their 128-bit hashes.
    """
    if window < cover.period:
        raise ValueError(
            f"a window of {window} words is shorter than the period {cover.period}"
        )
    with corpus.stored_steps(docs.sparkSession) as store:
        sketches = _compute_anchor_hashes(docs, window, cover).where(
            col("n_words") >= window
        )
        sketches = store(corpus.add_row_id(sketches))
        canonical_rows = store(corpus.get_canonical_rows(sketches))
        canonical_sketches = corpus.filter_canonical_sketches(
            sketches, canonical_rows, store
        )
        row_keys = sketches.select("row", *DOCUMENT_KEY)

        shared = store(
            _find_shared_anchors(canonical_sketches, cover, store).join(row_keys, "row")
        )
        windows = store(
            _hash_candidate_windows(corpus.join_texts(shared, docs), window, cover)
        )
        spans = (
            _find_duplicate_window_spans(windows, window, store)
            .join(row_keys, "row")
            .drop("row")
        )
        return materialize(
            _propagate_spans_to_duplicates(spans, sketches, canonical_sketches)
        )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    cover: DifferenceCover = DifferenceCover(),
) -> DataFrame:
    """Remove passages that already appear in an earlier document.

    Each output row has doc_id, the remaining `text`, n_words, n_removed, the removed `spans` and
    `document`, a struct of all input columns that avoids name collisions. Words are removed with
    their trailing whitespace, and all other text is preserved. Windows are matched against the
    original input.

    Texts that are null, empty or shorter than a window are unchanged. Rows with a null id are also
    unchanged and never count as earlier. Rows with the same id are not deduplicated against each
    other, and repeats within one text are kept. Texts are never truncated. Empty input returns no
    rows.
    """
    spans = find_repeated_spans(docs, window, cover)
    spans = corpus.broadcast_if_small(spans, spans.select(explode("spans")).count())
    df = corpus.select_keyed_texts(docs, struct("*").alias("document")).drop("text")
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    df = df.join(spans, DOCUMENT_KEY, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    df = df.withColumn(
        "cut", remove_spans_udf(col("document.text").cast("string"), "spans")
    )
    return df.select("doc_id", "cut.*", "spans", "document")


def _compute_anchor_hashes(
    docs: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Compute the anchor hashes of each text.

    An anchor that starts in a window's first `period` words fits entirely inside that window.
    """
    anchor_width = window - cover.period + 1

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"])
        indices = build_ranges(
            0, cover.count_below(np.maximum(words.counts - anchor_width + 1, 0))
        )
        starts = words.bounds[indices.owners] + cover.positions(indices.values)
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "content": RaggedArray.of_rows(words.digests()).to_binary(),
            "n_words": words.counts,
            "anchors": RaggedArray(
                words.windows(starts, anchor_width), indices.bounds
            ).to_arrow(),
        }

    schema = (
        "doc_id long, text_hash long, content binary, n_words int, anchors array<long>"
    )
    return map_texts(corpus.select_keyed_texts(docs), sketch_batch, schema)


def _find_shared_anchors(
    sketches: DataFrame, cover: DifferenceCover, store: Materializer
) -> DataFrame:
    """Return each row's `spans` of indices of the anchors that also occur in another row."""
    anchors = sketches.select("row", posexplode("anchors").alias("place", "anchor"))
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min("row") < F.max("row")).alias("shared")
    )
    shared = store(anchor_flags.where("shared").select("anchor"))
    return _merge_into_spans(
        anchors.join(shared, "anchor", "semi"), gap=len(cover.residues), length=1
    )


def _hash_candidate_windows(
    candidates: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Hash all windows around shared anchors, returning one row per run of windows."""

    def expand_anchors(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"])
        text_indices, first, last = _unpack_spans(batch["spans"])
        begin = np.maximum(cover.positions(first) - cover.period + 1, 0)
        end = np.minimum(cover.positions(last), words.counts[text_indices] - window) + 1
        starts = build_ranges(words.bounds[text_indices] + begin, end - begin)
        high, low = words.wide_windows(starts.values, window).T.copy()
        return {
            "row": batch["row"].take(text_indices),
            "doc_id": batch["doc_id"].take(text_indices),
            "begin": begin,
            "high": RaggedArray(high, starts.bounds).to_arrow(),
            "low": RaggedArray(low, starts.bounds).to_arrow(),
        }

    schema = "row long, doc_id long, begin int, high array<long>, low array<long>"
    return map_texts(candidates, expand_anchors, schema)


def _find_duplicate_window_spans(
    runs: DataFrame, window: int, store: Materializer
) -> DataFrame:
    """Return each row's word `spans` covered by windows that also occur under a smaller doc_id."""
    hashes = posexplode(arrays_zip("high", "low")).alias("step", "hash")
    windows = runs.select("row", "doc_id", "begin", hashes)
    windows = windows.selectExpr("row", "doc_id", "begin + step AS place", "hash.*")
    id_ranges = windows.groupBy("high", "low")
    id_ranges = id_ranges.agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    repeated_hashes = store(id_ranges.where("earliest < latest").drop("latest"))
    duplicates = windows.join(repeated_hashes, ["high", "low"]).where(
        "doc_id > earliest"
    )
    return _merge_into_spans(duplicates, gap=window, length=window)


def _propagate_spans_to_duplicates(
    doc_spans: DataFrame, sketches: DataFrame, canonical: DataFrame
) -> DataFrame:
    """Assign spans to every row with the same words as a canonical row.

    Rows with a larger doc_id get one span covering the full text. Rows with the canonical doc_id
    inherit the canonical row's spans.
    """
    lookup = canonical.select("content", *DOCUMENT_KEY).join(
        doc_spans, DOCUMENT_KEY, "left"
    )
    lookup = lookup.select("content", "spans", col("doc_id").alias("earliest"))
    full_span = array(struct(lit(0).alias("first"), (col("n_words") - 1).alias("last")))
    spans = when(col("doc_id") > col("earliest"), full_span).otherwise(col("spans"))
    propagated = sketches.join(lookup, "content").select(
        *DOCUMENT_KEY, spans.alias("spans")
    )
    return propagated.dropna().distinct()


def _merge_into_spans(positions: DataFrame, gap: int, length: int) -> DataFrame:
    """Merge each row's positions at most `gap` apart into spans. Each covers `length` items."""

    def merge_positions(sorted_positions: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            def is_boundary(pos: Column, index: Column) -> Column:
                return coalesce(
                    F.abs(get(sorted_positions, index + offset) - pos) > gap, lit(True)
                )

            return F.filter(sorted_positions, is_boundary)

        def make_span(first: Column, last: Column) -> Column:
            return struct(first.alias("first"), (last + length - 1).alias("last"))

        return zip_with(find_boundaries(-1), find_boundaries(1), make_span)

    spans = corpus.bind(sort_array(collect_list("place")), merge_positions)
    return positions.groupBy("row").agg(spans.alias("spans"))


def _unpack_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first position and last position of each span in a batch."""
    first, last = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy()),
        first,
        last,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedBatch(texts)
    text_indices, first, last = _unpack_spans(spans)
    offsets = np.append(words.starts, len(words.text.values))
    starts = offsets[words.bounds[text_indices] + first]
    ends = np.minimum(
        offsets[words.bounds[text_indices] + last + 1],
        words.text.bounds[text_indices + 1],
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    content = np.delete(words.text.values, build_ranges(starts, ends - starts).values)
    cleaned = RaggedArray.of_sizes(
        content, words.text.sizes - sum_per_text(ends - starts)
    ).to_binary()
    cleaned = pc.if_else(texts.is_valid(), cleaned.view(pa.string()), None)
    columns = [
        cleaned,
        pa.array(words.counts),
        pa.array(sum_per_text(last - first + 1)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
