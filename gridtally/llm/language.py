"""Language identification with a byte-level bidirectional recurrent network.

Texts are split into consecutive windows that run through the network in batches, so one very long
text costs no more per byte than many short ones. The network predicts language probabilities for
each byte, which are mean-pooled per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from gridtally.llm.arrays import RaggedArray, build_ranges
from gridtally.llm.batches import make_text_udf
from gridtally.llm.optimiser import Adam
from gridtally.llm.recurrent import PADDING, ByteTagger

UNDETERMINED = "und"
HIDDEN_UNITS = 16
WINDOW_BYTES = 128
TRAINING_ROWS = 10_000
TRAINING_BYTES_PER_ROW = 1024
TRAINING_STEPS = 240

_INFERENCE_BATCH_SIZE = 768
_TRAINING_BATCH_SIZE = 64
_TRAINING_WINDOW_BYTES = 48
# Fraction of training windows that may switch language partway through.
_MIXED_SHARE = 0.25
_LEARNING_RATE = 0.04
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteTagger

    def identify(self, text: Column) -> Column:
        """Return a struct of the top language (`lang_pred`) and its pooled probability (`score`).

        The prediction depends only on the full text, and ties are broken by language name. Null
        texts and texts without letters return `und` with score 0, as do all texts if there was no
        usable training data.
        """
        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        text = text.cast("string")
        predict_udf = make_text_udf(
            self._likeliest, "lang_pred string, score double", _SLICE_BYTES
        )
        return when(text.rlike(r"\p{L}"), predict_udf(text)).otherwise(unknown)

    def segments(self, text: Column) -> Column:
        """Return the runs of bytes with the same predicted language, as (start, end, lang)."""
        result_type = "array<struct<start: long, end: long, lang: string>>"
        if not self.languages:
            return array().cast(result_type)
        return make_text_udf(self._segments, result_type, _SLICE_BYTES)(
            text.cast("string")
        )

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        text_bytes = RaggedArray.of_bytes(texts)
        sums = np.zeros((len(text_bytes), len(self.languages)))
        for rows, _, probabilities in self._tag(text_bytes):
            np.add.at(sums, rows, probabilities.sum(axis=1).T)
        return sums / np.maximum(text_bytes.sizes, 1)[:, None]

    def _likeliest(self, texts: pa.Array) -> pa.Array:
        pooled = self.pooled_probabilities(texts).round(6).clip(0, 1)
        columns = [
            pa.array(self.languages).take(pooled.argmax(axis=1)),
            pooled.max(axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _segments(self, texts: pa.Array) -> pa.Array:
        text_bytes = RaggedArray.of_bytes(texts)
        tags = [
            probs.argmax(axis=0).T[symbols.T != PADDING]
            for _, symbols, probs in self._tag(text_bytes)
        ]
        tags = np.concatenate([*tags, [-1]])
        boundaries = np.union1d(np.flatnonzero(np.diff(tags)) + 1, text_bytes.bounds)
        runs = RaggedArray(
            boundaries[:-1], np.searchsorted(boundaries, text_bytes.bounds)
        )
        text_starts = text_bytes.bounds[runs.owners]
        run_languages = pa.array(self.languages).take(tags[runs.values])
        columns = [
            boundaries[:-1] - text_starts,
            boundaries[1:] - text_starts,
            run_languages,
        ]
        segments = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
        return pa.ListArray.from_arrays(runs.bounds, segments)

    def _tag(
        self, text_bytes: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, input bytes, per-byte probabilities) for each batch of windows."""
        window_indices = build_ranges(0, -(-text_bytes.sizes // WINDOW_BYTES))
        window_rows = window_indices.owners
        for start in range(0, len(window_rows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            rows = window_rows[batch]
            offsets = WINDOW_BYTES * window_indices.values[batch]
            symbols = _extract_windows(text_bytes, rows, offsets, WINDOW_BYTES)
            yield rows, symbols, self.network.probabilities(symbols)


def fit_language_identifier(
    docs: DataFrame,
    training_rows: int = TRAINING_ROWS,
    bytes_per_row: int = TRAINING_BYTES_PER_ROW,
    steps: int = TRAINING_STEPS,
    hidden_units: int = HIDDEN_UNITS,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on the `text` and `lang` columns using backpropagation through time.

    At most `training_rows` rows are sampled by hash, each contributing a passage of up to
    `bytes_per_row` bytes from anywhere in its text. Rare languages are oversampled. Rows with a
    null lang or a null or empty text are skipped, duplicate rows count once, and other columns are
    ignored.
    """
    sample = _sample_training_rows(docs, training_rows, bytes_per_row)
    languages, labels, counts = np.unique(
        sample["lang"].to_numpy(), return_inverse=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = ByteTagger.draw(hidden_units, len(languages), rng)
    if len(languages) > 1:
        passages = RaggedArray.of_bytes(sample["passage"].combine_chunks())
        sample_weights = counts[labels] ** -0.75
        sample_weights /= sample_weights.sum()
        optimiser = Adam(vars(network))
        batches = rng.choice(
            len(passages), (steps, _TRAINING_BATCH_SIZE), p=sample_weights
        )
        for step, rows in enumerate(batches):
            _, gradients = network.gradients(
                *_build_training_batch(passages, labels, rows, rng)
            )
            optimiser.step(gradients, _LEARNING_RATE * min(1, 2 - 2 * step / steps))
    return LanguageIdentifier(tuple(languages), network)


def _build_training_batch(
    passages: RaggedArray,
    labels: np.ndarray,
    rows: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one window per row with per-byte labels. Some are spliced with a neighbour's tail."""
    width = _TRAINING_WINDOW_BYTES
    max_offsets = np.maximum(passages.sizes[rows] - width, 0)
    symbols = _extract_windows(passages, rows, rng.integers(max_offsets + 1), width)
    keep_mask = np.arange(width)[:, None] < rng.integers(
        1, width / _MIXED_SHARE, len(rows)
    )
    neighbours = np.roll(symbols, 1, axis=1), np.roll(labels[rows], 1)
    return np.where(keep_mask, symbols, neighbours[0]), np.where(
        keep_mask, labels[rows], neighbours[1]
    )


def _sample_training_rows(
    docs: DataFrame, max_rows: int, bytes_per_row: int
) -> pa.Table:
    """Sample up to `max_rows` deduplicated rows by text hash."""
    content = col("text").cast("string").cast("binary")
    text_hash = xxhash64("text")
    start = pmod(text_hash, greatest(length(content) - bytes_per_row + 1, lit(1)))
    valid_rows = docs.where(col("lang").isNotNull() & (length(content) > 0)).select(
        text_hash.alias("draw"),
        col("lang").cast("string"),
        substring(content, start.cast("int") + 1, bytes_per_row).alias("passage"),
    )
    smallest_hashes = (
        valid_rows.select("draw").distinct().orderBy("draw").limit(max_rows)
    )
    hash_cutoff = smallest_hashes.agg(F.max("draw")).first()[0] or 0
    sample = valid_rows.where(col("draw") <= hash_cutoff).distinct()
    return sample.orderBy("draw", "lang").limit(max_rows).toArrow()


def _extract_windows(
    text_bytes: RaggedArray, rows: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Extract padded `width`-byte windows at `offsets` in the given rows, one window per column."""
    positions = np.arange(width)[:, None] + (text_bytes.bounds[rows] + offsets)
    symbols = text_bytes.values.take(positions, mode="clip").astype(np.intp)
    symbols[positions >= text_bytes.bounds[rows + 1]] = PADDING
    return symbols
