"""Language-independent text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from gridtally.llm.arrays import RaggedArray, build_ranges
from gridtally.llm.words import TokenizedBatch

# Byte classes whose relative frequencies are measured. All other bytes are treated as letters.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:?'\"()-",
    "exclamations": "!",
    "separators": "|\t",
    "symbols": "#$%&*+/<=>@[\\]^_`{}~",
    "line_breaks": "\n",
}
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

STATISTICS = (
    "log_words",
    "log_word_length",
    *_BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "stuttered_words",
    "repeated_triples",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per untruncated text. Null and empty texts get all zeros.

    Proportions are square-root transformed to stabilise their variance.
    """
    words = TokenizedBatch(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return RaggedArray(values, words.bounds).reduce(np.add, np.int64)

    word_lengths = words.ends - words.starts
    repeats_previous = np.zeros(len(word_lengths) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.bounds] = False
    trigram_starts = build_ranges(words.bounds[:-1], np.maximum(words.counts - 2, 0))
    trigrams = RaggedArray(
        words.windows(trigram_starts.values, 3), trigram_starts.bounds
    )
    word_counts = [
        sum_per_text(word_lengths <= 3),
        words.counts - RaggedArray(words.hashes, words.bounds).distinct().sizes,
        sum_per_text(repeats_previous[:-1]),
        trigrams.sizes - trigrams.distinct().sizes,
    ]
    n_words = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(sum_per_text(word_lengths) / n_words),
            np.sqrt(
                _count_byte_classes(words.text)
                / np.maximum(words.text.sizes, 1)[:, None]
            ),
            np.sqrt(np.column_stack(word_counts) / n_words[:, None]),
        ]
    )


def _count_byte_classes(text: RaggedArray) -> np.ndarray:
    class_ids = np.frombuffer(
        text.values.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    classified = RaggedArray(class_ids, text.bounds).where(class_ids > 0)
    flat_indices = classified.owners * len(_BYTE_CLASSES) + classified.values - 1
    return np.bincount(flat_indices, minlength=len(text) * len(_BYTE_CLASSES)).reshape(
        len(text), -1
    )
