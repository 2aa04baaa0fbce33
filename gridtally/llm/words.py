"""Compute 64-bit hashes of the words, word windows and shingles in a batch of texts.

Words are delimited by spaces and the control characters 0x09 to 0x0D.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from gridtally.llm.arrays import RaggedArray, build_ranges, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

# Byte translation tables. Both lowercase A-Z; the second also maps ASCII punctuation to spaces.
LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
NORMALIZATION_TABLE = bytes(
    32 if chr(byte) in string.punctuation else byte for byte in LOWERCASE_TABLE
)

# Odd bases of two independent polynomial hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedBatch:
    """A batch of texts split into words, which are indexed across the whole batch.

    Text `i` has `counts[i]` words starting at index `bounds[i]`, and word `j` is
    `text.values[starts[j]:ends[j]]`. A null text has no words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes | None = None):
        text = RaggedArray.of_bytes(texts)
        if translation_table:
            translated = text.values.tobytes().translate(translation_table)
            text = RaggedArray(np.frombuffer(translated, np.uint8), text.bounds)
        self.text = text
        self.starts, self.ends = _find_word_boundaries(text)
        self.bounds = np.searchsorted(self.starts, text.bounds)
        self.counts = np.diff(self.bounds)
        padded = np.concatenate([text.values, np.zeros(8, np.uint8)])
        self._eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        self.hashes = self._hash_words()

    def with_stems(self, prefix_lengths: range) -> RaggedArray:
        """Return the hashes of each text's words and word prefixes (up to eight bytes long)."""
        lengths = np.array(prefix_lengths)
        prefix_hashes = mix64(
            self._eight_bytes_at[self.starts, None] & _PREFIX_BYTE_MASKS[lengths]
        )
        hashes = np.column_stack([self.hashes, prefix_hashes])
        length_mask = (self.ends - self.starts)[:, None] >= np.append(0, lengths)
        return RaggedArray(hashes.ravel(), self.bounds * hashes.shape[1]).where(
            length_mask.ravel()
        )

    def windows(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Hash the window of `widths` words beginning at each word index in `starts`."""
        return _compute_rolling_hashes(self.hashes, starts, widths, _HASH_BASES[0])

    def wide_windows(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Like `windows`, but with two hashes each, for keys that must not collide corpus-wide."""
        return np.column_stack(
            [
                _compute_rolling_hashes(self.hashes, starts, widths, base)
                for base in _HASH_BASES
            ]
        )

    def digests(self) -> np.ndarray:
        """Return two hashes of each text's full word sequence.

        Unlike `windows`, this avoids polynomial hashes, which collide on long, repetitive texts.
        """
        positions = build_ranges(1, self.counts).values.astype(np.uint64)
        positional_hashes = [
            RaggedArray(mix64(self.hashes + positions * base), self.bounds)
            for base in _HASH_BASES
        ]
        return np.column_stack([hashes.reduce(np.add) for hashes in positional_hashes])

    def _hash_words(self) -> np.ndarray:
        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = (
                self._eight_bytes_at[starts]
                & _PREFIX_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            return mix64(chunks + bytes_left.astype(np.uint64) * _HASH_BASES[0])

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        chunk_idx = build_ranges(1, (lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[chunk_idx.owners]
        offsets = 8 * chunk_idx.values
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_word_idx] += RaggedArray(tail_hashes, chunk_idx.bounds).reduce(
            np.add
        )
        return hashes


def build_shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, lowercasing A-Z.

    A text with fewer than `width` words is a single shingle; one with no words gives an empty set.
    """
    words = TokenizedBatch(texts, LOWERCASE_TABLE)
    widths = np.clip(words.counts, 1, width)
    starts = build_ranges(words.bounds[:-1], words.counts - widths + 1)
    hashes = words.windows(starts.values, np.repeat(widths, starts.sizes))
    return RaggedArray(hashes, starts.bounds).distinct()


def count_intersection(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted arrays of distinct values."""
    if not len(right):
        return 0
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def _find_word_boundaries(text: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.zeros(len(text.values) + 2, bool)
    in_word[1:-1] = (text.values != 0x20) & (
        (text.values < 0x09) | (text.values > 0x0D)
    )
    prev_in_word = in_word[:-1]
    curr_in_word = in_word[1:]
    is_boundary = prev_in_word != curr_in_word
    is_boundary[text.bounds] = True
    return np.flatnonzero(is_boundary & curr_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def _compute_rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, base: int
) -> np.ndarray:
    """Compute window hashes as differences of prefix sums, so cost is independent of width."""
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverse_powers = np.full(
        len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )
