"""One-permutation MinHash document fingerprints as native column expressions (no Python UDFs).

Each shingle is hashed once. The hash's leading bits select a bin, and each bin keeps its minimum
hash. An empty bin is filled from the first non-empty bin in its own random probe sequence, which
is the optimal densification of Shrivastava (2017). Only the lowest bits of each bin are stored
(b-bit MinHash), and `likeness` corrects for the resulting chance collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    conv,
    flatten,
    get,
    greatest,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gridtally.llm.corpus import bind, lower_ascii
from gridtally.llm.words import SHINGLE_WORDS, WORD_PATTERN

# After this many probes hit empty bins, fall back to choosing among the non-empty bins only.
_FREE_STEPS = 8
_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints with `bins` bins of `bits` bits each. Both must be powers of two."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        powers_of_two = self.bins.bit_count() == self.bits.bit_count() == 1
        if not (powers_of_two and self.bits <= _WORD_BITS <= self.bins):
            raise ValueError(f"cannot pack {self.bins} bins of {self.bits} bits")

    def fingerprint(self, text: Column) -> Column:
        """Return the bit-packed fingerprint of the full, untruncated text as a hex string.

        Texts with the same shingles after ASCII lowercasing have the same fingerprint. A text
        shorter than one shingle counts as a single shingle, so null, empty and whitespace-only
        texts all share a fingerprint.
        """
        text = lower_ascii(coalesce(text.cast("string"), lit("")))
        hashes = bind(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), self._shingle_hashes
        )
        min_hashes = bind(sort_array(hashes), self._least_per_bin)
        return bind(bind(min_hashes, self._densify), self._pack)

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        match_rate = 1 - bind(array(first, second), self._differing_bins) / self.bins
        collision_prob = 0.5**self.bits
        corrected = (match_rate - collision_prob) / (1 - collision_prob)
        return bind(corrected, lambda x: when(x < 0, 0.0).otherwise(x))

    def _differing_bins(self, pair: Column) -> Column:
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def xor_words(word_index: Column) -> Column:
            start = word_index * _WORD_DIGITS + 1
            hex_words = [substring(pair[side], start, _WORD_DIGITS) for side in (0, 1)]
            left, right = (
                conv(hex_word, 16, 10).cast("long") for hex_word in hex_words
            )
            return left.bitwiseXOR(right)

        def add_mismatches(acc: Column, word: Column) -> Column:
            any_bit = reduce(
                _bitwise_or, (shiftright(word, bit) for bit in range(self.bits))
            )
            return acc + bit_count(any_bit.bitwiseAND(low_bit_mask))

        return aggregate(
            transform(self._word_numbers(), xor_words), lit(0), add_mismatches
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        offsets = range(self.shingle_words)
        return transform(
            starts, lambda i: xxhash64(*(get(words, i + k) for k in offsets))
        )

    def _bin(self, hash_value: Column) -> Column:
        """Return the zero-based bin index of a hash. Bins are ordered by signed hash value."""
        return (
            shiftright(hash_value, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _least_per_bin(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            return ~self._bin(hash_value).eqNullSafe(
                self._bin(get(sorted_hashes, index - 1))
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densify(self, min_hashes: Column) -> Column:
        def prepend_empty_bins(hash_value: Column, index: Column) -> Column:
            prev_bin = coalesce(self._bin(get(min_hashes, index - 1)), lit(-1))
            gaps = array_repeat(
                lit(None).cast("long"), self._bin(hash_value) - prev_bin - 1
            )
            return concat(gaps, array(hash_value))

        def fill_empty_bins(by_bin: Column) -> Column:
            def get_bin_value(bin_id: Column) -> Column:
                probes = [
                    self._bin(xxhash64(bin_id, lit(step)))
                    for step in range(_FREE_STEPS)
                ]
                ranked = transform(
                    min_hashes,
                    lambda h: struct(xxhash64(self._bin(h), bin_id), h.alias("value")),
                )
                donor = coalesce(
                    *(get(by_bin, i) for i in probes), array_min(ranked).value
                )
                # Rehash, or chance collisions would be correlated across bins with the same donor.
                return coalesce(get(by_bin, bin_id), xxhash64(donor, bin_id))

            return transform(sequence(lit(0), lit(self.bins - 1)), get_bin_value)

        return bind(flatten(transform(min_hashes, prepend_empty_bins)), fill_empty_bins)

    def _pack(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits
        mask = (1 << self.bits) - 1

        def encode_word(index: Column) -> Column:
            packed = aggregate(
                sequence(
                    index * bins_per_word, index * bins_per_word + bins_per_word - 1
                ),
                lit(0).cast("long"),
                lambda acc, i: shiftleft(acc, self.bits)
                + get(values, i).bitwiseAND(mask),
            )
            return lpad(F.hex(packed), _WORD_DIGITS, "0")

        return array_join(transform(self._word_numbers(), encode_word), "")

    def _word_numbers(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // _WORD_BITS - 1))


def _bitwise_or(first: Column, second: Column) -> Column:
    return first.bitwiseOR(second)
