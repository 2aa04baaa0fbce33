"""Exact set membership without a join, using a Bloom filter cascade (Larisch et al., 2017).

The first level holds the member keys. Each later level holds the false positives of the previous
one, alternating between non-members and members, until a level has no false positives. A key is a
member if it passes an odd number of levels. The result is exact for every key in the universe the
cascade was built from. Both construction and lookup use only SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bool_and,
    col,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    when,
    xxhash64,
)

from gridtally.sources.scratch import Materializer

# Levels are embedded in the query plan, so their size is capped. Larger sets need more levels.
LEVEL_BITS = 1 << 26

_MIN_HASHES = 7


@dataclass(frozen=True)
class BloomFilter:
    """A bit array in signed 64-bit `words`. Each key sets `hashes` bits; `seed` varies by level."""

    seed: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(cls, keys: DataFrame, seed: int, n_hashes: int, n_words: int) -> BloomFilter:
        """Build a filter from the `key` column. Bits are combined map-side before the shuffle."""
        exploded = keys.select("key", explode(_hash_indices(n_hashes)).alias("attempt"))
        bit = _bit_position(col("key"), seed, col("attempt"), n_words)
        bits = exploded.select(
            shiftright(bit, 6).alias("word"), (bit % 64).alias("place")
        )
        merged = bits.groupBy("word").agg(expr("bit_or(shiftleft(1L, int(place)))"))
        words = dict(merged.collect())
        return cls(seed, n_hashes, tuple(words.get(i, 0) for i in range(n_words)))

    def accepts(self, key: Column) -> Column:
        """Return whether all of a key's bits are set."""
        # Pass a single string literal, which the optimizer constant-folds into an array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_set(hash_index: Column) -> Column:
            bit = _bit_position(key, self.seed, hash_index, len(self.words))
            word = get(words, shiftright(bit, 6).cast("int"))
            return bit_get(word, (bit % 64).cast("int")) == 1

        return forall(_hash_indices(self.hashes), is_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    """A sequence of Bloom filters that alternately hold member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.accepts(key), is_member).otherwise(depth % 2 == 1)
        return is_member


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    store: Materializer,
    level_bits: int = LEVEL_BITS,
) -> BloomFilterCascade:
    """Build a cascade that distinguishes the keys in `members` from all others in `universe`.

    Both inputs have a `key` column, which may contain duplicates. The universe is scanned twice
    and never shuffled, as only keys that pass the first level are kept. Raises ValueError if the
    member count exceeds half of `level_bits`, because the levels would not shrink.
    """
    included = store(members.select("key").distinct())
    excluded = universe.select("key")
    n_included = included.count()
    n_excluded = excluded.count()
    if 2 * n_included > level_bits:
        raise ValueError(
            f"{n_included} keys need level_bits of at least {2 * n_included}"
        )
    levels: list[BloomFilter] = []
    while n_included:
        n_hashes = _MIN_HASHES + ceil(log2(max(1, n_excluded / n_included)))
        n_bits = min(level_bits, n_included * n_hashes / log(2))
        n_hashes = max(1, round(n_bits / n_included * log(2)))
        levels.append(
            BloomFilter.of(included, len(levels), n_hashes, ceil(n_bits / 64))
        )
        false_positives = store(_find_false_positives(levels[-1], included, excluded))
        included, excluded, n_included, n_excluded = (
            false_positives,
            included,
            false_positives.count(),
            n_included,
        )
    return BloomFilterCascade(tuple(levels))


def _find_false_positives(
    level: BloomFilter, included: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Return accepted keys not in `included`. Aggregating shuffles a hot key only once per task."""
    accepted = excluded.where(level.accepts(col("key"))).withColumn("wrong", lit(True))
    by_key = accepted.union(included.withColumn("wrong", lit(False))).groupBy("key")
    return by_key.agg(bool_and("wrong").alias("wrong")).where("wrong").select("key")


def _hash_indices(n_hashes: int) -> Column:
    return sequence(lit(1), lit(n_hashes))


def _bit_position(key: Column, seed: int, hash_index: Column, n_words: int) -> Column:
    return pmod(xxhash64(lit(seed), hash_index, key), lit(64 * n_words))
