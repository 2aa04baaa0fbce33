"""When two documents are near duplicates, and the MinHash signatures that suggest it."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np

from gridtally.llm.arrays import RaggedArray, mix64
from gridtally.llm.words import SHINGLE_WORDS


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their shingle sets share at least `percent` of their union.

    Signatures have `coordinates` values. `miss` is the chance that those of a pair exactly at the
    threshold agree too little for it to be looked at; closer pairs are missed far less often.
    """

    percent: int = 85
    shingle_words: int = SHINGLE_WORDS
    coordinates: int = 64
    miss: float = 1e-7

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.collisions < 1:
            raise ValueError(
                f"{self.coordinates} coordinates cannot find {self.percent} percent"
            )

    @property
    def collisions(self) -> int:
        """The number of equal coordinates that a link falls short of only with chance `miss`."""
        count = self.coordinates
        share = self.percent / 100
        chances = (
            comb(count, k) * share**k * (1 - share) ** (count - k) for k in range(count)
        )
        return sum(total <= self.miss for total in accumulate(chances))

    def links(self, shared, first_size, second_size):
        """Whether sets of two sizes with `shared` members are linked; for arrays or columns."""
        return (
            shared * (100 + self.percent) >= (first_size + second_size) * self.percent
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """A row for each set, with a 64-bit key for each pair of coordinate and least value."""
        multipliers = mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        filled = np.flatnonzero(sets.sizes)
        starts = sets.bounds[filled]
        least = np.zeros((len(sets), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(multipliers):
            least[filled, coordinate] = np.minimum.reduceat(
                sets.values * multiplier, starts
            )
        return least + multipliers
