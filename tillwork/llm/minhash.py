"""Shingle sets and their b-bit MinHash signatures.

Based on Li and König, "b-Bit Minwise Hashing" (WWW 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwork.llm.arrays import distinct, splitmix64, offsets, concat_ranges
from tillwork.llm.words import split_on_whitespace

_SHINGLES_PER_BATCH = 256


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_words` words as sorted 64-bit hashes.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A text shorter than
    `shingle_words` yields one shingle of all its words, and a text with no words yields none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingle_counts = np.maximum(
        words.per_text - shingle_words + 1, np.minimum(words.per_text, 1)
    )
    starts = concat_ranges(offsets(words.per_text)[:-1], shingle_counts)
    text_lengths = np.repeat(words.per_text, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(shingle_words):
        extended = splitmix64(shingles + hashes.take(starts + position, mode="clip"))
        shingles = np.where(position < text_lengths, extended, shingles)
    return [
        distinct(text_shingles)
        for text_shingles in np.split(shingles, offsets(shingle_counts)[1:-1])
    ]


@dataclass(frozen=True)
class MinHash:
    """Parameters and operations for b-bit MinHash with locality-sensitive hashing (LSH).

    A signature keeps `bits` bits of each of `permutations` minima. Two sets become a candidate
    pair if all `band_rows` full-width minima match in at least one of `bands` bands. With the
    defaults, a pair with similarity 0.8 is missed about once in eight million times, and a
    signature takes 128 bytes.
    """

    permutations: int = 256
    bits: int = 4
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.permutations * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16 and fill whole 64-bit words"
            )
        if self.bands * self.band_rows > self.permutations:
            raise ValueError("the bands need more minima than there are permutations")

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with each permutation's minimum, rehashed for uniform bits."""
        seeds = splitmix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        multipliers = (seeds >> 32).astype(np.uint32) | 1
        increments = seeds.astype(np.uint32)
        minima = np.full((len(sets), self.permutations), 2**32 - 1, np.uint32)
        for set_minima, shingles in zip(minima, sets):
            shingles = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = shingles[start : start + _SHINGLES_PER_BATCH] * multipliers
                permuted += increments
                np.minimum(set_minima, permuted.min(axis=0), out=set_minima)
        return splitmix64(minima + seeds)

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """Return one row per set with its LSH bucket key for each band."""
        banded = minima[:, : self.bands * self.band_rows].reshape(
            -1, self.bands, self.band_rows
        )
        return banded.sum(axis=2).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Return one row per set with the low bits of its minima packed into 64-bit words."""
        bit_offsets = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minima & (2**self.bits - 1)).reshape(
            len(minima), -1, len(bit_offsets)
        )
        return np.bitwise_or.reduce(low_bits << bit_offsets, axis=2).view(np.int64)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures, correcting for random collisions."""
        mismatches = (left ^ right).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> (1 << step)
        mismatches &= (2**64 - 1) // (2**self.bits - 1)
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=-1) / self.permutations
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def lowest_estimate(self, similarity: float) -> float:
        """Return the estimate five standard deviations below the true `similarity`."""
        collision_prob = 0.5**self.bits
        match_rate = similarity + (1 - similarity) * collision_prob
        stddev = (match_rate * (1 - match_rate) / self.permutations) ** 0.5 / (
            1 - collision_prob
        )
        return similarity - 5 * stddev
