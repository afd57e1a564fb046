"""Blockwise suffix sorting using a difference cover sample.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only the
suffixes that start at a difference cover position are fully ranked. For any two suffixes there is
an offset, smaller than the cover's period, at which both reach sampled positions. Suffixes whose
first `PERIOD` bytes are equal can therefore be ordered by comparing two sample ranks, regardless
of the length of their common prefix.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwork.llm.arrays import distinct, concat_ranges, run_starts, totals

PERIOD = 64
# A smallest set of residues whose differences give every residue modulo 64.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)


class SuffixSorter:
    """Sorts the suffixes of `text`, a byte array that must not contain zeros."""

    def __init__(self, text: np.ndarray):
        self._padded = np.concatenate([text, np.zeros(PERIOD, np.uint8)])
        residues = np.arange(PERIOD)
        is_sampled = np.isin((residues[:, None] + residues) % PERIOD, COVER)
        self._shifts = (is_sampled[:, None] & is_sampled).argmax(axis=2)
        self._ranks = self._rank_sample(
            np.flatnonzero(np.resize(is_sampled[0], len(text)))
        )

    def buckets(self, starts: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array for `starts` in consecutive buckets of about `bucket_size`.

        Suffixes with the same first `PERIOD` bytes are in the same bucket.
        """
        splitters = distinct(
            np.sort(self._heads(starts[:: max(bucket_size // 16, 1)]))[16::16]
        )
        bucket_ids = np.empty(len(starts), np.int32)
        for offset in range(0, len(starts), bucket_size):
            prefixes = self._heads(starts[offset : offset + bucket_size])
            bucket_ids[offset : offset + bucket_size] = np.searchsorted(
                splitters, prefixes
            )
        for bucket_id in distinct(bucket_ids):
            bucket = starts[bucket_ids == bucket_id]
            prefixes = self._heads(bucket)
            order = np.argsort(prefixes)
            yield self._break_ties(bucket[order], run_starts(prefixes[order]))

    def _heads(self, starts: np.ndarray) -> np.ndarray:
        """Return the first `PERIOD` bytes of each suffix as a single sort key."""
        return (
            sliding_window_view(self._padded, PERIOD)[starts].view(f"S{PERIOD}").ravel()
        )

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. The result is indexed by text position."""
        ranks = np.zeros(len(self._padded), np.int32)
        keys, prefix_length = self._heads(sample), PERIOD
        while True:
            unique_keys, key_ranks = np.unique(keys, return_inverse=True)
            ranks[sample] = key_ranks + 1
            if len(unique_keys) == len(sample):
                return ranks
            keys = key_ranks << 32 | ranks.take(sample + prefix_length, mode="clip")
            prefix_length *= 2

    def _break_ties(self, suffixes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sort the tied runs beginning at `starts` by sample rank, using a vectorized quicksort."""
        sizes = np.diff(starts, append=len(suffixes))
        rng = np.random.default_rng(0)
        while (tied := sizes > 1).any():
            starts, sizes = starts[tied], sizes[tied]
            members = suffixes[concat_ranges(starts, sizes)]
            pivots = suffixes[starts + rng.integers(sizes)]
            member_pivots = np.repeat(pivots, sizes)
            shifts = self._shifts[members % PERIOD, member_pivots % PERIOD]
            rank_diff = (
                self._ranks[members + shifts] - self._ranks[member_pivots + shifts]
            )
            left_sizes = totals(rank_diff < 0, sizes)
            right_starts = starts + left_sizes + 1
            right_sizes = sizes - left_sizes - 1
            suffixes[concat_ranges(starts, left_sizes)] = members[rank_diff < 0]
            suffixes[starts + left_sizes] = pivots
            suffixes[concat_ranges(right_starts, right_sizes)] = members[rank_diff > 0]
            starts = np.concatenate([starts, right_starts])
            sizes = np.concatenate([left_sizes, right_sizes])
        return suffixes


def repeated_starts(
    text: np.ndarray, starts: np.ndarray, length: int, bucket_size: int = 1 << 15
) -> np.ndarray:
    """Return a mask over `text` of the `starts` whose `length`-byte substring occurs at another start.

    Duplicates are adjacent in the suffix array, which is held in memory one bucket at a time.
    """
    is_repeated = np.zeros(len(text), bool)
    windows = sliding_window_view(text, length)
    previous_suffix = starts[:0]
    for bucket in SuffixSorter(text).buckets(starts, bucket_size):
        for offset in range(0, len(bucket), bucket_size):
            suffixes = np.concatenate(
                [previous_suffix, bucket[offset : offset + bucket_size]]
            )
            prefixes = windows[suffixes].view(f"S{length}").ravel()
            same_prefix = prefixes[1:] == prefixes[:-1]
            is_repeated[suffixes[1:][same_prefix]] = is_repeated[
                suffixes[:-1][same_prefix]
            ] = True
            previous_suffix = suffixes[-1:]
    return is_repeated
