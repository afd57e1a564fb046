"""Segment texts so that identical byte windows get the same key, regardless of position.

A window's anchor is the minimum hash of its fixed-width substrings, i.e. its minimizer. See
Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
Adjacent windows usually share an anchor and are shuffled together as one segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillwork.llm.arrays import offsets, concat_ranges, run_starts

# Maximum number of windows per segment.
MAX_WINDOWS = 1024
# Approximate number of windows hashed per chunk, sized to fit the CPU cache.
_CHUNK_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    """Runs of consecutive windows that share an `anchor`.

    `owner` is the text index, `start` the byte offset in that text and `windows` the window count.
    A segment can only contain duplicate windows if its anchor repeats within it (`recurs`).
    """

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


class Segmenter:
    """Splits texts into segments of `length`-byte windows, using `width`-byte anchors."""

    def __init__(self, length: int, width: int):
        self._length, self._width = length, width
        size = _CHUNK_SIZE + length
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def cut(self, texts: list[bytes]) -> Segments:
        """Split one or more texts into segments. Each text must be at least one window long."""
        # The separator byte prevents windows of consecutive texts from being adjacent.
        data = np.frombuffer(b" ".join(texts), np.uint8)
        bounds = offsets([len(text) + 1 for text in texts])
        chunk_runs = [
            self._cut_stretch(data, *chunk) for chunk in self._stretches(bounds)
        ]
        runs = map(np.concatenate, zip(*chunk_runs))
        starts, windows, anchors, recurs = _merge_and_split_runs(*runs)
        text_idx = np.searchsorted(bounds, starts, side="right") - 1
        return Segments(
            text_idx, starts - bounds[text_idx], windows, anchors.view(np.int64), recurs
        )

    def _stretches(self, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's offset and the window start positions relative to it."""
        starts = bounds[:-1]
        stops = bounds[1:] - self._length
        for begin in range(0, stops[-1], _CHUNK_SIZE):
            end = begin + _CHUNK_SIZE
            in_chunk = slice(
                np.searchsorted(stops, begin, "right"), np.searchsorted(starts, end)
            )
            low = np.maximum(starts[in_chunk], begin)
            high = np.minimum(stops[in_chunk], end)
            if len(low):
                yield begin, concat_ranges(low - begin, high - low)

    def _cut_stretch(self, data: np.ndarray, begin: int, starts: np.ndarray) -> tuple:
        """Group a chunk's windows into runs that share an anchor position.

        Returns each run's start, size, anchor hash and anchor position.
        """
        chunk = data[begin : begin + starts[-1] + self._length]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[self._width :] - prefix_sums[: -self._width]
        hashes *= self._inverses[: len(hashes)]

        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        hashes_per_window = self._length - self._width + 1
        while step := min(covered, hashes_per_window - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        minimizers = minimizers[starts]
        runs = run_starts(minimizers)
        positions = (minimizers[runs] & _POSITION_MASK).view(np.int64)
        sizes = np.diff(runs, append=len(starts))
        return begin + starts[runs], sizes, hashes[positions], begin + positions


def _merge_and_split_runs(
    starts: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, positions: np.ndarray
) -> tuple:
    """Merge adjacent runs with equal anchors, then split any longer than `MAX_WINDOWS`."""
    is_boundary = (anchors[1:] != anchors[:-1]) | (
        starts[1:] != starts[:-1] + sizes[:-1]
    )
    heads = np.flatnonzero(np.concatenate([[True], is_boundary]))
    tails = np.append(heads[1:], len(starts)) - 1
    stops = starts[tails] + sizes[tails]
    n_parts = -((starts[heads] - stops) // MAX_WINDOWS)
    run = np.repeat(np.arange(len(heads)), n_parts)
    part_starts = starts[heads][run] + MAX_WINDOWS * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    windows = np.minimum(stops[run] - part_starts, MAX_WINDOWS)
    return (
        part_starts,
        windows,
        anchors[heads][run],
        (positions[heads] != positions[tails])[run],
    )
