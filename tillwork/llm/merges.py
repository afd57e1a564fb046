"""Apply byte-level BPE merges to a batch of words."""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwork.llm.arrays import to_list_array, offsets, concat_ranges

# Vectorized merging is quadratic in word length, so longer words use a heap instead.
MAX_SHORT_BYTES = 96

# Sentinels: the end-of-word ID, and the rank of a token pair with no merge rule.
_CLOSE, _NEVER = -1, 2**31 - 1


@dataclass(frozen=True)
class Merges:
    """BPE merge rules, with the token IDs of bytes and special tokens.

    `pairs` is a sorted array of token ID pairs, each packed as `left << 32 | right`. `ranks` holds
    the corresponding merge ranks, and `made` maps each rank to the merged token ID.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def of(
        cls,
        byte_ids: list[int],
        merges: list[tuple[int, int, int]],
        specials: dict[bytes, int],
    ) -> "Merges":
        """Build from (left ID, right ID, merged ID) triples, ordered by rank."""
        pair_ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        pairs, ranks = zip(*sorted(pair_ranks.items()), (2**63 - 1, _NEVER))
        columns = byte_ids, pairs, ranks, [merged_id for *_, merged_id in merges]
        return cls(*(np.array(column, np.int64) for column in columns), specials)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode words as token IDs, merging the lowest-rank pair first (leftmost on ties)."""
        words = words.cast(pa.binary())
        is_special = pc.is_in(words, pa.array(self.specials.keys(), pa.binary()))
        needs_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(words), MAX_SHORT_BYTES)
        )
        short_tokens = self._in_step(words.filter(pc.invert(needs_fallback)))
        if len(short_tokens) == len(words):
            return short_tokens
        pair_ranks = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        fallback_tokens = [
            self._by_heap(word, pair_ranks)
            for word in words.filter(needs_fallback).to_pylist()
        ]
        all_tokens = pa.concat_arrays(
            [short_tokens, pa.array(fallback_tokens, short_tokens.type)]
        )
        return all_tokens.take(pc.sort_indices(pc.sort_indices(needs_fallback)))

    def _in_step(self, words: pa.Array) -> pa.ListArray:
        """Apply one merge per word in each vectorized pass, until all words are fully merged."""
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        byte_tokens = self.byte_ids[
            np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        ]
        word_offsets = offsets(lengths)
        tokens = np.empty(len(byte_tokens), np.int32)
        n_tokens = np.empty_like(lengths)
        ids = np.insert(byte_tokens, word_offsets[1:], _CLOSE)
        ranks = self._rank(ids, np.roll(ids, -1))
        active = np.arange(len(words))
        while len(active):
            starts = offsets(lengths + 1)[:-1]
            best_merges = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            done = best_merges >> 32 == _NEVER
            finished, counts = active[done], lengths[done]
            tokens[concat_ranges(word_offsets[finished], counts)] = ids[
                concat_ranges(starts[done], counts)
            ]
            n_tokens[finished] = counts

            positions = best_merges[~done] & 0xFFFFFFFF
            ids[positions] = self.made[ranks[positions]]
            ranks[positions - 1] = self._rank(ids[positions - 1], ids[positions])
            ranks[positions] = self._rank(ids[positions], ids[positions + 2])
            keep_mask = np.repeat(~done, lengths + 1)
            keep_mask[positions + 1] = False
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            active = active[~done]
            lengths = lengths[~done] - 1
        return to_list_array(
            tokens[concat_ranges(word_offsets[:-1], n_tokens)], n_tokens
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.ranks[indices], _NEVER)

    def _by_heap(self, word: bytes, pair_ranks: dict[int, int]) -> list[int]:
        if word in self.specials:
            return [self.specials[word]]
        # Circular linked list with a `_CLOSE` sentinel. Removed nodes are also set to `_CLOSE`.
        ids = [*self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), _CLOSE]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(word)))

        def get_rank(pos: int) -> int:
            return (
                _NEVER
                if pos < 0
                else pair_ranks.get(ids[pos] << 32 | ids[next_pos[pos]], _NEVER)
            )

        heap = sorted((get_rank(pos), pos) for pos in range(len(word)))
        while heap[0][0] != _NEVER:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = int(self.made[rank]), _CLOSE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return [token for token in ids if token != _CLOSE]
