"""Patience alignment of two word sequences, as in Bram Cohen's patience diff."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, in increasing order on both sides.

    Words that occur exactly once on each side are anchors, and the longest subsequence of anchors
    in the same order on both sides is kept. The gaps between them are aligned the same way, since
    a word can be unique within a gap. A gap with no such word is anchored on its rarest shared word.
    """
    matches = []
    gaps = [((-1, -1), (len(left), len(right)))]
    while gaps:
        before, after = gaps.pop()
        left_gap = range(before[0] + 1, after[0])
        right_gap = range(before[1] + 1, after[1])
        if not left_gap or not right_gap:
            continue
        # Equal words adjacent to an existing match extend it without an anchor search.
        if before[0] >= 0 and left[left_gap[0]] == right[right_gap[0]]:
            anchors = [(left_gap[0], right_gap[0])]
        elif after[0] < len(left) and left[left_gap[-1]] == right[right_gap[-1]]:
            anchors = [(left_gap[-1], right_gap[-1])]
        else:
            from_end = before[0] < 0 and after[0] < len(left)
            anchors = _find_anchors(
                _index_word_positions(left, left_gap),
                _index_word_positions(right, right_gap),
                from_end,
            )
        if anchors:
            matches += anchors
            gaps += pairwise([before, *anchors, after])
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _index_word_positions(
    words: Sequence[Hashable], gap: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in gap:
        positions[words[position]].append(position)
    return positions


def _find_anchors(left: dict, right: dict, from_end: bool) -> list[Pair]:
    common = [
        (positions, right[word]) for word, positions in left.items() if word in right
    ]
    unique = [
        (lpos[0], rpos[0]) for lpos, rpos in common if len(lpos) == len(rpos) == 1
    ]
    if unique or not common:
        return longest_increasing_subsequence(unique)
    lpos, rpos = min(
        common, key=lambda positions: len(positions[0]) + len(positions[1])
    )
    return [(lpos[-1], rpos[-1]) if from_end else (lpos[0], rpos[0])]
