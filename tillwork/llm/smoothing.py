"""Modified Kneser-Ney smoothing for the n-grams in a single shard.

A word's probability given a context is `backoff * (share + p)`, where `p` is its probability given
the next shorter context. The back-off weight is the fraction of the context's total count removed
by discounting, and the share is the n-gram's discounted count divided by that discount mass.

Several models are computed together, one per array row. Model 0 uses all texts, and every other
model holds out the fold with its number. Data in fold 0 is included in every model.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillwork.llm.ngrams import FrequentContexts, factorize_keys, hash_columns
from tillwork.llm.parcels import Columns

# Discounts for counts of 1, 2, and 3 or more, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class SmoothingParams:
    """Global model parameters shared by all shards.

    `discounts` is indexed by context length, model and count. `tallies` holds each model's
    `compute_count_stats` output for the frequent `contexts`.
    """

    contexts: FrequentContexts
    discounts: np.ndarray
    tallies: np.ndarray


class RareContextTable:
    """Back-off weights for a set of equal-length rare contexts, and shares for all their n-grams."""

    def __init__(self, words: Columns, counts: np.ndarray, smoothing: SmoothingParams):
        self.length = len(words) - 1
        group_ids, contexts = pd.factorize(hash_columns(words[:-1]))
        self.contexts = pd.Index(contexts)
        self.grams = pd.Index(hash_columns(words))
        self.backoffs = np.empty((len(counts), len(contexts)))
        # The last column holds the share for unknown n-grams.
        self.shares = np.zeros((len(counts), len(group_ids) + 1))
        for model, (count, discounts) in enumerate(
            zip(counts, smoothing.discounts[self.length])
        ):
            discount_mass, self.backoffs[model] = _compute_backoff(
                compute_count_stats(group_ids, len(contexts), count, 3), discounts
            )
            self.shares[model, :-1] = (
                count - discounts.take(count, mode="clip")
            ) / discount_mass[group_ids]


class FrequentContextTable:
    """Word probabilities given frequent contexts. `counts` must include every n-gram's suffixes."""

    def __init__(self, counts: Columns | None, smoothing: SmoothingParams):
        count_stats = smoothing.tallies
        self._shorter = smoothing.contexts.shorter
        counts = counts or np.zeros((len(count_stats) + 3, 0), np.uint64)
        _, context, word, *counts = (column.view(np.int64) for column in counts)
        self.grams = pd.Index(hash_columns([context, word]))
        lengths = smoothing.contexts.lengths[context]
        idx_by_length = [
            np.flatnonzero(lengths == n) for n in range(len(smoothing.discounts))
        ]
        suffix_idx = np.full(len(word), -1)
        for idx in idx_by_length[1:]:
            suffix_idx[idx] = self.grams.get_indexer(
                hash_columns([self._shorter[context[idx]], word[idx]])
            )
        self.p = np.empty((len(count_stats), len(word) + 1))
        # Unigrams back off to a uniform distribution over the vocabulary plus one unknown token.
        self.p[:, -1] = 1 / (count_stats[:, 1:, 0].sum(axis=1) + 1)
        self._backoffs = np.empty((len(count_stats), len(self._shorter)))
        for model, (count, p, backoff) in enumerate(
            zip(counts, self.p, self._backoffs)
        ):
            discounts = smoothing.discounts[smoothing.contexts.lengths, model]
            discount_mass, backoff[:] = _compute_backoff(
                count_stats[model], discounts.T
            )
            share = (count - discounts[context, np.minimum(count, 3)]) / discount_mass[
                context
            ]
            for idx in idx_by_length:
                p[idx] = backoff[context[idx]] * (share[idx] + p[suffix_idx[idx]])

    def probability(
        self, context: np.ndarray, word: np.ndarray, model: np.ndarray
    ) -> np.ndarray:
        """Return each word's probability, backing off until a known n-gram is found.

        The table must include the counts of all n-grams that end in these words.
        """
        ngram_idx = self.grams.get_indexer(hash_columns([context, word]))
        p = self.p[model, ngram_idx]
        missing_idx = np.flatnonzero(ngram_idx < 0)
        if len(backoff_idx := missing_idx[context[missing_idx] > 0]):
            p[backoff_idx] = self.probability(
                self._shorter[context[backoff_idx]],
                word[backoff_idx],
                model[backoff_idx],
            )
        p[missing_idx] *= self._backoffs[model[missing_idx], context[missing_idx]]
        return p


def count_rare_ngrams(
    words: Columns, fold: np.ndarray, contexts: FrequentContexts, n_models: int
) -> tuple[list[tuple[Columns, np.ndarray]], Columns]:
    """Count n-grams and their successively shorter suffixes while the context remains rare.

    Lower orders use continuation counts: the number of distinct words that precede an n-gram.
    Returns the words and counts for each order, plus one row (context, word, fold, raw count) for
    each contribution to the count of an n-gram with a frequent context.
    """
    frequent_context, raw_count = contexts.longest(words[:-1]), np.ones(
        len(fold), np.int64
    )
    counts_by_order, frequent_rows = [], []
    while len(words) > 1:
        is_rare = contexts.lengths[frequent_context] < len(words) - 1
        rare_idx, frequent_idx = np.flatnonzero(is_rare), np.flatnonzero(~is_rare)
        frequent_rows.append(
            [
                column[frequent_idx]
                for column in (frequent_context, words[-1], fold, raw_count)
            ]
        )
        unique_idx, counts, fold, raw_count = _merge_counts(
            hash_columns(words)[rare_idx],
            fold[rare_idx],
            raw_count[rare_idx],
            None,
            n_models,
        )
        frequent_context, *words = (
            column[rare_idx[unique_idx]] for column in (frequent_context, *words)
        )
        counts_by_order.append((words, counts))
        words = words[1:]
    return counts_by_order, list(
        map(
            np.concatenate,
            zip(*frequent_rows, [frequent_context, *words, fold, raw_count]),
        )
    )


def count_frequent_ngrams(
    partial_counts: Columns, contexts: FrequentContexts, n_models: int
) -> Columns:
    """Aggregate the partial counts of all frequent-context n-grams that end in a set of words.

    Returns each n-gram's raw count, context, word, and count in each model.
    """
    lengths = contexts.lengths[partial_counts[0]]
    suffixes = [column[:0] for column in partial_counts]
    results = []
    for length in range(lengths.max(), -1, -1):
        idx = np.flatnonzero(lengths == length)
        context, word, fold, raw_count, count = map(
            np.append, suffixes, (column[idx] for column in partial_counts)
        )
        unique_idx, counts, fold, raw_count = _merge_counts(
            hash_columns([context, word]), fold, raw_count, count, n_models
        )
        results.append([raw_count, context[unique_idx], word[unique_idx], *counts])
        suffixes = [
            contexts.shorter[context[unique_idx]],
            word[unique_idx],
            fold,
            raw_count,
            np.ones_like(raw_count),
        ]
    return list(map(np.concatenate, zip(*results)))


def compute_count_stats(
    group_ids: np.ndarray, n_groups: int, count: np.ndarray, max_count: int = 5
) -> np.ndarray:
    """Return each group's total count, then its counts of counts from 1 to `max_count` or more."""
    bins = np.minimum(count, max_count) * n_groups + group_ids
    stats = np.bincount(bins, minlength=(max_count + 1) * n_groups).reshape(
        max_count + 1, n_groups
    )
    stats[0] = np.bincount(group_ids, count, n_groups)
    return stats


def discounts_for(spectrum: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2, and 3 or more from the counts of counts 1 to 4."""
    discounts = FALLBACK_DISCOUNTS
    if all(spectrum):
        ratio = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
        estimates = [
            k - (k + 1) * ratio * spectrum[k] / spectrum[k - 1] for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return np.array([0, *discounts])


def _merge_counts(
    keys: np.ndarray,
    fold: np.ndarray,
    raw_count: np.ndarray,
    count: np.ndarray | None,
    n_models: int,
) -> Columns:
    """Return one row index per key, its per-model counts, fold (0 if several) and total raw count."""
    group_ids, unique_idx = factorize_keys(keys)
    n_groups = len(unique_idx)
    fold_counts = np.bincount(fold * n_groups + group_ids, count, n_models * n_groups)
    fold_counts = fold_counts.astype(np.int64, copy=False).reshape(n_models, n_groups)
    total = fold_counts.sum(axis=0)
    fold_counts[0] = 0
    counts = np.subtract(total, fold_counts, out=fold_counts)
    fold = fold[unique_idx]
    exclusive_fold = fold * (counts[fold, np.arange(n_groups)] == 0)
    return [
        unique_idx,
        counts,
        exclusive_fold,
        np.bincount(group_ids, raw_count).astype(np.int64),
    ]


def _compute_backoff(
    count_stats: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's discount mass and back-off weight. Both are 1 for unseen contexts."""
    is_unseen = count_stats[0] == 0
    discount_mass = (
        discounts[1] * count_stats[1]
        + discounts[2] * count_stats[2]
        + discounts[3] * sum(count_stats[3:])
    )
    discount_mass += is_unseen
    return discount_mass, discount_mass / (count_stats[0] + is_unseen)
