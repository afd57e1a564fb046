"""Encode texts as n-grams of word codes and detect contexts too frequent for a single task.

An n-gram's context is all of its words except the last.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    Batches,
    matrix_to_list_array,
    split_batches,
    offsets,
    concat_ranges,
)
from tillwork.llm.corpus import get_hot_key_threshold
from tillwork.llm.memory import releasing
from tillwork.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Columns,
    KeyedParts,
    map_shards,
    pack_by_key,
    map_to_packed_blocks,
    concat_by_kind,
    unpack_blocks,
)
from tillwork.llm.words import hash_whitespace_words
from tillwork.sources.scratch import workspace

# A frequent context precedes at least this fraction of all words, and at least this many words.
BUSY_SHARE, MIN_BUSY_WORDS = 1 / 2048, 16
# Tokenize texts in chunks of this many bytes so that they fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Maximum number of words encoded by frequency rank.
_MAX_RANKED_WORDS = 1 << 19
# Arbitrary hashes for the begin-of-text and end-of-text markers.
_BEGIN = 0x243F6A8885A308D3
_END = 0x13198A2E03707344
# From Steele and Vigna (2021). Its powers are far from any sum of small multiples of each other.
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class WordCodes:
    """Encodes frequent words by rank, for compact storage, and all other words by hash.

    `hashes` is ordered by rank. The begin-of-text marker comes first, so its code is zero.
    """

    hashes: np.ndarray

    def of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the code for each word hash."""
        ranks = self._ranks.take(
            word_hashes.view(np.int64) & len(self._ranks) - 1
        ).astype(np.int64)
        return np.where(
            self.hashes.take(ranks) == word_hashes, ranks.view(np.uint64), word_hashes
        )

    @cached_property
    def _ranks(self) -> np.ndarray:
        """Rank table indexed by low hash bits. On a collision, only the first word gets a rank."""
        ranks = np.zeros(2 << len(self.hashes).bit_length(), np.int32)
        slots, first_ranks = np.unique(self.hashes & len(ranks) - 1, return_index=True)
        ranks[slots] = first_ranks
        return ranks


class FrequentContexts:
    """Assigns IDs to frequent contexts, starting with 0 for the empty context.

    Every suffix of a frequent context is also frequent.
    """

    def __init__(self, contexts: list[tuple[int, ...]]):
        contexts = sorted({(), *contexts})
        context_ids = {
            context: context_id for context_id, context in enumerate(contexts)
        }
        self.lengths = np.array(list(map(len, contexts)))
        self.shorter = np.array([context_ids[context[1:]] for context in contexts])
        endpoints = np.array(
            [(context[0], context[-1]) if context else (0, 0) for context in contexts]
        )
        first_words, self.last_words = endpoints.T.astype(np.uint64)
        self._longer = pd.Index(hash_columns([self.shorter, first_words])[1:])

    def __len__(self) -> int:
        return len(self.lengths)

    def longest(self, context: Columns) -> np.ndarray:
        """Return the ID of each context's longest frequent suffix."""
        suffix_ids = self._longer.get_indexer(context[-1]) + 1
        active = np.flatnonzero(suffix_ids > 0)
        for words in reversed(context[:-1]):
            extended_ids = (
                self._longer.get_indexer(
                    hash_columns([suffix_ids[active], words[active]])
                )
                + 1
            )
            matched = np.flatnonzero(extended_ids > 0)
            active = active[matched]
            suffix_ids[active] = extended_ids[matched]
        return suffix_ids

    def shortest_rare(self, context: Columns, otherwise: np.ndarray) -> np.ndarray:
        """Return the key of each context's shortest infrequent suffix, or `otherwise` if none."""
        lengths = self.lengths.take(self.longest(context))
        keys = otherwise.astype(np.uint64)
        for length in range(len(context)):
            keys = np.where(
                lengths == length, hash_columns(context[-length - 1 :]), keys
            )
        return keys


def hash_padded_words(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes padded with `order` markers per text, and each text's word count."""
    hashes, word_counts = hash_whitespace_words(texts)
    text_offsets = offsets(word_counts + order)
    padded = np.full(text_offsets[-1], _BEGIN, np.uint64)
    is_word = np.ones(text_offsets[-1], bool)
    is_word[concat_ranges(text_offsets[:-1] - 1, np.full(len(word_counts), order))] = (
        False
    )
    padded[is_word] = hashes
    padded[text_offsets[1:] - 1] = _END
    return padded, word_counts


def build_word_codes(texts: DataFrame, shards: int) -> tuple[WordCodes, np.ndarray]:
    """Return the word codes for `texts` and the counts by rank, excluding the begin marker."""

    def count_words(batches: Batches) -> KeyedParts:
        for batch in split_batches(batches, "text", 1 << 23):
            chunks = split_batches([batch], "text", CHUNK_BYTES)
            words = np.concatenate(
                [hash_padded_words(chunk["text"], 1)[0] for chunk in chunks]
            )
            words, frequencies = np.unique(words, return_counts=True)
            yield "counts", [frequencies.view(np.uint64), words], words

    def merge_counts(counts: Columns) -> Batches:
        frequencies, words = counts
        group_ids, unique_indices = factorize_keys(words)
        return pack_by_key(
            "counts",
            [
                np.bincount(group_ids, frequencies).astype(np.uint64),
                words[unique_indices],
            ],
        )

    with workspace(texts.sparkSession, "word-counts") as checkpoint:
        counts = checkpoint(
            map_shards(
                map_to_packed_blocks(texts.select("text"), count_words, shards),
                shards,
                merge_counts,
            )
        )
        tables = concat_by_kind(
            unpack_blocks(select_most_frequent(counts, _MAX_RANKED_WORDS - 2))
        )
    frequencies, words = tables.get("counts", np.zeros((2, 0), np.uint64))
    rank_order = np.lexsort([words, frequencies])[::-1]
    return (
        WordCodes(np.append(np.uint64(_BEGIN), words[rank_order])),
        frequencies[rank_order],
    )


def find_frequent_contexts(
    encoded_texts: DataFrame, codes: WordCodes, frequencies: np.ndarray, order: int
) -> FrequentContexts:
    """Find frequent contexts in packed blocks of whole texts, whose first column is word codes."""
    # The first buffer of an encoded column holds one head byte per word code.
    total_words = encoded_texts.agg(F.sum(F.octet_length(F.col("columns")[0]))).first()[
        0
    ]
    min_count = max(total_words * BUSY_SHARE, MIN_BUSY_WORDS)
    # A context cannot be more frequent than any of its words.
    frequent_words = pd.Index(
        codes.of(codes.hashes[: 1 + np.count_nonzero(frequencies >= min_count)])
    )

    @releasing
    def count_contexts(batches: Batches) -> Batches:
        for _, (words, *_) in unpack_blocks(batches):
            positions = np.flatnonzero(words > 0)
            for length in range(1, order):
                positions = positions[
                    frequent_words.get_indexer(words[positions - length]) >= 0
                ]
                context = [words[positions - lag] for lag in range(length, 0, -1)]
                group_ids, unique_indices = factorize_keys(hash_columns(context))
                unique_contexts = np.stack(
                    [column[unique_indices] for column in context], axis=1
                ).view(np.int64)
                yield pa.record_batch(
                    {
                        "context": matrix_to_list_array(unique_contexts),
                        "seen": np.bincount(group_ids),
                    }
                )

    counts = encoded_texts.mapInArrow(count_contexts, "context ARRAY<LONG>, seen LONG")
    frequent_contexts = (
        counts.groupBy("context")
        .agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") >= min_count)
    )
    return FrequentContexts([tuple(row.context) for row in frequent_contexts.collect()])


def select_most_frequent(blocks: DataFrame, max_rows: int) -> list[pa.RecordBatch]:
    """Collect, as packed blocks, all rows whose count (the first column) meets a threshold.

    The threshold is chosen so that at most `max_rows` rows are returned.
    """

    @releasing
    def extract_repeated_counts(batches: Batches) -> Batches:
        for _, (counts, *_) in unpack_blocks(batches):
            yield pa.record_batch({"seen": counts[counts > 1].astype(np.int64)})

    @releasing
    def filter_frequent(batches: Batches) -> Batches:
        for kind, columns in unpack_blocks(batches):
            indices = np.flatnonzero(columns[0] >= min_count)
            yield from pack_by_key(kind, [column[indices] for column in columns])

    min_count = get_hot_key_threshold(
        blocks.mapInArrow(extract_repeated_counts, "seen LONG"), "seen", max_rows
    )
    return (
        blocks.mapInArrow(filter_frequent, PACKED_BLOCK_SCHEMA).toArrow().to_batches()
    )


def hash_columns(columns: Columns) -> np.ndarray:
    """Hash each row to a 64-bit key. Replacing leading columns by their hash gives the same key."""
    unsigned = (column.astype(np.uint64, copy=False) for column in columns)
    return reduce(lambda key, column: key * _HASH_MULTIPLIER + column, unsigned)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a group ID for each key and the index of one occurrence of each distinct key."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[group_ids] = np.arange(len(keys))
    return group_ids, unique_indices
