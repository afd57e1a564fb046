"""Tokenize a batch of texts into dictionary-encoded words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwork.llm.arrays import (
    read_uint64_prefixes,
    splitmix64,
    offsets,
    concat_ranges,
    totals,
)

# Maximum word length for vectorized hashing. Longer words are hashed individually.
_VECTORIZED_HASH_BYTES = 64


class Words(NamedTuple):
    """The words of a batch of texts, flattened in order and stored as `codes` into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def hash_whitespace_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each `split_on_whitespace` word, and the word count per text.

    Hashes the raw bytes. Values differ from the slower `Words.hashes`, which needs a dictionary.
    """
    texts = texts.cast(pa.large_binary()).to_pylist()
    buffer = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(buffer, np.uint8)
    is_whitespace = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = splitmix64(read_uint64_prefixes(buffer, starts, lengths))
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _VECTORIZED_HASH_BYTES, 8):
        remaining_bytes = lengths[pending] - byte_offset
        hashes[pending] = splitmix64(
            hashes[pending]
            ^ read_uint64_prefixes(
                buffer, starts[pending] + byte_offset, remaining_bytes
            )
        )
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(buffer[starts[i] : starts[i] + lengths[i]])
    text_offsets = offsets([len(text) + 1 for text in texts])
    return splitmix64(hashes + lengths.view(np.uint64)), np.diff(
        np.searchsorted(starts, text_offsets)
    )


def extract_normalized_words(texts: pa.Array) -> Words:
    """Extract lowercased alphanumeric words from each text."""
    raw_words = split_on_whitespace(texts)
    parts = _dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM\pN]+")
    )
    part_counts = parts.per_text[raw_words.codes]
    codes = parts.codes[
        concat_ranges(offsets(parts.per_text)[raw_words.codes], part_counts)
    ]
    return Words(parts.vocabulary, codes, totals(part_counts, raw_words.per_text))


def _dictionary_encode(token_lists: pa.ListArray) -> Words:
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    word_counts = totals(is_word, token_lists.value_lengths().to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), word_counts)
