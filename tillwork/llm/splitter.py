"""Batch pre-tokenization and word lookup for byte-level BPE."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwork.llm.arrays import to_list_array, read_uint64_prefixes, splitmix64, offsets

OTHER, LETTER, NUMBER, SPACE = range(4)

_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Words of up to this many bytes can be packed into two 64-bit integers along with their length.
_SHORT_BYTES = 15


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into words using code point `classes` and the special tokens in `specials`.

    The last entry of `classes` applies to all higher code points. A word is a special token, an
    apostrophe with an English contraction suffix, or a run of one character class. The last
    whitespace character before a word is split from its run, and joins that word if it is a space.
    """

    classes: np.ndarray
    specials: list[bytes]

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text losslessly into words. Texts must be valid UTF-8 and non-null."""
        texts = texts.cast(pa.binary()).to_pylist()
        text_offsets = offsets(list(map(len, texts)))
        joined = b"".join([*texts, bytes(3)])
        data = np.frombuffer(joined, np.uint8)
        byte_classes = self._kinds(joined)
        special_spans = self._special_spans(texts, text_offsets)
        is_boundary = np.zeros(len(data), bool)
        is_boundary[text_offsets] = is_boundary[special_spans] = True
        is_start = is_boundary.copy()
        is_start[1:] |= byte_classes[1:] != byte_classes[:-1]

        before_word = (byte_classes[:-1] == SPACE) & is_start[1:] & ~is_boundary[1:]
        is_start[1:] &= ~(before_word & (data[:-1] == ord(" ")))
        is_start[:-1] |= before_word & (data[:-1] < 0x80)
        multibyte_idx = np.flatnonzero(before_word & (data[:-1] >= 0x80))
        is_start[multibyte_idx - 1 - (data[multibyte_idx - 1] < 0xC0)] = True

        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for suffix in _CONTRACTION_SUFFIXES:
            idx = apostrophes
            for offset, byte in enumerate(suffix, 1):
                idx = idx[(data[idx + offset] == byte) & ~is_boundary[idx + offset]]
            is_start[idx + 1], is_start[idx + 1 + len(suffix)] = False, True
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False

        word_offsets = np.flatnonzero(is_start[: text_offsets[-1] + 1])
        buffers = [
            None,
            pa.py_buffer(word_offsets.astype(np.int32)),
            pa.py_buffer(joined),
        ]
        words = pa.Array.from_buffers(pa.string(), len(word_offsets) - 1, buffers)
        return to_list_array(
            words, np.diff(np.searchsorted(word_offsets, text_offsets))
        )

    def _kinds(self, text: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(text, np.uint8)
        byte_classes = np.frombuffer(
            bytearray(text).translate(self.classes[:256].tobytes()), np.uint8
        )
        multibyte_idx = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[multibyte_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        widths = 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        byte_classes[multibyte_idx] = np.repeat(
            self.classes.take(code_points, mode="clip"), widths
        )
        return byte_classes

    def _special_spans(
        self, texts: list[bytes], text_offsets: np.ndarray
    ) -> np.ndarray:
        longest_first = sorted(self.specials, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(text_offsets, texts if self.specials else ())
            for match in pattern.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


class WordRanks:
    """A hash index over a list of distinct words, built once and reused for all batches of a task.

    Short words are looked up by hash slot and verified against their packed bytes. Only long words
    and hash collisions fall back to an Arrow lookup.
    """

    def __init__(self, words: pa.Array):
        low, high = _pack_words(words)
        self._slots = np.zeros(1 << (2 * len(words)).bit_length(), np.int32)
        short_idx = np.flatnonzero(high >> 56 <= _SHORT_BYTES)
        slots, first_idx = np.unique(
            self._slot(low[short_idx], high[short_idx]), return_index=True
        )
        self._slots[slots] = short_idx[first_idx] + 1
        self._low = np.insert(low, 0, 0)
        self._high = np.insert(high, 0, 0)
        fallback_idx = np.delete(np.arange(len(words)), short_idx[first_idx])
        self._others = words.take(fallback_idx)
        self._other_ranks = np.append(fallback_idx + 1, 0)

    def of(self, words: pa.Array) -> np.ndarray:
        """Return each word's 1-based position in the list, or 0 if it is not found."""
        low, high = _pack_words(words)
        ranks = self._slots.take(self._slot(low, high))
        ranks *= (self._low.take(ranks) == low) & (self._high.take(ranks) == high)
        missing_idx = np.flatnonzero(ranks == 0)
        positions = pc.index_in(words.take(missing_idx), self._others).fill_null(-1)
        ranks[missing_idx] = self._other_ranks[positions.to_numpy()]
        return ranks

    def _slot(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return splitmix64(low + 3 * high).view(np.int64) & (len(self._slots) - 1)


def _pack_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word into two integers: its first 8 bytes, and the next 7 plus a high length byte."""
    words = words.cast(pa.binary())
    _, offsets_buffer, data = words.buffers()
    starts = np.frombuffer(
        offsets_buffer or b"", np.int32, len(words), 4 * words.offset
    ).astype(np.int64)
    data = bytes(data or b"") + bytes(16)
    sizes = pc.binary_length(words).to_numpy()
    high = read_uint64_prefixes(data, starts + 8, np.minimum(sizes, _SHORT_BYTES) - 8)
    return (
        read_uint64_prefixes(data, starts, sizes),
        high | np.minimum(sizes, 255).astype(np.uint64) << 56,
    )
