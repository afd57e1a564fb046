"""A byte-level BPE vocabulary with its tokens, merge rules and pre-tokenizer."""

import json
from dataclasses import dataclass
from functools import cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillwork.llm.merges import Merges
from tillwork.llm.splitter import LETTER, NUMBER, OTHER, SPACE, PreTokenizer

# Unicode assigns letters and numbers in its first four planes only.
_CODE_POINTS = (range(ord("0"), 0xD800), range(0xE000, 0x40000))
_WHITE_SPACE = [
    *" \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000",
    *map(chr, range(0x2000, 0x200B)),
]


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token id to bytes, and the merge rules that encode a word as token ids."""

    pieces: dict[int, bytes]
    merges: Merges

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Only plain byte-level BPE tokenizers are supported."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        token_to_id = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        pieces = {
            n: bytes(map(char_to_byte.get, token))
            for token, n in token_to_id.items()
            if token not in added_tokens
        }
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = Merges.of(
            [token_to_id[char] for char in byte_chars],
            [
                (token_to_id[a], token_to_id[b], token_to_id[a + b])
                for a, b in merge_pairs
            ],
            {token.encode(): n for token, n in added_tokens.items()},
        )
        return cls(
            pieces | {n: token.encode() for token, n in added_tokens.items()}, merges
        )

    def splitter(self) -> PreTokenizer:
        """Return this vocabulary's pre-tokenizer, which treats each special token as one word."""
        return PreTokenizer(_classify_code_points(), list(self.merges.specials))


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused one."""
    unused_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(unused_chars)
        for c in map(chr, range(256))
    ]


@cache
def _classify_code_points() -> np.ndarray:
    """Return the character class that the tokenizer assigns to each code point.

    Python's Unicode tables may be older than those of the `tokenizers` library, so this probes
    the library to find which characters it groups with a letter, and which with a digit.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    classes = np.full(_CODE_POINTS[-1].stop, OTHER, np.uint8)
    for char_class, sample_char in ((LETTER, "a"), (NUMBER, "1")):
        code_points = chain(*_CODE_POINTS)
        while chunk := list(islice(code_points, 1024)):
            probe = sample_char + "".join(
                chr(code_point) + sample_char for code_point in chunk
            )
            for _, (start, stop) in pre_tokenizer.pre_tokenize_str(probe):
                if stop - start > 1 and probe[start] == sample_char:
                    classes[list(map(ord, probe[start:stop]))] = char_class
    classes[list(map(ord, _WHITE_SPACE))] = SPACE
    return classes
