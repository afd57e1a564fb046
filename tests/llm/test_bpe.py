"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import make_documents_df, generate_text, read_table_rows
from tests.support import assert_rows_equal, make_df
from tillwork.llm.bpe import decode, default_tokenizer, encode, token_round_trip
from tillwork.llm.merges import MAX_SHORT_BYTES, Merges
from tillwork.llm.splitter import WordRanks
from tillwork.llm.vocabulary import Vocabulary

EOS_TOKEN = "<|endoftext|>"
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u200b\u2028\ufeff\0",
    "  ",
    "'s",
    "'S",
    "'ll",
    "'",
]
FRAGMENTS += [
    EOS_TOKEN,
    "<|",
    "|>",
    "the",
    "Été",
    "e\u0301",
    "42",
    "٣½",
    "!?",
    "日本語",
    "📦",
    "\ufffd",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(default_tokenizer())


def test_sample_corpus_matches_reference(spark, small_corpus, library):
    expected = []
    for row in read_table_rows(small_corpus, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(token_round_trip(spark, small_corpus), expected)


@pytest.mark.parametrize("busy_words", [0, 30])
def test_edge_case_texts_round_trip(
    spark, without_broadcasts, library, vocabulary, busy_words
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 30))) for _ in range(400)
    ]
    texts += [
        None,
        "",
        EOS_TOKEN,
        EOS_TOKEN * 2,
        "a" * 100_001,
        " " * 50_000 + "x",
        generate_text(1, 200_000),
    ]
    # Letters and digits added in recent Unicode versions, plus adjacent code points.
    code_points = [
        *range(0x10D40, 0x10D90),
        *range(0x11F00, 0x11F60),
        0x31350,
        0x323B0,
        0x1C89,
    ]
    texts.append(
        "".join(
            f"{chr(code_point)}'s 1{chr(code_point)}'d" for code_point in code_points
        )
    )
    decoded_df = decode(
        encode(make_documents_df(spark, texts), vocabulary, busy_words), vocabulary
    )
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, decoded_df.collect())) == expected


def test_pre_tokenization_matches_reference(library, vocabulary):
    rng = random.Random(4)
    fragments = [
        *(part for part in FRAGMENTS if part != EOS_TOKEN),
        "'re",
        "'v",
        "'d",
        *"eslmt",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    texts += [
        f"a{c}1{c}!{c}\n{c}{c}x" for c in map(chr, [*range(0x3100), 0xE0001, 0x10FFFF])
    ]
    split = library.pre_tokenizer.pre_tokenize_str
    expected = [
        [text[start:stop] for _, (start, stop) in split(text)] for text in texts
    ]
    assert vocabulary.splitter().split(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("listed", [0, 1, 2000])
def test_word_rank_lookup_compares_all_bytes(listed):
    similar = {
        stem * size + end for stem in "a\0é" for size in range(300) for end in "ab\0"
    }
    words = random.Random(5).sample(sorted(similar), len(similar)) + list(
        map(str, range(1000))
    )
    ranks = {word: rank for rank, word in enumerate(words[::-2][:listed], 1)}
    actual = WordRanks(pa.array(ranks, pa.string())).of(pa.array(words)[1:])
    assert list(actual) == [ranks.get(word, 0) for word in words[1:]]


def test_round_trip_does_not_explode_tokens(spark, vocabulary, capsys):
    decode(
        encode(make_documents_df(spark, [generate_text(1, 300)]), vocabulary),
        vocabulary,
    ).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Generate" not in plan and "regexp" not in plan


def test_short_and_long_words_in_one_batch(library, vocabulary):
    rng = random.Random(3)
    words = [EOS_TOKEN, ""]
    for alphabet in ("a", "ab", "etaoinshr", "éß日本", "01", "=-", " "):
        words += [
            "".join(rng.choices(alphabet, k=size))
            for size in range(2 * MAX_SHORT_BYTES)
        ]
    rng.shuffle(words)
    expected = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert vocabulary.merges.encode(pa.array(words)).to_pylist() == expected


@pytest.mark.parametrize("words", [[], ["ab"], ["ab" * MAX_SHORT_BYTES]])
def test_encodes_one_token_per_byte_without_merges(words):
    encoded = Merges.of(list(range(256)), [], {}).encode(pa.array(words, pa.string()))
    assert encoded.to_pylist() == [list(word.encode()) for word in words]


def test_decodes_arbitrary_token_ids(spark, library, vocabulary):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 99_999], k=size) for size in range(60)
    ]
    rows = [(7, ids) for ids in id_lists] + [(None, None), (8, [None, 64, -1])]
    schema = "doc_id BIGINT, ids ARRAY<INT>, id INT, piece INT, place INT, text INT"
    decoded_df = decode(make_df(spark, rows, schema), vocabulary)
    expected = [
        (7, ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ]
    assert_rows_equal(decoded_df, [*expected, (None, [], ""), (8, [None, 64, -1], "a")])


@pytest.mark.parametrize("texts", [[], [""]])
def test_empty_corpus_and_empty_text(spark, vocabulary, texts):
    decoded_df = decode(encode(make_documents_df(spark, texts), vocabulary), vocabulary)
    assert_rows_equal(decoded_df, [(0, [], "")] * len(texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
