"""Test suffix sorting and substring deduplication against brute-force implementations."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tillwork.llm.anchors import Segmenter
from tillwork.llm.difference_cover import COVER, PERIOD, SuffixSorter
from tillwork.llm.repeats import remove_repeats, repeated_passages, strip_repeats


def brute_force_remove_repeats(texts, length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        b[pos : pos + length] for b in encoded for pos in range(len(b) - length + 1)
    )
    for doc_id, text in enumerate(encoded):
        removed = [False] * len(text)
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                removed[pos : pos + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_matches_brute_force(spark, texts, length, **options):
    rows = sorted(
        remove_repeats(make_documents_df(spark, texts), length, **options).collect()
    )
    actual = [(*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]
    assert actual == list(brute_force_remove_repeats(texts, length))


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"a",
        b"a" * 1000,
        b"abcab" * 300 + b"\xff",
        bytes(random.Random(1).choices(b"ab", k=3000)),
        bytes(random.Random(2).choices(range(1, 256), k=700)) * 3,
    ],
    ids=["one byte", "one run", "periodic", "two letters", "long ties"],
)
@pytest.mark.parametrize("size", [16, 10_000])
def test_concatenated_buckets_equal_suffix_array(text, size):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), size
    )
    assert list(np.concatenate(list(buckets))) == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [generate_text(1, 20_000, vocabulary=4).encode(), b"z" * 5000, b"x" * 24]
    anchor_by_window, positions = {}, []
    for text_idx, start, n_windows, anchor, _ in zip(*Segmenter(24, 9).cut(texts)):
        for pos in range(start, start + n_windows):
            assert (
                anchor_by_window.setdefault(texts[text_idx][pos : pos + 24], anchor)
                == anchor
            )
            positions.append((text_idx, pos))
    assert positions == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 23)
    ]


def test_matches_brute_force_on_sample_corpus(spark, small_corpus):
    texts = [row["text"] for row in read_table_rows(small_corpus, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_remove_repeats(texts, 400)
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(repeated_passages(spark, small_corpus), expected)


def test_handles_edge_case_texts(spark, without_broadcasts):
    exact, short, split, inner = (
        generate_text(seed, 99, vocabulary=10**9)[:40] for seed in range(4)
    )
    long_text = generate_text(9, 60_000)
    texts = [
        f"<{exact}>",
        f"[{exact}]",
        f"<{short[:39]}>",
        f"[{short[:39]}]",
        None,
        "",
        "\0" * 41,
    ]
    texts += [
        split[:20],
        split[20:],
        split,
        f"{inner}|{inner}",
        "ab" * 3000,
        "q" * 40,
        "r" * 41,
    ]
    texts += [
        "é" + "📦" * 10 + "ä",
        "©" + "📦" * 10 + "ö",
        long_text,
        long_text[100_000:100_900] + long_text[:45],
    ]
    assert_matches_brute_force(spark, texts, 40)


def test_short_passage_in_many_contexts_matches_brute_force_across_shards(spark):
    rng = random.Random(3)
    passage = generate_text(5, 20)[:30]
    contexts = ["".join(rng.choices("abc", k=16)) for _ in range(600)]
    texts = [
        prefix + passage + suffix
        for prefix, suffix in zip(contexts[::2], contexts[1::2])
    ]
    assert_matches_brute_force(spark, texts, 40, shard_bytes=3000)


@pytest.mark.parametrize("texts", [[], ["abcb", "d", "da"]])
def test_handles_empty_corpus_and_single_byte_repeats(spark, texts):
    assert_matches_brute_force(spark, texts, 1)


def test_strip_repeats_preserves_schema_and_character_boundaries(spark):
    shared = "0123456789"
    rows = [
        (1, f"aé{shared}z", 13),
        (2, f"b©{shared}", 12),
        (3, f" {shared}", 11),
        (4, None, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows + rows[:1], "doc_id BIGINT, text STRING, n_chars BIGINT")
    )
    stripped_df = strip_repeats(docs_df, 10)
    assert stripped_df.dtypes == docs_df.dtypes
    expected = [(1, "az", 2, "clash"), (2, "b", 1, "clash"), (4, None, None, "clash")]
    assert_rows_equal(
        stripped_df.select("doc_id", "text", "n_chars", "spans"), expected
    )
