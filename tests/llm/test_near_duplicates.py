"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import make_documents_df, apply_random_edits, generate_text
from tests.support import assert_matches_sql, assert_rows_equal
from tillwork.llm.arrays import splitmix64
from tillwork.llm.bucket_tiles import tiles_of
from tillwork.llm.minhash import MinHash
from tillwork.llm.near_duplicates import near_duplicate_groups, near_duplicates


def brute_force_near_duplicates(texts, shingle_words):
    shingles = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
        shingles.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(n, len(shingles[n]), group, group == n) for n, group in enumerate(groups)]


def test_sample_corpus_matches_sql(spark, small_corpus):
    result_df = near_duplicate_groups(spark, small_corpus)
    assert_matches_sql(result_df, near_duplicate_groups, small_corpus)


def test_edge_cases_transitive_matches_and_clusters_near_threshold(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("tillwork.llm.bucket_tiles.TILE_SIDE", 8)
    long_text = generate_text(1, 200_000)
    unique_words = [f"n{index}" for index in range(400)]
    texts = ["One two", " one\tTWO\n", "one two one", "É", "é", "a\u00a0b", "a b"]
    texts += ["x " * 900, "x " * 5]
    texts += [
        None,
        None,
        "",
        " \n",
        long_text,
        apply_random_edits(long_text, 1, 50),
        apply_random_edits(long_text, 2, 20_000),
    ]
    # Threshold boundary: the first pair shares exactly 80 of 100 shingles, the second only 79.
    texts += [" ".join(unique_words[:size]) for size in (104, 84)]
    texts += [" ".join(unique_words[::-1][:size]) for size in (104, 83)]
    texts += [
        " ".join(unique_words[start : start + 104]) for start in range(150, 250, 10)
    ]
    texts += [
        apply_random_edits(generate_text(2, 150), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    assert_rows_equal(
        near_duplicates(make_documents_df(spark, texts)),
        brute_force_near_duplicates(texts, 5),
    )


def test_documents_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    max_bucket_sizes = []

    def tiles_of_spy(members_df):
        max_bucket_sizes.extend(
            members_df.groupBy("bucket").count().agg({"count": "max"}).first()
        )
        return tiles_of(members_df)

    monkeypatch.setattr("tillwork.llm.bucket_tiles.TILE_SIDE", 8)
    monkeypatch.setattr("tillwork.llm.near_duplicates.tiles_of", tiles_of_spy)
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, 40 if seed > 3 else 5)}"
        for seed in range(1, 300)
    ]
    assert_rows_equal(
        near_duplicates(make_documents_df(spark, texts)),
        brute_force_near_duplicates(texts, 5),
    )
    assert max_bucket_sizes[0] <= 8 + 3


def test_no_documents(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8, 16])
@pytest.mark.parametrize("shared", [0, 500, 900, 1000])
def test_minhash_similarity_corrects_for_collisions(bits, shared):
    hashes = splitmix64(np.arange(2000, dtype=np.uint64))
    minhash = MinHash(4096, bits)
    sets = [hashes[:1000], hashes[1000 - shared : 2000 - shared]]
    left, right = minhash.signatures(minhash.minima(sets))
    assert left.nbytes == 4096 * bits // 8
    assert minhash.similarity(left, right) == pytest.approx(
        shared / (2000 - shared), abs=0.05
    )


def test_minhash_rejects_unsupported_bit_width():
    with pytest.raises(ValueError, match="whole 64-bit words"):
        MinHash(bits=3)
