"""Tests for detection of injected leaks, and for SVD and LCS against reference implementations."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, make_df
from tillwork.llm.decontamination import (
    benchmark_leaks,
    find_leaks,
    longest_common_subsequence,
)
from tillwork.llm.latent import CHUNK_WORDS, compute_term_vectors

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING, solution STRING"


def normalize_text(text):
    return " ".join(re.findall(r"\w+", text.lower()))


def test_flags_exactly_the_contaminated_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    items = [
        normalize_text(row["text"]) for row in read_table_rows(data_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"), expected
    )


def test_detects_copies_and_paraphrases_at_any_offset(spark, data_root):
    items = read_table_rows(f"{data_root}/sf0.1", "benchmark")
    texts, expected = [], []
    for index, item in enumerate(items):
        words = item["text"].split()
        rotated = " ".join(words[len(words) // 4 :] + words[: len(words) // 4])
        for leak in (
            item["text"].lower(),
            apply_random_edits(item["text"], index, len(words) // 6),
            rotated,
        ):
            expected.append((len(texts), item["item_id"]))
            texts.append(
                f"{generate_text(index, index)} {leak} {generate_text(-index, index % 40)}"
            )
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(leaks_df.select("doc_id", "item_id"), expected)


def test_requires_answer_for_paraphrase_and_handles_edge_cases(
    spark, without_broadcasts
):
    question, other_question = (
        " ".join(f"{letter}{n}" for n in range(30)) for letter in "qr"
    )
    essay = generate_text(7, 900, vocabulary=10**9)
    paraphrase = apply_random_edits(question, 1, 11)
    texts = [
        question,
        f"{paraphrase} It is Blue Harbour.",
        f"{paraphrase} It is Red Hill.",
        None,
        "",
    ]
    texts += [
        f"{generate_text(1, 300_000)} {other_question}",
        f"{other_question}. {question} Blue harbour.",
    ]
    texts += [
        generate_text(2, 500),
        "tiny item",
        f"{generate_text(3, 77)} {essay}",
        essay[2000:2500],
    ]
    items = [(1, question, "blue harbour")] * 2 + [
        (2, other_question, None),
        (3, None, None),
        (4, "", ""),
    ]
    items += [(None, texts[7], None), (5, "tiny item", None), (6, essay, None)]
    benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
    leaks_df = find_leaks(
        make_documents_df(spark, texts), benchmark_df, "solution", block_bytes=4000
    )
    expected_leaks = {0: (1, 1), 1: (1, 1), 5: (1, 2), 6: (2, 1), 9: (1, 6), 10: (1, 6)}
    expected = [
        (n, n in expected_leaks, *expected_leaks.get(n, (0, None)))
        for n in range(len(texts))
    ]
    assert_rows_equal(
        leaks_df.select("doc_id", "contaminated", "n_items", "item_id"), expected
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, generate_text(1, 20), None)]), (["some text"], [])]
)
def test_empty_tables(spark, texts, items):
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(leaks_df, [(0, False, 0, None, None, None, None)] * len(texts))


def test_latent_space_matches_dense_svd(spark):
    rng = np.random.default_rng(1)
    texts = [
        (1 + 20 * (n % 5) + rng.integers(20, size=10 + n)).astype("<i4")
        for n in range(90)
    ]
    idf = np.append(0, rng.uniform(1, 2, 100))
    passages = [
        np.bincount(text[max(start, 0) : start + 2 * CHUNK_WORDS], minlength=101) * idf
        for text in texts
        for start in range(-CHUNK_WORDS, len(text), CHUNK_WORDS)
    ]
    expected_basis = np.linalg.svd(np.array(passages)).Vh[:5, 1:]
    terms_df = make_df(
        spark, [(text.tobytes(), 1.0) for text in texts], "terms BINARY, weight DOUBLE"
    )
    actual_basis = (
        compute_term_vectors(terms_df.repartition(3), idf, rank=5, passes=2)[1:]
        / idf[1:, None]
    )
    assert np.linalg.svd(expected_basis @ actual_basis).S == pytest.approx(1, abs=1e-3)


def test_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        left, right = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_word in left:
            prev_row, row = row, [0]
            for j, right_word in enumerate(right):
                row.append(
                    prev_row[j] + 1
                    if left_word == right_word
                    else max(prev_row[j + 1], row[-1])
                )
        assert longest_common_subsequence(left, right) == row[-1]
