"""Test the language model against a reference implementation and the filter on held-out documents."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tillwork.llm.corpus import load, select_texts
from tillwork.llm.kneser_ney import REPETITION_WINDOW_WORDS, compute_perplexities, train
from tillwork.llm.quality import FOLDS, evaluate_quality, trusted_ids
from tillwork.llm.words import hash_whitespace_words
from tillwork.sources.scratch import workspace


class ReferenceKneserNeyModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n1, n2, n3, n4 = (list(counts.values()).count(k) for k in (1, 2, 3, 4))
            self.discounts[n] = (0, 0.5, 1, 1.5)
            if n1 and n2 and n3 and n4:
                y = n1 / (n1 + 2 * n2)
                estimates = (
                    1 - 2 * y * n2 / n1,
                    2 - 3 * y * n3 / n2,
                    3 - 4 * y * n4 / n3,
                )
                if min(estimates) > 0:
                    self.discounts[n] = (0, *estimates)
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        words = [0] * (self.order - 1) + text.split() + [1]
        return list(zip(*(words[offset:] for offset in range(self.order))))

    def probability(self, context, word):
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(context[1:], word) if context else uniform_prob
        if not (counts := self.followers[context]):
            return backoff_prob
        discount = self.discounts[len(context) + 1]
        word_count = counts.get(word, 0)
        backoff_mass = sum(discount[min(count, 3)] for count in counts.values())
        return (
            word_count - discount[min(word_count, 3)] + backoff_mass * backoff_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        log_probs = [
            math.log(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))

    def echo_share(self, text):
        ngrams = self.grams(text)
        repeat_count = sum(
            ngram in ngrams[max(i - REPETITION_WINDOW_WORDS, 0) : i]
            for i, ngram in enumerate(ngrams)
        )
        return repeat_count / len(text.split()) if text else None


@pytest.mark.parametrize(("order", "busy_grams"), [(2, 0), (3, 40), (4, 10**6)])
def test_perplexities_match_reference_model(spark, as_if_large, order, busy_grams):
    trusted_texts = [
        generate_text(seed, 1 + 9 * seed, vocabulary=60) for seed in range(30)
    ]
    reference = ReferenceKneserNeyModel(trusted_texts, order)
    words = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability(("w1",) * (order - 1), w) for w in words
    ) == pytest.approx(1)

    texts = [
        trusted_texts[5],
        generate_text(99, 300, vocabulary=90),
        "",
        "w1",
        "never seen before",
        "w1 " * 50,
    ]
    texts += ["w1 w2"] * 12 + [
        f"{generate_text(7, n_words)} " * 3
        for n_words in (REPETITION_WINDOW_WORDS, REPETITION_WINDOW_WORDS + 1)
    ]
    with workspace(spark, "test") as materialize:
        model = train(
            select_texts(make_documents_df(spark, trusted_texts)), order, materialize
        )
        scores_df = compute_perplexities(
            select_texts(make_documents_df(spark, texts)),
            model,
            materialize,
            busy_grams,
        )
        actual = sorted(scores_df.collect())
    assert [row.n_words for row in actual] == [len(text.split()) for text in texts]
    expected = [reference.perplexity(text) for text in texts]
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-5)
    assert [row.echo_share for row in actual] == [
        reference.echo_share(text) for text in texts
    ]


def test_sharded_model_matches_reference_model(spark, monkeypatch):
    monkeypatch.setattr("tillwork.llm.kneser_ney.SHARD_BYTES", 800)
    monkeypatch.setattr("tillwork.llm.parcels._MIN_SHIFT_SHARDS", 3)
    trusted_texts = [generate_text(seed, 100, vocabulary=60) for seed in range(10)]
    texts = [generate_text(seed, 100, vocabulary=90) for seed in range(100)] + [
        trusted_texts[0],
        "",
    ]
    with workspace(spark, "test") as materialize:
        model = train(
            select_texts(make_documents_df(spark, trusted_texts)), 3, materialize
        )
        texts_df = materialize(select_texts(make_documents_df(spark, texts)))
        actual = sorted(
            compute_perplexities(texts_df, model, materialize, busy_grams=9).collect()
        )
    expected = list(map(ReferenceKneserNeyModel(trusted_texts, 3).perplexity, texts))
    assert model.shards > 3
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-5)


def test_word_hashes_are_consistent_and_do_not_collide():
    words = [
        char * length + suffix
        for char in "a\0é"
        for length in range(80)
        for suffix in "ab\0"
    ]
    texts = [" ".join(words), "", "\r\n", "\t\v\f".join(words)]
    hashes, word_counts = hash_whitespace_words(pa.array(texts))
    assert list(word_counts) == [len(words), 0, 0, len(words)]
    assert len(set(zip(words * 2, hashes))) == len(set(hashes)) == len(set(words))


def test_model_trains_on_all_trusted_texts_not_held_out(spark):
    text_col = F.format_string("a%1$d b%1$d c%1$d", "id").alias("text")
    docs_df = spark.range(12_000).select(
        F.col("id").alias("doc_id"), text_col, F.lit("xx").alias("lang")
    )
    scores = [row.perplexity for row in evaluate_quality(docs_df, docs_df).collect()]
    # No two texts share a word, so any text omitted from training would get a different score.
    assert len(set(scores)) == 1
    assert scores.count(min(scores)) == 12_000
    texts = [row.text for row in docs_df.collect()]
    assert scores[0] == pytest.approx(
        ReferenceKneserNeyModel(texts, 3).perplexity(texts[0]), rel=1e-5
    )


def test_all_trusted_documents_contribute_to_model_and_threshold(
    spark, without_broadcasts
):
    texts = [
        generate_text(seed, 20 + 3 * seed, vocabulary=30 + 9 * seed)
        for seed in range(40)
    ]
    docs_df = make_documents_df(spark, texts + texts[:5])
    folds = (
        select_texts(docs_df)
        .select("text", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
        .collect()
    )
    fold_models = [
        ReferenceKneserNeyModel({text for text, fold in folds if fold != n}, 3)
        for n in range(FOLDS)
    ]
    held_out_perplexities = sorted(
        fold_models[fold].perplexity(text) for text, fold in folds
    )

    actual = sorted(evaluate_quality(docs_df, docs_df, quantile=0.5).collect())
    expected = list(
        map(ReferenceKneserNeyModel(texts, 3).perplexity, texts + texts[:5])
    )
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-5)
    median_perplexity = math.exp(
        math.ceil(1000 * math.log(held_out_perplexities[22])) / 1000
    )
    assert [row.max_perplexity for row in actual] == pytest.approx(
        [3 * median_perplexity] * 45
    )


def test_single_trusted_text_trains_model_without_threshold(spark):
    texts = ["two words", "%1% %2% %3%"]
    result = evaluate_quality(
        make_documents_df(spark, texts), make_df(spark, [(0,)], "doc_id BIGINT")
    )
    expected = [
        pytest.approx(ReferenceKneserNeyModel(texts[:1], 3).perplexity(t), rel=1e-5)
        for t in texts
    ]
    actual = [
        (row.perplexity, row.max_perplexity, row.kept)
        for row in sorted(result.collect())
    ]
    assert actual == [(perplexity, None, True) for perplexity in expected]


def test_filter_accuracy_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    train_ids_df = trusted_ids(load(spark, data_dir, "labels")).filter("doc_id % 2 = 0")
    actual = evaluate_quality(
        load(spark, data_dir, "documents"), train_ids_df
    ).collect()
    kept_by_id = {row.doc_id: row.kept for row in actual}
    held_out_labels = [
        row for row in read_table_rows(data_dir, "labels") if row["doc_id"] % 2
    ]
    good_kept, bad_kept = (
        [kept_by_id[row["doc_id"]] for row in held_out_labels if row["quality"] == q]
        for q in (1, 0)
    )
    assert sum(good_kept) >= 0.998 * len(good_kept) and sum(bad_kept) <= 0.1 * len(
        bad_kept
    )
    thresholds = {(row.lang, row.max_perplexity) for row in actual}
    assert len(thresholds) == len({threshold for _, threshold in thresholds}) == 4


def test_handles_edge_case_rows(spark, without_broadcasts):
    rows = [
        (seed, generate_text(seed, 200, vocabulary=50), "xx") for seed in range(120)
    ]
    junk_text = " ".join(f"%{i}%" for i in range(99))
    edge_cases = [
        (200, None, "xx"),
        (201, "", None),
        (202, " \n", "xx"),
        (203, junk_text, None),
    ]
    edge_cases += [
        (204, generate_text(204, 300_000, vocabulary=50), "rare"),
        (205, rows[0][1], None),
    ] * 2
    edge_cases += [
        (None, junk_text, "xx"),
        (206, "w1 " * 500, "xx"),
        (207, "w1 unheard w2", "xx"),
    ]
    docs_df = make_df(
        spark, rows + edge_cases, "doc_id BIGINT, text STRING, lang STRING"
    )
    trusted_df = make_df(
        spark, [(n,) for n in (*range(120), 0, 200, 999, None)], "doc_id BIGINT"
    )
    result = evaluate_quality(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(trusted_df),
        max_training_docs=None,
    )
    assert result.count() == 128
    rejected_df = result.filter("NOT kept").select(
        "doc_id", "n_words", F.isnull("perplexity")
    )
    blank_rows = [(200, 0, True), (201, 0, True), (202, 0, True)]
    assert_rows_equal(rejected_df, [*blank_rows, (203, 99, False), (206, 500, False)])


@pytest.mark.parametrize("texts", [[], ["two words", ""]])
def test_keeps_non_empty_documents_without_training_data(spark, texts):
    result = evaluate_quality(
        make_documents_df(spark, texts), make_df(spark, [], "doc_id BIGINT")
    )
    expected = [
        (0, "xx", 2, None, None, None, True),
        (1, "xx", 0, None, None, None, False),
    ]
    assert_rows_equal(result.drop("leeway"), expected[: len(texts)])
