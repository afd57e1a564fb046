"""Tests for patience alignment and for detecting licence notices in synthetic texts."""

import random
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal
from tillwork.llm.license_templates import TEMPLATES
from tillwork.llm.licenses import document_licenses, scan_licenses
from tillwork.llm.patience import align, longest_increasing_subsequence

MIT_GRANT = max((text for name, text in TEMPLATES if name == "MIT"), key=len)


def names(spark, texts):
    return scan_licenses(make_documents_df(spark, texts)).select(
        "doc_id", F.array_sort("notices.license")
    )


def test_longest_increasing_subsequence_is_optimal():
    rng = random.Random(1)
    for size in [*range(10)] * 10:
        values = rng.sample(range(size), size)
        actual = [
            value
            for _, value in longest_increasing_subsequence(list(enumerate(values)))
        ]
        assert actual == sorted(actual) and tuple(actual) in combinations(
            values, len(actual)
        )
        assert all(
            list(subseq) != sorted(subseq)
            for subseq in combinations(values, len(actual) + 1)
        )


def test_alignments_match_equal_words_in_order():
    rng = random.Random(2)
    for _ in range(300):
        left, right = (rng.choices(range(12), k=rng.randrange(40)) for _ in range(2))
        pairs = align(left, right)
        assert all(left[a] == right[b] for a, b in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
        assert len(align(left, left)) == len(left)


def test_align_anchors_on_words_unique_within_gap():
    assert align("-x-A-x-B", "xAxB") == [(1, 0), (3, 1), (5, 2), (7, 3)]
    assert align("CAB", "ABC") == [(1, 0), (2, 1)]


def test_distinguishes_similar_license_templates(spark):
    texts = [
        f"{generate_text(n, n)} {text.upper()} and so on"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    texts += [f"{text}\n{text}" for _, text in TEMPLATES]
    assert_rows_equal(
        names(spark, texts), [(n, [name]) for n, (name, _) in enumerate(TEMPLATES * 2)]
    )


def test_edge_case_texts(spark, without_broadcasts):
    cases = {
        "MIT License. All rights reserved.": ["LicenseRef-All-Rights-Reserved", "MIT"],
        apply_random_edits(MIT_GRANT, 1, 6): ["MIT"],
        apply_random_edits(MIT_GRANT, 1, 30): [],
        " ".join(reversed(MIT_GRANT.split())): [],
        f"{generate_text(1, 300_000)} {MIT_GRANT}": ["MIT"],
        "all of the rights that were once reserved": [],
        "All rights": [],
        "reserved": [],
        "": [],
        None: [],
    }
    assert_rows_equal(names(spark, list(cases)), enumerate(cases.values()))


def test_reports_coverage_and_position_with_custom_templates(spark):
    templates = [("Toy", "you may share this toy with all"), ("Blank", "")]
    docs = make_documents_df(spark, ["Note: you may, Ada, share this game with all."])
    (row,) = scan_licenses(docs, templates, min_coverage=0.8).collect()
    assert list(map(tuple, row.notices)) == [("Toy", 1, 8, 6 / 7)]


def test_detects_licenses_in_sample_corpus(spark, data_root):
    license_by_notice = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                name
                for notice, name in license_by_notice.items()
                if notice in row["text"]
            ),
        )
        for row in read_table_rows(f"{data_root}/sf0.01", "documents")
    ]
    licenses_df = document_licenses(spark, f"{data_root}/sf0.01")
    assert_rows_equal(licenses_df.select("doc_id", "licenses"), expected)


def test_no_documents(spark):
    assert names(spark, []).collect() == []
