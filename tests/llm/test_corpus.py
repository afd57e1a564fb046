"""Tests for behaviour shared by all corpus operators."""

import pytest

from tests.support import assert_rows_equal, make_df
from tillwork.llm.corpus import get_hot_key_threshold, exclude_documents


def test_exclude_documents_deduplicates_ids_and_preserves_columns(spark):
    rows = [
        ("x", 1, "a"),
        ("y", 1, "b"),
        ("z", 1, None),
        ("x", None, "c"),
        ("x", 2, "d"),
    ]
    docs = make_df(
        spark, [*rows, (None, 3, None)], "`odd.name` STRING, doc_id BIGINT, text STRING"
    )
    result_df = exclude_documents(docs, make_df(spark, [(2,)], "doc_id BIGINT"))
    assert result_df.columns == docs.columns
    assert_rows_equal(result_df, [("y", 1, "b"), (None, 3, None)])


@pytest.mark.parametrize(
    ("most", "reaching"), [(0, 0), (1, 1), (2, 1), (3, 3), (99, 4)]
)
def test_hot_key_threshold_respects_key_limit(spark, most, reaching):
    counts = [10**12 + 1, 700, 700, 2, 1]
    threshold = get_hot_key_threshold(
        make_df(spark, [(count,) for count in counts], "n BIGINT"), "n", most
    )
    assert sum(count >= threshold for count in counts) == reaching
