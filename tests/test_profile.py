"""Compare column profiles with statistics computed in Python."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, timestamp_at, make_df
from tillwork.operators.profile import profile
from tillwork.plans.audit.profile import column_profile

FEEDS = (
    """shop_events order_changes order_lines payment_lines stock_snapshots price_changes
    promotions accounts products categories erasure_requests""".split()
)


def test_profiles_every_feed_column(spark, odd_shop):
    expected = []
    for table_name in FEEDS:
        table = pq.read_table(f"{odd_shop}/{table_name}.parquet")
        for column_name, values in (
            table.to_pydict() | table.flatten().to_pydict()
        ).items():
            distinct_count = len({repr(value) for value in values if value is not None})
            approx_distinct = pytest.approx(distinct_count, rel=0.05)
            expected.append(
                (
                    table_name,
                    column_name,
                    len(values),
                    values.count(None),
                    approx_distinct,
                )
            )
    assert {"parcel.weight_g", "parcel.fragile"} < {row[1] for row in expected}
    result = column_profile(spark, odd_shop)
    assert_rows_equal(result.drop("min_value", "max_value", "max_length"), expected)


def test_min_max_use_column_type_and_omit_string_values(spark):
    rows = [(9, timestamp_at(150), "été", [1, None]), (10, None, "", None)]
    result = profile(
        make_df(spark, rows, "n INT, time TIMESTAMP_NTZ, text STRING, list ARRAY<INT>")
    )
    expected = [
        ("n", 2, 0, 2, "9", "10", None),
        ("time", 2, 1, 1, "2024-03-10 02:30:00", "2024-03-10 02:30:00", None),
        ("text", 2, 0, 2, None, None, 3),
        ("list", 2, 1, 1, None, None, 2),
    ]
    assert_rows_equal(result, expected)


def test_empty_table_reports_zero_counts(spark, empty_shop):
    result = column_profile(spark, empty_shop, ["categories"]).drop("column_name")
    assert_rows_equal(result, [("categories", 0, 0, 0, None, None, None)] * 3)
