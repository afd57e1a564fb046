"""Sliced windows match native Spark windows and split skewed keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df
from tillwork.operators.quantiles import exact_median, quantile_scores
from tillwork.operators.rolling import add_rolling_metrics
from tillwork.operators.slices import (
    SlicedWindow,
    key_sum,
    lag,
    lead,
    running_max,
    running_sum,
)
from tillwork.session import configured

pytestmark = pytest.mark.usefixtures("as_if_large")
parametrize_group_keys = pytest.mark.parametrize("by", [[], ["a"], ["a", "b"]], ids=len)


def _make_input_df(spark, sort_key_fn):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(50)]),
            rng.choice(["x", None]),
            sort_key_fn(rng, index),
            rng.choice([None, rng.randrange(-99, 99)]),
        )
        for index in range(2000)
    ]
    return make_df(spark, rows, "a INT, b STRING, place BIGINT, value BIGINT")


@parametrize_group_keys
@pytest.mark.parametrize("order", [["place"], ["place", "value"]], ids=len)
def test_aggregates_match_native_window_with_ties_and_nulls(spark, by, order):
    df = _make_input_df(
        spark, lambda rng, _: rng.choice([None, 7, rng.randrange(-200, 200)])
    )
    value = F.col("value")
    window = Window.partitionBy(*by).orderBy(*order)
    sliced_window = SlicedWindow(by, order, like=df)
    result = sliced_window.apply(
        df, total=running_sum(value), peak=running_max(value), size=key_sum(F.lit(1))
    )
    expected = df.select(
        "*",
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.max(value).over(window),
        F.count("*").over(Window.partitionBy(*by)),
    )
    assert sliced_window.cuts
    assert_rows_equal(result, expected.collect())


@parametrize_group_keys
@pytest.mark.parametrize("partitions", ["2", "300"])
def test_lag_and_lead_span_small_and_empty_slices(spark, by, partitions):
    df = _make_input_df(spark, lambda _, index: index * 7 % 2000)
    value = F.col("value")
    window = Window.partitionBy(*by).orderBy("place")
    predicate = ~F.col("place").between(300, 900)
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        sliced_window = SlicedWindow(by, ["place"], like=df)
    result = sliced_window.apply(
        df.filter(predicate), one=lag(value), five=lag(value, 5), two=lead(value, 2)
    )
    offset_cols = (F.lag(value, offset).over(window) for offset in (1, 5, -2))
    assert_rows_equal(result, df.filter(predicate).select("*", *offset_cols).collect())


@pytest.mark.parametrize("place", ["id", "id div 30000", "0", "NULL"])
def test_skewed_key_is_split_across_partitions(spark, place):
    df = spark.range(90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"CAST({place} AS BIGINT) AS place"
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        result = SlicedWindow(["key"], ["place"], df).apply(
            df, count=running_sum(F.lit(1))
        )
        partition_stats = (
            result.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("count"))
            .collect()
        )
    assert max(rank for _, _, rank in partition_stats) == 30_000
    assert max(size for _, size, _ in partition_stats) < 9_000


def test_slice_boundaries_from_unrelated_data_do_not_change_results(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id AS place")
    unrelated_df = spark.range(1000).selectExpr("0L AS key", "id - 950 AS place")
    result = SlicedWindow(["key"], ["place"], unrelated_df).apply(
        df, count=running_sum(F.lit(1))
    )
    assert_rows_equal(result, [(n % 2, n, n // 2 + 1) for n in range(100)])


def test_read_at_returns_running_total_in_empty_slices(spark):
    probe_df = spark.range(1000).selectExpr("id AS place")
    df = make_df(spark, [(100, 1), (900, 10)], "place BIGINT, value BIGINT")
    result = SlicedWindow([], ["place"], probe_df).read_at(
        probe_df, df, total=running_sum("value")
    )
    assert_rows_equal(result, [(n, (n >= 100) + 10 * (n >= 900)) for n in range(1000)])


@pytest.mark.parametrize(("n", "last_n"), [(1, [5, 0, 2, 9]), (2, [5, 5, 2, 11])])
def test_rolling_window_frame_includes_null_rows(spark, n, last_n):
    rows = [(1, 0, 5), (1, 1, None), (1, 2, 2), (1, 3, 9)]
    df = make_df(spark, rows, "key INT, place INT, value BIGINT")
    result = add_rolling_metrics(df, ["key"], ["place"], "value", n).drop(
        "key", "value"
    )
    assert_rows_equal(
        result, zip(range(4), [5, 5, 7, 16], last_n, [None, None, None, 7])
    )


def test_median_of_even_odd_tied_and_huge_values(spark):
    groups = {
        "even": [4, 1, 2, 9],
        "odd": [-3, None, 5, 0],
        "tied": [1, 1, 1, 8],
        "huge": [2**62] * 2,
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    result = exact_median(
        make_df(spark, rows, "key STRING, value BIGINT"), ["key"], "value"
    )
    assert_rows_equal(
        result,
        [("even", 4, 3.0), ("odd", 3, 0.0), ("tied", 4, 1.0), ("huge", 2, 2.0**62)],
    )


def test_equal_values_get_equal_quantile_scores(spark):
    df = make_df(spark, list(enumerate([1, 1, 1, 1, 1, 2, 3, 9])), "id INT, value INT")
    measures = {"rising": F.col("value"), "falling": -F.col("id")}
    result = quantile_scores(df, "id", measures, bands=4).drop("value")
    assert_rows_equal(
        result, zip(range(8), [1, 1, 1, 1, 1, 3, 4, 4], [4, 4, 3, 3, 2, 2, 1, 1])
    )
