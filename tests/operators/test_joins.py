"""Test temporal joins against nested-loop implementations, and lookups with a skewed join key."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_executed_plan, make_df
from tillwork.operators.asof import asof_join
from tillwork.operators.intervals import (
    LANE_ROWS_CONF_KEY,
    interval_join,
    interval_anti_join,
    range_join,
)
from tillwork.operators.lookup import lookup
from tillwork.operators.periods import Periods
from tillwork.session import configured

pytestmark = pytest.mark.usefixtures("as_if_large")
HOUR = timedelta(hours=1)


def _generate_timestamped_rows(seed):
    """Generate (id, key, time) rows around the Unix epoch, many exactly 30 minutes apart."""
    rng = random.Random(seed)

    def generate_timestamp():
        offset = timedelta(
            minutes=30 * rng.randrange(-9, 9), microseconds=rng.choice([0, 1, -1])
        )
        return None if rng.random() < 0.1 else datetime(1970, 1, 1) + offset

    return [
        (row_id, rng.choice([1, 1, 2, 3, None]), generate_timestamp())
        for row_id in range(150)
    ]


def _pairwise_time_diffs(left, right):
    return [
        (a, b, b[2] - a[2])
        for a in left
        for b in right
        if a[1] == b[1] and None not in (*a[:3], *b[:3])
    ]


@pytest.mark.parametrize("within", [None, HOUR, timedelta(0)])
def test_asof_join(spark, within):
    left = _generate_timestamped_rows(1)
    right = _generate_timestamped_rows(2)
    schema = "id INT, key INT, time TIMESTAMP_NTZ"
    input_dfs = make_df(spark, left, schema), make_df(spark, right + right[:9], schema)
    result = asof_join(*input_dfs, ["key"], "time", "id", within=within)

    def find_match_id(row):
        candidates = [
            (-gap, -other[0])
            for _, other, gap in _pairwise_time_diffs([row], right)
            if gap <= timedelta(0)
        ]
        in_tolerance = [
            candidate
            for candidate in candidates
            if within is None or candidate[0] <= within
        ]
        return -min(in_tolerance)[1] if in_tolerance else None

    assert_rows_equal(
        result.select("id", "match.id"), [(row[0], find_match_id(row)) for row in left]
    )


@pytest.mark.parametrize(
    ("lower", "upper", "lane_rows"), [(0, 1, 99), (-1.5, 0.5, 2), (1, 1.7, 1)]
)
def test_interval_join(spark, lower, upper, lane_rows):
    left, right, lower, upper = (
        _generate_timestamped_rows(1),
        _generate_timestamped_rows(2),
        lower * HOUR,
        upper * HOUR,
    )
    input_dfs = (
        make_df(spark, left, "a INT, key INT, a_time TIMESTAMP_NTZ"),
        make_df(spark, right, "b INT, key INT, b_time TIMESTAMP_NTZ"),
    )
    with configured(spark, {LANE_ROWS_CONF_KEY: str(lane_rows)}):
        result = interval_join(*input_dfs, ["key"], "a_time", "b_time", lower, upper)
    expected = [
        (a[0], b[0])
        for a, b, gap in _pairwise_time_diffs(left, right)
        if lower <= gap < upper
    ]
    assert_rows_equal(result.select("a", "b"), expected)


def test_interval_join_rejects_empty_interval(spark):
    with pytest.raises(ValueError, match="upper bound"):
        interval_join(spark.range(1), spark.range(1), ["id"], "a", "b", HOUR, HOUR)


def test_interval_anti_join(spark):
    left = _generate_timestamped_rows(1)
    right = _generate_timestamped_rows(2)[:30]
    schema = "id INT, key INT, time TIMESTAMP_NTZ"
    input_dfs = make_df(spark, left, schema), make_df(spark, right, schema)
    matched_rows = {
        a
        for a, _, gap in _pairwise_time_diffs(left, right)
        if timedelta(0) <= gap < HOUR
    }
    expected = [row for row in left if row[2] and row not in matched_rows]
    assert_rows_equal(interval_anti_join(*input_dfs, ["key"], "time", HOUR), expected)


def test_range_join_handles_empty_to_very_long_ranges(spark):
    points = _generate_timestamped_rows(1)
    ranges = [
        (
            range_id,
            key,
            start,
            start and start + timedelta(microseconds=10 ** (range_id % 18) - 2),
        )
        for range_id, key, start in _generate_timestamped_rows(2)
    ]
    input_dfs = (
        make_df(spark, points, "a INT, key INT, time TIMESTAMP_NTZ"),
        make_df(
            spark, ranges, "b INT, key INT, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ"
        ),
    )
    expected = [
        (a[0], b[0])
        for a, b, _ in _pairwise_time_diffs(points, ranges)
        if b[2] <= a[2] < b[3]
    ]
    assert_rows_equal(
        range_join(*input_dfs, ["key"], "time", "start", "end").select("a", "b"),
        expected,
    )


def test_period_totals_and_distinct_counts_match_brute_force(spark):
    points = [(*row, row[0] % 20 or None) for row in _generate_timestamped_rows(1)]
    period_rows = [
        (*row, other[2])
        for row, other in zip(
            _generate_timestamped_rows(2), _generate_timestamped_rows(3)
        )
    ]
    periods_df = make_df(
        spark,
        period_rows,
        "period INT, key INT, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ",
    )
    points_df = make_df(
        spark, points, "id INT, key INT, time TIMESTAMP_NTZ, visitor INT"
    )
    periods = Periods(periods_df, ["period"], ["key"], "start", "end")
    sums = {"total": F.col("id")}

    def build_expected_row(period):
        end = period[3] or datetime.max
        in_period = [
            row
            for row, _, _ in _pairwise_time_diffs(points, [period])
            if period[2] <= row[2] < end
        ]
        return (
            period[0],
            sum(row[0] for row in in_period),
            len({row[3] for row in in_period} - {None}),
        )

    assert_rows_equal(
        periods.totals_with_distinct(points_df, "time", sums, "visitor"),
        map(build_expected_row, period_rows),
    )
    assert_rows_equal(
        periods.totals(points_df, "time", sums),
        [build_expected_row(period)[:2] for period in period_rows],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations(spark, how):
    facts_df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = (
        spark.range(30_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, settings):
        joined_df = lookup(facts_df, lookup_df, "key", how=how)
        assert "skew=true" in get_executed_plan(joined_df.groupBy("key").sum())


def test_lookup_matches_int_and_bigint_join_keys(spark):
    facts_df = make_df(spark, [(1,), (2,), (None,)], "key INT")
    lookup_df = make_df(
        spark, [(1, "one"), (2**40, "wide"), (None, "none")], "key BIGINT, name STRING"
    )
    assert_rows_equal(
        lookup(facts_df, lookup_df, "key"), [(1, "one"), (2, None), (None, None)]
    )
