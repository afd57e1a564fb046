"""Example-based tests for ranking, subtotals, diffs, validation rules, windows, sessions and CDC."""

from datetime import timedelta

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, timestamp_at, get_executed_plan, make_df
from tillwork.operators.changes import get_latest_records, build_scd2_history
from tillwork.operators.diff import diff
from tillwork.operators.ranking import top_k
from tillwork.operators.rules import flag_rows
from tillwork.operators.sessions import compute_funnel, sessionize
from tillwork.operators.subtotals import cube_levels, subtotals
from tillwork.operators.windows import sliding_distinct, time_windows

GAP = timedelta(minutes=30)


def test_top_k_applies_group_limit_before_shuffle(spark):
    result = top_k(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 2
    )
    assert_rows_equal(result, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(result)


def test_top_k_with_large_k(spark):
    df = spark.range(9000, numPartitions=2).selectExpr("id % 2 AS key", "id")
    expected = [(n % 2, n, n // 2 + 1) for n in range(3000)]
    assert_rows_equal(top_k(df, ["key"], [F.asc("id")], 1500), expected)


def test_subtotals_distinguish_grouping_nulls_from_data_nulls(spark):
    df = make_df(spark, [("x", None), (None, None)], "a STRING, b STRING")
    result = subtotals(df, cube_levels(["a", "b"]), {"rows": F.count("*")})
    grouped_by_a = [(level, a, None, 1) for level in (0, 1) for a in ("x", None)]
    assert_rows_equal(result, [*grouped_by_a, (2, None, None, 2), (3, None, None, 2)])


def test_diff_counts_duplicates_and_is_null_safe(spark):
    old_df = make_df(spark, [(None,), (None,), (None,), (1,)], "value INT")
    new_df = make_df(spark, [(None,), (2,), (2,)], "value INT")
    common = [(None, "kept", 1), (1, "removed", 1)]
    assert_rows_equal(
        diff(old_df, new_df), [*common, (None, "removed", 2), (2, "added", 2)]
    )
    assert_rows_equal(diff(old_df, new_df, as_sets=True), [*common, (2, "added", 1)])


def test_null_fails_validation_rules(spark):
    df = make_df(spark, [(5,), (50,), (None,)], "value INT")
    result = flag_rows(
        df, {"small": F.col("value") < 10, "positive": F.col("value") > 0}
    )
    assert_rows_equal(
        result, [(5, "", 0), (50, "small", 1), (None, "positive,small", 2)]
    )


def test_time_windows_include_start_and_exclude_end(spark):
    df = make_df(
        spark,
        [(timestamp_at(30, -1),), (timestamp_at(30),), (None,)],
        "time TIMESTAMP_NTZ",
    )
    result = time_windows(df, "time", [], {"rows": F.count("*")}, 2 * GAP, GAP)
    assert_rows_equal(
        result,
        [
            (timestamp_at(-30), timestamp_at(30), 1),
            (timestamp_at(0), timestamp_at(60), 2),
            (timestamp_at(30), timestamp_at(90), 1),
        ],
    )


def test_sliding_distinct_counts_each_value_once_per_window(spark):
    visits = [("a", 0), ("a", 0), ("a", 1), ("a", 6), ("b", 1), (None, 20)]
    df = make_df(
        spark,
        [(visitor, timestamp_at(1440 * day)) for visitor, day in visits],
        "v STRING, t TIMESTAMP_NTZ",
    )
    counts = {-2: 1, -1: 2, 0: 2, 1: 2, 4: 1, 5: 1, 6: 1}
    expected = [
        (timestamp_at(1440 * day), timestamp_at(1440 * (day + 3)), count)
        for day, count in counts.items()
    ]
    assert_rows_equal(sliding_distinct(df, "t", [], "v", days=3), expected)


def test_inactivity_equal_to_gap_does_not_split_session(spark):
    times = [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(30),
        timestamp_at(60),
        timestamp_at(90, 1),
        None,
    ]
    df = make_df(spark, [(1, time) for time in times], "key INT, time TIMESTAMP_NTZ")
    expected = [
        (1, timestamp_at(0), timestamp_at(90), 4),
        (1, timestamp_at(90, 1), timestamp_at(120, 1), 1),
    ]
    assert_rows_equal(sessionize(df, ["key"], "time", GAP), expected)


def test_funnel_steps_must_come_in_order(spark):
    cases = {
        "tied": ("a0 b0 c0", 3),
        "spread out": ("b0 a25 x50 b75 x100 c125", 3),
        "last too early": ("a0 c1 b2", 2),
        "middle too early": ("b0 a1 c2", 1),
        "never entered": ("b0 c1", 0),
    }
    rows = [
        (key, event[0], timestamp_at(int(event[1:])))
        for key, (events, _) in cases.items()
        for event in events.split()
    ]
    events_df = make_df(spark, rows, "key STRING, step STRING, time TIMESTAMP_NTZ")
    result = compute_funnel(
        events_df, ["key"], "time", GAP, {name: F.col("step") == name for name in "abc"}
    )
    assert_rows_equal(
        result,
        [(key, timestamp_at(0), n > 0, n > 1, n > 2) for key, (_, n) in cases.items()],
    )


def test_get_latest_records_preserves_nulls(spark):
    changes_df = make_df(
        spark, [(1, 1, "a"), (1, 2, None), (1, 2, None)], "key INT, n INT, v STRING"
    )
    assert_rows_equal(get_latest_records(changes_df, ["key"], "n"), [(1, 2, None)])


def test_scd2_history_handles_deletes_and_noop_updates(spark):
    states = ["gone", None, None, "a", "gone", "gone", "a"]
    rows = [(1, seq, timestamp_at(seq), state) for seq, state in enumerate(states)]
    changes_df = make_df(
        spark, rows, "key INT, n INT, time TIMESTAMP_NTZ, state STRING"
    )
    result = build_scd2_history(
        changes_df, ["key"], "n", "time", ["state"], F.col("state").eqNullSafe("gone")
    )
    expected = [
        (1, 1, 1, None, timestamp_at(1), timestamp_at(3), False),
        (1, 2, 3, "a", timestamp_at(3), timestamp_at(4), False),
        (1, 3, 6, "a", timestamp_at(6), None, True),
    ]
    assert_rows_equal(result, expected)
