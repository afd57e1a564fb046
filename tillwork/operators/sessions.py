"""Sessionization: splitting each key's events wherever inactivity exceeds a given gap.

Events are pre-aggregated into time buckets (cells) one gap wide. A session cannot break inside a
cell, so sessions can be derived from the cells alone. Even a hot key has at most one cell per gap
interval, about 17,500 a year at 30 minutes, and only these are shuffled to a single task.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.times import floor_time, interval_literal
from tillwork.operators.asof import asof_join


def sessionize(
    df: DataFrame, by: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return each session's `session_start`, `session_end` (last event + `gap`) and `event_count`.

    Events exactly `gap` apart share a session. Events with a null timestamp are excluded.
    """
    cells = _aggregate_session_cells(df, by, time_col, gap, {"_rows": F.count("*")})
    return cells.groupBy(*by, "session_start").agg(
        (F.max("_last") + interval_literal(gap)).alias("session_end"),
        F.sum("_rows").alias("event_count"),
    )


def compute_funnel(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    gap: timedelta,
    steps: Mapping[str, Column],
) -> DataFrame:
    """Return one row per session with `session_start` and whether each of three steps was reached.

    A step is reached by an event that meets its condition at or after the earliest event to reach
    the previous step. Events with a null key or timestamp are excluded.
    """
    (first, is_first), (middle, is_middle), (last, is_last) = steps.items()
    df = df.dropna(subset=[*by, time_col])
    event_ts = F.col(time_col)
    step_times = {
        "_entered": F.min(F.when(is_first, event_ts)),
        "_advanced": F.max(F.when(is_middle, event_ts)),
        "_ended": F.max(F.when(is_last, event_ts)),
    }
    sessions = (
        _aggregate_session_cells(df, by, time_col, gap, step_times)
        .groupBy(*by, "session_start")
        .agg(
            F.min("_entered").alias("_entered"),
            F.max("_advanced").alias("_advanced"),
            F.max("_ended").alias(time_col),
        )
    )
    # The last step is reached if its latest event follows a middle event that follows funnel entry.
    middle_events = df.filter(is_middle).select(*by, time_col)
    joined = asof_join(
        sessions, middle_events, by, time_col, into="_middle", like=middle_events
    )
    return joined.select(
        *by,
        "session_start",
        F.col("_entered").isNotNull().alias(first),
        (F.col("_advanced") >= F.col("_entered")).eqNullSafe(True).alias(middle),
        (F.col("_middle")[time_col] >= F.col("_entered")).eqNullSafe(True).alias(last),
    )


def _aggregate_session_cells(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key and cell, with `measures` and the start time of its session."""
    cells = (
        df.withColumn("_cell", floor_time(F.col(time_col), gap))
        .groupBy(*by, "_cell")
        .agg(
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    window = Window.partitionBy(*by).orderBy("_cell")
    within_gap = F.col("_first") <= F.lag("_last").over(window) + interval_literal(gap)
    with_starts = cells.withColumn(
        "_opens", F.when(within_gap, None).otherwise(F.col("_first"))
    )
    return with_starts.withColumn("session_start", F.max("_opens").over(window))
