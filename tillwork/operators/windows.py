"""Tumbling and sliding time window aggregations for batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.times import to_day, format_duration


def time_windows(
    df: DataFrame,
    time_col: str,
    by: Sequence[str],
    measures: Mapping[str, Column],
    size: timedelta,
    slide: timedelta | None = None,
) -> DataFrame:
    """Return one row per non-empty window and group, with `window_start` and `window_end`.

    Windows are half-open and aligned to the epoch. One starts every `slide`, which defaults to
    `size` (tumbling windows). Rows with a null timestamp are excluded. For streams, set a
    watermark on `time_col` first so that Spark can evict the state of closed windows.
    """
    window = F.window(time_col, format_duration(size), format_duration(slide or size))
    totals = df.groupBy(window, *by).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return totals.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *by,
        *measures,
    )


def sliding_distinct(
    df: DataFrame, time_col: str, by: Sequence[str], value_col: str, days: int
) -> DataFrame:
    """Return the exact `distinct_count` of non-null values in `days`-day windows that slide daily.

    Exploding each value into all its windows would multiply the shuffle size by `days`. Instead
    each day a value occurs counts only in the windows that exclude its previous occurrence, so
    only counts are exploded. Each value is deduplicated to one row per calendar day. Batch only.
    """
    occurrences = df.dropna(subset=[time_col, value_col]).select(
        *by, value_col, to_day(time_col).alias("_day")
    )
    previous_day = F.lag("_day").over(
        Window.partitionBy(*by, value_col).orderBy("_day")
    )
    earliest_start = F.greatest(
        F.date_add(previous_day, 1), F.date_sub("_day", days - 1)
    )
    return (
        occurrences.distinct()
        .withColumn("_earliest", earliest_start)
        .groupBy(*by, "_earliest", "_day")
        .count()
        .withColumn("_start", F.explode(F.sequence("_earliest", "_day")))
        .groupBy(
            F.col("_start").cast("timestamp_ntz").alias("window_start"),
            F.date_add("_start", days).cast("timestamp_ntz").alias("window_end"),
            *by,
        )
        .agg(F.sum("count").alias("distinct_count"))
    )
