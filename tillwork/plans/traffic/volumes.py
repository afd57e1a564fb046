"""Traffic volume and late-arrival metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.functions.times import MICROSECOND, to_day, epoch_micros, interval_literal
from tillwork.operators.slices import SlicedWindow, running_max
from tillwork.operators.subtotals import cube_levels, subtotals
from tillwork.operators.windows import sliding_distinct, time_windows
from tillwork.sources.feeds import deduplicate_events, is_event_type
from tillwork.sources.tables import load


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count application log rows per event type and hour.

    Duplicates are counted, rows with a null timestamp are excluded, and empty hours are omitted.
    """
    events = load(spark, data_dir, "events")
    measures = {"event_count": F.count("*")}
    return time_windows(events, "ts", ["event_type"], measures, timedelta(hours=1))


def sliding_active_devices(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Count events and exact distinct devices per channel over windows that slide by one day.

    By default this gives rolling weekly active devices. The first and last windows extend beyond
    the date range of the data.
    """
    events = load(spark, data_dir, "shop_events").filter(F.col("event_ts").isNotNull())
    daily_counts = (
        deduplicate_events(events, "channel", to_day("event_ts").alias("day"))
        .groupBy("channel", "day")
        .count()
        .withColumn("day", F.col("day").cast("timestamp_ntz"))
    )
    size = timedelta(days=days)
    slide = timedelta(days=1)
    event_counts = time_windows(
        daily_counts, "day", ["channel"], {"events": F.sum("count")}, size, slide
    )
    device_counts = sliding_distinct(events, "event_ts", ["channel"], "device_id", days)
    return (
        event_counts.unionByName(device_counts, allowMissingColumns=True)
        .groupBy("window_start", "window_end", "channel")
        .agg(
            F.sum("events").alias("event_count"),
            sum_or_zero("distinct_count").alias("device_count"),
        )
    )


def event_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of event counts, exact distinct accounts and value by channel, type and segment.

    `group_level` is a bitmask of rolled-up dimensions: channel = 4, event type = 2, segment = 1.
    """
    events = load(spark, data_dir, "shop_events")
    per_account = (
        deduplicate_events(events, "account_id", "channel", "event_type", "value_cents")
        .groupBy("account_id", "channel", "event_type")
        .agg(F.count("*").alias("events"), F.sum("value_cents").alias("cents"))
    )
    segments = load(spark, data_dir, "accounts").select("account_id", "segment")
    return subtotals(
        per_account.join(segments, "account_id", "left"),
        cube_levels(["channel", "event_type", "segment"]),
        {
            "event_count": F.sum("events"),
            "account_count": F.count_distinct("account_id"),
            "total_cents": sum_or_zero("cents"),
        },
    )


def late_event_audit(
    spark: SparkSession,
    data_dir: str,
    allowances: Sequence[int] = (1, 10, 60, 120, 1440),
) -> DataFrame:
    """Count the events a stream would drop per channel for each allowed lateness, in minutes.

    An event is late if it lags the maximum event time received strictly before it by more than
    the allowance. Events with a null timestamp or one after their arrival time are excluded.
    """
    events = load(spark, data_dir, "shop_events").filter(
        F.col("event_ts") <= F.col("received_ts")
    )
    # Order simultaneous arrivals by event time so they cannot mark each other as late.
    arrival_order = ["received_ts", "event_ts"]
    lags = (
        SlicedWindow([], arrival_order, like=events)
        .apply(
            deduplicate_events(events, "channel", *arrival_order),
            front=running_max("event_ts"),
        )
        .select("channel", (F.col("front") - F.col("event_ts")).alias("lag"))
    )
    lateness_metrics = [
        F.struct(
            F.lit(minutes).alias("allowance_minutes"),
            F.count("*").alias("event_count"),
            F.count_if(
                F.col("lag") > interval_literal(timedelta(minutes=minutes))
            ).alias("late_count"),
        )
        for minutes in allowances
    ]
    per_channel = lags.groupBy("channel").agg(
        F.array(*lateness_metrics).alias("outcomes")
    )
    return per_channel.select("channel", F.inline("outcomes"))


def hourly_error_rates(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    min_z: float = 3.0,
    min_errors: int = 5,
) -> DataFrame:
    """Compare each channel's hourly errors with its baseline rate and flag spikes.

    The baseline covers the preceding `days`, with add-one (Laplace) smoothing so that it is never
    0 or 1. `z_score` is the excess error count in binomial standard deviations.
    Both are null when the lookback window has no traffic.
    """
    events = load(spark, data_dir, "shop_events")
    events = deduplicate_events(
        events, "channel", "event_ts", is_event_type("error").alias("is_error")
    )
    measures = {"event_count": F.count("*"), "error_count": F.count_if("is_error")}
    hourly_counts = time_windows(
        events, "event_ts", ["channel"], measures, timedelta(hours=1)
    )

    # Each window partition holds at most one row per calendar hour.
    lookback_window = (
        Window.partitionBy("channel")
        .orderBy(epoch_micros(F.col("window_start")))
        .rangeBetween(-(timedelta(days=days) // MICROSECOND), -1)
    )
    baseline_rate = (F.sum("error_count").over(lookback_window) + 1) / (
        F.sum("event_count").over(lookback_window) + 2
    )
    expected_errors = F.col("event_count") * F.col("usual_rate")
    z_score = (F.col("error_count") - expected_errors) / F.sqrt(
        expected_errors * (1 - F.col("usual_rate"))
    )
    is_spike = (F.col("z_score") >= min_z) & (F.col("error_count") >= min_errors)
    return (
        hourly_counts.drop("window_end")
        .withColumn("usual_rate", baseline_rate)
        .withColumn("z_score", z_score)
        .withColumn("is_spike", is_spike.eqNullSafe(True))
    )
