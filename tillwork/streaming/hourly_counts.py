"""Hourly event counts over a stream with late and duplicate events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import month_start
from tillwork.operators.windows import time_windows
from tillwork.sources.scratch import cached, create_scratch_folder
from tillwork.sources.stored import Batch
from tillwork.sources.tables import SCHEMAS
from tillwork.streaming.job import StreamJob
from tillwork.streaming.recent import arrivals
from tillwork.streaming.timeliness import MAX_DELAY, is_on_time, get_rejected_events

COUNTS_SCHEMA = """
    window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, event_type STRING, event_count BIGINT,
    month DATE"""


class HourlyCounts(StreamJob):
    """Maintains a table of counts per hour and event type, and a table of rejected events.

    Each batch's events are added to the stored counts, so the table is up to date after every
    batch and never waits for a window to close.
    """

    feed = "shop_events"

    def __init__(self, spark: SparkSession, store: str, data_dir: str):
        super().__init__(spark, store, data_dir)
        self.table = self.own_table("hourly_counts", COUNTS_SCHEMA, "month")
        self.not_taken = self.own_table(
            "set_aside", f"{SCHEMAS[self.feed]}, reason STRING"
        )
        self.recent = self.own_table(
            "recent_events", "event_id BIGINT, received_ts TIMESTAMP_NTZ"
        )

    def absorb(self, events: DataFrame, batch: Batch) -> None:
        with arrivals(self.recent, MAX_DELAY, events, batch) as incoming:
            on_time = incoming.new("event_ts", "received_ts", "event_type").filter(
                is_on_time()
            )
            measures = {"event_count": F.count("*")}
            counts = time_windows(
                on_time, "event_ts", ["event_type"], measures, timedelta(hours=1)
            )
            with cached(
                counts.withColumn("month", month_start("window_start"))
            ) as updates:
                self.table.merge(updates, _added_up, batch)
            stale = incoming.stale().withColumn("reason", F.lit("out_of_order"))
            self.not_taken.append(
                get_rejected_events(incoming.new()).union(stale), batch
            )

    def result(self) -> DataFrame:
        return self.table.read().drop("month")

    def set_aside(self) -> DataFrame:
        """Return the rejected events as received, with a `reason` column."""
        return self.not_taken.read()


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count streamed events per hour and type, quarantining late events and invalid timestamps.

    Replays the stored feed through `HourlyCounts`, which accepts only events that arrived within
    two hours. Windows still open at the end of the stream are included.
    """
    store = store or create_scratch_folder(spark, "hourly-counts")
    return HourlyCounts(spark, store, data_dir).replay()


def _added_up(stored: DataFrame, additions: DataFrame) -> DataFrame:
    grouped = stored.unionByName(additions).groupBy(*stored.drop("event_count").columns)
    return grouped.agg(F.sum("event_count").alias("event_count"))
