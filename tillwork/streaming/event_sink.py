"""Stream the event log into a table with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import to_day, timestamp_ntz_literal
from tillwork.operators.lookup import lookup
from tillwork.sources.scratch import create_scratch_folder
from tillwork.sources.stored import Batch
from tillwork.sources.tables import load
from tillwork.streaming.job import StreamJob

SINK_SCHEMA = """
    event_id BIGINT, received_day DATE, event_ts TIMESTAMP_NTZ, event_type STRING,
    account_id BIGINT, product_id BIGINT, sales_region STRING, category_id BIGINT,
    received_ts TIMESTAMP_NTZ"""


class EventSink(StreamJob):
    """Appends deduplicated events, enriched with account region and product category.

    There is no watermark, so late events are never dropped. Duplicates share the same
    `received_ts`, so each batch is deduplicated only against stored rows in its own time range.
    """

    feed = "shop_events"
    columns = (
        "event_id",
        "event_ts",
        "received_ts",
        "event_type",
        "account_id",
        "product_id",
    )
    needs_order = False
    can_start_over = True

    def __init__(self, spark: SparkSession, store: str, data_dir: str):
        super().__init__(spark, store, data_dir)
        self.table = self.own_table("events", SINK_SCHEMA, "received_day")

    def result(self) -> DataFrame:
        return self.table.read().drop("received_ts")

    def absorb(self, events: DataFrame, batch: Batch) -> None:
        events = events.withColumn("received_day", to_day("received_ts"))
        days = (
            events.groupBy("received_day")
            .agg(F.min("received_ts").alias("since"))
            .collect()
        )
        if not days:
            return
        existing = self.table.read({str(day.received_day) for day in days})
        existing = existing.filter(
            F.col("received_ts")
            >= timestamp_ntz_literal(min(day.since for day in days))
        )
        new_events = events.distinct().join(existing, "event_id", "left_anti")
        new_events = lookup(
            new_events, load(self.spark, self.data_dir, "accounts"), "account_id"
        )
        new_events = lookup(
            new_events, load(self.spark, self.data_dir, "products"), "product_id"
        )
        self.table.append(new_events, batch)


def stream_event_sink(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the event log into daily partitions exactly once, adding region and category.

    Replays the stored feed through `EventSink`, which never drops late events.
    """
    store = store or create_scratch_folder(spark, "event-sink")
    return EventSink(spark, store, data_dir).replay()
