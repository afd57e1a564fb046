"""Streaming alerts for abandoned carts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import timestamp_ntz_literal
from tillwork.operators.intervals import interval_anti_join
from tillwork.sources.feeds import is_event_type
from tillwork.sources.scratch import create_scratch_folder
from tillwork.sources.stored import Batch
from tillwork.streaming.job import StreamJob
from tillwork.streaming.timeliness import MAX_DELAY, is_on_time

ABANDONMENT_TIMEOUT = timedelta(hours=1)
ALERT_SCHEMA = """
    cart_id BIGINT, cart_ts TIMESTAMP_NTZ, device_id BIGINT, product_id BIGINT,
    value_cents BIGINT"""
RECENT_SCHEMA = """
    event_id BIGINT, event_ts TIMESTAMP_NTZ, device_id BIGINT, product_id BIGINT,
    value_cents BIGINT, event_type STRING"""


class AbandonedCarts(StreamJob):
    """Appends an alert for a cart once no purchase for its device and product can still match it.

    A state table retains carts and purchases for three hours: a one-hour abandonment timeout plus
    two hours of allowed lateness. A stream-stream outer join would instead pair every cart with
    every purchase for a hot (device, product) key in a single task.
    """

    feed = "shop_events"
    columns = (
        "event_id",
        "event_ts",
        "received_ts",
        "event_type",
        "device_id",
        "product_id",
        "value_cents",
    )

    def __init__(self, spark: SparkSession, store: str, data_dir: str):
        super().__init__(spark, store, data_dir)
        self.alerts = self.own_table("alerts", ALERT_SCHEMA)
        self.recent = self.own_table("recent_events", RECENT_SCHEMA)

    def result(self) -> DataFrame:
        return self.alerts.read().unionByName(self.waiting())

    def waiting(self) -> DataFrame:
        """Return pending carts, which are unmatched so far but could still match a purchase."""
        return _find_abandoned_carts(self.recent.read())

    def absorb(self, events: DataFrame, batch: Batch) -> None:
        max_received_ts = events.agg(F.max("received_ts")).first()[0]
        if max_received_ts is None:
            return
        cutoff_ts = timestamp_ntz_literal(
            max_received_ts - MAX_DELAY - ABANDONMENT_TIMEOUT
        )
        new_events = events.filter(is_on_time() & is_event_type("cart", "purchase"))
        new_events = new_events.dropna(subset=["device_id", "product_id"]).select(
            *self.recent.columns
        )
        all_events = new_events.union(self.recent.read())
        # Write alerts first so a retry after a failure between the writes still sees the old state.
        self.alerts.append(
            _find_abandoned_carts(all_events).filter(F.col("cart_ts") <= cutoff_ts),
            batch,
        )
        self.recent.replace(
            all_events.filter(F.col("event_ts") > cutoff_ts).distinct(), batch
        )


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return streamed carts with no purchase in the following hour, including pending carts.

    Used to trigger reminders. Replays the stored feed through `AbandonedCarts`, which only
    processes events that arrived within two hours.
    """
    store = store or create_scratch_folder(spark, "abandoned-carts")
    return AbandonedCarts(spark, store, data_dir).replay()


def _find_abandoned_carts(events: DataFrame) -> DataFrame:
    carts = events.filter(is_event_type("cart")).drop("event_type").distinct()
    purchases = events.filter(is_event_type("purchase"))
    unmatched_carts = interval_anti_join(
        carts, purchases, ["device_id", "product_id"], "event_ts", ABANDONMENT_TIMEOUT
    )
    return unmatched_carts.withColumnsRenamed(
        {"event_id": "cart_id", "event_ts": "cart_ts"}
    )
