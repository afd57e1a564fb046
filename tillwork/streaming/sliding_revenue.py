"""Revenue per region over a one-hour sliding window, from a stream of purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.functions.times import floor_time, month_start
from tillwork.operators.windows import time_windows
from tillwork.sources.feeds import is_event_type
from tillwork.sources.scratch import cached, create_scratch_folder
from tillwork.sources.stored import Batch
from tillwork.sources.tables import load
from tillwork.streaming.job import StreamJob
from tillwork.streaming.recent import arrivals
from tillwork.streaming.timeliness import MAX_DELAY, is_on_time

WINDOW_DURATION = timedelta(hours=1)
SLIDE_DURATION = timedelta(minutes=15)
MEASURES = ("purchase_count", "revenue_cents")
REVENUE_SCHEMA = """
    window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, sales_region STRING,
    purchase_count BIGINT, revenue_cents BIGINT, month DATE"""


class SlidingRevenue(StreamJob):
    """Maintains a table of purchase counts and revenue per region and sliding window.

    Each batch's purchases are added to the stored totals. They are pre-aggregated by account and
    15-minute interval before the region lookup, so a hot account cannot skew the join.
    """

    feed = "shop_events"
    columns = (
        "event_id",
        "event_ts",
        "received_ts",
        "event_type",
        "account_id",
        "value_cents",
    )

    def __init__(self, spark: SparkSession, store: str, data_dir: str):
        super().__init__(spark, store, data_dir)
        self.table = self.own_table("sliding_revenue", REVENUE_SCHEMA, "month")
        self.recent = self.own_table(
            "recent_events", "event_id BIGINT, received_ts TIMESTAMP_NTZ"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_event_type("purchase") & is_on_time())

    def absorb(self, purchases: DataFrame, batch: Batch) -> None:
        with arrivals(self.recent, MAX_DELAY, purchases, batch) as incoming:
            batch_totals = self._windows(
                incoming.new("event_ts", "account_id", "value_cents")
            )
            with cached(
                batch_totals.withColumn("month", month_start("window_start"))
            ) as updates:
                self.table.merge(updates, _added_up, batch)

    def result(self) -> DataFrame:
        return self.table.read().drop("month")

    def _windows(self, purchases: DataFrame) -> DataFrame:
        accounts = load(self.spark, self.data_dir, "accounts")
        buyers = accounts.join(
            purchases.select("account_id").distinct(), "account_id", "left_semi"
        )
        interval_totals = (
            purchases.withColumn(
                "quarter", floor_time(F.col("event_ts"), SLIDE_DURATION)
            )
            .groupBy("account_id", "quarter")
            .agg(
                F.count("*").alias("purchase_count"),
                F.sum("value_cents").alias("revenue_cents"),
            )
            .join(buyers, "account_id", "left")
        )
        measures = {name: sum_or_zero(name) for name in MEASURES}
        return time_windows(
            interval_totals,
            "quarter",
            ["sales_region"],
            measures,
            WINDOW_DURATION,
            SLIDE_DURATION,
        )


def stream_sliding_revenue(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute revenue per region from a stream, in one-hour windows sliding every 15 minutes.

    Replays the stored feed through `SlidingRevenue`, which accepts only purchases that arrived
    within two hours. Purchases from unknown accounts are grouped under a null region.
    """
    store = store or create_scratch_folder(spark, "sliding-revenue")
    return SlidingRevenue(spark, store, data_dir).replay()


def _added_up(stored: DataFrame, additions: DataFrame) -> DataFrame:
    keys = [name for name in stored.columns if name not in MEASURES]
    combined = stored.unionByName(additions)
    return combined.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))
