"""Streaming interval join of clicks and errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.plans.traffic.journeys import ERROR_WINDOW, pair_clicks_with_errors
from tillwork.sources.feeds import is_event_type
from tillwork.sources.scratch import cached, create_scratch_folder
from tillwork.sources.stored import Batch
from tillwork.streaming.job import StreamJob
from tillwork.streaming.recent import arrivals
from tillwork.streaming.timeliness import MAX_DELAY, is_on_time

PAIR_SCHEMA = "click_id BIGINT, error_id BIGINT, device_id BIGINT, gap_us BIGINT"
RECENT_SCHEMA = """
    event_id BIGINT, event_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ, event_type STRING,
    device_id BIGINT"""


class ClickErrors(StreamJob):
    """Joins clicks to errors on the same device in the following hour and appends the pairs.

    Either side may arrive first, so both are kept in deduplicated state for three hours: a one-hour
    join window plus two hours of allowed lateness. A stream-stream join would process a hot device
    in one task, whereas here each batch splits each (device, hour) key across tasks as needed.
    """

    feed = "shop_events"
    columns = ("event_id", "event_ts", "received_ts", "event_type", "device_id")

    def __init__(self, spark: SparkSession, store: str, data_dir: str):
        super().__init__(spark, store, data_dir)
        self.pairs = self.own_table("pairs", PAIR_SCHEMA)
        self.recent = self.own_table("recent_events", RECENT_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            is_event_type("click", "error") & F.isnotnull("device_id") & is_on_time()
        )

    def absorb(self, events: DataFrame, batch: Batch) -> None:
        with (
            arrivals(
                self.recent, ERROR_WINDOW + MAX_DELAY, events, batch
            ) as batch_state,
            cached(batch_state.new()) as new_events,
        ):
            prior_events = batch_state.earlier
            pairs = _join_clicks_to_errors(
                new_events, new_events.union(prior_events)
            ).union(_join_clicks_to_errors(prior_events, new_events))
            self.pairs.append(pairs, batch, dealt=True)

    def result(self) -> DataFrame:
        return self.pairs.read()


def stream_errors_after_click(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Join streamed clicks to errors on the same device in the following hour.

    Streaming version of `errors_after_click`. Replays the stored feed through `ClickErrors`, which
    only processes events that arrived within two hours.
    """
    store = store or create_scratch_folder(spark, "click-errors")
    return ClickErrors(spark, store, data_dir).replay()


def _join_clicks_to_errors(
    click_source: DataFrame, error_source: DataFrame
) -> DataFrame:
    columns = ("event_id", "device_id", "event_ts")
    clicks = click_source.filter(is_event_type("click")).select(*columns)
    return pair_clicks_with_errors(
        clicks, error_source.filter(is_event_type("error")).select(*columns)
    )
