"""Streaming sessionization by account, where a late event can extend a session or merge two."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import format_duration, from_instant
from tillwork.plans.traffic.journeys import SESSION_GAP
from tillwork.sources.files import Folder
from tillwork.sources.scratch import create_scratch_folder
from tillwork.sources.stored import Batch
from tillwork.sources.tables import empty_dataframe
from tillwork.streaming.job import StreamJob
from tillwork.streaming.timeliness import get_on_time_events

SESSION_SCHEMA = """
    account_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, event_count BIGINT"""


class Sessions(StreamJob):
    """Appends each session to a table once no on-time event can change it.

    Open sessions are held in Spark's state store, and `result` reads them from there.
    """

    feed = "shop_events"
    columns = ("event_id", "event_ts", "received_ts", "account_id")
    settings = {
        # Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count costs an extra read per write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Evict expired state with the next batch of data instead of in an empty micro-batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # Merge sessions within each partition before the shuffle, so the task holding a hot
        # account's state receives a few sessions per partition instead of all its events.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }

    def __init__(self, spark: SparkSession, store: str, data_dir: str):
        super().__init__(spark, store, data_dir)
        self.table = self.own_table("sessions", SESSION_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _flatten_session_windows(
            get_on_time_events(
                stream.filter(F.col("account_id").isNotNull()), "account_id"
            )
            .groupBy(
                "account_id", F.session_window("event_ts", format_duration(SESSION_GAP))
            )
            .count()
        )

    def absorb(self, closed_sessions: DataFrame, batch: Batch) -> None:
        if self.table.has(batch):
            # State advances only when a batch is fully consumed, even if it was already written.
            closed_sessions.write.format("noop").mode("append").save()
        self.table.append(closed_sessions, batch)

    def result(self) -> DataFrame:
        return self.closed_sessions().unionByName(self.open_sessions())

    def closed_sessions(self) -> DataFrame:
        """Return the finalized sessions."""
        return self.table.read()

    def open_sessions(self) -> DataFrame:
        """Return the sessions that a late event could still extend or merge."""
        if not Folder(self.spark, self.checkpoint).names("commits"):
            return empty_dataframe(self.spark, SESSION_SCHEMA)
        state = self.spark.read.format("statestore").load(self.checkpoint)
        return _flatten_session_windows(state.select("value.*"))


def stream_sessions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build account sessions from a stream, including those still open when it ends.

    The streaming counterpart of `account_sessions`. Replays the stored feed through `Sessions`,
    which accepts only events that arrived within two hours.
    """
    store = store or create_scratch_folder(spark, "sessions")
    return Sessions(spark, store, data_dir).replay()


def _flatten_session_windows(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "account_id",
        from_instant(F.col("session_window.start")).alias("session_start"),
        from_instant(F.col("session_window.end")).alias("session_end"),
        F.col("count").alias("event_count"),
    )
