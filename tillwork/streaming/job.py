"""Starting, resuming and replaying streaming jobs."""

import json
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tillwork.session import (
    with_default_settings,
    configured,
    is_local,
    shuffle_partitions,
)
from tillwork.sources.files import Folder
from tillwork.sources.stored import Batch, StoredTable
from tillwork.sources.tables import SCHEMAS, load
from tillwork.streaming.replay import Replay

# Maximum input size, in bytes, of a `catch_up` micro-batch.
BATCH_BYTES_CONF_KEY = "spark.tillwork.stream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES_PER_PARTITION = 64 << 20
# Number of shuffle partitions for a stream. Fixed once a query has state in Spark's state store.
STATE_PARTITIONS_CONF_KEY = "spark.tillwork.stream.statePartitions"

_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under `store`.

    A job started on an existing `store` resumes where the previous run stopped.
    `data_dir` holds the lookup tables and the stored feed used by `replay`.
    """

    feed: ClassVar[str]
    # Feed columns to read, with the ID column first; None reads all columns.
    columns: ClassVar[tuple[str, ...] | None] = None
    # Default Spark settings, applied only if the session does not already set them.
    settings: ClassVar[dict[str, str]] = {}
    # Whether the job requires rows in arrival order.
    needs_order: ClassVar[bool] = True
    # Whether reprocessing rows is idempotent, so a new checkpoint may write to existing tables.
    can_start_over: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, store: str, data_dir: str):
        self.spark = spark
        self.store = store
        self.data_dir = data_dir
        self.checkpoint = f"{store}/checkpoints"
        self._tables: list[StoredTable] = []

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before it reaches `foreachBatch`."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process and write a micro-batch. If interrupted, it is retried with the same `batch`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the data processed so far."""

    @property
    def schema(self) -> StructType:
        """The declared schema of the stream."""
        feed_schema = StructType.fromDDL(SCHEMAS[self.feed])
        return StructType(
            [feed_schema[name] for name in self.columns or feed_schema.names]
        )

    def own_table(self, name: str, *args, **kwargs) -> StoredTable:
        """Create a `StoredTable` under `store` and register it for compaction between batches."""
        self._tables.append(
            StoredTable(self.spark, f"{self.store}/{name}", *args, **kwargs)
        )
        return self._tables[-1]

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job on any stream with the feed's columns, forwarding `trigger` to Spark."""
        has_other_writers = any(
            table.writers() - {self._query_id()} for table in self._tables
        )
        if has_other_writers and not self.can_start_over:
            raise RuntimeError(
                f"the tables in {self.store} were filled from another checkpoint; "
                "restore that checkpoint or use a new store"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.absorb(batch_df, Batch(self._query_id(), batch_id))
            for table in self._tables:
                table.fold()

        shuffle_conf = {_SHUFFLE_PARTITIONS_CONF_KEY: self._partitions()}
        # A query copies the session configuration when it starts.
        with with_default_settings(self.spark, self.settings), configured(
            self.spark, shuffle_conf
        ):
            writer = self.transform(stream).writeStream.foreachBatch(process_batch)
            writer = writer.option("checkpointLocation", self.checkpoint)
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_dir: str) -> StreamingQuery:
        """Process new Parquet files in `input_dir` and its subdirectories, then stop.

        Files are processed in arrival order, in micro-batches of bounded size.
        """
        default_bytes = DEFAULT_BATCH_BYTES_PER_PARTITION * int(self._partitions())
        max_bytes = self.spark.conf.get(BATCH_BYTES_CONF_KEY, str(default_bytes))
        return self._drain(input_dir, maxBytesPerTrigger=max_bytes)

    def replay(self) -> DataFrame:
        """Replay the stored feed in arrival order, restarting the query for each delivery.

        Use this to backfill a job. A rerun completes any pending deliveries, then processes rows
        added to the feed since the last run. Raises `RuntimeError` if the job requires ordered
        input and any added row arrived before the latest delivered row.
        """
        feed = load(self.spark, self.data_dir, self.feed).select(*self.schema.names)
        # A delivery is already bounded and its files are unordered, so it runs as one micro-batch.
        Replay(self.spark, f"{self.store}/replay").run(
            feed, self._drain, self.needs_order
        )
        return self.result()

    def _drain(self, input_dir: str, **options: str) -> StreamingQuery:
        reader = self.spark.readStream.schema(self.schema).options(**options)
        query = self.start(
            reader.parquet(input_dir, recursiveFileLookup=True), availableNow=True
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def _query_id(self) -> str | None:
        """Return the query ID from the checkpoint metadata, or None if there is none yet."""
        folder = Folder(self.spark, self.checkpoint)
        return (
            json.loads(folder.read_text("metadata"))["id"]
            if folder.has("metadata")
            else None
        )

    def _partitions(self) -> str:
        use_core_count = is_local(self.spark) and not self.spark.conf.get(
            _SHUFFLE_PARTITIONS_CONF_KEY, None
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        default_partitions = (
            num_cores if use_core_count else shuffle_partitions(self.spark)
        )
        return self.spark.conf.get(STATE_PARTITIONS_CONF_KEY, str(default_partitions))
