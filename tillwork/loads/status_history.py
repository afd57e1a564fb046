"""Maintain an SCD Type 2 history of order statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.loads.orders import monthly_batches, with_bucket
from tillwork.operators.changes import build_scd2_history
from tillwork.sources.feeds import is_delete
from tillwork.sources.scratch import create_scratch_folder
from tillwork.sources.stored import Batch, StoredTable
from tillwork.sources.tables import load

LOG_SCHEMA = """
    order_id BIGINT, change_id BIGINT, op STRING, changed_ts TIMESTAMP_NTZ, status STRING,
    bucket INT"""
HISTORY_SCHEMA = """
    order_id BIGINT, version_no INT, change_id BIGINT, status STRING, valid_from TIMESTAMP_NTZ,
    valid_to TIMESTAMP_NTZ, is_current BOOLEAN, revision INT, bucket INT"""


def build_status_history(changes: DataFrame, like: DataFrame) -> DataFrame:
    """Build status periods from each order's complete set of `changes`, ignoring duplicates."""
    deduplicated = changes.select(
        "order_id", "change_id", "op", "changed_ts", "status"
    ).distinct()
    return build_scd2_history(
        deduplicated,
        ["order_id"],
        "change_id",
        "changed_ts",
        ["status"],
        is_delete(),
        like=like,
    )


class StatusHistory:
    """A stored history table and the change log used to correct it.

    The history alone is not enough: a change that was a no-op on arrival can start a new
    version once a late-arriving change is sequenced before it.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.log = StoredTable(spark, f"{store}/status_log", LOG_SCHEMA, "bucket")
        # A late change can increase an order's version count but never reduce it, so the rebuilt
        # versions overwrite all of the stored ones.
        self.history = StoredTable(
            spark,
            f"{store}/status_history",
            HISTORY_SCHEMA,
            "bucket",
            key=["order_id", "version_no"],
            sequence="revision",
        )

    def apply(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Append a batch to the change log and rebuild the history of the affected orders."""
        if self.history.has(batch):
            return
        changes = with_bucket(changes).select(*self.log.columns)
        self.log.append(changes, batch)
        logged_changes = self.log.read_matching(changes, "order_id")
        rebuilt_history = with_bucket(
            build_status_history(logged_changes, like=logged_changes)
        )
        self.history.append(
            rebuilt_history.withColumn("revision", F.lit(self.history.version)), batch
        )
        self.log.fold()
        self.history.fold()

    def read(self) -> DataFrame:
        """Return one row per version of each order."""
        return self.history.read().drop("revision", "bucket")


def order_status_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the change feed into the order status history in monthly batches.

    Each row is a period in one status, valid from the change that set it until the next status
    change or delete. Late-arriving changes correct the stored periods.
    """
    history = StatusHistory(
        spark, store or create_scratch_folder(spark, "status-history")
    )
    for batch, changes in monthly_batches(load(spark, data_dir, "order_changes")):
        history.apply(changes, batch)
    return history.read()
