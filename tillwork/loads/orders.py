"""Maintain the current state of each order from the change feed."""

from collections.abc import Iterator
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import fingerprint
from tillwork.functions.times import timestamp_ntz_literal, month_start
from tillwork.operators.changes import get_latest_records
from tillwork.sources.feeds import is_delete
from tillwork.sources.scratch import create_scratch_folder
from tillwork.sources.stored import Batch, StoredTable
from tillwork.sources.tables import load

# Ranges of 2^20 order ids are assigned round-robin to 1,024 buckets. A batch mostly changes recent
# orders, so it reads few buckets; scattered ids only affect performance. The layout of stored
# tables depends on both values.
ORDER_RUN_BITS = 20
ORDER_BUCKETS = 1024

ORDER_SCHEMA = """
    order_id BIGINT, change_id BIGINT, changed_ts TIMESTAMP_NTZ, account_id BIGINT, status STRING,
    total_cents BIGINT, note STRING, op STRING, bucket INT"""


def with_bucket(changes: DataFrame) -> DataFrame:
    """Add the `bucket` partition column, derived from `order_id`."""
    range_index = F.shiftright("order_id", ORDER_RUN_BITS)
    return changes.withColumn(
        "bucket", F.pmod(range_index, F.lit(ORDER_BUCKETS)).cast("int")
    )


def monthly_batches(changes: DataFrame) -> Iterator[tuple[Batch, DataFrame]]:
    """Yield the batch id and changes for each arrival month, oldest first.

    The id includes a content fingerprint, so a month whose set of changes differs is a new batch.
    """
    months = changes.withColumn("month", month_start("received_ts")).groupBy("month")
    months = months.agg(F.add_months("month", 1), fingerprint("order_id", "change_id"))
    for first_day, next_first_day, content_hash in sorted(months.collect()):
        start, end = (
            timestamp_ntz_literal(datetime.combine(day, time()))
            for day in (first_day, next_first_day)
        )
        received_in_month = (F.col("received_ts") >= start) & (
            F.col("received_ts") < end
        )
        yield Batch(f"{first_day:%Y-%m} {content_hash}"), changes.filter(
            received_in_month
        )


class CurrentOrders:
    """A stored table holding the latest change for each order.

    Deletes are kept as tombstones, so a late-arriving older change cannot restore the order.
    The result is independent of batch boundaries and batch order.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.table = StoredTable(
            spark,
            f"{store}/orders",
            ORDER_SCHEMA,
            "bucket",
            key=["order_id"],
            sequence="change_id",
        )

    def apply(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Upsert `changes` unless `batch` was already applied. Only affected orders are written."""
        self.table.append(
            get_latest_records(with_bucket(changes), ["order_id"], "change_id"), batch
        )
        self.table.fold()

    def live(self) -> DataFrame:
        """Return the orders that are not deleted."""
        return self.table.read().filter(~is_delete()).drop("op", "bucket")


def order_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the change feed into a table of current orders in monthly batches.

    The change with the highest id replaces or deletes the whole row, regardless of arrival order.
    A rerun on the same `store` resumes from the first month not yet applied.
    """
    orders = CurrentOrders(spark, store or create_scratch_folder(spark, "orders"))
    for batch, changes in monthly_batches(load(spark, data_dir, "order_changes")):
        orders.apply(changes, batch)
    return orders.live()
