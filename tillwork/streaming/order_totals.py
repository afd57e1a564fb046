"""Running order counts and totals per status, computed from the CDC stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.loads.orders import with_bucket
from tillwork.operators.changes import get_latest_records
from tillwork.sources.feeds import is_delete
from tillwork.sources.scratch import cached, create_scratch_folder
from tillwork.sources.stored import Batch
from tillwork.streaming.job import StreamJob

STATE_SCHEMA = """
    order_id BIGINT, change_id BIGINT, op STRING, status STRING, total_cents BIGINT, bucket INT"""
TOTALS_SCHEMA = "status STRING, order_count BIGINT, total_cents BIGINT"


class OrderTotals(StreamJob):
    """Maintains a table of the count and total value of non-deleted orders per status.

    Each batch retracts the previous contributions of the changed orders and adds their current
    ones. State is written only for those orders.
    """

    feed = "order_changes"
    columns = ("change_id", "order_id", "op", "received_ts", "status", "total_cents")
    needs_order = False

    def __init__(self, spark: SparkSession, store: str, data_dir: str):
        super().__init__(spark, store, data_dir)
        self.states = self.own_table(
            "order_states",
            STATE_SCHEMA,
            "bucket",
            key=["order_id"],
            sequence="change_id",
        )
        self.totals = self.own_table("order_totals", TOTALS_SCHEMA)

    def absorb(self, changes: DataFrame, batch: Batch) -> None:
        changes = with_bucket(changes).select(*self.states.columns)
        with cached(get_latest_records(changes, ["order_id"], "change_id")) as latest:
            old_states = self.states.read_matching(latest, "order_id")
            new_states = get_latest_records(
                old_states.union(latest), ["order_id"], "change_id"
            )
            totals = (
                self.totals.read()
                .union(_signed_deltas(old_states, -1))
                .union(_signed_deltas(new_states, 1))
                .groupBy("status")
                .agg(
                    *(
                        sum_or_zero(name).alias(name)
                        for name in ("order_count", "total_cents")
                    )
                )
            )
            # Write totals first: if the job stops between the two writes, the retry skips them.
            self.totals.replace(totals.filter(F.col("order_count") > 0), batch)
            self.states.append(latest, batch)

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_order_totals(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute order counts and totals per status from a stream of inserts, updates and deletes.

    Replays the stored feed through `OrderTotals`. Late changes are never dropped, and statuses
    with no remaining orders are omitted.
    """
    store = store or create_scratch_folder(spark, "order-totals")
    return OrderTotals(spark, store, data_dir).replay()


def _signed_deltas(states: DataFrame, sign: int) -> DataFrame:
    return states.filter(~is_delete()).select(
        "status", F.lit(sign), sign * F.col("total_cents")
    )
