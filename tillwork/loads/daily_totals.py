"""Daily event totals, refreshed incrementally as late events arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import fingerprint, sum_or_zero
from tillwork.functions.times import to_day, timestamp_ntz_literal
from tillwork.sources.feeds import deduplicate_events
from tillwork.sources.scratch import create_scratch_folder
from tillwork.sources.stored import Batch, StoredTable
from tillwork.sources.tables import load

TOTALS_SCHEMA = """
    event_day DATE, event_type STRING, event_count BIGINT, account_count BIGINT,
    total_cents BIGINT, refreshed BOOLEAN"""


class DailyTotals:
    """Event count, distinct accounts and total value per day and event type, partitioned by day."""

    def __init__(self, spark: SparkSession, store: str):
        self.table = StoredTable(
            spark, f"{store}/daily_totals", TOTALS_SCHEMA, "event_day"
        )

    def build(self, events: DataFrame, batch: Batch | None = None) -> None:
        """Rebuild the whole table from `events`."""
        self.table.replace(
            _aggregate_daily_totals(_with_event_day(events), refreshed=False), batch
        )

    def refresh(self, events: DataFrame, since: datetime) -> None:
        """Recompute only the partitions with events received at or after `since`.

        Distinct counts are not additive, so the affected days are reread in full from `events`.
        """
        dated_events = _with_event_day(events)
        affected_days = self.table.partitions_of(
            dated_events.filter(F.col("received_ts") >= timestamp_ntz_literal(since))
        )
        if affected_days:
            # Filter on the raw column so that predicate pushdown can skip older files.
            is_recent = F.col("event_ts") >= F.lit(min(affected_days)).cast(
                "timestamp_ntz"
            )
            is_affected = F.col("event_day").isin(
                *(F.lit(day).cast("date") for day in affected_days)
            )
            totals = _aggregate_daily_totals(
                dated_events.filter(is_recent & is_affected), refreshed=True
            )
            self.table.replace(totals, partitions=affected_days)


def daily_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    since: datetime = datetime(2024, 3, 25),
) -> DataFrame:
    """Build daily totals, then refresh the days affected by later arrivals.

    Events received before `since` form the initial load and the rest the incremental load. Late
    events belong to past days, so any day may be rewritten; `refreshed` flags those that were.
    """
    events = load(spark, data_dir, "shop_events")
    totals = DailyTotals(spark, store or create_scratch_folder(spark, "daily-totals"))
    initial_events = events.filter(F.col("received_ts") < timestamp_ntz_literal(since))
    totals.build(
        initial_events,
        Batch(f"events {initial_events.agg(fingerprint('event_id')).first()[0]}"),
    )
    totals.refresh(events, since)
    return totals.table.read()


def _with_event_day(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_ts").isNotNull()).withColumn(
        "event_day", to_day("event_ts")
    )


def _aggregate_daily_totals(events: DataFrame, refreshed: bool) -> DataFrame:
    return (
        deduplicate_events(
            events, "event_day", "event_type", "account_id", "value_cents"
        )
        .groupBy("event_day", "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("account_id").alias("account_count"),
            sum_or_zero("value_cents").alias("total_cents"),
        )
        .withColumn("refreshed", F.lit(refreshed))
    )
