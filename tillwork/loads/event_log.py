"""Ingest the raw event log into a validated table, quarantining invalid events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import to_day
from tillwork.operators.cuts import find_slice_boundaries
from tillwork.operators.json_columns import expand_json
from tillwork.operators.lookup import lookup
from tillwork.operators.rules import first_matching_label
from tillwork.session import shuffle_partitions
from tillwork.sources.feeds import is_event_type
from tillwork.sources.scratch import create_scratch_folder
from tillwork.sources.stored import NULL_PARTITION, StoredTable
from tillwork.sources.tables import SCHEMAS, load

EVENT_TYPES = ("view", "click", "cart", "purchase", "search", "error")
# Target number of events per write task within a daily partition.
ROWS_PER_WRITE_BUCKET = 2_000_000


def validate_events(events: DataFrame) -> DataFrame:
    """Add the `campaign` from the props and a `verdict`: the first failed check, or clean."""
    failure_conditions = {
        "no_time": F.col("event_ts").isNull(),
        "clock_ahead": F.col("event_ts") > F.col("received_ts"),
        "no_actor": F.col("account_id").isNull() & F.col("device_id").isNull(),
        "bad_type": ~is_event_type(*EVENT_TYPES).eqNullSafe(True),
        "bad_props": F.col("props").isNotNull() & ~F.col("is_object"),
    }
    expanded = expand_json(events, "props", {"campaign": ("campaign", "STRING")})
    return expanded.withColumn(
        "verdict", first_matching_label(failure_conditions, "clean")
    ).drop("is_object")


class EventLog:
    """Deduplicated events with their verdicts. Valid events are partitioned by day and invalid
    ones are quarantined in the null partition. A single write commits both."""

    def __init__(self, spark: SparkSession, store: str):
        schema = (
            f"{SCHEMAS['shop_events']}, campaign STRING, verdict STRING, event_day DATE"
        )
        self.table = StoredTable(spark, f"{store}/events", schema, "event_day")

    def ingest(self, events: DataFrame) -> None:
        """Append the events that are not stored yet. Late-arriving events are accepted."""
        self.table.append(self.additions(events), dealt=True)
        self.table.fold()

    def additions(self, events: DataFrame) -> DataFrame:
        """Return the rows `ingest` appends, deduplicated and partitioned in a single shuffle."""
        spark = events.sparkSession
        day = to_day("event_ts").cast("string")
        dated_events = events.withColumn("_day", F.coalesce(day, F.lit(NULL_PARTITION)))
        buckets_per_day = dated_events.groupBy("_day").agg(
            F.ceil(F.count("*") / ROWS_PER_WRITE_BUCKET).alias("_lanes")
        )
        buckets_per_day = buckets_per_day.toArrow()
        stored_ids = self.table.read(
            {*buckets_per_day["_day"].to_pylist(), NULL_PARTITION}
        ).select("event_id")
        duplicate_ids = stored_ids.join(
            events.select("event_id").distinct(), "event_id", "left_semi"
        )
        new_events = (
            lookup(
                _deduplicate_hot_events(dated_events),
                duplicate_ids,
                "event_id",
                how="left_anti",
            )
            .join(F.broadcast(spark.createDataFrame(buckets_per_day)), "_day")
            .withColumn("_lane", F.pmod(F.xxhash64("event_id"), "_lanes"))
            .repartition(shuffle_partitions(spark), "_day", "_lane")
            .distinct()
        )
        is_clean = F.col("verdict") == "clean"
        return validate_events(new_events).withColumns(
            {
                "event_day": F.when(is_clean, to_day("event_ts")),
                "campaign": F.when(is_clean, F.col("campaign")),
            }
        )

    def clean(self) -> DataFrame:
        """Return the valid events, with their `campaign` and `event_day`."""
        return self.table.read(self.table.partitions() - {NULL_PARTITION}).drop(
            "verdict"
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid events as received, with their `verdict`."""
        return self.table.read({NULL_PARTITION}).drop("campaign", "event_day")

    def outcomes(self) -> DataFrame:
        """Return one row per stored event with its verdict, plus its day and campaign if valid."""
        return self.table.read().select("event_id", "verdict", "event_day", "campaign")


def event_log_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deduplicate the event log, load valid events into daily partitions and quarantine the rest.

    An event is quarantined if it has no timestamp, a timestamp after its arrival, neither account
    nor device, an unknown type, or props that are not a JSON object. Returns the stored verdict
    of each event.
    """
    event_log = EventLog(spark, store or create_scratch_folder(spark, "event-log"))
    event_log.ingest(load(spark, data_dir, "shop_events"))
    return event_log.outcomes()


def _deduplicate_hot_events(events: DataFrame) -> DataFrame:
    """Deduplicate hot keys up front: event ids with too many duplicates for one task."""
    boundaries = find_slice_boundaries(events, ["event_id"], ["event_id"])
    if not boundaries:
        return events
    hot_keys = F.broadcast(boundaries.table.select("_key.event_id"))
    deduplicated = events.join(hot_keys, "event_id", "left_semi").distinct()
    return deduplicated.union(events.join(hot_keys, "event_id", "left_anti"))
