"""Late-data handling for the event-time jobs.

With a watermark alone, whether a late event is dropped depends on micro-batch boundaries.
Instead, each event is filtered on its own arrival delay, and the watermark is set so that it never
drops an accepted event. The watermark is used only for state eviction.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.times import format_duration, interval_literal, to_instant
from tillwork.operators.rules import first_matching_label

MAX_DELAY = timedelta(hours=2)
# Spark drops rows that are exactly on the watermark, so add a small margin.
WATERMARK_DELAY = MAX_DELAY + timedelta(seconds=1)


def is_on_time() -> Column:
    """Return whether an event's arrival delay is between zero and `MAX_DELAY`, inclusive."""
    delay = F.col("received_ts") - F.col("event_ts")
    return delay.between(interval_literal(timedelta(0)), interval_literal(MAX_DELAY))


def get_on_time_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated on-time events: `event_id`, a watermarked `event_ts` and `columns`."""
    return (
        _deduplicate_within_arrow_batches(
            events.filter(is_on_time()).select("event_id", "event_ts", *columns)
        )
        .withColumn("event_ts", to_instant(F.col("event_ts")))
        .withWatermark("event_ts", format_duration(WATERMARK_DELAY))
        .dropDuplicates(["event_id", "event_ts"])
    )


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return events that are not on time, with a `reason`: no_time, clock_ahead or too_late."""
    rejection_rules = {
        "no_time": F.col("event_ts").isNull(),
        "clock_ahead": F.col("event_ts") > F.col("received_ts"),
    }
    rejected = events.filter(~is_on_time().eqNullSafe(True))
    return rejected.withColumn(
        "reason", first_matching_label(rejection_rules, otherwise="too_late")
    )


def _deduplicate_within_arrow_batches(events: DataFrame) -> DataFrame:
    """Deduplicate by `event_id` within each Arrow batch, without a shuffle.

    On a stream, `dropDuplicates` shuffles every row without partial aggregation, so a heavily
    duplicated event would otherwise overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["event_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return events.mapInArrow(deduplicate_batches, events.schema)
