"""Table-backed state for deduplicating a stream against its recent events.

Spark's stateful operators shuffle every row without partial aggregation, so a heavily duplicated
event or a hot key overloads a single task. With the state in a table, each micro-batch is a regular
batch query: duplicates are reduced before the shuffle, and hot keys can be split.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.times import timestamp_ntz_literal
from tillwork.sources.feeds import deduplicate_events
from tillwork.sources.stored import Batch, StoredTable


@dataclass(frozen=True)
class Arrivals:
    """A batch's `events`, the retained `earlier` events, and the retention cutoff `since`."""

    events: DataFrame
    earlier: DataFrame
    since: Column

    def new(self, *columns: str) -> DataFrame:
        """Return unseen events, deduplicated, with `event_id` and `columns` (default: all)."""
        in_order = self.events.filter(F.col("received_ts") >= self.since)
        deduplicated = (
            deduplicate_events(in_order, *columns) if columns else in_order.distinct()
        )
        return deduplicated.join(
            self.earlier.select("event_id"), "event_id", "left_anti"
        )

    def stale(self) -> DataFrame:
        """Return events received before the cutoff, which are too old to check against state."""
        return self.events.filter(F.col("received_ts") < self.since).distinct()


@contextmanager
def arrivals(
    recent: StoredTable, memory: timedelta, events: DataFrame, batch: Batch
) -> Iterator[Arrivals]:
    """Yield `Arrivals` for `events`, then update `recent` using `memory` as the retention period.

    The state table is written last, so a retried batch classifies its events the same way.
    """
    previous_events = recent.read()
    received_ts = F.col("received_ts")
    timestamps = previous_events.select(received_ts, received_ts).toDF(
        "before", "after"
    )
    timestamps = timestamps.union(events.select(F.lit(None), received_ts))
    current_cutoff, next_cutoff = (
        timestamp_ntz_literal(max_ts - memory if max_ts else datetime.min)
        for max_ts in timestamps.agg(F.max("before"), F.max("after")).first()
    )
    yield Arrivals(events, previous_events, current_cutoff)
    seen_events = previous_events.union(events.select(*recent.columns))
    recent.replace(seen_events.filter(received_ts >= next_cutoff).distinct(), batch)
