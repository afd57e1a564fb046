"""Shared deduplication and predicates for the raw shop event and order change feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `event_id` and `columns`, dropping duplicate events sent by the tracker.

    Rows that share an ID are exact duplicates, so only the selected columns need to be compared
    and shuffled. Duplicates within a task are dropped before the shuffle.
    """
    return events.select("event_id", *columns).distinct()


def is_event_type(*event_types: str) -> Column:
    """Return a predicate for events whose type exactly matches one of `event_types`."""
    return F.col("event_type").isin(*event_types)


def is_delete() -> Column:
    """Return a predicate for order deletes. All other changes contain the full row."""
    return F.col("op") == "D"


def is_sale() -> Column:
    """Return a predicate for changes that leave an order sold (neither deleted nor cancelled)."""
    return ~is_delete() & ~F.col("status").eqNullSafe("cancelled")
