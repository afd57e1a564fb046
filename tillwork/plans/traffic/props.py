"""Parsing and aggregation of JSON event properties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import to_day
from tillwork.operators.json_columns import expand_json
from tillwork.sources.feeds import deduplicate_events
from tillwork.sources.tables import load

# Output column name -> (JSON path in the tracker's props, data type).
PROPS_MEMBERS = {
    "campaign": ("campaign", "STRING"),
    "list_position": ("position", "BIGINT"),
    "client_os": ("client.os", "STRING"),
    "client_build": ("client.build", "BIGINT"),
    "flags": ("flags", "ARRAY<STRING>"),
}


def expand_event_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event props into typed columns, with nulls for malformed or mistyped values.

    `is_object` distinguishes props that are not a valid JSON object from those missing a field.
    Values are never coerced between strings and numbers.
    """
    events = expand_json(load(spark, data_dir, "shop_events"), "props", PROPS_MEMBERS)
    return deduplicate_events(events, "is_object", *PROPS_MEMBERS)


def daily_props_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and sum of the 32-bit integer field `k` in the application log.

    `row_count` includes all rows, even duplicates. Malformed props or a mistyped `k` never fail
    the job; those rows are only excluded from `k_count` and `k_sum`.
    """
    return (
        expand_json(load(spark, data_dir, "events"), "props", {"k": ("k", "INT")})
        .groupBy(to_day("ts").alias("event_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("k").alias("k_count"),
            F.sum("k").alias("k_sum"),
        )
    )
