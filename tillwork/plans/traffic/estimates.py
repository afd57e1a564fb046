"""Sketch-based approximations for metrics that are too expensive to refresh exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.text import canonical_phrase
from tillwork.functions.times import to_day, month_start, week_start
from tillwork.operators.sketches import frequent_items
from tillwork.sources.feeds import deduplicate_events, is_event_type
from tillwork.sources.scratch import create_scratch_folder
from tillwork.sources.stored import StoredTable
from tillwork.sources.tables import load

# 2^15 HyperLogLog registers: about 16 KB a day, with a standard error of 0.6%.
DEVICE_HLL_LG_CONFIG_K = 15
# Quantiles are within 1 / 2000 of the true rank.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


class DeviceSketches:
    """A stored table with one HyperLogLog sketch of active devices per day."""

    def __init__(self, spark: SparkSession, store: str):
        self.table = StoredTable(
            spark, f"{store}/device_sketches", "day DATE, sketch BINARY"
        )

    def add(self, events: DataFrame) -> None:
        """Merge `events` into the daily sketches. A device added twice still counts once."""
        new_sketches = (
            events.filter(
                F.col("device_id").isNotNull() & F.col("event_ts").isNotNull()
            )
            .groupBy(to_day("event_ts").alias("day"))
            .agg(F.hll_sketch_agg("device_id", DEVICE_HLL_LG_CONFIG_K).alias("sketch"))
        )
        sketches_by_day = self.table.read().unionByName(new_sketches).groupBy("day")
        self.table.replace(
            sketches_by_day.agg(F.hll_union_agg("sketch").alias("sketch"))
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct devices per day, week and month using only the stored sketches."""
        start_dates = {
            "day": F.col("day"),
            "week": week_start("day"),
            "month": month_start("day"),
        }
        periods = [
            F.struct(F.lit(grain).alias("period_kind"), start.alias("period_start"))
            for grain, start in start_dates.items()
        ]
        return (
            self.table.read()
            .select("sketch", F.inline(F.array(*periods)))
            .groupBy("period_kind", "period_start")
            .agg(
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                    "device_estimate"
                )
            )
        )


def approx_distinct_devices(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct devices per day, week and month from stored daily sketches.

    Exact distinct counts are not additive across days, but sketches are mergeable, so the events
    are read only once. The standard error is about 0.6%.
    """
    sketches = DeviceSketches(
        spark, store or create_scratch_folder(spark, "device-sketches")
    )
    sketches.add(load(spark, data_dir, "shop_events"))
    return sketches.estimates()


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail page load times per week and channel.

    Each estimate is an observed load time within 0.05% of the true rank. `value_count` is
    exact.
    """
    events = load(spark, data_dir, "shop_events")
    events = events.filter(F.col("event_ts").isNotNull() & F.col("load_ms").isNotNull())
    quantiles = F.percentile_approx(
        "load_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_events(
            events, week_start("event_ts").alias("week_start"), "channel", "load_ms"
        )
        .groupBy("week_start", "channel")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_searches(
    spark: SparkSession, data_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return frequent search phrases (heavy hitters) with their estimated counts.

    Phrases are lowercased and whitespace-normalized. See `frequent_items` for the error bounds.
    """
    searches = load(spark, data_dir, "shop_events").filter(is_event_type("search"))
    phrases = deduplicate_events(searches, "search_text").select(
        canonical_phrase(F.col("search_text")).alias("phrase")
    )
    return frequent_items(phrases, "phrase", share, error)
