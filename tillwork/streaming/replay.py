"""Split a stored feed into deliveries (chunks ordered by arrival time) and track their progress."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import timestamp_ntz_literal
from tillwork.operators.lookup import lookup, find_missing_keys
from tillwork.session import shuffle_partitions
from tillwork.sources.files import Folder
from tillwork.sources.formats import write_table

# State is evicted only between batches, so larger feeds are split into more deliveries.
MAX_DELIVERY_ROWS_PER_PARTITION = 2_000_000
MIN_DELIVERIES = 3


class Replay:
    """Stages deliveries under `path` and tracks which ones have been processed.

    Each staging run writes all its deliveries to a new folder, then commits them by publishing a
    manifest under `stagings`. Partial output from an interrupted run is therefore never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def run(
        self, feed: DataFrame, deliver: Callable[[str], object], needs_order: bool
    ) -> None:
        """Call `deliver` on one folder at a time until every ID (the first column) is processed."""
        self._finish(deliver)
        if staged := self._deliveries():
            paths = (f"{self._folder.path}/{name}" for name in staged)
            feed = _get_undelivered_rows(
                feed, self._spark.read.schema(feed.schema).parquet(*paths), needs_order
            )
        if row_count := feed.count():
            self._stage(feed, delivery_count(self._spark, row_count))
            self._finish(deliver)

    def _deliveries(self) -> list[str]:
        manifests = (
            f"stagings/{name}"
            for name in self._folder.names("stagings")
            if name.isdigit()
        )
        return [
            name
            for path in manifests
            for name in self._folder.read_text(path).splitlines()
        ]

    def _stage(self, feed: DataFrame, num_deliveries: int) -> None:
        folder = f"inbox/{uuid4().hex}"
        numbered = feed.withColumn(
            "delivery",
            delivery_number(compute_arrival_boundaries(feed, num_deliveries)),
        )
        write_table(numbered, f"{self._folder.path}/{folder}", "parquet", ["delivery"])
        names = sorted(
            self._folder.names(folder), key=lambda name: int(name.partition("=")[2])
        )
        manifest = "\n".join(f"{folder}/{name}" for name in names)
        self._folder.publish_text(f"stagings/{len(self._deliveries()):08d}", manifest)

    def _finish(self, deliver: Callable[[str], object]) -> None:
        for index, name in enumerate(self._deliveries()):
            if not self._folder.has(f"finished/{index}"):
                deliver(f"{self._folder.path}/{name}")
                self._folder.publish_text(f"finished/{index}", "")


def delivery_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of deliveries needed to replay `row_count` rows."""
    max_rows_per_delivery = shuffle_partitions(spark) * MAX_DELIVERY_ROWS_PER_PARTITION
    return max(MIN_DELIVERIES, math.ceil(row_count / max_rows_per_delivery))


def compute_arrival_boundaries(feed: DataFrame, num_deliveries: int) -> list[datetime]:
    """Return arrival times that split `feed` into at most `num_deliveries` roughly equal parts."""
    quantiles = [i / num_deliveries for i in range(num_deliveries)]
    lower_bounds = feed.agg(
        F.percentile_approx("received_ts", quantiles, 100 * num_deliveries)
    ).first()[0]
    return sorted(set(lower_bounds or ()))[1:]


def delivery_number(boundaries: Sequence[datetime]) -> Column:
    """Return a row's delivery index: the count of ascending `boundaries` <= its `received_ts`."""
    cases = (
        F.when(F.col("received_ts") < timestamp_ntz_literal(boundary), i)
        for i, boundary in enumerate(boundaries)
    )
    return F.coalesce(*cases, F.lit(len(boundaries)))


def _get_undelivered_rows(
    feed: DataFrame, delivered: DataFrame, needs_order: bool
) -> DataFrame:
    key = feed.columns[0]
    undelivered = lookup(
        feed, find_missing_keys(feed, delivered, key), key, how="left_semi"
    )
    high_water_mark = delivered.agg(F.max("received_ts")).scalar()
    if (
        needs_order
        and not undelivered.filter(F.col("received_ts") < high_water_mark).isEmpty()
    ):
        raise RuntimeError(
            "the feed has gained rows from before its last replay; use a new store"
        )
    return undelivered
