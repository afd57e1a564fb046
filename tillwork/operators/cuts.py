"""Split skewed keys into contiguous slices of their sort order.

Boundaries are sampled, as in Spark's range partitioning, so they follow the data distribution:
a key whose rows fall within a single minute is split as evenly as one spread over a year.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillwork.session import shuffle_partitions

# Keys with fewer rows than this setting are not split.
MIN_ROWS_CONF_KEY = "spark.tillwork.slices.minRows"
DEFAULT_MIN_ROWS = 100_000
# These bound the sample size and boundary count by the shuffle partition count, for any input.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries of skewed keys: `table` holds each `_key`, its `_cuts` and a `_busy` ID."""

    by: Sequence[str]
    order: Sequence[str]
    table: DataFrame
    most_per_key: int

    def locate(self, df: DataFrame) -> DataFrame:
        """Add `_busy` (the skewed key's ID, null for unsplit keys), `_slice` and a `_lane` salt.

        Any number of rows may tie on a boundary. They form their own slice, the only kind that is
        salted: their order does not matter, so they are distributed by source partition ID.
        """
        if self.by:
            located = df.join(
                F.broadcast(self.table),
                _composite_key(self.by) == F.col("_key"),
                "left",
            )
        else:
            single_key_cols = {
                "_cuts": self.table.select("_cuts").scalar(),
                "_busy": F.lit(0),
            }
            located = df.withColumns(single_key_cols)

        # Binary search for the number of boundaries below the row, unrolled to stay in codegen.
        sort_key = F.col("_position")
        index = F.col("_passed")
        located = located.withColumns(
            {"_position": F.struct(*self.order), "_passed": F.lit(0)}
        )
        for power in reversed(range(self.most_per_key.bit_length())):
            step = 2**power
            is_past_boundary = F.get("_cuts", index + (step - 1)) < sort_key
            located = located.withColumn(
                "_passed", index + F.when(is_past_boundary, step).otherwise(0)
            )

        is_on_boundary = F.get("_cuts", index).eqNullSafe(sort_key)
        return located.select(
            *df.columns,
            "_busy",
            (2 * index + is_on_boundary.cast("int")).alias("_slice"),
            F.when(is_on_boundary, F.spark_partition_id()).alias("_lane"),
        )

    def slices(self) -> DataFrame:
        """Return every (`_busy`, `_slice`) pair that `locate` can assign for a skewed key."""
        slice_ids = F.sequence(F.lit(0), 2 * F.size("_cuts"))
        return self.table.select("_busy", F.explode(slice_ids).alias("_slice"))


def find_slice_boundaries(
    df: DataFrame, by: Sequence[str], order_cols: Sequence[str]
) -> SliceBoundaries | None:
    """Count and sample `df` to compute slice boundaries. Return None if no key is skewed."""
    spark = df.sparkSession
    num_slices = SLICES_PER_PARTITION * shuffle_partitions(spark)
    min_rows = (
        int(spark.conf.get(MIN_ROWS_CONF_KEY, str(DEFAULT_MIN_ROWS))) if by else 1
    )
    row_count = df.count()
    rows_per_slice = max(min_rows, math.ceil(row_count / num_slices))
    if row_count <= rows_per_slice:
        return None

    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    samples = (
        df.sample(stride / rows_per_slice, seed=0)
        .select(
            _composite_key(by).alias("_key"), F.struct(*order_cols).alias("_position")
        )
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("_position")).alias("_sample"))
        .filter(F.size("_sample") >= stride)
    )
    slice_ends = F.sequence(F.lit(stride), F.size("_sample"), F.lit(stride))
    split_points = F.transform(slice_ends, lambda end: F.element_at("_sample", end))
    boundaries = samples.select("_key", split_points.alias("_cuts"))

    # Collect to the driver so that every use and every task retry sees the same boundaries.
    collected = boundaries.toArrow()
    if not collected.num_rows:
        return None
    with_ids = collected.append_column(
        "_busy", pa.array(range(collected.num_rows), pa.int32())
    )
    schema = StructType([*boundaries.schema, StructField("_busy", IntegerType())])
    max_boundaries = pc.max(pc.list_value_length(collected["_cuts"])).as_py()
    return SliceBoundaries(
        by, order_cols, spark.createDataFrame(with_ids, schema), max_boundaries
    )


def _composite_key(by: Sequence[str]) -> Column:
    """Combine the key columns into a struct, or return a constant if there are none."""
    return F.struct(*by) if by else F.lit(0)
