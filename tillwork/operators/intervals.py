"""Joins on a key and a time range.

An equi-join with a range condition compares every pair of rows for a key in a single task.
These joins bucket time into cells and add the cell to the join key, so only rows that are close
in time are compared and a skewed key is distributed across many tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.times import epoch_micros, floor_time, interval_literal
from tillwork.operators.lookup import broadcast_if_small, lookup
from tillwork.session import shuffle_partitions

# Target rows per salt bucket on each side of a skewed cell in `interval_join`.
LANE_ROWS_CONF_KEY = "spark.tillwork.intervals.laneRows"
DEFAULT_LANE_ROWS = 256
# Cell widths for `range_join` in log2 microseconds, from about a second to the full time range.
_CELL_BITS = (20, 24, 28, 32, 36, 40, 44, 48, 63)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    lower: timedelta,
    upper: timedelta,
) -> DataFrame:
    """Join rows with the same key where right time minus left time is in `[lower, upper)`.

    Null keys and timestamps never match. A cell's join cost is the product of its two row counts,
    which adaptive query execution does not detect. Both sides are therefore counted first and
    salted in skewed cells, so each pair of salt buckets can be joined in a separate task.
    """
    if upper <= lower:
        raise ValueError("the upper bound must be above the lower bound")
    cell_width = upper - lower
    range_start = F.col(left_time_col) + interval_literal(lower)
    # A left row's range is one cell wide, so it ends in its starting cell or the next one.
    left_cells = left.withColumn("_cell", floor_time(range_start, cell_width))
    right_cells = right.withColumn(
        "_cell", floor_time(F.col(right_time_col), cell_width)
    )
    right_cells = right_cells.withColumn(
        "_cell",
        F.explode(F.array("_cell", F.col("_cell") - interval_literal(cell_width))),
    )
    join_keys = [*by, "_cell"]
    skewed_cells = _find_skewed_cells(left_cells, right_cells, join_keys)
    if not skewed_cells.isEmpty():
        skewed_cells = broadcast_if_small(skewed_cells)
        left_cells = _salt_and_replicate(
            left_cells, skewed_cells, join_keys, "_left", "_right"
        )
        right_cells = _salt_and_replicate(
            right_cells, skewed_cells, join_keys, "_right", "_left"
        )
        join_keys += ["_left", "_right"]
    right_cells = right_cells.withColumnsRenamed(
        {key: f"_right_{key}" for key in join_keys}
    )
    conditions = [F.col(key) == F.col(f"_right_{key}") for key in join_keys] + [
        F.col(right_time_col) >= range_start,
        F.col(right_time_col) < F.col(left_time_col) + interval_literal(upper),
    ]
    right_cols = [name for name in right.columns if name not in by]
    return left_cells.join(right_cells, conditions).select(*left.columns, *right_cols)


def _find_skewed_cells(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return cells too large for one pair of salt buckets, with each side's bucket count."""
    bucket_size = int(
        left.sparkSession.conf.get(LANE_ROWS_CONF_KEY, str(DEFAULT_LANE_ROWS))
    )
    combined = left.select(*join_keys, F.lit(True).alias("_is_left"))
    combined = combined.union(right.select(*join_keys, F.lit(False))).dropna()
    left_buckets = F.count_if("_is_left") / bucket_size
    right_buckets = F.count_if(~F.col("_is_left")) / bucket_size
    cells = combined.groupBy(*join_keys).agg(
        F.ceil(left_buckets).alias("_left"),
        F.ceil(right_buckets).alias("_right"),
        (left_buckets * right_buckets).alias("_tiles"),
    )
    return cells.filter(F.col("_tiles") > 1).drop("_tiles")


def _salt_and_replicate(
    df: DataFrame,
    skewed_cells: DataFrame,
    join_keys: Sequence[str],
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Hash each row to a `salt_col` bucket and replicate it for every `other_salt_col` bucket."""
    with_bucket_counts = lookup(df, skewed_cells, *join_keys).fillna(
        1, [salt_col, other_salt_col]
    )
    return (
        with_bucket_counts.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), salt_col)
        )
        .withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1))
        )
        .repartition(shuffle_partitions(df.sparkSession), *join_keys, "_left", "_right")
    )


def interval_anti_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    time_col: str,
    duration: timedelta,
) -> DataFrame:
    """Return `left` rows with no same-key `right` row in `[time_col, time_col + duration)`.

    Rows with a null timestamp are dropped. No row pairs are generated: it is enough to check
    the last right row in the left row's cell and the first right row in the next cell.
    """
    timestamp, cell = F.col(time_col), F.col("_cell")
    current_and_previous_cell = F.array(
        F.struct(cell.alias("_cell"), F.lit(True).alias("_own")),
        F.struct(
            (cell - interval_literal(duration)).alias("_cell"),
            F.lit(False).alias("_own"),
        ),
    )
    cell_bounds = (
        right.select(*by, time_col, floor_time(timestamp, duration).alias("_cell"))
        .select(*by, time_col, F.inline(current_and_previous_cell))
        .groupBy(*by, "_cell")
        .agg(
            F.max(F.when(F.col("_own"), timestamp)).alias("_last_here"),
            F.min(F.when(~F.col("_own"), timestamp)).alias("_first_next"),
        )
    )
    has_match = (F.col("_last_here") >= timestamp) | (
        F.col("_first_next") < timestamp + interval_literal(duration)
    )
    joined = lookup(
        left.withColumn("_cell", floor_time(timestamp, duration)),
        cell_bounds,
        *by,
        "_cell",
    )
    return joined.filter(~has_match.eqNullSafe(True)).select(*left.columns)


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    by: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to every same-key range `[start_col, end_col)` containing its timestamp.

    Ranges may have any mix of lengths. Each is indexed by the one or two cells it overlaps in
    the finest grid that is wide enough for it, and each point probes its cell in every grid.
    Null keys and timestamps never match.
    """
    start_micros = F.col("_first")
    end_micros = F.col("_last")
    bits = F.col("_bits")

    def to_cell(micros):
        return F.call_function("shiftright", micros, bits)

    grid_bits = F.coalesce(
        *(
            F.when(F.shiftright(end_micros - start_micros, b) == 0, b)
            for b in _CELL_BITS
        )
    )
    indexed_ranges = (
        ranges.filter(F.col(start_col) < F.col(end_col))
        .withColumns(
            {
                "_first": epoch_micros(F.col(start_col)),
                "_last": epoch_micros(F.col(end_col)),
            }
        )
        .withColumn("_bits", grid_bits)
        .withColumn(
            "_cell", F.explode(F.sequence(to_cell(start_micros), to_cell(end_micros)))
        )
    )
    probes = (
        points.withColumn("_micros", epoch_micros(F.col(time_col)))
        .withColumn("_bits", F.explode(F.lit(list(_CELL_BITS))))
        .withColumn("_cell", to_cell(F.col("_micros")))
    )
    return (
        probes.drop("_micros")
        .join(indexed_ranges.drop("_first", "_last"), [*by, "_bits", "_cell"])
        .filter(
            (F.col(time_col) >= F.col(start_col)) & (F.col(time_col) < F.col(end_col))
        )
        .drop("_bits", "_cell")
    )
