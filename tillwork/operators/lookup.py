"""Joins between a large fact table and a lookup table with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.sources.scratch import materialize

BROADCAST_ROWS = 500_000


def lookup(
    facts: DataFrame, lookup_df: DataFrame, *on: str, how: str = "left"
) -> DataFrame:
    """Join `facts` to `lookup_df` on the columns `on`, tolerating skewed join keys.

    Spark broadcasts `lookup_df` if it is smaller than `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise both sides are shuffled, and adaptive query execution (AQE) splits a hot key's rows
    across tasks. AQE skips this when the join shares its shuffle with an upstream or downstream
    aggregation on the same key. The extra hash join key prevents that shuffle reuse.
    """
    left_keys = [F.col(name) for name in on]
    right_keys = [
        F.col(f"_their_{name}").try_cast(facts.schema[name].dataType) for name in on
    ]
    conditions = [
        left == right for left, right in zip(left_keys, right_keys, strict=True)
    ]
    conditions.append(F.hash(*left_keys) == F.hash(*right_keys))
    renames = {name: f"_their_{name}" for name in on}
    return facts.join(lookup_df.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def find_missing_keys(facts: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key` in `facts` that are missing from `lookup_df`.

    The result is usually small even when `lookup_df` is huge. It is materialized, so Spark knows
    its size and can join it back to the facts without shuffling them.
    """
    fact_keys = facts.select(key).filter(F.col(key).isNotNull()).distinct()
    return materialize(fact_keys.join(lookup_df, key, "left_anti"), "missing-keys")


def broadcast_if_small(df: DataFrame, array_col: str | None = None) -> DataFrame:
    """Add a broadcast hint if `df` has at most `BROADCAST_ROWS` rows, else return it unchanged.

    This avoids shuffling a wide table on the other side of the join. `df` must be cheap to count
    and have narrow rows, apart from `array_col`, whose elements each count as a row.
    """
    countable_df = df.select(F.explode_outer(array_col)) if array_col else df
    return F.broadcast(df) if countable_df.count() <= BROADCAST_ROWS else df
