"""Shared helpers for loading corpus tables and deduplicating them by id.

Every operator handles ids the same way: rows with a null id are dropped, and duplicate ids resolve
to the row whose content sorts highest. Columns an operator does not use are ignored, regardless of
their names.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.lookup import broadcast_if_small
from tillwork.sources.scratch import materialize


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key_col: str, content_col: str) -> DataFrame:
    """Return one row per non-null key. Duplicate detection only reads the key column."""
    df = df.filter(F.col(key_col).isNotNull())
    duplicate_keys = (
        df.groupBy(key_col)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(key_col)
    )
    if not duplicate_keys.count():
        return df
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys, "repeated-ids"))
    row_struct = F.struct(*map(quoted, df.columns))
    max_row = F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct))).alias(
        "row"
    )
    deduplicated = (
        df.join(duplicate_keys, key_col, "left_semi")
        .groupBy(key_col)
        .agg(max_row)
        .select("row.*")
    )
    return deduplicated.unionByName(df.join(duplicate_keys, key_col, "left_anti"))


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, deduplicated by id. Null text becomes empty."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text, *extra_cols), "doc_id", "text"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, preserving all columns."""
    excluded_ids = broadcast_if_small(excluded.select("doc_id"))
    remaining = deduplicate_by_key(docs, "doc_id", "text").join(
        excluded_ids, "doc_id", "left_anti"
    )
    return remaining.select(*map(quoted, docs.columns))


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def get_hot_key_threshold(key_counts: DataFrame, count_col: str, max_keys: int) -> int:
    """Return the lowest threshold (at least 2) that at most `max_keys` rows reach in `count_col`.

    Rows at or above the threshold are the hot keys of a join, and are few enough to broadcast.
    """
    count = F.col(count_col)
    # Round large counts down to eight significant bits to bound the size of the collected result.
    bin_width = F.pow(2, F.greatest(F.floor(F.log2(count)) - 7, F.lit(0))).cast("long")
    histogram = sorted(
        key_counts.filter(count > 1)
        .groupBy(count - count % bin_width)
        .count()
        .collect()
    )
    threshold = 2**63 - 1
    for lower_bound, n_keys in reversed(histogram):
        max_keys -= n_keys
        if max_keys < 0:
            break
        threshold = lower_bound
    return threshold


def process_in_passes(
    df: DataFrame, num_passes: int, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split `df` by `doc_id` hash, apply `transform` to each subset and union the results.

    A transform that materializes its result releases its shuffle files, so more passes reduce
    peak disk usage.
    """
    pass_index = F.pmod(F.xxhash64("doc_id"), F.lit(num_passes))
    return reduce(
        DataFrame.union,
        (transform(df.filter(pass_index == i)) for i in range(num_passes)),
    )


def sample_by_hash(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest `row_hash`, a 64-bit hash of a unique row key.

    Rows are prefiltered by hash so that the final task only has to gather a small number of them.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    return (
        df.filter(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash)
        .limit(max_rows)
    )
