"""Row-level diff of two tables without a primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff(old_df: DataFrame, new_df: DataFrame, *, as_sets: bool = False) -> DataFrame:
    """Return each distinct row with its count (`copies`) per `diff_kind`: kept, added or removed.

    Comparison is null-safe. Duplicates are counted unless `as_sets` is true. Rows are aggregated
    before the single shuffle, so heavily duplicated rows do not cause skew.
    """
    combined = old_df.withColumn("_new", F.lit(False)).unionByName(
        new_df.withColumn("_new", F.lit(True))
    )
    old_count = F.count_if(~F.col("_new"))
    new_count = F.count_if("_new")
    if as_sets:
        old_count = F.least(old_count, F.lit(1))
        new_count = F.least(new_count, F.lit(1))
    counts = combined.groupBy(*old_df.columns).agg(
        old_count.alias("_before"), new_count.alias("_after")
    )
    counts_by_kind = {
        "kept": F.least("_before", "_after"),
        "added": F.col("_after") - F.col("_before"),
        "removed": F.col("_before") - F.col("_after"),
    }
    diff_structs = [
        F.struct(F.lit(kind).alias("diff_kind"), count.alias("copies"))
        for kind, count in counts_by_kind.items()
    ]
    return counts.select(*old_df.columns, F.inline(F.array(*diff_structs))).filter(
        F.col("copies") > 0
    )
