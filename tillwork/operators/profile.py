"""Summary statistics for every column of a table, computed in a single pass."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillwork.functions.numbers import sum_or_zero
from tillwork.operators.sketches import group_for_partial_merge

# 2^12 HyperLogLog registers: about 2 KB per column and task, with a standard error of 1.6%.
HLL_LG_CONFIG_K = 12
_ORDERED_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its `row_count`, `null_count` and `distinct_estimate`.

    Numeric, temporal and boolean columns also get `min_value` and `max_value`, as strings. String
    and array columns get `max_length` instead, so that no customer text leaks into a profile.
    Each struct field gets its own row, as `column.field`, and is null wherever the struct is null.
    """
    columns = list(_walk_schema(df.schema))
    partials = group_for_partial_merge(df).agg(
        *(_partial_stats(name, dtype) for name, dtype in columns)
    )
    stats = F.array(*(_merge_stats(name) for name, _ in columns))
    return partials.agg(stats.alias("_figures")).select(F.inline("_figures"))


def _walk_schema(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from _walk_schema(field.dataType, f"{prefix}{field.name}.")


def _partial_stats(name: str, dtype: DataType) -> Column:
    value = F.col(name)
    null_value = F.lit(None).cast("int")
    orderable = value if isinstance(dtype, _ORDERED_TYPES) else null_value
    length_by_type = {StringType: F.length(value), ArrayType: F.array_size(value)}
    return F.struct(
        F.count("*").alias("rows"),
        F.count_if(value.isNull()).alias("nulls"),
        F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
        ).alias("sketch"),
        F.min(orderable).alias("least"),
        F.max(orderable).alias("greatest"),
        F.max(length_by_type.get(type(dtype), null_value)).alias("longest"),
    ).alias(name)


def _merge_stats(name: str) -> Column:
    partial = F.col(f"`{name}`")
    return F.struct(
        F.lit(name).alias("column_name"),
        sum_or_zero(partial["rows"]).alias("row_count"),
        sum_or_zero(partial["nulls"]).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg(partial["sketch"])).alias(
            "distinct_estimate"
        ),
        F.min(partial["least"]).cast("string").alias("min_value"),
        F.max(partial["greatest"]).cast("string").alias("max_value"),
        F.max(partial["longest"]).alias("max_length"),
    )
