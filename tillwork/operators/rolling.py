"""Running and rolling metrics per key."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.times import interval_literal
from tillwork.operators.slices import SlicedWindow, lag, running_sum


def add_rolling_metrics(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Add the `running_total`, `last_n_total` and `change` of `value_col` within each key.

    `order` must be unique within a key. In the totals a null counts as 0 and still occupies a row
    of the window. `change` is the difference from the previous row.
    """
    lags = {f"_lag{offset}": lag(value_col, offset) for offset in range(1, max(n, 2))}
    window = SlicedWindow(by, order, like=df)
    windowed = window.apply(df, running_total=running_sum(value_col), **lags)
    last_n = [F.coalesce(name, F.lit(0)) for name in [value_col, *lags][:n]]
    return windowed.select(
        *df.columns,
        "running_total",
        sum(last_n[1:], last_n[0]).alias("last_n_total"),
        (F.col(value_col) - F.col("_lag1")).alias("change"),
    )


def trailing_sums(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    span: timedelta,
    sums: Mapping[str, Column],
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add integer `sums` per key over `(time_col - span, time_col]`. Timestamps must be non-null.

    A sliding window frame is re-aggregated for every row, which is quadratic for a hot key.
    Instead each row is added to a running total at its timestamp and subtracted `span` later.
    For `like`, see `SlicedWindow`.
    """
    signs = F.explode(F.lit([1, -1]))
    is_original = F.col("_sign") > 0
    delta_ts = (
        F.when(is_original, F.col(time_col))
        .otherwise(F.col(time_col) + interval_literal(span))
        .alias(time_col)
    )
    passthrough_cols = [name for name in df.columns if name not in (*by, time_col)]
    deltas = df.withColumn("_sign", signs).select(
        *by,
        "_sign",
        delta_ts,
        *(F.when(is_original, F.col(name)).alias(name) for name in passthrough_cols),
        *((expr * F.col("_sign")).alias(name) for name, expr in sums.items()),
    )
    window = SlicedWindow(
        by, [time_col], (like or df).withColumn("_sign", signs).select(*by, delta_ts)
    )
    totals = window.apply(deltas, **{name: running_sum(name) for name in sums})
    return totals.filter(is_original).select(*df.columns, *sums)
