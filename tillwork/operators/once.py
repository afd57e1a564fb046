"""Single evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but evaluate `expr` once per row however often it is referenced.

    The optimizer inlines a plain projection into every downstream filter that references it. It
    cannot inline through a generator, even one that always yields a single row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
