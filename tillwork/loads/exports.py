"""Export the order change feed for downstream systems."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import month_start
from tillwork.sources.formats import FORMATS, read_table, write_table
from tillwork.sources.scratch import create_scratch_folder
from tillwork.sources.tables import load


def table_round_trip(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export the order changes to Parquet, ORC, CSV and JSON, and read each export back.

    Exports are written to `<store>/<format>`, partitioned by month; those paths must not exist yet.
    The feed is ordered by arrival, so each task covers few months and no shuffle is needed.
    """
    store = store or create_scratch_folder(spark, "exports")
    changes = load(spark, data_dir, "order_changes")
    changes_with_month = changes.withColumn("change_month", month_start("changed_ts"))
    exports = []
    for file_format in FORMATS:
        path = f"{store}/{file_format}"
        write_table(changes_with_month, path, file_format, ["change_month"])
        reloaded = read_table(spark, path, file_format, changes_with_month.schema)
        exports.append(
            reloaded.select(F.lit(file_format).alias("file_format"), *changes.columns)
        )
    return reduce(DataFrame.unionByName, exports)
