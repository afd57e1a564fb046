"""Referential integrity checks on the input tables' foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import sum_or_zero
from tillwork.sources.tables import load

# Each entry is (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("shop_events", "account_id", "accounts", "account_id"),
    ("shop_events", "product_id", "products", "product_id"),
    ("order_changes", "account_id", "accounts", "account_id"),
    ("order_lines", "order_id", "order_changes", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("price_changes", "product_id", "products", "product_id"),
    ("promotions", "product_id", "products", "product_id"),
    ("stock_snapshots", "product_id", "products", "product_id"),
    ("products", "category_id", "categories", "category_id"),
    ("categories", "parent_id", "categories", "category_id"),
    ("erasure_requests", "account_id", "accounts", "account_id"),
    ("nation", "n_regionkey", "region", "r_regionkey"),
    ("customer", "c_nationkey", "nation", "n_nationkey"),
    ("supplier", "s_nationkey", "nation", "n_nationkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
)


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the rows whose ID is null or missing from the parent table.

    Rows are counted as delivered, including duplicates. Each table is first aggregated to one row
    per ID, and all keys are then checked in a single join.
    """
    child_tables = dict.fromkeys(table for table, *_ in FOREIGN_KEYS)
    child_dfs = (
        _explode_foreign_keys(load(spark, data_dir, table), table)
        for table in child_tables
    )
    parent_dfs = (
        load(spark, data_dir, table).select(
            F.lit(f"{table}.{column}"), F.col(column).cast("long")
        )
        for table, column in dict.fromkeys(key[2:] for key in FOREIGN_KEYS)
    )
    parent_keys = reduce(DataFrame.union, parent_dfs).toDF("home", "id").distinct()
    orphan_id = F.when(F.col("is_known").isNull(), F.col("id"))
    return (
        reduce(DataFrame.union, child_dfs)
        .groupBy("table_name", "column_name", "home", "id")
        .count()
        .join(parent_keys.withColumn("is_known", F.lit(True)), ["home", "id"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(F.when(F.col("id").isNull(), F.col("count"))).alias(
                "null_rows"
            ),
            sum_or_zero(F.when(orphan_id.isNotNull(), F.col("count"))).alias(
                "orphan_rows"
            ),
            F.count(orphan_id).alias("orphan_ids"),
            F.min(orphan_id).alias("first_orphan_id"),
        )
    )


def _explode_foreign_keys(df: DataFrame, table: str) -> DataFrame:
    """Explode each row into one row per foreign key of `table`, in a single pass."""
    key_structs = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(".".join(parent)).alias("home"),
            F.col(column).cast("long").alias("id"),
        )
        for child_table, column, *parent in FOREIGN_KEYS
        if child_table == table
    )
    return df.select(F.inline(F.array(*key_structs)))
