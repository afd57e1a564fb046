"""Export orders as nested JSON documents for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.changes import get_latest_records
from tillwork.operators.lookup import lookup
from tillwork.sources.feeds import is_delete
from tillwork.sources.formats import read_table, write_table
from tillwork.sources.scratch import create_scratch_folder
from tillwork.sources.tables import load

BUYER_FIELDS = ("account_id", "country", "segment")
LINE_FIELDS = ("line_id", "product_id", "quantity", "amount_cents", "title", "tags")


def order_documents(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write each non-deleted order as a JSON Lines record with its buyer and order lines.

    Each order reflects its latest change. An unknown account or product keeps its id and has null
    attributes. Returns the documents read back from the new `order_documents` directory. Each
    document is a single value, so an order's lines must fit in one task's memory.
    """
    changes = load(spark, data_dir, "order_changes").drop(
        "changed_ts", "received_ts", "note"
    )
    orders = get_latest_records(changes, ["order_id"], "change_id").filter(~is_delete())
    orders = lookup(orders, load(spark, data_dir, "accounts"), "account_id")
    products = load(spark, data_dir, "products")
    lines = (
        lookup(load(spark, data_dir, "order_lines"), products, "product_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(F.struct(*LINE_FIELDS))).alias("lines"))
    )
    documents = orders.join(lines, "order_id", "left").select(
        "order_id",
        "status",
        "total_cents",
        F.when(F.col("account_id").isNotNull(), F.struct(*BUYER_FIELDS)).alias("buyer"),
        F.coalesce("lines", F.array()).alias("lines"),
    )
    path = f"{store or create_scratch_folder(spark, 'order-documents')}/order_documents"
    write_table(documents, path, "json")
    return read_table(spark, path, "json", documents.schema)
