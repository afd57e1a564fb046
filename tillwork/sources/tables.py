"""Input tables and their declared schemas.

Each table is stored in the data folder as `<name>.parquet`, either a file or a folder of files.
Timestamps have no time zone and represent UTC. Columns named `*_cents` hold integer cents.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Raw shop feeds. Rows that share an event_id or a change_id are exact duplicates.
    "shop_events": """
        event_id BIGINT, event_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ, account_id BIGINT,
        device_id BIGINT, channel STRING, event_type STRING, product_id BIGINT,
        value_cents BIGINT, load_ms INT, search_text STRING, props STRING""",
    "order_changes": """
        change_id BIGINT, order_id BIGINT, op STRING, changed_ts TIMESTAMP_NTZ,
        received_ts TIMESTAMP_NTZ, account_id BIGINT, status STRING, total_cents BIGINT,
        note STRING""",
    "order_lines": """
        line_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, discount_pct INT,
        amount_cents BIGINT, placed_ts TIMESTAMP_NTZ, shipped_ts TIMESTAMP_NTZ,
        was_returned BOOLEAN""",
    "payment_lines": "row_id BIGINT, file_name STRING, line_no INT, line_text STRING",
    "stock_snapshots": """
        snapshot_date DATE, depot STRING, product_id BIGINT, grade STRING, units INT""",
    "price_changes": """
        price_id BIGINT, product_id BIGINT, valid_ts TIMESTAMP_NTZ, price_cents BIGINT""",
    "promotions": """
        promo_id BIGINT, product_id BIGINT, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ,
        headline STRING""",
    "accounts": """
        account_id BIGINT, email STRING, sales_region STRING, country STRING, segment STRING,
        signup_ts TIMESTAMP_NTZ""",
    "products": """
        product_id BIGINT, category_id BIGINT, title STRING, tags ARRAY<STRING>,
        parcel STRUCT<weight_g: INT, fragile: BOOLEAN>, blurb STRING""",
    "categories": "category_id BIGINT, parent_id BIGINT, category_name STRING",
    "erasure_requests": "request_id BIGINT, account_id BIGINT, requested_ts TIMESTAMP_NTZ",
    # The sales star schema and the application log.
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": """
        c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING""",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": """
        p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT,
        p_retailprice DOUBLE""",
    "orders": """
        o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "lineitem": """
        l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT,
        l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE,
        l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ""",
    "events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE,
        props STRING""",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. The limit lets the optimizer prune it from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
