"""Delete the events and orders of accounts with right-to-erasure requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.numbers import fingerprint
from tillwork.functions.times import to_day
from tillwork.operators.lookup import lookup
from tillwork.sources.scratch import create_scratch_folder, workspace
from tillwork.sources.stored import Batch, StoredTable
from tillwork.sources.tables import SCHEMAS, load

# Tables that hold personal data, mapped to their id column and partitioning timestamp column.
PERSONAL_TABLES = {
    "shop_events": ("event_id", "received_ts"),
    "order_changes": ("change_id", "received_ts"),
    "order_lines": ("line_id", "placed_ts"),
}


class IncompleteErasureError(RuntimeError):
    """Rows were deleted from the tables but may remain in `folders` left by an earlier run."""

    def __init__(self, folders: list[str]):
        listing = "\n".join(folders)
        super().__init__(
            f"delete these retired folders to complete the erasure:\n{listing}"
        )
        self.folders = folders


class PersonalDataStore:
    """Events, order changes and order lines, partitioned by day and erasable by account."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        metadata_schema = "folder_day DATE, rewritten BOOLEAN"
        self.tables = {
            name: StoredTable(
                spark,
                f"{store}/{name}",
                f"{SCHEMAS[name]}, {metadata_schema}",
                "folder_day",
            )
            for name in PERSONAL_TABLES
        }

    def take_in(self, table_name: str, df: DataFrame) -> None:
        """Deduplicate `df` and append its new rows to the table, skipping a batch already loaded."""
        (key_col, timestamp_col), table = (
            PERSONAL_TABLES[table_name],
            self.tables[table_name],
        )
        batch = Batch(f"rows {df.agg(fingerprint(key_col)).first()[0]}")
        if not table.has(batch):
            metadata_cols = {
                "folder_day": to_day(timestamp_col),
                "rewritten": F.lit(False),
            }
            table.append_new(df.distinct().withColumns(metadata_cols), key_col, batch)

    def erase(self, requests: DataFrame) -> None:
        """Erase the events of each `account_id`, and every order ever linked to it by a change.

        Only the affected partitions are rewritten, and the directories they replace are deleted.
        A run never deletes files written by another run: if such directories remain, the rows are
        still removed from the tables, and `IncompleteErasureError` lists the directories.
        """
        with workspace(self.spark, "erasure") as materialize:
            account_ids = materialize(requests.select("account_id").dropna().distinct())
            changes = self.tables["order_changes"].read()
            account_changes = lookup(
                changes, account_ids, "account_id", how="left_semi"
            )
            order_ids = materialize(account_changes.select("order_id").distinct())
            self._remove("shop_events", account_ids)
            self._remove("order_lines", order_ids)
            # Delete the changes last: a rerun needs them to map order lines to accounts.
            self._remove("order_changes", order_ids)
        if unpurged_folders := [
            folder for table in self.tables.values() for folder in table.purge()
        ]:
            raise IncompleteErasureError(unpurged_folders)

    def inventory(self) -> DataFrame:
        """List every stored row and whether its partition has been `rewritten` by an erasure."""

        def build_table_inventory(table_name: str) -> DataFrame:
            table = self.tables[table_name]
            key_col = PERSONAL_TABLES[table_name][0]
            owner_cols = (
                (F.col(col_name) if col_name in table.columns else F.lit(None))
                .cast("long")
                .alias(col_name)
                for col_name in ("account_id", "order_id")
            )
            id_cols = F.lit(table_name).alias("table_name"), F.col(key_col).alias(
                "row_id"
            )
            return table.read().select(*id_cols, "folder_day", *owner_cols, "rewritten")

        return reduce(DataFrame.union, map(build_table_inventory, PERSONAL_TABLES))

    def _remove(self, table_name: str, keys: DataFrame) -> None:
        table, (join_key,) = self.tables[table_name], keys.columns
        if affected_days := table.partitions_of(
            lookup(table.read(), keys, join_key, how="left_semi")
        ):
            retained_rows = lookup(
                table.read(affected_days), keys, join_key, how="left_anti"
            )
            table.replace(
                retained_rows.withColumn("rewritten", F.lit(True)),
                partitions=affected_days,
            )


def account_erasure(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load events and orders into daily partitions, then apply the erasure requests.

    Returns an inventory of the remaining rows. Signed-out events are retained, as are lines whose
    order has no change record. See `PersonalDataStore.erase` for how replaced files are handled.
    """
    data_store = PersonalDataStore(
        spark, store or create_scratch_folder(spark, "personal-data")
    )
    for table_name in PERSONAL_TABLES:
        data_store.take_in(table_name, load(spark, data_dir, table_name))
    data_store.erase(load(spark, data_dir, "erasure_requests"))
    return data_store.inventory()
