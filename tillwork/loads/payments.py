"""Load CSV lines from payment gateways into a typed table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.strict_csv import split_record
from tillwork.operators.lookup import lookup
from tillwork.operators.once import with_column_once
from tillwork.operators.rules import first_matching_label
from tillwork.sources.scratch import create_scratch_folder, workspace
from tillwork.sources.stored import StoredTable
from tillwork.sources.tables import load

HEADER = "payment_ref,order_id,paid_at,amount,memo"
# Expected gateway format for each validated field.
ORDER_ID_PATTERN = "[0-9]{1,18}"
PAID_AT_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
AMOUNT_PATTERN = r"-?[0-9]{1,12}\.[0-9]{2}"

PAYMENT_SCHEMA = """
    row_id BIGINT, payment_ref STRING, order_id BIGINT, paid_at TIMESTAMP_NTZ,
    amount_cents BIGINT, memo STRING"""
RAW_LINE_SCHEMA = (
    "row_id BIGINT, file_name STRING, line_no INT, line_text STRING, verdict STRING"
)


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields and a `verdict`: skipped, bad_shape, bad_value or valid."""
    field_names = HEADER.split(",")
    ref, order_id, paid_at, amount, memo = (
        F.col("fields")[index] for index in range(len(field_names))
    )
    cents = F.replace(_null_unless_matches(AMOUNT_PATTERN, amount), F.lit("."))
    split_lines = with_column_once(
        lines, "fields", split_record(F.col("line_text"), len(field_names))
    )
    typed_lines = split_lines.withColumns(
        {
            "payment_ref": F.nullif(ref, F.lit("")),
            "order_id": _null_unless_matches(ORDER_ID_PATTERN, order_id).try_cast(
                "long"
            ),
            "paid_at": _null_unless_matches(PAID_AT_PATTERN, paid_at).try_cast(
                "timestamp_ntz"
            ),
            "amount_cents": cents.cast("long"),
            "memo": F.nullif(memo, F.lit("")),
        }
    )
    required_cols = ("payment_ref", "order_id", "paid_at", "amount_cents")
    failure_conditions = {
        "skipped": F.col("line_text").isin("", HEADER),
        "bad_shape": F.col("fields").isNull(),
        "bad_value": F.greatest(*(F.col(name).isNull() for name in required_cols)),
    }
    return typed_lines.withColumn(
        "verdict", first_matching_label(failure_conditions, otherwise="valid")
    ).drop("fields")


class PaymentLedger:
    """Routes each gateway line to exactly one table: loaded, superseded, quarantine or skipped."""

    def __init__(self, spark: SparkSession, store: str):
        self.loaded = StoredTable(
            spark,
            f"{store}/payments",
            PAYMENT_SCHEMA,
            key=["payment_ref"],
            sequence="row_id",
        )
        self.superseded = StoredTable(
            spark, f"{store}/superseded_payments", PAYMENT_SCHEMA
        )
        self.quarantine = StoredTable(
            spark, f"{store}/payment_quarantine", RAW_LINE_SCHEMA
        )
        self.skipped = StoredTable(
            spark, f"{store}/skipped_payment_lines", RAW_LINE_SCHEMA
        )

    def ingest(self, lines: DataFrame) -> None:
        """Upsert the latest line for each payment, ignoring lines that were already ingested.

        Only the payments referenced in `lines` are shuffled and written.
        """
        with workspace(lines.sparkSession, "payments") as materialize:
            parsed = materialize(parse_payment_lines(lines))
            verdict = F.col("verdict")
            self.skipped.append_new(parsed.filter(verdict == "skipped"), "row_id")
            self.quarantine.append_new(
                parsed.filter(verdict.startswith("bad_")), "row_id"
            )

            valid_rows = parsed.filter(verdict == "valid").select(*self.loaded.columns)
            existing_rows = self.loaded.read_matching(valid_rows, "payment_ref")
            new_rows = valid_rows.join(existing_rows, "row_id", "left_anti").withColumn(
                "is_new", F.lit(True)
            )
            candidates = new_rows.union(
                existing_rows.withColumn("is_new", F.lit(False))
            )
            latest_row_ids = candidates.groupBy("payment_ref").agg(
                F.max("row_id").alias("last_row_id")
            )
            candidates = materialize(lookup(candidates, latest_row_ids, "payment_ref"))
            is_latest = F.col("row_id") == F.col("last_row_id")
            # Write superseded rows first, so a failure between the two writes cannot lose them.
            self.superseded.append_new(candidates.filter(~is_latest), "row_id")
            self.loaded.append(candidates.filter(is_latest & F.col("is_new")))
        for table in (self.skipped, self.quarantine, self.superseded, self.loaded):
            table.fold()

    def outcomes(self) -> DataFrame:
        """Return one row per line with its verdict, plus its parsed fields if it was valid."""
        loaded = self.loaded.read().withColumn("verdict", F.lit("loaded"))
        superseded = self.superseded.read().withColumn("verdict", F.lit("superseded"))
        rejected = (
            self.quarantine.read()
            .union(self.skipped.read())
            .select("row_id", "verdict")
        )
        return rejected.unionByName(loaded.union(superseded), allowMissingColumns=True)


def payment_file_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the latest version of each payment and quarantine invalid lines.

    Returns one row per input line with its verdict: loaded, superseded by a later line of the same
    payment, skipped as empty or a header, or quarantined for malformed CSV or an invalid value.
    """
    ledger = PaymentLedger(spark, store or create_scratch_folder(spark, "payments"))
    ledger.ingest(load(spark, data_dir, "payment_lines"))
    return ledger.outcomes()


def _null_unless_matches(pattern: str, field: Column) -> Column:
    return F.when(field.rlike(rf"\A{pattern}\z"), field)
