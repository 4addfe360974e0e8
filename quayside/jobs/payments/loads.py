"""Load landed payment files and reconcile payments with invoices."""

import string
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import total
from quayside.jobs.warehouse import read_source, make_target
from quayside.plans.landed_files import load_valid_files, load_with_quarantine
from quayside.sources.block_files import validate_block_files
from quayside.sources.landed_csv import CheckedFiles, validate_files
from quayside.streaming.landed_files import stream_landed_files
from quayside.streaming.replay import replay

PAYMENT_SCHEMA = """
    payment_ref string, invoice_no string, paid_at timestamp_ntz, amount decimal(18,2), is_reversal boolean,
    note string"""


def payment_files_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load payment files, matching columns by header name. Files with any error are skipped and listed as rejected."""
    target = make_target(spark, database, "payments")
    load_valid_files(_validate_payment_files(spark, data_dir), target)
    return target.history()


def payment_rows_quarantine(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load valid payment records and return the quarantined records with their rejection reasons."""
    target = make_target(spark, database, "payment_records")
    load_with_quarantine(_validate_payment_files(spark, data_dir), target)
    return target.beside("quarantine").history()


def payment_archive_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load archived bulk files of any size from their stored blocks, quarantining invalid records."""
    target = make_target(spark, database, "payment_archive")
    load_with_quarantine(
        validate_block_files(
            read_source(spark, data_dir, "payment_blocks"), PAYMENT_SCHEMA
        ),
        target,
    )
    return target.history()


def stream_payment_files(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load payment files as a stream, skipping duplicate deliveries."""
    files = read_source(spark, data_dir, "payment_files")
    target = make_target(spark, database, "payment_stream")
    replay(partial(stream_landed_files, schema=PAYMENT_SCHEMA, target=target), files)
    return target.history().drop("content_sha256")


def invoice_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed and paid amounts per invoice number, deduplicating redelivered payments."""
    files = _validate_payment_files(spark, data_dir).stored()
    amount = F.col("amount")
    is_payment = F.col("is_payment")
    payments = (
        files.accepted_records()
        .select("payment_ref", "invoice_no", amount, "is_reversal")
        .distinct()
    )
    signed_amount = F.when(F.col("is_reversal"), -amount).otherwise(amount)
    entries = payments.select(
        "invoice_no", signed_amount.alias("amount"), F.lit(True).alias("is_payment")
    ).union(
        read_source(spark, data_dir, "invoices").select(
            "invoice_no", amount, F.lit(False)
        )
    )
    normalized_invoice_no = F.translate(
        F.trim("invoice_no"), string.ascii_lowercase, string.ascii_uppercase
    )
    match_status = (
        F.when(F.col("n_invoices") == 0, "no_invoice")
        .when(F.col("n_payments") == 0, "unpaid")
        .when(F.col("paid") == F.col("billed"), "settled")
        .otherwise("differs")
    )
    return (
        entries.filter(F.trim("invoice_no") != "")
        .groupBy(normalized_invoice_no.alias("invoice_no"))
        .agg(
            F.count_if(~is_payment).alias("n_invoices"),
            total(F.when(~is_payment, amount)).cast("decimal(38,2)").alias("billed"),
            F.count_if(is_payment).alias("n_payments"),
            total(F.when(is_payment, amount)).cast("decimal(38,2)").alias("paid"),
        )
        .withColumn("finding", match_status)
    )


def _validate_payment_files(spark: SparkSession, data_dir: str) -> CheckedFiles:
    return validate_files(
        read_source(spark, data_dir, "payment_files"), PAYMENT_SCHEMA, ["file_id"]
    )
