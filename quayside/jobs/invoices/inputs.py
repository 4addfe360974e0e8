"""Shared inputs for the invoice jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.warehouse import read_source, make_target
from quayside.operators.audit import SOURCE_ENV
from quayside.sinks.target import Target

# Source columns stored in the history, and source columns that the strict type mapping rejects.
HISTORY_COLUMNS = (
    "invoice_id",
    "invoice_no",
    "supplier_id",
    "status",
    "amount",
    "modified_at",
)
UNMAPPED_COLUMNS = ("due_date", "scan_score")


def is_from_production() -> Column:
    """Return a predicate for history rows loaded from production. Other rows must not advance the watermark."""
    return F.col(SOURCE_ENV) == "prod"


def read_production_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "invoice_history").filter(is_from_production())


def get_history_target(
    spark: SparkSession, data_dir: str, database: str | None
) -> Target:
    """Return the invoice history target, seeding it with the rows from earlier runs if the table does not exist."""
    target = make_target(spark, database, "invoice_history")
    target.recover()
    if target.history() is None:
        target.rewrite_history(read_source(spark, data_dir, "invoice_history"))
    return target
