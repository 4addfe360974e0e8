"""Load jobs for the invoice database."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import MappingError
from quayside.functions.csv_text import CsvDialect
from quayside.jobs.invoices.inputs import (
    HISTORY_COLUMNS,
    UNMAPPED_COLUMNS,
    is_from_production,
    get_history_target,
    read_production_history,
)
from quayside.jobs.warehouse import make_prod_audit, read_source, make_target
from quayside.operators.audit import LOAD_TIME, RAW, RUN_ID
from quayside.operators.changes import ACTION, merge_full_extract
from quayside.operators.history import get_current_records
from quayside.operators.mappers import mssql_mapper
from quayside.plans.incremental import load_incrementally
from quayside.plans.load import run_load
from quayside.sinks.csv_files import CsvSink
from quayside.sinks.tables import TableSink
from quayside.sources.csv_folders import read_csv_records
from quayside.storage import new_scratch_path

logger = logging.getLogger(__name__)

RAW_ONLY_COLUMNS = ("cost_centre", "is_credit_note", "terms_days")
RECEIVER_DIALECT = CsvDialect(delimiter=";", line_ending="\r\n")
APPROVALS_SCHEMA = """
    modified_at date, invoice_id bigint, approved_by string, amount decimal(18,0), terms_days string, status string"""


def invoice_full_refresh(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Fully refresh the invoice table using the strict type mapping. A second run with unmapped types is rejected."""
    invoices = read_source(spark, data_dir, "invoices")
    target = make_target(spark, database, "invoices", postfix="")
    for run_id, extract in (("r1", invoices.drop(*UNMAPPED_COLUMNS)), ("r2", invoices)):
        try:
            run_load(
                extract,
                TableSink(target, "snapshot"),
                mapper=mssql_mapper,
                audit=make_prod_audit("invoices", run_id),
            )
        except MappingError as exc:
            logger.info("Run %s was refused: %s", run_id, exc)
    return target.latest()


def invoice_incremental_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    run_id: str = "next",
) -> DataFrame:
    """Run the next nightly load, appending invoices changed since the production watermark, and return the history.

    As in earlier runs, the raw payload includes three source columns that the table does not. Each
    nightly run needs a unique `run_id`, because repeating one appends nothing.
    """
    target = get_history_target(spark, data_dir, database)
    load_incrementally(
        read_source(spark, data_dir, "invoices").select(
            *HISTORY_COLUMNS, *RAW_ONLY_COLUMNS
        ),
        target,
        "modified_at",
        trusted=is_from_production(),
        schema=target.history().schema,
        audit=make_prod_audit("invoices", run_id, version="2"),
        raw=True,
    )
    return target.history().drop(RAW)


def load_declared_schema(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load invoices with uppercase column names, conforming them to the declared schema's names, order and types."""
    invoices = read_source(spark, data_dir, "invoices")
    target = make_target(spark, database, "invoice_approvals")
    run_load(
        invoices.toDF(*map(str.upper, invoices.columns)),
        TableSink(target, schema=APPROVALS_SCHEMA),
    )
    return target.history()


def invoice_upsert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Merge a full extract into the one-row-per-invoice table, seeding it from the history if it does not exist."""
    target = make_target(spark, database, "invoice_current", postfix="")
    target.recover()
    if target.latest() is None:
        history = read_production_history(spark, data_dir).select(
            *HISTORY_COLUMNS, RUN_ID, LOAD_TIME
        )
        current = get_current_records(history, "invoice_id")
        target.replace(
            current.select(*HISTORY_COLUMNS, F.lit("keep").alias(ACTION), RUN_ID)
        )
    extract = read_source(spark, data_dir, "invoices").select(*HISTORY_COLUMNS)
    target.replace(
        merge_full_extract(target.latest(), extract, ["invoice_id"], "merge"), "merge"
    )
    return target.latest()


def invoices_to_csv(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    dialect: CsvDialect = RECEIVER_DIALECT,
) -> DataFrame:
    """Export the invoices in the receiver's CSV dialect and return each record exactly as written."""
    invoices = read_source(spark, data_dir, "invoices").select(
        "invoice_id", "invoice_no", "supplier_name", "status", "amount", "remark"
    )
    report = run_load(
        invoices, CsvSink(folder or new_scratch_path(spark, "invoices-csv"), dialect)
    )
    invoice_id = F.regexp_extract("record", r"-?\d+", 0).cast("bigint")
    records = read_csv_records(spark, report.result, dialect)
    return records.select(
        invoice_id.alias("invoice_id"), F.col("record").alias("csv_record")
    )
