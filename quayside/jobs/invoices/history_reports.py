"""Reports built on the audit columns of the append-only invoice history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import total
from quayside.jobs.invoices.inputs import read_production_history
from quayside.jobs.warehouse import read_source, make_target
from quayside.operators.audit import LOAD_TIME
from quayside.operators.changes import full_outer_join_as_structs
from quayside.operators.history import (
    audit_loads,
    get_current_records,
    summarize_by_day,
    compute_daily_growth,
    known_at,
    build_version_ranges,
)
from quayside.operators.marks import extract_after_mark, get_high_watermark

MONTH_END_CUTOFFS = (
    *(datetime(2024, month, 1) for month in range(2, 13)),
    datetime(2025, 1, 1),
)
COMPARED_COLUMNS = ("status", "amount", "modified_at")


def invoice_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's versions with their validity ranges. Unchanged reloads do not create a version."""
    return build_version_ranges(
        read_production_history(spark, data_dir),
        "invoice_id",
        ["supplier_id", "status", "amount"],
    )


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count and total amount per status as of each month end, based on load time."""
    history = read_production_history(spark, data_dir).select(
        "invoice_id", LOAD_TIME, "status", "amount"
    )
    return (
        known_at(history, "invoice_id", MONTH_END_CUTOFFS)
        .groupBy("known_at", "status")
        .agg(
            F.count("*").alias("n_invoices"),
            total("amount").cast("decimal(38,2)").alias("amount"),
        )
    )


def history_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new, changed, unchanged and duplicate row counts and the resulting watermark of each past load."""
    return audit_loads(
        read_source(spark, data_dir, "invoice_history"),
        "invoice_id",
        COMPARED_COLUMNS,
        "modified_at",
    )


def history_distinct_growth(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return daily and cumulative row and distinct invoice counts, reading only loads not yet summarized."""
    summary_target = make_target(spark, database, "invoice_daily_summaries")
    summary_target.recover()
    watermark = get_high_watermark(summary_target.history(), "last_load_time")
    new_rows = extract_after_mark(
        read_source(spark, data_dir, "invoice_history"), LOAD_TIME, watermark
    )
    summary_target.append(summarize_by_day(new_rows, "invoice_id"))
    return compute_daily_growth(summary_target.history()).withColumnsRenamed(
        {"day_entities": "day_invoices", "total_entities": "total_invoices"}
    )


def invoice_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices that differ between source and target. The next run fixes only the pending ones."""
    history = read_production_history(spark, data_dir).select(
        "invoice_id", LOAD_TIME, *COMPARED_COLUMNS
    )
    invoices = read_source(spark, data_dir, "invoices").select(
        "invoice_id", *COMPARED_COLUMNS
    )
    watermark = history.agg(F.max("modified_at")).scalar()
    target, source = F.col("old"), F.col("new")
    finding = (
        F.when(source.isNull(), "deleted")
        .when(watermark.isNull() | (source["modified_at"] > watermark), "pending")
        .when(target.isNull(), "missing")
        .when(~source["modified_at"].eqNullSafe(target["modified_at"]), "stale")
        .otherwise("silent")
    )
    return (
        full_outer_join_as_structs(
            get_current_records(history, "invoice_id").drop(LOAD_TIME),
            invoices,
            ["invoice_id"],
        )
        .filter(~source.eqNullSafe(target))
        .select(
            "invoice_id",
            finding.alias("finding"),
            source["amount"].alias("source_amount"),
            target["amount"].alias("target_amount"),
            source["modified_at"].alias("source_modified"),
            target["modified_at"].alias("target_modified"),
        )
    )
