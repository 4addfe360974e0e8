"""Watermarks from the invoice history, incremental extracts based on them, and two basic type mappings."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.invoices.inputs import (
    HISTORY_COLUMNS,
    UNMAPPED_COLUMNS,
    read_production_history,
)
from quayside.jobs.warehouse import read_source, make_target
from quayside.operators.conform import conform
from quayside.operators.mappers import mssql_mapper, text_mapper
from quayside.operators.marks import (
    MarkRule,
    aggregate_per_mark,
    extract_after_mark,
    extract_per_mark,
    get_high_watermark,
    marks_from_query,
)
from quayside.plans.load import run_load
from quayside.sinks.tables import TableSink

SUPPLIER_WATERMARKS_SQL = """
    SELECT supplier_id, max(modified_at) AS mark_ts
    FROM {history}
    WHERE _load__source_env = 'prod' AND supplier_id IS NOT NULL
    GROUP BY supplier_id
"""
LOADED_WINDOWS_SQL = """
    SELECT _load__run_id AS mark_run, supplier_id, min(modified_at) AS from_ts, max(modified_at) AS to_ts,
           count(DISTINCT invoice_id) AS n_loaded
    FROM {history}
    WHERE _load__source_env = 'prod' AND supplier_id IS NOT NULL
    GROUP BY _load__run_id, supplier_id
"""
# A run that loaded only rows with a null `modified_at` gets no window, rather than an unbounded one.
WINDOW_WATERMARK_RULE = MarkRule(
    ["supplier_id"],
    "modified_at",
    after="from_ts",
    until="to_ts",
    inclusive=True,
    condition="mark.from_ts IS NOT NULL",
)
WINDOW_AGGREGATES = {
    "n_invoices": "count(*)",
    "n_statuses": "count(DISTINCT status)",
    "amount": "CAST(sum(amount) AS DECIMAL(38, 2))",
}


def supplier_marks(
    spark: SparkSession, data_dir: str, mark_query: str = SUPPLIER_WATERMARKS_SQL
) -> DataFrame:
    """Query the target for each supplier's watermark: the latest `modified_at` among its loaded invoices."""
    return marks_from_query(
        spark, mark_query, history=read_source(spark, data_dir, "invoice_history")
    )


def invoices_per_supplier_mark(
    spark: SparkSession, data_dir: str, mark_query: str = SUPPLIER_WATERMARKS_SQL
) -> DataFrame:
    """Extract invoices modified after their supplier's watermark. Suppliers without a watermark are skipped."""
    invoices = read_source(spark, data_dir, "invoices").select(
        "invoice_id", "supplier_id", "amount", "modified_at"
    )
    rule = MarkRule(keys=["supplier_id"], column="modified_at", after="mark_ts")
    return extract_per_mark(
        invoices, supplier_marks(spark, data_dir, mark_query), rule, carry=["mark_ts"]
    )


def invoice_window_totals_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    mark_query: str = LOADED_WINDOWS_SQL,
    rule: MarkRule = WINDOW_WATERMARK_RULE,
    aggregates: Mapping[str, str] = WINDOW_AGGREGATES,
) -> DataFrame:
    """Recompute source totals for each previously loaded supplier window and publish them as a snapshot."""
    target = make_target(spark, database, "invoice_window_totals")
    run_load(
        partial(
            aggregate_per_mark,
            read_source(spark, data_dir, "invoices"),
            rule=rule,
            aggregates=aggregates,
        ),
        TableSink(target, "snapshot"),
        marks=partial(supplier_marks, spark, data_dir, mark_query),
    )
    return target.latest()


def invoices_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract invoices modified after the history's high watermark, which the next nightly run would load."""
    watermark = get_high_watermark(
        read_production_history(spark, data_dir), "modified_at"
    )
    return extract_after_mark(
        read_source(spark, data_dir, "invoices").select(*HISTORY_COLUMNS),
        "modified_at",
        watermark,
    )


def conform_mssql_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strict SQL Server type mapping to the invoices, dropping unsupported columns."""
    return conform(
        read_source(spark, data_dir, "invoices").drop(*UNMAPPED_COLUMNS), mssql_mapper
    )


def conform_all_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every invoice column to a string so that no value can fail a downstream load."""
    return conform(read_source(spark, data_dir, "invoices"), text_mapper)
