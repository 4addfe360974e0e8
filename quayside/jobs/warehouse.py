"""Source schemas, target tables and audit metadata shared by the jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import constant
from quayside.operators.audit import Audit
from quayside.plans.run_log import RUN_LOG_COLUMNS
from quayside.sinks.catalog import create_scratch_database
from quayside.sinks.target import LATEST_SUFFIX, Target

SOURCE_SCHEMAS = {
    "ledger_lines": """
        line_id bigint, revision int, journal_id bigint, ledger_code string, period_name string,
        account_id bigint, cost_centre string, debit decimal(28,8), credit decimal(28,8), currency string,
        description string, updated_at timestamp_ntz, committed_at timestamp_ntz""",
    "ledger_replica": """
        line_id bigint, revision int, ledger_code string, period_name string, account_id bigint, cost_centre string,
        debit decimal(38,5), credit decimal(38,5), currency string, updated_at timestamp_ntz, _load__run_id string""",
    "ledger_journals": """
        journal_id bigint, ledger_code string, period_name string, origin string, status string, title string,
        control_total decimal(18,2), corrects_id bigint, created_at timestamp_ntz, posted_at timestamp_ntz""",
    "ledger_accounts": """
        account_id bigint, account_code string, account_name string, parent_id bigint, account_type string""",
    "load_marks": """
        mark_id bigint, mark_set string, ledger_code string, period_name string, after_ts timestamp_ntz,
        until_ts timestamp_ntz""",
    "invoices": """
        invoice_id bigint, invoice_no string, supplier_id bigint, supplier_name string, cost_centre string,
        status string, amount decimal(18,2), terms_days int, is_credit_note boolean, remark string,
        modified_at timestamp_ntz, due_date date, scan_score double""",
    "invoice_history": """
        invoice_id bigint, invoice_no string, supplier_id bigint, status string, amount decimal(18,2),
        modified_at timestamp_ntz, _load__raw string, _load__source_env string, _load__run_id string,
        _load__job_name string, _load__version string, _load__load_time timestamp_ntz""",
    "payment_files": "file_id bigint, file_name string, landed_at timestamp_ntz, content string",
    "payment_blocks": "file_id bigint, block_no int, content binary",
    "export_tasks": """
        task_id bigint, model_id bigint, export_name string, requested_at timestamp_ntz, task_state string,
        header_names array<string>, data_types array<string>, chunk_ids array<string>""",
    "export_chunks": "task_id bigint, chunk_id string, content binary",
    "view_responses": "response_id bigint, site_id bigint, view_name string, fetched_at timestamp_ntz, body string",
    "source_columns": """
        table_id bigint, source_kind string, source_table string, described_at timestamp_ntz, column_no int,
        source_name string, source_type string, num_precision int, num_scale int, is_nullable boolean""",
    "load_runs": RUN_LOG_COLUMNS,
}

# Cutoffs for jobs that replay earlier runs of a load against the source rows available at the time.
APRIL, JULY, OCTOBER = (datetime(2024, month, 1) for month in (4, 7, 10))
LOAD_DATE = datetime(2025, 3, 1)


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(data_dir, name))


def before(column: str, cutoff: datetime | None) -> Column:
    """Return a predicate for rows where `column` is before `cutoff`, or for all rows if `cutoff` is None."""
    return F.lit(True) if cutoff is None else F.col(column) < constant(cutoff)


def make_target(
    spark: SparkSession, database: str | None, table: str, postfix: str = LATEST_SUFFIX
) -> Target:
    return Target(
        spark, f"{database or create_scratch_database(spark)}.{table}", postfix
    )


def make_prod_audit(
    job_name: str,
    run_id: str = "r1",
    load_time: datetime = LOAD_DATE,
    version: str = "1",
) -> Audit:
    """Build the audit metadata for a production run. History appends are idempotent per job and run ID."""
    return Audit("prod", run_id, job_name, version, load_time)
