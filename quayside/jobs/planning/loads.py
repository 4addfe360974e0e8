"""Read, validate and load the planning service's exports."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import named
from quayside.jobs.planning.inputs import (
    BUDGET_COLUMNS,
    STAFFING_COLUMNS,
    read_current_budget,
    exports_named,
)
from quayside.jobs.warehouse import make_prod_audit, read_source, make_target
from quayside.operators.audit import AUDIT_COLUMNS, LOAD_TIME, add_audit_columns
from quayside.plans.load import run_load
from quayside.sinks.csv_files import CsvSink
from quayside.sinks.staging import BATCH_COLUMN
from quayside.sinks.tables import TableSink
from quayside.sources.csv_folders import read_csv
from quayside.sources.export_files import validate_exports, export_field, export_fields
from quayside.sources.export_service import RecordedExportService, fetch_exports
from quayside.storage import new_scratch_path
from quayside.streaming.assembly import read_assembled_files, stream_assemble_files
from quayside.streaming.replay import replay


def scan_chunked_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch exports of any schema and return one row per field, with its name and type from the export metadata."""
    tasks = read_source(spark, data_dir, "export_tasks")
    service = RecordedExportService(
        tasks, read_source(spark, data_dir, "export_chunks")
    )
    # Recorded task states never change, so there is no need to poll.
    exports = fetch_exports(service, tasks.select("task_id"), deadline=timedelta(0))
    return exports.fields().select(
        "task_id", "record_no", "field_no", "field_name", "declared_type", "field_value"
    )


def plan_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded export can be loaded, with the rejection reason if not."""
    tasks, chunks = (
        read_source(spark, data_dir, name) for name in ("export_tasks", "export_chunks")
    )
    return validate_exports(tasks, chunks).select(
        "task_id", "outcome", "n_bytes", "n_records"
    )


def plan_export_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Append valid budget exports to a history table as string columns, keeping the source column names.

    All columns from valid exports are stored, and the schema evolves as later exports add columns.
    Each row's load time is its export's request time. Rejected exports are listed in a companion table.
    """
    exports = exports_named(spark, data_dir, "budget")
    target = make_target(spark, database, "budget_history")
    reserved_columns = ["task_id", "requested_at", *AUDIT_COLUMNS, BATCH_COLUMN]
    fields = export_fields([*BUDGET_COLUMNS, *exports.field_names()], reserved_columns)
    records = exports.records(numbered=False).select("task_id", *fields, "requested_at")
    target.beside("rejected").append(exports.rejected())
    run_load(
        add_audit_columns(records, make_prod_audit("budget"), load_time="requested_at"),
        TableSink(target, evolve=True),
    )
    columns = (named(name).alias(alias) for name, alias in BUDGET_COLUMNS.items())
    return target.history().select("task_id", *columns, LOAD_TIME)


def plan_export_snapshot(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the current budget. If an export failed, its model's previous valid export is used."""
    target = make_target(spark, database, "budget_current")
    run_load(read_current_budget(spark, data_dir), TableSink(target, "snapshot"))
    return target.latest()


def plan_export_to_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write valid staffing exports as standard CSV files and read them back."""
    records = exports_named(spark, data_dir, "staffing").records(numbered=False)
    sink = CsvSink(folder or new_scratch_path(spark, "staffing-csv"))
    report = run_load(
        records.select("task_id", *map(export_field, STAFFING_COLUMNS)), sink
    )
    string_columns = (
        F.coalesce(named(name), F.lit("")).alias(alias)
        for name, alias in STAFFING_COLUMNS.items()
    )
    return read_csv(spark, report.result, report.columns).select(
        F.col("task_id").cast("bigint"), *string_columns
    )


def stream_export_assembly(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Assemble export files from a stream of chunks and return each file's size and digest."""
    tasks = read_source(spark, data_dir, "export_tasks")
    target = make_target(spark, database, "export_files")
    replay(
        partial(stream_assemble_files, tasks=tasks, target=target),
        read_source(spark, data_dir, "export_chunks"),
    )
    return read_assembled_files(target)
