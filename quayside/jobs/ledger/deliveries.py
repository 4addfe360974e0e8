"""CSV exports of the ledger. Each job reads its output files back and returns their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.warehouse import make_prod_audit, read_source
from quayside.operators.audit import RAW, add_audit_columns
from quayside.operators.conform import fit_to_schema
from quayside.plans.load import run_load
from quayside.sinks.csv_files import CsvSink
from quayside.sources.csv_folders import read_csv
from quayside.storage import new_scratch_path


def ledger_to_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all columns plus the audit columns and a raw payload, which distinguishes nulls from empty strings."""
    lines = read_source(spark, data_dir, "ledger_lines")
    audit = make_prod_audit("ledger_csv")
    report = run_load(
        lines,
        CsvSink(folder or new_scratch_path(spark, "ledger-csv")),
        audit=audit,
        raw=True,
    )
    csv_df = read_csv(spark, report.result, report.columns)
    template_df = lines.select(
        "line_id",
        "revision",
        "account_id",
        "debit",
        "credit",
        "currency",
        "description",
        "committed_at",
    ).withColumn("raw_description", F.col("description"))
    raw_description = F.from_json(RAW, "description string").getField("description")
    return fit_to_schema(
        csv_df.withColumn("raw_description", raw_description),
        add_audit_columns(template_df, audit).schema,
    )


def write_bounded_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_file_bytes: int = 1024**2,
) -> DataFrame:
    """Split the ledger into size-limited CSV files and return each row with its file's number and size."""
    lines = read_source(spark, data_dir, "ledger_lines")
    report = run_load(
        lines,
        CsvSink(
            folder or new_scratch_path(spark, "ledger-parts"),
            max_file_bytes=max_file_bytes,
        ),
    )
    file_no = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    file_metadata = {"file_no": file_no, "file_bytes": F.col("_metadata.file_size")}
    csv_df = read_csv(spark, report.result, report.columns).withColumns(file_metadata)
    return fit_to_schema(
        csv_df,
        "line_id bigint, revision int, debit decimal(28,8), description string, file_no int, file_bytes bigint",
    )
