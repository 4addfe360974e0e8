"""Bulk-load landed CSV files into a table with a declared schema."""

from pyspark.sql.types import StructType

from quayside.plans.load import LoadReport, run_load
from quayside.sinks.tables import TableSink
from quayside.sinks.target import Target
from quayside.sources.landed_csv import CheckedFiles


def load_valid_files(files: CheckedFiles, target: Target) -> LoadReport:
    """Append the records of fully valid files, and list rejected files in `target.beside("rejected")`."""
    stored_files = files.stored()
    target.beside("rejected").append(stored_files.rejected_files())
    return run_load(
        stored_files.accepted_records, _build_sink_with_schema(stored_files, target)
    )


def load_with_quarantine(files: CheckedFiles, target: Target) -> LoadReport:
    """Append valid records, and write invalid ones with their rejection reason to `target.beside("quarantine")`."""
    stored_files = files.stored()
    target.beside("quarantine").append(stored_files.bad_records())
    return run_load(
        stored_files.good_records, _build_sink_with_schema(stored_files, target)
    )


def _build_sink_with_schema(files: CheckedFiles, target: Target) -> TableSink:
    key_schema = files.records.select(*files.keys).schema
    return TableSink(target, schema=StructType([*key_schema, *files.schema]))
