"""Load databases, service exports and landed files into Spark tables."""

from quayside.functions.csv_text import CsvDialect
from quayside.operators.audit import Audit
from quayside.operators.mappers import (
    folded_names,
    mssql_mapper,
    oracle_mapper,
    text_mapper,
)
from quayside.operators.marks import (
    MarkRule,
    aggregate_per_mark,
    extract_after_mark,
    extract_per_mark,
    marks_from_query,
)
from quayside.plans.batch import LoadSpec, run_batch
from quayside.plans.incremental import (
    catch_up,
    load_incrementally,
    load_with_details,
    load_with_lookback,
)
from quayside.plans.load import LoadReport, run_load
from quayside.session import build_session
from quayside.sinks.csv_files import CsvReceivers, CsvSink
from quayside.sinks.tables import TableSink
from quayside.sinks.target import Target
from quayside.sources.jdbc import (
    Database,
    Slices,
    marks_from_database,
    read_query,
    read_where,
)
from quayside.sources.sql_dialects import ORACLE, SQL_SERVER
from quayside.version import VERSION

__all__ = [
    "ORACLE",
    "SQL_SERVER",
    "VERSION",
    "Audit",
    "CsvDialect",
    "CsvReceivers",
    "CsvSink",
    "Database",
    "LoadReport",
    "LoadSpec",
    "MarkRule",
    "Slices",
    "TableSink",
    "Target",
    "aggregate_per_mark",
    "build_session",
    "catch_up",
    "extract_after_mark",
    "extract_per_mark",
    "folded_names",
    "load_incrementally",
    "load_with_details",
    "load_with_lookback",
    "marks_from_database",
    "marks_from_query",
    "mssql_mapper",
    "oracle_mapper",
    "read_query",
    "read_where",
    "run_batch",
    "run_load",
    "text_mapper",
]
