"""Write a DataFrame to a folder of CSV files, each with a header row."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quayside.functions.columns import named
from quayside.functions.csv_text import CsvDialect, encode_text, join_fields
from quayside.functions.text import to_canonical_string
from quayside.operators.conform import conform
from quayside.operators.mappers import text_mapper
from quayside.operators.small_tables import union_balanced
from quayside.plans.concurrency import map_concurrently
from quayside.sinks.base import WriteResult, Sink, file_stats
from quayside.sinks.target import Target
from quayside.sources.csv_folders import get_csv_file_stats
from quayside.storage import (
    fill_empty_first_file,
    materialize,
    materialize_with_metrics,
)

MAX_FILE_BYTES = 4 * 1024**3
RECORDS_PER_FILE = 100_000

_TARGET_FILL_RATIO = 0.8
# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class CsvSink(Sink):
    """Sink that writes a load as CSV files to a folder, which must not already exist.

    The result in the run report is the folder path. File statistics are computed lazily from the written files.
    """

    folder: str
    dialect: CsvDialect = CsvDialect()
    max_file_bytes: int | None = None

    stores_variants = False

    def write(self, rows: DataFrame, run_id: str | None) -> WriteResult:
        started_at = datetime.now()
        if self.max_file_bytes is None:
            write_csv(rows, self.folder, self.dialect)
        else:
            write_bounded_csv(rows, self.folder, self.max_file_bytes, self.dialect)
        finished_at = datetime.now()

        def compute_file_stats() -> DataFrame:
            return file_stats(
                get_csv_file_stats(rows.sparkSession, self.folder, self.dialect),
                started_at,
                finished_at,
            )

        return WriteResult(rows.columns, self.folder, compute_file_stats)


@dataclass(frozen=True)
class CsvReceivers(Sink):
    """Sink that reads the source once and fans it out to multiple receivers, each with its own CSV sink.

    After all writes succeed, `manifest` is overwritten with the statistics and receiver of each file.
    The result in the run report maps each receiver to its folder.
    """

    sinks: Mapping[str, CsvSink]
    manifest: Target

    stores_variants = False

    def write(self, rows: DataFrame, run_id: str | None) -> WriteResult:
        extract_df = materialize(rows, "extract")

        def write_to_receiver(receiver: str) -> DataFrame:
            file_stats_df = self.sinks[receiver].write(extract_df, run_id).list_files()
            return file_stats_df.select(F.lit(receiver).alias("receiver"), "*")

        self.manifest.replace(
            union_balanced(
                map_concurrently(rows.sparkSession, write_to_receiver, self.sinks)
            ),
            run_id,
        )
        folders = {receiver: sink.folder for receiver, sink in self.sinks.items()}
        return WriteResult(rows.columns, folders, self.manifest.latest)


def write_csv(
    rows: DataFrame,
    folder: str,
    dialect: CsvDialect = CsvDialect(),
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write each partition to its own CSV files without a shuffle. Empty input produces a header-only file.

    Fields may contain line breaks, so standard readers cannot split a file across tasks. Files are therefore
    capped at `records_per_file` records; pass 0 to write one file per partition.

    Values are formatted with `to_canonical_string` and never trimmed. Nulls and empty strings are written identically.
    """
    if _can_use_csv_writer(rows, dialect):
        _write_as_csv(rows, folder, dialect, records_per_file)
    else:
        _write_as_lines(rows, folder, dialect, records_per_file)


def write_bounded_csv(
    rows: DataFrame,
    folder: str,
    max_file_bytes: int = MAX_FILE_BYTES,
    dialect: CsvDialect = CsvDialect(),
) -> None:
    """Like `write_csv`, but size files close to a soft limit. No file is header-only unless the input is empty.

    The source is read once, in parallel, and materialized while its size is measured. Records are then distributed
    round-robin to balance large and small records across files. Each file is sorted by ascending record size, so
    only its final records can push it over the limit.
    """
    if max_file_bytes <= 0:
        raise ValueError("The file size limit must be positive")
    record_size = F.octet_length(_record(rows, dialect)) + len(
        dialect.encode(dialect.line_ending)
    )
    sized_df = rows.select(
        F.struct("*").alias("row"),
        record_size.alias("width"),
        F.monotonically_increasing_id().alias("id"),
    )
    staged_df, metrics = materialize_with_metrics(
        sized_df, "csv-records", n_records=F.count("*"), n_bytes=F.sum("width")
    )
    if metrics["n_records"]:
        available_bytes = max(max_file_bytes - len(dialect.header(rows.columns)), 1)
        num_files = min(
            math.ceil(metrics["n_bytes"] / (_TARGET_FILL_RATIO * available_bytes)),
            metrics["n_records"],
        )
        repartitioned_df = _add_row_numbers(staged_df).repartitionById(
            num_files, (F.col("number") % num_files).cast("int")
        )
        staged_df = repartitioned_df.sortWithinPartitions("width")
    write_csv(staged_df.select("row.*"), folder, dialect, records_per_file=0)


def _add_row_numbers(staged_df: DataFrame) -> DataFrame:
    """Add a consecutive `number` column, derived from the materialized `id` and per-partition row counts."""
    partition_id = F.shiftright("id", _ROW_INDEX_BITS).alias("task")
    row_count = F.col("count")
    partition_offset = F.sum(row_count).over(Window.orderBy("task")) - row_count
    offsets_df = (
        staged_df.groupBy(partition_id)
        .count()
        .select("task", partition_offset.alias("first"))
    )
    joined_df = staged_df.select("*", partition_id).join(
        F.broadcast(offsets_df), "task"
    )
    return joined_df.withColumn("number", F.col("first") + _row_index(F.col("id")))


def _row_index(monotonic_id: Column) -> Column:
    return monotonic_id.bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def _record(rows: DataFrame, dialect: CsvDialect) -> Column:
    """Serialize each row to an encoded CSV record, excluding the line ending."""
    string_columns = [
        to_canonical_string(named(field.name), field.dataType) for field in rows.schema
    ]
    numeric_flags = [isinstance(field.dataType, NumericType) for field in rows.schema]
    return encode_text(join_fields(string_columns, dialect, numeric_flags), dialect)


def _can_use_csv_writer(rows: DataFrame, dialect: CsvDialect) -> bool:
    """Return whether Spark's built-in CSV writer produces correct output for this data and dialect.

    The built-in writer rewrites line feeds inside fields when the line ending is CRLF, skips records that consist of
    a single empty field, and silently replaces characters that the encoding cannot represent.
    """
    is_supported_dialect = (
        dialect.line_ending == "\n"
        and dialect.quoting in ("minimal", "all")
        and dialect.encoding == "UTF-8"
    )
    return is_supported_dialect and len(rows.columns) > 1


def _write_as_csv(
    rows: DataFrame, folder: str, dialect: CsvDialect, records_per_file: int
) -> None:
    conform(rows, text_mapper).write.options(
        header=True,
        sep=dialect.delimiter,
        quote=dialect.quote,
        escape=dialect.quote,
        quoteAll=dialect.quoting == "all",
        lineSep=dialect.line_ending,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=records_per_file,
    ).csv(folder)


def _write_as_lines(
    rows: DataFrame, folder: str, dialect: CsvDialect, records_per_file: int
) -> None:
    header = dialect.header(rows.columns)
    row_index = _row_index(F.monotonically_increasing_id())
    is_first_in_file = (
        row_index % records_per_file if records_per_file > 0 else row_index
    ) == 0
    line = F.concat(F.when(is_first_in_file, header).otherwise(b""), "record")
    # The coalesce merges no partitions. It stops Spark from assigning IDs to constant rows before partitioning them.
    # Both the cast and the text writer preserve the encoded bytes.
    lines_df = (
        rows.select(_record(rows, dialect).alias("record"))
        .coalesce(2**31 - 1)
        .select(line.cast("string"))
    )
    writer = lines_df.write.options(
        lineSep=dialect.line_ending, encoding=dialect.encoding
    )
    writer.options(maxRecordsPerFile=records_per_file).text(folder)
    fill_empty_first_file(rows.sparkSession, folder, header)
