"""The sink interface and the file statistics returned by built-in sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import constant

FILE_STATS_COLUMNS = ("file_no", "started_at", "stopped_at", "n_rows", "size_bytes")


@dataclass(frozen=True)
class WriteResult:
    """The columns written, a sink-specific result, and an optional callable that returns the `file_stats`."""

    columns: list[str]
    result: object
    list_files: Callable[[], DataFrame] | None = None


class Sink(ABC):
    """Base class for sinks that need the run ID or can resume. A simple sink can be any function of a DataFrame."""

    # Text-only sinks set this to False to receive the raw copy as a JSON string and avoid converting it twice.
    stores_variants = True

    def resume(self, run_id: str | None) -> WriteResult | None:
        """Return a `WriteResult` if the run is already complete. Called before watermarks and the source are read."""
        return None

    @abstractmethod
    def write(self, df: DataFrame, run_id: str | None) -> WriteResult:
        """Write the DataFrame to the sink."""


def file_stats(
    files_df: DataFrame, started_at: datetime, stopped_at: datetime
) -> DataFrame:
    """Add a zero-based file number and timestamps to rows of file_name, n_rows and size_bytes.

    Returns `FILE_STATS_COLUMNS` and file_name. Files are written in parallel, so the timestamps cover the whole write.
    """
    stopped_at = max(started_at, stopped_at)
    file_no = F.row_number().over(Window.orderBy("file_name")) - 1
    timestamps = {
        "started_at": constant(started_at),
        "stopped_at": constant(stopped_at),
    }
    return files_df.withColumns({"file_no": file_no, **timestamps}).select(
        *FILE_STATS_COLUMNS, "file_name"
    )


def get_parquet_file_stats(parquet_df: DataFrame) -> DataFrame:
    """Return file_name, n_rows and size_bytes for each file in a Parquet scan, using the file footers.

    An empty scan returns a single placeholder row with zero counts.
    """
    grouped_by_file = parquet_df.groupBy(
        "_metadata.file_name", F.col("_metadata.file_size").alias("size_bytes")
    )
    placeholder_df = parquet_df.sparkSession.sql("VALUES (STRING(NULL), 0L, 0L)")
    is_empty = F.max("n_rows").over(Window.partitionBy()) == 0
    stats_df = (
        grouped_by_file.agg(F.count("*").alias("n_rows"))
        .union(placeholder_df)
        .withColumn("is_empty", is_empty)
    )
    return stats_df.filter(F.col("is_empty") | (F.col("n_rows") > 0)).drop("is_empty")
