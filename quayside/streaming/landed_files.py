"""Streaming ingestion of CSV files from a landing zone."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.sinks.target import Target
from quayside.sources.landed_csv import validate_files
from quayside.streaming.batches import (
    StreamConfig,
    append_idempotent,
    start_foreach_batch,
)
from quayside.streaming.memory import StateTable, hash_buckets

_FILE_KEY = ["file_name", "content_sha256"]


def stream_landed_files(
    files: DataFrame,
    schema: StructType | str,
    target: Target,
    progress: StreamConfig,
    n_buckets: int = 16,
) -> StreamingQuery:
    """Append the records of each valid file, deduplicating files by name and content hash.

    The deduplication state holds only file names and hashes. Each batch's files are parsed once and staged in
    `target.beside("checked")`. Files that fail validation are listed in `target.beside("rejected")`.
    """
    seen_files = StateTable(
        target.beside("files"), "file_name", hash_buckets("file_name", n_buckets)
    )
    staging_target = target.beside("checked")
    rejected_target = target.beside("rejected")

    def load_batch(batch_df: DataFrame, run_id: str) -> bool:
        if target.has_published(run_id):
            return False
        validation = validate_files(
            seen_files.first_deliveries(batch_df, run_id, _FILE_KEY), schema, _FILE_KEY
        )
        staging_target.replace(validation.records)
        validation = replace(validation, records=staging_target.latest())
        append_idempotent(rejected_target, validation.rejected_files(), run_id)
        target.append(
            validation.good_records().join(
                rejected_target.latest(), _FILE_KEY, "left_anti"
            ),
            run_id,
        )
        return True

    return start_foreach_batch(
        files.withColumn("content_sha256", F.sha2("content", 256)), progress, load_batch
    )
