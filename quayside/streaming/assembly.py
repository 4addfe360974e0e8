"""Reassemble export files from chunks that arrive out of order."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.sinks.target import Target
from quayside.sources.export_files import CHUNK_KEY, list_expected_chunks
from quayside.streaming.batches import StreamConfig, start_foreach_batch
from quayside.streaming.memory import StateTable, range_buckets

PART_BYTES = 32 * 1024**2
FILE_PARTS_SCHEMA = "task_id bigint, part_no int, content binary, n_chunks int, n_bytes bigint, sha256 string"


def stream_assemble_files(
    chunks: DataFrame,
    tasks: DataFrame,
    target: Target,
    progress: StreamConfig,
    part_bytes: int = PART_BYTES,
    tasks_per_bucket: int = 1024,
) -> StreamingQuery:
    """Append each export task's file to the target exactly once, in the micro-batch that completes it.

    A file is stored as one or more rows (usually one) of about `part_bytes` each. The last part holds n_chunks,
    n_bytes and sha256. Duplicate and unexpected chunks are ignored; the rest are stored once in a state table.
    Each batch counts chunks only for the tasks it updates, and reads content only for the tasks it completes.
    """
    chunk_state = StateTable(
        target.beside("chunks"),
        "task_id",
        range_buckets(F.col("task_id"), tasks_per_bucket),
    )
    expected_chunks = list_expected_chunks(tasks)

    def assemble_batch(batch_df: DataFrame, run_id: str) -> bool:
        if target.has_published(run_id):
            return False
        valid_chunks = batch_df.join(expected_chunks, CHUNK_KEY).select(
            "task_id", "n_chunks", "chunk_no", "content"
        )
        updated_tasks = chunk_state.first_deliveries(
            valid_chunks, run_id, ["task_id", "chunk_no"], whole=True
        ).select("task_id")
        chunk_counts = (
            chunk_state.near(updated_tasks)
            .join(updated_tasks, "task_id", "left_semi")
            .groupBy("task_id", "n_chunks")
            .count()
        )
        complete_tasks = chunk_counts.where(F.col("count") == F.col("n_chunks"))
        target.append(
            _assemble_file_parts(
                chunk_state.near(complete_tasks).join(
                    complete_tasks, "task_id", "left_semi"
                ),
                part_bytes,
            ),
            run_id,
        )
        return True

    return start_foreach_batch(chunks, progress, assemble_batch)


def read_assembled_files(target: Target) -> DataFrame | None:
    """Return task_id, n_chunks, n_bytes and sha256 for each assembled file, or None before the first batch."""
    parts = target.history()
    return (
        None
        if parts is None
        else parts.where(F.col("sha256").isNotNull()).drop("part_no", "content")
    )


def _assemble_file_parts(chunks: DataFrame, part_bytes: int) -> DataFrame:
    """Concatenate chunks into file parts and compute each file's checksum.

    SHA-256 is sequential, so a single Spark task processes a file's chunks in order, buffering one part at a time.
    """
    schema = StructType.fromDDL(FILE_PARTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for chunk in batch.to_pylist():
                if chunk["chunk_no"] == 0:
                    digest = hashlib.sha256()
                    content = bytearray()
                    part_no = 0
                    n_bytes = 0
                digest.update(chunk["content"])
                content += chunk["content"]
                n_bytes += len(chunk["content"])
                is_last = chunk["chunk_no"] + 1 == chunk["n_chunks"]
                if is_last or len(content) >= part_bytes:
                    parts.append(
                        {
                            "task_id": chunk["task_id"],
                            "part_no": part_no,
                            "content": bytes(content),
                        }
                    )
                    content, part_no = bytearray(), part_no + 1
                if is_last:
                    parts[-1] |= {
                        "n_chunks": chunk["n_chunks"],
                        "n_bytes": n_bytes,
                        "sha256": digest.hexdigest(),
                    }
            yield pa.RecordBatch.from_pylist(parts, arrow_schema)

    # Repartition by a hash: with plain task_id, Spark would reuse an upstream join's shuffle, which it may later drop.
    sorted_chunks = chunks.repartition(F.xxhash64("task_id")).sortWithinPartitions(
        "task_id", "chunk_no"
    )
    return sorted_chunks.mapInArrow(assemble_partition, schema)
