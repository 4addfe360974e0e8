"""Helpers for processing each micro-batch as one run of a load."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.audit import Audit
from quayside.operators.mappers import Mapper
from quayside.plans.load import transform_rows
from quayside.sinks.merged_table import MergedTable
from quayside.sinks.target import Target


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger for a stream. The default trigger processes all available data and stops."""

    folder: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )


def start_foreach_batch(
    stream: DataFrame,
    progress: StreamConfig,
    process_batch: Callable[[DataFrame, str], bool],
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and a run id that is stable across retries.

    `process_batch` returns False if it skipped an already processed batch without reading it.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not process_batch(batch_df, f"{query_id}-{batch_id}"):
            # Upstream stateful operators only commit their state once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", progress.folder
    )
    return writer.trigger(**progress.trigger).start()


def append_idempotent(target: Target, df: DataFrame, run_id: str) -> bool:
    """Append `df` to the target. Return False without writing if an earlier attempt already published `run_id`."""
    if target.has_published(run_id):
        return False
    target.append(df, run_id)
    return True


def stream_append(
    stream: DataFrame,
    target: Target,
    progress: StreamConfig,
    *,
    mapper: Mapper | None = None,
    audit: Audit | None = None,
    raw: bool = False,
) -> StreamingQuery:
    """Append each micro-batch to the history and publish it as the latest load, with its own run id and load time."""

    def append_batch(batch_df: DataFrame, run_id: str) -> bool:
        batch_audit = audit and replace(audit, run_id=run_id, load_time=datetime.now())
        return append_idempotent(
            target,
            transform_rows(batch_df, mapper=mapper, audit=batch_audit, raw=raw),
            run_id,
        )

    return start_foreach_batch(stream, progress, append_batch)


def stream_merge(
    stream: DataFrame, table: MergedTable, progress: StreamConfig
) -> StreamingQuery:
    """Upsert each micro-batch into a table with one row per key. Late-arriving rows are always processed."""
    return start_foreach_batch(stream, progress, table.merge)
