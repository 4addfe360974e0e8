"""Join a stream of detail rows to a stream of parent rows, regardless of arrival order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.sinks.target import Target
from quayside.streaming.batches import StreamConfig, start_foreach_batch
from quayside.streaming.memory import BUCKET, RUN, StateTable, hash_buckets


def stream_join_to_parents(
    details: DataFrame,
    parents: DataFrame,
    key: str,
    finish: Callable[[DataFrame], DataFrame],
    target: Target,
    progress: StreamConfig,
    bucket: Column | None = None,
) -> StreamingQuery:
    """Join each detail row to its parent as soon as both have arrived, apply `finish`, and append the result once.

    The join key `key` must be the only column name the streams share. Parents are deduplicated by key, keeping the
    first to arrive.

    Spark's stream-stream join needs a watermark to evict state, which would drop late rows. Without one it retains
    every detail row indefinitely, with all rows of a hot key in a single task. Instead, two state tables partitioned
    by `bucket` store the parents and the details that arrived before their parent. New details are joined to all
    parents, and buffered details only to new parents, so no row is joined twice or rewritten.
    """
    bucket = hash_buckets(key) if bucket is None else bucket
    parent_state, detail_buffer = (
        StateTable(target.beside(suffix), key, bucket)
        for suffix in ("parents", "early")
    )
    combined_stream = details.select(F.struct("*").alias("detail")).unionByName(
        parents.select(F.struct("*").alias("parent")), allowMissingColumns=True
    )

    def join_batch(batch_df: DataFrame, run_id: str) -> bool:
        if target.has_published(run_id):
            return False
        new_details, new_parents = (
            batch_df.filter(F.col(side).isNotNull()).select(f"{side}.*")
            for side in batch_df.columns
        )
        new_parents = parent_state.first_deliveries(
            new_parents, run_id, [key], whole=True
        )
        candidate_parents = parent_state.near(new_details)
        detail_buffer.add(new_details.join(candidate_parents, key, "left_anti"), run_id)
        buffered_matches = detail_buffer.near(new_parents, before_run=run_id).join(
            new_parents, key
        )
        target.append(
            finish(
                new_details.join(candidate_parents, key).unionByName(buffered_matches)
            ),
            run_id,
        )
        return True

    return start_foreach_batch(combined_stream, progress, join_batch)


def get_pending_details(target: Target, key: str) -> DataFrame:
    """Return the detail rows buffered by `stream_join_to_parents` whose parent has not arrived yet."""
    parents, buffered_details = (
        target.beside(suffix).history().drop(RUN, BUCKET)
        for suffix in ("parents", "early")
    )
    return buffered_details.join(parents, key, "left_anti")
