"""Backfill a streaming job from stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.storage import new_scratch_path
from quayside.streaming.batches import StreamConfig


def replay(
    start_query: Callable[..., StreamingQuery], *tables: DataFrame, n_batches: int = 3
) -> None:
    """Replay all rows of the tables through a streaming job in `n_batches` batches, in arbitrary order.

    `start_query` is called once per batch with one stream per table and a `progress` keyword argument. Each time,
    the job resumes from its checkpoint, processes all available data and stops.
    """
    spark = tables[0].sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    tables_by_path = {
        f"{scratch_dir}/table-{index}": table for index, table in enumerate(tables)
    }
    # Assign each row to a batch by scaling its 32-bit hash to the range [0, n_batches).
    batch_index = F.shiftright((F.hash("*").cast("bigint") + 2**31) * n_batches, 32)
    for path, table in tables_by_path.items():
        table.withColumn("_delivery", batch_index).write.partitionBy(
            "_delivery"
        ).parquet(path)
        # A zero-row file guarantees a first micro-batch, in which the job creates its tables.
        table.limit(0).write.mode("append").parquet(f"{path}/_delivery=0")
    for n_available in range(1, n_batches + 1):
        partition_glob = f"_delivery={{{','.join(map(str, range(n_available)))}}}"
        streams = [
            spark.readStream.schema(table.schema).parquet(f"{path}/{partition_glob}")
            for path, table in tables_by_path.items()
        ]
        start_query(
            *streams, progress=StreamConfig(f"{scratch_dir}/progress")
        ).awaitTermination()
