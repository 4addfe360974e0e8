"""Test exactly-once semantics of streaming loads, including recovery from mid-batch failures."""

import hashlib
from functools import partial
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quayside import Audit
from quayside.sinks.merged_table import MergedTable, MergeRule
from quayside.streaming.assembly import read_assembled_files, stream_assemble_files
from quayside.streaming.batches import StreamConfig, stream_append, stream_merge
from quayside.streaming.landed_files import stream_landed_files
from quayside.streaming.memory import StateTable, range_buckets
from quayside.streaming.parent_join import stream_join_to_parents, get_pending_details
from tests.support.stops import killed_at
from tests.support.tables import frame, count_row_tuples, values

SUM_RULE = MergeRule(["k"], reduce={"n": "sum"})


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends one DataFrame to each source stream and runs the job to completion.

    If `killed` is set, the helper first runs an attempt with a failure injected at that point.
    """

    def run(start_query, *input_dfs, killed=None):
        streams = []
        for index, df in enumerate(input_dfs):
            df.write.mode("append").parquet(f"{tmp_path}/{index}")
            streams.append(
                spark.readStream.schema(df.schema).parquet(f"{tmp_path}/{index}")
            )
        start_attempt = partial(
            start_query, *streams, progress=StreamConfig(f"{tmp_path}/progress")
        )
        if killed is not None:
            with killed_at(killed), pytest.raises(
                StreamingQueryException, match="Killed"
            ):
                start_attempt().awaitTermination()
        start_attempt().awaitTermination()

    return run


def corrupt_files(df):
    """Corrupt the data files backing `df` so that any subsequent read of them fails."""
    paths = [
        Path(unquote(urlparse(path).path))
        for path in values(df.select("_metadata.file_path").distinct())
    ]
    assert paths
    for path in paths:
        path.write_bytes(b"?" * path.stat().st_size)


@pytest.mark.parametrize("killed", [1, 3, 5])
def test_replayed_batch_is_appended_once(spark, target, deliver, killed):
    job = partial(stream_append, target=target, audit=Audit("test", "unused", "job"))
    deliver(job, frame(spark, "n int", [1]))
    deliver(job, frame(spark, "n int", [2, 2]), killed=killed)
    assert (values(target.history()), values(target.latest())) == ([1, 2, 2], [2, 2])
    assert target.history().select("_load__run_id").distinct().count() == 2


def test_replayed_batch_is_merged_once_and_preserves_deduplication_state(
    spark, target, deliver
):
    table = MergedTable(target, SUM_RULE)
    schema = "id int, k string, n bigint"

    def job(stream, progress):
        return stream_merge(stream.dropDuplicates(["id"]).drop("id"), table, progress)

    deliver(job, frame(spark, schema, [(1, "a", 1)]), killed=6)
    deliver(job, frame(spark, schema, [(1, "a", 1), (2, "a", 10)]), killed=3)
    assert count_row_tuples(table.read()) == {("a", 11): 1}
    deliver(job, frame(spark, schema, [(2, "a", 10), (3, None, 100)]), killed=1)
    assert count_row_tuples(table.read()) == {("a", 11): 1, (None, 100): 1}


def test_state_table_deduplicates_across_batches_and_returns_same_rows_on_replay(
    spark, target
):
    state_table = StateTable(target, "a", range_buckets(F.col("a"), 5))

    def count_new_rows(run_id, *rows):
        return count_row_tuples(
            state_table.first_deliveries(
                frame(spark, "a int, b int", rows), run_id, ["a", "b"]
            )
        )

    assert count_new_rows("batch-0", (1, 1), (1, 1), (None, 2), (9, None)) == {
        (1, 1): 1,
        (None, 2): 1,
        (9, None): 1,
    }
    for _ in range(2):
        assert count_new_rows("batch-1", (1, 1), (1, 2), (None, 2), (9, None)) == {
            (1, 2): 1
        }
    assert count_new_rows("batch-2", (None, 2)) == {}
    corrupt_files(spark.table(target.name).filter("a = 9"))
    assert count_new_rows("batch-3", (1, 2), (20, 1)) == {(20, 1): 1}


def test_merged_table_has_one_row_per_key_and_compacts_only_past_threshold(
    spark, target
):
    def make_batch(n_keys):
        return spark.range(n_keys).select(
            F.xxhash64("id").alias("k"), F.lit(1).cast("bigint").alias("n")
        )

    table = MergedTable(target, SUM_RULE)
    partition_counts = []
    for batch_id, n_keys in enumerate([20_000, 10, 10, 8_000, 10, 10]):
        assert table.merge(make_batch(n_keys), f"batch-{batch_id}") and not table.merge(
            make_batch(n_keys), f"batch-{batch_id}"
        )
        partition_counts.append(len(table.parts.batch_numbers()))
        assert spark.table(target.name).count() == 20_000
    assert partition_counts == [1, 2, 3, 4, 1, 2]
    assert count_row_tuples(table.read().select("n")) == {
        (6,): 10,
        (2,): 7_990,
        (1,): 12_000,
    }


@pytest.mark.parametrize("killed", [0, 2, 5])
def test_unmatched_details_are_buffered_until_parent_arrives(
    spark, target, deliver, killed
):
    job = partial(
        stream_join_to_parents,
        key="k",
        finish=lambda joined_df: joined_df.select("n", "name"),
        target=target,
    )
    make_details = partial(frame, spark, "k int, n int")
    make_parents = partial(frame, spark, "k int, name string")
    deliver(
        job,
        make_details([(1, 10), (2, 20), (2, 20), (9, 90)]),
        make_parents([(1, "a")]),
    )
    deliver(
        job,
        make_details([(1, 11), (8, 80)]),
        make_parents([(2, "b"), (3, "c")]),
        killed=killed,
    )
    assert count_row_tuples(target.history()) == {
        (10, "a"): 1,
        (11, "a"): 1,
        (20, "b"): 2,
    }
    assert values(get_pending_details(target, "k")) == [8, 9]


@pytest.mark.parametrize("killed", [1, 4])
def test_file_is_assembled_once_after_all_chunks_arrive(spark, target, deliver, killed):
    tasks_df = frame(
        spark,
        "task_id bigint, task_state string, chunk_ids array<string>",
        [
            (1, "COMPLETE", ["b", "a", "c"]),
            (2, "COMPLETE", None),
            (3, "CANCELLED", ["0"]),
            (4, "COMPLETE", ["0", "1"]),
        ],
    )
    job = partial(stream_assemble_files, tasks=tasks_df, target=target, part_bytes=4)
    make_chunks = partial(
        frame, spark, "task_id bigint, chunk_id string, content binary"
    )
    deliver(
        job,
        make_chunks(
            [
                (1, "c", b"e"),
                (1, "a", b"cd"),
                (2, "0", b""),
                (3, "0", b"x"),
                (1, "unlisted", b"x"),
            ]
        ),
    )
    assert values(read_assembled_files(target)) == [2]
    deliver(
        job,
        make_chunks([(1, "b", b"ab"), (1, "a", b"cd"), (2, "0", b""), (4, "1", b"x")]),
        killed=killed,
    )
    digests = [hashlib.sha256(content).hexdigest() for content in (b"abcde", b"")]
    assert sorted(read_assembled_files(target).collect()) == [
        (1, 3, 5, digests[0]),
        (2, 1, 0, digests[1]),
    ]
    assert set(
        count_row_tuples(
            target.history().filter("task_id = 1").select("part_no", "content")
        )
    ) == {(0, b"abcd"), (1, b"e")}
    deliver(job, make_chunks([(4, "0", b"w"), (1, "b", b"ab")]))
    assert values(read_assembled_files(target)) == [1, 2, 4]


def test_late_parent_skips_unrelated_files_and_is_visible_via_spark_table(
    spark, target, deliver
):
    bucket = range_buckets(F.col("k"), 10)
    job = partial(
        stream_join_to_parents,
        key="k",
        finish=lambda joined_df: joined_df,
        target=target,
        bucket=bucket,
    )
    make_details = partial(frame, spark, "k int, n int")
    make_parents = partial(frame, spark, "k int, name string")
    deliver(
        job,
        make_details([(1, 10), (50, 500), (51, 510)]),
        make_parents([(50, "middle")]),
    )
    assert (
        values(spark.table(target.name))
        == values(spark.table(target.latest_name))
        == [50]
    )
    for role in ("parents", "early"):
        corrupt_files(target.beside(role).history().filter("k >= 50"))
    deliver(job, make_details([(99, 990)]), make_parents([(1, "late"), (99, "new")]))
    assert (
        values(spark.table(target.name)),
        values(spark.table(target.latest_name)),
    ) == ([1, 50, 99], [1, 99])


def test_late_chunk_skips_unrelated_files(spark, target, deliver):
    completed_tasks = [(task_id, "COMPLETE", ["a", "b"]) for task_id in range(4)]
    tasks_df = frame(
        spark,
        "task_id bigint, task_state string, chunk_ids array<string>",
        completed_tasks,
    )
    job = partial(
        stream_assemble_files, tasks=tasks_df, target=target, tasks_per_bucket=1
    )
    make_chunks = partial(
        frame, spark, "task_id bigint, chunk_id string, content binary"
    )
    deliver(
        job,
        make_chunks([*((task_id, "a", b"x") for task_id in range(4)), (2, "b", b"y")]),
    )
    corrupt_files(target.beside("chunks").history().filter("task_id IN (1, 2)"))
    corrupt_files(target.history())
    deliver(job, make_chunks([(0, "b", b"y"), (3, "b", b"y")]))
    assert values(target.latest()) == [0, 3]


@pytest.mark.parametrize("killed", [3, 9, 15])
def test_loaded_files_are_not_reloaded_after_crash(spark, target, deliver, killed):
    job = partial(stream_landed_files, schema="n int", target=target)
    make_files = partial(frame, spark, "file_name string, content string")
    deliver(job, make_files([("a", "n\n1")]))
    deliver(
        job,
        make_files([("a", "n\n1"), ("a", "n\n2"), ("bad", "n\n3\nx")]),
        killed=killed,
    )
    deliver(job, make_files([("a", "n\n2"), ("b", "n\n2")]))
    assert count_row_tuples(target.history().select("file_name", "n")) == {
        ("a", 1): 1,
        ("a", 2): 1,
        ("b", 2): 1,
    }
    assert count_row_tuples(
        target.beside("rejected").history().select("file_name", "bad_value")
    ) == {("bad", "x"): 1}


def test_file_chunks_stay_in_one_partition_when_aqe_replans_join(
    spark, target, deliver, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    chunk_ids = [str(i) for i in range(30)]
    tasks_df = spark.range(40).select(
        F.col("id").alias("task_id"),
        F.lit("COMPLETE").alias("task_state"),
        F.lit(chunk_ids).alias("chunk_ids"),
    )
    chunk_ids_df = tasks_df.select("task_id", F.explode("chunk_ids").alias("chunk_id"))
    chunks_df = chunk_ids_df.withColumn("content", F.col("chunk_id").cast("binary"))
    deliver(partial(stream_assemble_files, tasks=tasks_df, target=target), chunks_df)
    assert (
        values(read_assembled_files(target).select("sha256"))
        == [hashlib.sha256("".join(chunk_ids).encode()).hexdigest()] * 40
    )
