"""Tests for incremental loads and table maintenance jobs."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside import (
    Audit,
    TableSink,
    catch_up,
    load_incrementally,
    load_with_lookback,
    oracle_mapper,
    run_load,
)
from quayside.operators.changes import diff_slices, merge_full_extract
from quayside.operators.mappers import SourceType, with_source_type
from quayside.plans import incremental
from quayside.plans.maintenance import compact_history, erase_values, roll_back_runs
from quayside.sinks.sliced_table import HashPartitionedTable
from tests.support.stops import Killed, killed_at
from tests.support.tables import frame, count_row_tuples, values


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_incremental_loads_on_increasing_key_match_full_load(spark, target):
    for n_rows in (0, 3, 3, 4, 20):
        load_incrementally(spark.range(n_rows), target, "id")
    assert values(target.history()) == list(range(20))


def test_watermark_is_max_across_all_loads(spark, target, monkeypatch):
    monkeypatch.setattr(incremental, "RECENT_LOADS", 1)
    watermarks = []
    for batch in ([5], [3], [], [8]):
        target.append(frame(spark, "n int", batch))
        watermarks.append(incremental.history_mark(target, "n"))
    assert watermarks == [5, 5, 5, 8]


def test_per_key_watermarks_are_max_across_all_loads(spark, target, monkeypatch):
    monkeypatch.setattr(incremental, "RECENT_LOADS", 1)
    for batch in (
        [("closed", 1), ("back", 9), ("busy", 2)],
        [("back", 3), ("busy", 4)],
    ):
        target.append(frame(spark, "k string, n int", batch))
    source_df = frame(
        spark,
        "k string, n int",
        [(key, 0) for key in ("closed", "back", "busy", "new")],
    )
    watermarks_df = incremental.get_history_watermarks_per_key(
        source_df, target, ["k"], "n"
    )
    assert dict(watermarks_df.collect()) == {
        "closed": 1,
        "back": 9,
        "busy": 4,
        "new": None,
    }


@pytest.mark.parametrize("command_no", [4, 6, 8, 11])
def test_next_run_recovers_from_crash_between_parent_and_detail_loads(
    spark, target, command_no
):
    def run(n_parents):
        parents_df = spark.range(n_parents)
        details_df = spark.range(20).selectExpr("id AS n", "id % 10 AS id")
        audit = Audit("test", f"run-{n_parents}", "job")
        incremental.load_with_details(
            parents_df, target, "id", details_df, target.beside("lines"), ["id"], audit
        )

    run(1)
    with killed_at(command_no), pytest.raises(Killed):
        run(2)
    run(3)
    lines_df = target.beside("lines").history().select("n", "_load__run_id")
    assert count_row_tuples(lines_df) == {
        (n, f"run-{n % 10 + 1}"): 1 for n in (0, 1, 2, 10, 11, 12)
    }


def test_erasure_removes_values_from_history_latest_table_and_data_files(spark, target):
    for run_id in ("r1", "r2"):
        df = frame(
            spark, "id int, name string, n int", [(1, "forget me", 5), (2, "kept", 6)]
        )
        run_load(df, TableSink(target), audit=Audit("test", run_id, "job"), raw=True)
    for _ in range(2):
        erase_values(target, frame(spark, "id int", [1, 1, 7]), ["name"], ["name"])
        expected = {(None, '{"id":1,"n":5}'), ("kept", '{"id":2,"n":6,"name":"kept"}')}
        for table_df, n_loads in ((target.history(), 2), (target.latest(), 1)):
            assert count_row_tuples(
                table_df.select("name", F.to_json("_load__raw"))
            ) == dict.fromkeys(expected, n_loads)
    database_dir = Path(
        urlparse(
            spark.catalog.getDatabase(target.name.partition(".")[0]).locationUri
        ).path
    )
    names_on_disk = (
        pq.ParquetFile(path).read(["name"])["name"].to_pylist()
        for path in database_dir.rglob("*.parquet")
    )
    assert set().union(*names_on_disk) == {None, "kept"}


def test_timestamp_watermark_is_not_shifted_by_session_time_zone(spark, target):
    for n_rows in (3, 5):
        load_incrementally(
            spark.range(n_rows).select(F.timestamp_seconds("id").alias("at")),
            target,
            "at",
        )
    assert values(target.history().select(F.unix_seconds("at"))) == list(range(5))


def test_watermarks_are_read_from_mapped_columns(spark, target):
    def make_source_df(*rows):
        timestamp_col = with_source_type(
            F.col("at"), "OVERFØRT", SourceType("TIMESTAMP")
        )
        return frame(spark, "k int, at timestamp_ntz", rows).select(
            F.col("k").alias("NØKKEL"), timestamp_col
        )

    load = partial(
        load_incrementally,
        target=target,
        column="OVERFØRT",
        keys=["NØKKEL"],
        mapper=oracle_mapper,
    )
    load(make_source_df((1, day(5))))
    load(make_source_df((1, day(4)), (1, day(5)), (1, day(6)), (2, day(0))))
    assert set(count_row_tuples(target.latest())) == {
        (1, "2024-01-07 00:00:00"),
        (2, "2024-01-01 00:00:00"),
    }


def test_late_rows_within_lookback_window_are_loaded_once(spark, target):
    def load(*rows):
        load_with_lookback(
            frame(spark, "id int, at timestamp_ntz", rows),
            target,
            "at",
            ["id"],
            timedelta(days=2),
        )
        return set(count_row_tuples(target.latest().select("id", "was_late")))

    rows = [
        (1, day(10)),
        (2, day(8)),
        (2, day(8)),
        (3, day(7)),
        (4, None),
        (5, day(11)),
    ]
    assert load(rows[0]) == {(1, False)}
    assert load(*rows) == {(2, True), (4, False), (5, False)}
    assert load(*rows) == set() and values(target.history()) == [1, 2, 4, 5]


def test_catch_up_resumes_from_history_after_crash(spark, target):
    df = frame(
        spark, "at timestamp_ntz", [None, day(0), day(9), day(10), day(10), day(500)]
    )
    with killed_at(9), pytest.raises(Killed):
        catch_up(df, target, "at", timedelta(days=10))
    assert len(catch_up(df, target, "at", timedelta(days=10))) == 1
    assert values(target.history().select("run_no")) == [1, 1, 1, 2, 2, 3]
    assert catch_up(df, target, "at", timedelta(days=10)) == []


def test_replace_slices_is_idempotent_and_preserves_other_partitions(spark, target):
    table = HashPartitionedTable(spark, target.name, ["k"])
    schema = "k string, n int"
    table.replace_all(
        frame(spark, schema, [("a", 1), ("A", 2), ("", 3), (None, 4), ("emptied", 5)])
    )
    original_files = set(table.read().inputFiles())
    for _ in range(2):
        updates_df = frame(
            spark, schema, [("a", 10), ("A", 20), (None, 40), ("new", 60)]
        )
        table.replace_slices(
            updates_df, frame(spark, "K string", ["a", "a", "emptied", "new", None])
        )
        assert count_row_tuples(table.read()) == dict.fromkeys(
            [("a", 10), ("A", 2), ("", 3), (None, 4), ("new", 60)], 1
        )
    assert len(original_files & set(table.read().inputFiles())) == 3
    table.replace_slices(updates_df, frame(spark, "k string", []))
    assert table.read().count() == 5


def test_checksums_detect_moved_nulls_and_changed_duplicates(spark):
    schema = "k string, a int, b int"
    unchanged_rows = [("same", 1, 2), ("same", 3, 4)]
    target_df = frame(
        spark,
        schema,
        [*unchanged_rows, (None, 1, None), *[("pairs", 1, 1)] * 2, ("gone", 0, 0)],
    )
    source_df = frame(
        spark,
        schema,
        [
            (None, None, 1),
            *[("pairs", 2, 2)] * 2,
            ("new", 0, 0),
            *reversed(unchanged_rows),
        ],
    )
    findings = dict(
        diff_slices(target_df, source_df, ["k"]).select("k", "finding").collect()
    )
    assert findings == {
        None: "changed",
        "pairs": "changed",
        "gone": "gone",
        "new": "new",
    }


def test_merge_full_extract_is_idempotent(spark):
    existing_df = frame(
        spark,
        "id int, v string, last_action string, _load__run_id string",
        [
            (1, None, "keep", "r"),
            (2, "a", "keep", "r"),
            (3, "a", "keep", "r"),
            (4, "a", "delete", "r"),
        ],
    )
    extract_df = frame(
        spark, "id int, v string", [(1, None), (2, None), (4, "a"), (5, None)]
    )
    merged_df = merge_full_extract(existing_df, extract_df, ["id"], "m1")
    assert sorted(merged_df.collect()) == [
        (1, None, "keep", "r"),
        (2, None, "update", "m1"),
        (3, "a", "delete", "m1"),
        (4, "a", "insert", "m1"),
        (5, None, "insert", "m1"),
    ]
    assert count_row_tuples(
        merge_full_extract(merged_df, extract_df, ["id"], "m2")
    ) == count_row_tuples(merged_df)


def test_compaction_is_idempotent(spark, target):
    for day_offset in (0, 1, 8, 10):
        audit = Audit("prod", f"run-{day_offset}", "job", "1", day(day_offset))
        run_load(frame(spark, "id int", [1, 1]), TableSink(target), audit=audit)
    for _ in range(2):
        compact_history(target, "id", timedelta(days=2))
        assert values(target.history().select("_load__load_time")) == [
            day(1),
            day(8),
            day(10),
        ]


def test_rollback_removes_rows_from_both_tables_and_is_idempotent(spark, target):
    for env, ids in (("prod", [1, 2]), ("test", [2, 2, 3])):
        run_load(
            frame(spark, "id int", ids),
            TableSink(target),
            audit=Audit(env, f"{env}-run", "job"),
        )
    is_test_run = F.col("_load__source_env") == "test"
    original_files = set(target.history().inputFiles())
    assert set(
        count_row_tuples(
            roll_back_runs(target, is_test_run, "id").select("id", "n_removed")
        )
    ) == {(2, 2), (3, 1)}
    assert (values(target.history()), values(target.latest())) == ([1, 2], [])
    assert set(target.history().inputFiles()) < original_files
    assert roll_back_runs(target, is_test_run, "id").isEmpty()
