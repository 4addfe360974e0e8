"""Tests for appending to and replacing tables, including recovery from failures and crashes."""

from contextlib import suppress
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from quayside import Audit, TableSink, Target, run_load
from quayside.errors import UnmanagedTableError, LoadError, SchemaMismatchError
from quayside.operators.schema_changes import SchemaChange
from quayside.sinks import catalog
from tests.support.stops import Killed, killed_at
from tests.support.tables import frame, count_row_tuples, values


def numbers(spark, *rows):
    return frame(spark, "n int", rows)


def list_sibling_tables(target):
    return values(
        target.spark.sql(f"SHOW TABLES IN {target.name.rpartition('.')[0]}").select(
            "tableName"
        )
    )


def test_append_keeps_duplicates_and_latest_table_holds_only_last_run(spark, target):
    for rows in ([1], [1], [2, 3]):
        target.append(numbers(spark, *rows))
    assert (values(target.history()), values(target.latest())) == ([1, 1, 2, 3], [2, 3])
    target.append(numbers(spark))
    assert (values(target.history()), values(target.latest())) == ([1, 1, 2, 3], [])
    assert list_sibling_tables(target) == ["loaded", "loaded__transient"]


def test_append_shares_data_files_between_history_and_latest_table(spark, target):
    target.append(spark.range(50).select(F.expr("uuid()").alias("token")))
    assert set(target.latest().inputFiles()) == set(target.history().inputFiles())


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, target):
    target.append(frame(spark, "a string, b string", [("a1", "b1")]))
    target.append(frame(spark, "B string, a string", [("b2", "a2")]))
    with pytest.raises(
        SchemaMismatchError, match=r"extra columns \['c'\], missing \['b'\]"
    ):
        target.append(frame(spark, "a string, c string", [("a3", "c3")]))
    assert set(count_row_tuples(target.history())) == {("a1", "b1"), ("a2", "b2")}
    assert set(count_row_tuples(target.latest())) == {("a2", "b2")}


def test_append_preserves_data_types_and_special_characters_in_column_names(
    spark, target
):
    schema = "`Role, grade` string, `Ref.No` decimal(38,2), `Å``?` timestamp_ntz"
    df = frame(spark, schema, [("", Decimal(1), datetime.min)])
    target.append(df)
    assert target.history().dtypes == df.dtypes and count_row_tuples(
        target.history()
    ) == count_row_tuples(df)


def test_snapshot_overwrites_schema_and_leaves_history_unchanged(spark, target):
    target.append(numbers(spark, 1))
    target.replace(frame(spark, "text string", ["x"]))
    target.replace(frame(spark, "other string", []))
    assert (
        target.latest().columns,
        target.latest().count(),
        values(target.history()),
    ) == (["other"], 0, [1])


def test_postfix_sets_latest_table_name_and_may_be_empty_only_for_snapshots(
    spark, target
):
    Target(spark, f"spark_catalog.{target.name}", "__new").replace(numbers(spark, 1))
    no_postfix_target = Target(spark, target.name, "")
    no_postfix_target.replace(numbers(spark, 2))
    no_postfix_target.replace(
        no_postfix_target.latest().select((F.col("n") + 1).alias("n"))
    )
    assert list_sibling_tables(target) == ["loaded", "loaded__new"] and values(
        spark.table(target.name)
    ) == [3]
    with pytest.raises(ValueError, match="postfix"):
        TableSink(no_postfix_target, "append")
    with pytest.raises(SchemaMismatchError, match="no history"):
        target.append(numbers(spark, 4))


def test_replace_rejects_unmanaged_table(spark, target):
    numbers(spark, 1).write.saveAsTable(target.name)
    with pytest.raises(UnmanagedTableError):
        Target(spark, target.name, "").replace(numbers(spark, 2))
    assert list_sibling_tables(target) == ["loaded"] and values(
        spark.table(target.name)
    ) == [1]


def test_table_names_and_run_ids_cannot_inject_sql(spark, target):
    with pytest.raises(ValueError):
        Target(spark, "t; DROP TABLE u")
    run_id = "it's \\ ${env:HOME}"
    target.append(numbers(spark, 1), run_id)
    assert target.last_run_id() == run_id


def test_file_statistics_match_staged_files(spark, target):
    file_stats = run_load(
        spark.range(0, 100, numPartitions=4), TableSink(target)
    ).files.collect()
    sizes = [
        Path(urlparse(uri).path).stat().st_size
        for uri in sorted(target.latest().inputFiles())
    ]
    assert [(row.file_no, row.n_rows, row.size_bytes) for row in file_stats] == [
        (i, 25, sizes[i]) for i in range(4)
    ]
    (empty_stats,) = run_load(spark.range(0), TableSink(target)).files.collect()
    assert (empty_stats.file_no, empty_stats.n_rows, empty_stats.size_bytes) == (
        0,
        0,
        0,
    )


@pytest.mark.parametrize("mode", ["append", "snapshot"])
def test_failed_load_leaves_tables_unchanged_and_next_run_cleans_up(
    spark, target, mode
):
    sink = TableSink(target, mode, schema="id tinyint")
    run_load(spark.range(2), sink)
    with pytest.raises(Exception, match="'id' does not fit"):
        run_load(spark.range(0, 200, numPartitions=4), sink)
    assert values(target.latest()) == [0, 1]
    assert mode == "snapshot" or values(target.history()) == [0, 1]
    run_load(spark.range(5, 6), sink)
    assert values(target.latest()) == [5]
    assert mode == "snapshot" or values(target.history()) == [0, 1, 5]
    assert (
        list_sibling_tables(target)
        == ["loaded", "loaded__transient"][mode == "snapshot" :]
    )


@pytest.mark.parametrize("mode, n_commands", [("append", 6), ("snapshot", 5)])
def test_retry_after_crash_at_any_catalog_command_gives_same_result(
    spark, target, mode, n_commands
):
    sink = TableSink(target, mode)
    run_load(numbers(spark, -1), sink, audit=Audit("test", "first", "job"))
    for command_no in range(n_commands):
        df = numbers(spark, command_no)
        run_id = f"run-{command_no}"
        with killed_at(command_no), pytest.raises(Killed):
            run_load(df, sink, audit=Audit("test", run_id, "job"))
        report = run_load(df, sink, audit=Audit("test", run_id, "job"))
        assert values(report.files.select("n_rows")) == [1] and values(
            target.latest()
        ) == [command_no]
        assert (
            list_sibling_tables(target)
            == ["loaded", "loaded__transient"][mode == "snapshot" :]
        )
    assert mode == "snapshot" or values(target.history()) == list(range(-1, n_commands))


@pytest.mark.parametrize("command_no", range(6))
def test_initial_load_retried_after_crash_is_appended_exactly_once(
    spark, target, command_no
):
    audit = Audit("test", "first", "job")
    with killed_at(command_no), pytest.raises(Killed):
        run_load(numbers(spark, 1, 2), TableSink(target), audit=audit)
    run_load(numbers(spark, 1, 2), TableSink(target), audit=audit)
    assert values(target.history()) == values(target.latest()) == [1, 2]


def test_file_statistics_remain_readable_after_snapshot_is_replaced(spark, target):
    first_report, _ = (
        run_load(spark.range(n_rows), TableSink(target, "snapshot"))
        for n_rows in (7, 1)
    )
    assert sum(values(first_report.files.select("n_rows"))) == 7


def test_append_rejects_lossy_casts_unless_schema_is_declared(spark, target):
    target_schema = "n bigint, amount decimal(9,2), day date"
    target.append(frame(spark, target_schema, []))
    target.append(
        frame(
            spark, "n int, amount decimal(5,1), day date", [(1, Decimal("0.5"), None)]
        )
    )
    drifted_df = frame(
        spark,
        "n double, amount decimal(9,4), day timestamp_ntz",
        [(2.6, Decimal("1.2549"), None)],
    )
    with pytest.raises(
        SchemaMismatchError,
        match="'n' is double.*'amount' is decimal.*'day' is timestamp_ntz",
    ):
        target.append(drifted_df)
    run_load(drifted_df, TableSink(target, schema=target_schema))
    assert set(count_row_tuples(target.history())) == {
        (1, Decimal("0.50"), None),
        (3, Decimal("1.25"), None),
    }


def test_schema_evolution_reports_changes_and_rewrites_history_only_for_type_widening(
    spark, target
):
    def load(schema, *row):
        return run_load(
            frame(spark, schema, [row]), TableSink(target, evolve=True)
        ).result

    assert load("n int, a decimal(5,1)", 1, Decimal("1000.5")) == SchemaChange(
        [], [], {}
    )
    original_files = set(target.history().inputFiles())
    assert load("b string, N smallint", "x", 2) == SchemaChange(["b"], ["a"], {})
    assert original_files < set(target.history().inputFiles())
    widened_types = {"n": "bigint", "a": "decimal(7,3)"}
    assert load("n bigint, a decimal(4,3)", 2**40, Decimal("0.125")) == SchemaChange(
        [], ["b"], widened_types
    )
    with pytest.raises(SchemaMismatchError, match="'a' is decimal.38,0.* 'b' is int"):
        load("a decimal(38,0), b int, c int", Decimal(1), 1, 1)
    expected = {
        (1, Decimal("1000.5"), None),
        (2, None, "x"),
        (2**40, Decimal("0.125"), None),
    }
    assert set(count_row_tuples(target.history())) == expected


@pytest.mark.parametrize(
    "n_type, command_no",
    [("int", 1), ("int", 3), *(("bigint", n) for n in (3, 6, 8, 10, 12))],
)
def test_schema_change_and_rows_are_published_atomically(
    spark, target, n_type, command_no
):
    target.append(numbers(spark, 1))
    with killed_at(command_no), pytest.raises(Killed):
        target.append(
            frame(spark, f"n {n_type}, added string", [(2, "x")]), evolve=True
        )
    was_staged = target.recover() and "added" in target.latest().columns
    assert set(count_row_tuples(target.history())) == (
        {(1, None), (2, "x")} if was_staged else {(1,)}
    )
    assert values(target.latest()) == [2 if was_staged else 1]
    assert list_sibling_tables(target) == ["loaded", "loaded__transient"]


def test_existing_table_is_appended_to_exactly_once_and_never_replaced(spark, database):
    target = Target(spark, f"{database}.plain", existing=True)
    frame(spark, "n int, part string", [(-1, "a")]).write.partitionBy(
        "part"
    ).saveAsTable(target.name)
    original_files = set(spark.table(target.name).inputFiles())
    for command_no in range(5):
        df = frame(spark, "PART string, N int", [("b", command_no)])
        run_id = f"run-{command_no}"
        with killed_at(command_no), suppress(Killed):
            target.append(df, run_id)
        if not target.has_published(run_id):
            target.append(df, run_id)
    table_df = spark.table(target.name)
    assert (
        values(table_df) == [-1, 0, 1, 2, 3, 4]
        and table_df.columns == ["n", "part"]
        and original_files < set(table_df.inputFiles())
    )
    with pytest.raises(UnmanagedTableError):
        target.rewrite_history(table_df)


def test_recovery_of_interrupted_append_raises_after_external_write(spark, database):
    target = Target(spark, f"{database}.plain", existing=True)
    numbers(spark, 1).write.saveAsTable(target.name)
    with killed_at(2), pytest.raises(Killed):
        target.append(numbers(spark, 2))
    numbers(spark, 3).write.insertInto(target.name)
    with pytest.raises(LoadError, match="changed by 2 rows"):
        target.recover()


def test_next_run_recovers_interrupted_append_first(spark, target):
    target.append(numbers(spark, 1), "r1")
    with killed_at(2), pytest.raises(Killed):
        target.append(numbers(spark, 2), "r2")
    assert values(target.history()) == [1]
    target.append(numbers(spark, 3), "r3")
    assert (values(target.history()), values(target.latest())) == ([1, 2, 3], [3])


def test_table_swap_is_rolled_back_when_staging_table_is_missing(spark, target):
    target.replace(numbers(spark, 1))
    catalog.rename_table(spark, target.latest_name, target.latest_name + "__backup")
    assert not target.recover() and values(target.latest()) == [1]


def test_rewrite_history_keeps_latest_table_readable(spark, target):
    target.append(numbers(spark, 1, 2))
    target.append(numbers(spark, 3, 4), "r2")
    target.rewrite_history(target.history(with_batch=True).filter("n IN (2, 3)"))
    assert (
        values(target.history()),
        values(target.latest()),
        target.last_run_id(),
    ) == ([2, 3], [3, 4], "r2")
    target.append(numbers(spark, 5))
    assert set(count_row_tuples(target.history(with_batch=True))) == {
        (2, 1),
        (3, 2),
        (5, 3),
    }


def test_database_location_may_contain_special_characters(spark, tmp_path):
    spark.sql(f"CREATE DATABASE awkward_folder LOCATION '{tmp_path}/a b%20c'")
    target = Target(spark, "awkward_folder.loaded")
    target.append(numbers(spark, 1))
    target.rewrite_history(target.history())
    target.append(numbers(spark, 2))
    assert values(target.history()) == [1, 2]
