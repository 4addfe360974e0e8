"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quayside import (
    Audit,
    MarkRule,
    extract_after_mark,
    extract_per_mark,
    oracle_mapper,
)
from quayside.jobs.listing import discover_jobs
from quayside.jobs.warehouse import read_source
from quayside.operators.joins import join_group_stats, latest_per_key
from quayside.plans.load import transform_rows
from quayside.sources.landed_csv import validate_files
from quayside.sources.view_envelopes import (
    explode_records,
    get_latest_successful_responses,
    open_envelopes,
    record_text,
)
from tests.support.plans import get_formatted_plan
from tests.support.tables import frame, count_row_tuples, values


def test_extract_and_transform_run_as_single_filtered_scan(spark, sample_dir):
    extract_df = extract_after_mark(
        read_source(spark, sample_dir, "ledger_lines"),
        "updated_at",
        datetime(2024, 5, 1),
    )
    plan = get_formatted_plan(
        transform_rows(
            extract_df,
            mapper=oracle_mapper,
            audit=Audit("test", "run", "job"),
            raw=True,
        )
    )
    assert "GreaterThan(updated_at,2024-05-01T00:00)" in plan
    assert not re.search("Exchange|Python|Arrow", plan)


def test_small_watermark_set_is_pushed_down_to_scan(spark, sample_dir):
    watermarks_df = frame(
        spark,
        "ledger_code string, since timestamp_ntz",
        [("MAIN", datetime(2024, 5, 1)), ("NEW", None)],
    )
    rule = MarkRule(["ledger_code"], "updated_at", "since")
    plan = get_formatted_plan(
        extract_per_mark(
            read_source(spark, sample_dir, "ledger_lines"), watermarks_df, rule
        )
    )
    assert (
        "And(EqualTo(ledger_code,MAIN),GreaterThan(updated_at,2024-05-01T00:00)),EqualTo(ledger_code,NEW)"
        in plan
    )


def test_new_key_in_large_watermark_set_preserves_lower_bound_pushdown(
    spark, sample_dir
):
    existing_watermarks = [(f"L{i}", datetime(2024, 5, 1 + i)) for i in range(30)]
    watermarks_df = frame(
        spark,
        "ledger_code string, since timestamp_ntz",
        [*existing_watermarks, ("NEW", None)],
    )
    rule = MarkRule(["ledger_code"], "updated_at", "since")
    plan = get_formatted_plan(
        extract_per_mark(
            read_source(spark, sample_dir, "ledger_lines"), watermarks_df, rule
        )
    )
    assert re.search(
        r"Or\(EqualTo\(ledger_code,NEW\),.*GreaterThan\(updated_at,2024-05-01T00:00\)",
        plan,
    )


def test_watermarks_without_join_keys_use_broadcast_hash_join(spark):
    plan = get_formatted_plan(
        extract_per_mark(
            spark.range(9), frame(spark, "lo int", [1, 5]), MarkRule([], "id", "lo")
        )
    )
    assert "BroadcastHashJoin" in plan


def test_envelopes_are_parsed_without_shuffle_or_python_udfs(spark, sample_dir):
    records_df = explode_records(
        open_envelopes(read_source(spark, sample_dir, "view_responses"))
    ).filter("site_id = 3")
    assert not re.search("Exchange|Python|Arrow", get_formatted_plan(records_df))
    assert "EqualTo(site_id,3)" in get_formatted_plan(records_df)


def test_earlier_responses_are_parsed_only_when_latest_failed(spark, monkeypatch):
    def make_success_body(value):
        return json.dumps(
            {"Success": True, "DataTable": json.dumps({"table": [value]})}
        )

    def open_envelopes_spy(responses_df):
        parsed_ids.extend(values(responses_df.select("n")))
        return open_envelopes(responses_df)

    # Synthetic responses, some intentionally malformed.
    bodies = [
        ("a", make_success_body(0)),
        ("a", make_success_body(1)),
        (None, make_success_body(2)),
        (None, make_success_body(3)),
        (None, "{"),
        ("c", None),
    ]
    responses_df = frame(
        spark,
        "n int, name string, body string",
        [(n, *row) for n, row in enumerate(bodies)],
    )
    parsed_ids = []
    monkeypatch.setattr(
        "quayside.sources.view_envelopes.open_envelopes", open_envelopes_spy
    )
    records_df = explode_records(
        get_latest_successful_responses(responses_df, ["name"], ["n"])
    )
    assert count_row_tuples(records_df.select("name", record_text())) == {
        ("a", "1"): 1,
        (None, "3"): 1,
    }
    assert sorted(parsed_ids) == [1, 2, 3, 4, 5]


def test_large_landed_file_is_scanned_once_and_split_across_partitions(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    frame(
        spark, "name string, content string", [("large", "n" + "\n1" * 600_000)]
    ).write.parquet(f"{tmp_path}/files")
    records_df = validate_files(
        spark.read.parquet(f"{tmp_path}/files"), "n int", ["name"]
    ).good_records()
    assert (
        values(records_df.groupBy(F.spark_partition_id()).count().select("count"))
        == [200_000] * 3
    )
    assert get_formatted_plan(records_df).count("ReadSchema") == 1 and not re.search(
        "Python|Arrow", get_formatted_plan(records_df)
    )


def test_latest_per_key_uses_partial_aggregation_before_shuffle(spark):
    assert "partial_max_by" in get_formatted_plan(
        latest_per_key(spark.range(9).withColumn("k", F.col("id") * 0), ["k"], ["id"])
    )


def test_join_group_stats_splits_skewed_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(0, 90_000, numPartitions=12).select(
        F.greatest("id", F.lit(30_000)).alias("k"), F.xxhash64("id")
    )
    joined_df = join_group_stats(df, df.groupBy("k").count(), ["k"])
    assert joined_df.toArrow().num_rows == 90_000 and "skew=true" in get_formatted_plan(
        joined_df
    )


@pytest.mark.parametrize(
    "name",
    [
        "mark_coverage",
        "ledger_missed_rows",
        "history_as_of",
        "invoice_reconcile",
        "run_freshness",
        "plan_export_audit",
    ],
)
def test_range_and_scalar_comparisons_avoid_nested_loop_joins(spark, sample_dir, name):
    assert not re.search(
        "NestedLoop|Cartesian|Python",
        get_formatted_plan(discover_jobs()[name](spark, sample_dir)),
    )
