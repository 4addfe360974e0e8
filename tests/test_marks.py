"""Tests for watermark computation and watermark-based extraction."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside import (
    Audit,
    LoadSpec,
    MarkRule,
    extract_after_mark,
    extract_per_mark,
    marks_from_query,
    run_batch,
)
from quayside.errors import WatermarkError
from quayside.operators import range_bins
from quayside.operators.marks import (
    count_matching_watermarks,
    get_high_watermark,
    get_watermarks_per_key,
)
from tests.support.tables import dicts, frame, count_row_tuples, values

RULES = {
    "keys": MarkRule(["k"]),
    "after": MarkRule([], "n", "lo"),
    "window": MarkRule([], "n", "lo", "hi"),
    "keyed after": MarkRule(["k"], "n", "lo"),
    "keyed until": MarkRule(["k"], "n", until="hi"),
    "keyed window": MarkRule(["k"], "n", "lo", "hi"),
    "inclusive window": MarkRule(["k"], "n", "lo", "hi", inclusive=True),
}


def random_rows_and_watermarks(n_marks):
    rng = random.Random(n_marks)
    keys = ["a", "A", "it's", "", None]
    numbers = [None] * 15 + list(range(90))
    rows = [(rng.choice(keys), rng.choice(numbers)) for _ in range(150)]
    return rows, [
        (i, rng.choice(keys), rng.choice(numbers), rng.choice(numbers))
        for i in range(n_marks)
    ]


def watermark_matches_row(rule, mark, row):
    (_, watermark_key, low, high), (key, value) = mark, row
    return (
        (not rule.keys or (key is not None and key == watermark_key))
        and (
            not rule.after
            or low is None
            or (value is not None and value + rule.inclusive > low)
        )
        and (not rule.until or high is None or (value is not None and value <= high))
    )


@pytest.mark.parametrize(
    "n_marks, max_broadcast_marks", [(0, 100), (6, 100), (60, 100), (60, 10)]
)
@pytest.mark.parametrize("rule", RULES.values(), ids=RULES)
def test_extract_equals_union_all_of_per_watermark_filters(
    spark, rule, n_marks, max_broadcast_marks
):
    rows, watermarks = random_rows_and_watermarks(n_marks)
    extract_df = extract_per_mark(
        frame(spark, "k string, n int", rows),
        frame(spark, "ID int, K string, LO int, HI int", watermarks),
        rule,
        carry=["id"],
        max_broadcast_marks=max_broadcast_marks,
    )
    assert count_row_tuples(extract_df) == Counter(
        (*row, mark[0])
        for mark in watermarks
        for row in rows
        if watermark_matches_row(rule, mark, row)
    )


@pytest.mark.parametrize("rule", ["window", "keyed until", "inclusive window"])
def test_multilevel_range_bins_on_hot_keys_preserve_all_matches(
    spark, monkeypatch, small_groups_are_hot, rule
):
    monkeypatch.setattr(range_bins, "BOUNDS_PER_BIN", 2)
    monkeypatch.setattr(range_bins, "LEVEL_BITS", 4)
    (rows, watermarks), rule = random_rows_and_watermarks(30), RULES[rule]
    watermarks += [(i, "a", i, i + 1) for i in range(90)]
    watermarks_df = frame(spark, "id int, k string, lo int, hi int", watermarks)
    extract_df = extract_per_mark(
        frame(spark, "k string, n int", rows), watermarks_df, rule
    )
    assert count_row_tuples(extract_df) == Counter(
        row
        for mark in watermarks
        for row in rows
        if watermark_matches_row(rule, mark, row)
    )


@pytest.mark.parametrize(
    "width, most_per_bin, most_copies", [(1, 20, 1.2), (20_000, 24_000, 9)]
)
def test_range_bins_limit_bin_size_and_watermark_replication(
    spark, width, most_per_bin, most_copies
):
    windows_df = spark.range(80_000).withColumn("k", F.col("id") * 0)
    low = F.col("id")
    high = F.col("id") + width
    bins = range_bins.RangeBins.of(windows_df, ["k"], low, high, 80_000)
    bin_sizes = values(
        bins.with_bins_between(windows_df, "bin", ["k"], low, high)
        .groupBy("bin")
        .count()
        .select("count")
    )
    assert max(bin_sizes) <= most_per_bin and sum(bin_sizes) <= most_copies * 80_000


def test_string_watermarks_are_compared_numerically_with_numeric_columns(spark):
    watermarks_df = spark.range(200).selectExpr(
        "'07' AS k", "string(id * 5) AS lo", "string(id * 5 + 5) AS hi"
    )
    df = spark.range(1, 1001).selectExpr("id AS n", "7 + id * 0 AS k")
    assert values(extract_per_mark(df, watermarks_df, RULES["keyed window"])) == list(
        range(1, 1001)
    )


def test_load_spec_applies_custom_condition_and_aggregates_per_watermark(spark, target):
    spec = LoadSpec(
        "totals",
        lambda: frame(
            spark, "k string, n bigint", [("a", 1), ("a", 2), ("a", 4), ("b", 4)]
        ),
        target.name,
        mark_query="SELECT * FROM VALUES ('a', 2), ('a', 2), ('a', 1), ('c', 1) AS marks(k, step)",
        mark_rule={"keys": ["k"], "condition": "n % mark.STEP = 0"},
        aggregates={"n_rows": "count(*)", "total": "sum(n)"},
    )
    assert (
        run_batch(spark, [spec], Audit("test", "run", "job"))[0].error_message is None
    )
    totals = count_row_tuples(target.latest().select("k", "step", "n_rows", "total"))
    assert totals == {("a", 2, 2, 6): 2, ("a", 1, 3, 7): 1, ("c", 1, 0, None): 1}


@pytest.mark.parametrize("n_marks", [200, 3000])
def test_counts_matching_watermarks_per_row(spark, n_marks):
    (rows, watermarks), rule = (
        random_rows_and_watermarks(n_marks),
        RULES["keyed window"],
    )
    counts_df = count_matching_watermarks(
        frame(spark, "k string, n int", rows),
        frame(spark, "id int, k string, lo int, hi int", watermarks),
        rule,
        "n_marks",
    )
    assert count_row_tuples(counts_df) == Counter(
        (*row, sum(watermark_matches_row(rule, mark, row) for mark in watermarks))
        for row in rows
    )


def test_single_watermark_is_exclusive_and_none_selects_all_rows(spark):
    df = frame(spark, "n int", [1, 2, None])
    assert values(extract_after_mark(df, "n", 1)) == [2]
    assert values(extract_after_mark(df, "n", get_high_watermark(None, "n"))) == [
        None,
        1,
        2,
    ]
    assert values(extract_after_mark(df, "n", get_high_watermark(df, "n"))) == []


def test_per_key_watermarks_use_source_keys_and_history_values(spark):
    source_df = frame(spark, "k string, n int", [("old", 9), ("new", 1), (None, 5)])
    history_df = frame(spark, "k string, n int", [("old", 3), ("old", 4), ("gone", 7)])
    assert set(
        count_row_tuples(get_watermarks_per_key(source_df, history_df, ["k"], "n"))
    ) == {("old", 4), ("new", None)}


def test_watermark_query_returns_one_watermark_per_row(spark):
    loaded_df = frame(spark, "a int", [1])
    assert dicts(
        marks_from_query(spark, "SELECT a FROM {loaded}", loaded=loaded_df)
    ) == [{"a": 1}]
    assert (
        dicts(
            marks_from_query(
                spark, "SELECT a FROM {loaded} WHERE a > 1", loaded=loaded_df
            )
        )
        == []
    )


@pytest.mark.parametrize("sql", [None, "", " "])
def test_missing_watermark_query_raises(spark, sql):
    with pytest.raises(WatermarkError):
        marks_from_query(spark, sql)


def test_missing_watermark_columns_or_required_watermarks_raise(spark):
    df = frame(spark, "k string, n int", [])
    with pytest.raises(WatermarkError, match="'hi', 'lo'"):
        extract_per_mark(df, frame(spark, "k string", ["a"]), RULES["keyed window"])
    with pytest.raises(WatermarkError, match="least"):
        extract_per_mark(
            df, frame(spark, "k string", ["a"]), MarkRule(condition="n > mark.least")
        )
    with pytest.raises(WatermarkError, match="no marks"):
        extract_per_mark(
            df, frame(spark, "k string", []), RULES["keys"], require_marks=True
        )
