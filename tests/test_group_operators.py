"""Tests for group and hierarchy operators against plain Python, with skewed groups split as they would be at scale."""

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from quayside.jobs.listing import discover_jobs, read_expected_sql
from quayside.operators.durations import DurationModel
from quayside.operators.hierarchy import ancestors, find_terminal_nodes
from quayside.operators.profile import compute_split_points
from quayside.operators.sequences import GroupOrder, exact_median
from tests.support.tables import assert_matches_sql, frame, count_row_tuples, values


def test_splitting_skewed_groups_preserves_row_numbers(spark):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefgh")
    rows = [
        (rng.choice(keys), rng.randrange(400), row_id, rng.choice([1, None]))
        for row_id in range(2000)
    ]
    df = frame(spark, "k string, t int, id int, v int", rows)
    unsplit_order = GroupOrder(["k"], ["t", "id"])
    split_order = GroupOrder.measure(df, ["k"], ["t", "id"], hot_rows=200)
    assert values(split_order.cuts) == [None, "hot"]
    assert sorted(split_order.number(df, ["v"]).collect(), key=str) == sorted(
        unsplit_order.number(df, ["v"]).collect(), key=str
    )


def test_medians_of_split_groups_are_exact(spark, small_groups_are_hot):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(size * 2) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 6, 999, 1000)
    }
    df = frame(
        spark,
        "k int, v int",
        [(key, value) for key, group in groups.items() for value in [*group, None]],
    )
    assert set(count_row_tuples(exact_median(df, ["k"], "v"))) == {
        (key, median(group), key) for key, group in groups.items()
    }


@pytest.mark.parametrize(
    "name",
    [
        "invoice_version_ranges",
        "history_run_audit",
        "catalog_schema_drift",
        "run_volume_anomalies",
        "run_outages",
    ],
)
def test_jobs_match_expected_sql_when_groups_are_split(
    spark, awkward_dir, small_groups_are_hot, name
):
    job = discover_jobs()[name]
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, read_expected_sql(job))


def expected_paths():
    """Build a graph with a long chain, cycles with paths leading into them, and dangling parent references.

    Return its (node, parent) edges and a mapping from each node to its ancestor path and termination reason.
    """
    rng = random.Random(3)
    parents = {0: None} | {node: node - 1 for node in range(1, 130)}
    parents |= {
        node: rng.choice([None, 999, *range(125, 200)]) for node in range(130, 200)
    }
    parents |= {150: 150, 160: 161, 161: 160}
    paths = {}
    for node in parents:
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        paths[node] = path, (
            "root" if parent is None else "loop" if parent in path else "dangling"
        )
    return list(parents.items()), paths


def test_finds_each_ancestor_once_at_any_depth(spark):
    edges, paths = expected_paths()
    expected = Counter(
        (node, ancestor, depth)
        for node, (path, _) in paths.items()
        for depth, ancestor in enumerate(path)
    )
    assert (
        count_row_tuples(ancestors(frame(spark, "id int, up int", edges), "id", "up"))
        == expected
    )


def test_find_terminal_nodes_detects_roots_dangling_parents_and_cycles(spark):
    edges, paths = expected_paths()
    expected = Counter(
        (
            (node, None, None, end_reason)
            if end_reason == "loop"
            else (node, path[-1], len(path) - 1, end_reason)
        )
        for node, (path, end_reason) in paths.items()
    )
    assert (
        count_row_tuples(
            find_terminal_nodes(frame(spark, "id int, up int", edges), "id", "up")
        )
        == expected
    )


def test_split_points_are_exact_for_keys_beyond_double_precision(spark):
    keys_df = spark.range(2**62, 2**62 + 400)
    assert values(compute_split_points(keys_df, "id", 4).select("boundary")) == [
        2**62 + 99,
        2**62 + 199,
        2**62 + 299,
    ]


def test_duration_model_is_robust_to_outliers(spark):
    rng = random.Random(4)
    schema = (
        "source_kind string, n_rows bigint, size_bytes bigint, actual_seconds double"
    )

    def make_run(source_kind, duration_factor):
        n_rows = int(10 ** rng.uniform(1, 8))
        size_bytes = n_rows * rng.randrange(50, 900)
        return (
            source_kind,
            n_rows,
            size_bytes,
            duration_factor
            * ((5 if source_kind == "a" else 60) + n_rows / 2e4 + size_bytes / 1e7),
        )

    training_runs = [
        make_run(rng.choice("ab"), rng.choice([1] * 18 + [1e-4, 200]))
        for _ in range(600)
    ]
    model = DurationModel.fit(frame(spark, schema, training_runs))
    holdout_df = frame(
        spark, schema, [make_run(source_kind, 1) for source_kind in "ab" * 50]
    )
    assert (
        max(
            values(
                model.predict(holdout_df).selectExpr(
                    "abs(predicted_seconds / actual_seconds - 1)"
                )
            )
        )
        < 0.2
    )
    unseen_df = frame(spark, schema, [(None, 0, 0, 1.0), ("new", -5, -5, 1.0)])
    assert all(
        seconds > 0
        for seconds in values(model.predict(unseen_df).select("predicted_seconds"))
    )
    assert values(
        DurationModel.fit(unseen_df.limit(0))
        .predict(unseen_df)
        .select("predicted_seconds")
    ) == [None, None]


def test_duration_model_fits_each_source_kind_with_collinear_features(spark):
    runs_df = spark.range(1500).selectExpr(
        "string(id % 150) AS source_kind",
        "id * 1000 AS n_rows",
        "id * 300000 AS size_bytes",
        "(1 + id % 150) * (1D + id / 100) AS actual_seconds",
    )
    predictions_df = DurationModel.fit(runs_df).predict(runs_df)
    assert (
        max(
            values(
                predictions_df.selectExpr("abs(predicted_seconds / actual_seconds - 1)")
            )
        )
        < 0.001
    )


def test_splits_any_number_of_skewed_groups(spark):
    df = spark.range(3000).withColumn("k", F.col("id") % 300)
    order = GroupOrder.measure(df, ["k"], ["id"], hot_rows=5)
    assert (
        order.cuts.count() == 300
        and order.number(df).filter("position <> id div 300 + 1").isEmpty()
    )
