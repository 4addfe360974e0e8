"""Test source mixing against a water-filling reference implementation that uses exact fractions."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pytest import approx

from quayside.llm import jobs, mixing
from tests.llm.corpus import collect_by_doc_id, words_of
from tests.support.plans import get_formatted_plan
from tests.support.tables import dicts, frame, read_rows, count_row_tuples


def reference_targets(sizes, weights, volume, max_epochs):
    capped = {}
    while uncapped_sources := [source for source in sizes if source not in capped]:
        level = (volume * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped_sources
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped_sources
            if level * weights[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: level * weights[source] for source in uncapped_sources
            }
        capped |= newly_capped
    return capped


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, corpus_dir):
    actual = collect_by_doc_id(jobs.source_mix(spark, corpus_dir))
    rows_by_source = defaultdict(list)
    for doc in read_rows(corpus_dir, "documents"):
        rows_by_source[doc["source"]].append(actual.pop(doc["doc_id"]))
        assert rows_by_source[doc["source"]][-1]["size"] == len(words_of(doc["text"]))
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        Fraction(3, 2),
        2,
    )
    assert not actual
    for source, rows in rows_by_source.items():
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], approx(targets[source]))
            for row in rows
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2
        )


def test_capping_one_source_can_push_another_over_its_cap(spark):
    rows = [(10, 1.0), (140, 1.0), (250, 1.0), (600, 1.0), (50, 0.0)]
    sources_df = frame(spark, "source_size long, weight double", rows)
    assert [
        row["target"] for row in dicts(mixing.allocate_targets(sources_df, 1.0, 2))
    ] == [20, 280, 375, 375, 0]
    assert [
        row["target"] for row in dicts(mixing.allocate_targets(sources_df, 9.0, 2))
    ] == [20, 280, 500, 1200, 0]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (n, "w " * (1 + n % 9), "small" if n % 10 == 0 else "hot", "x", "y", "z")
        for n in range(3000)
    ]
    return frame(
        spark,
        "doc_id long, text string, source string, copies string, row string, _plan string",
        rows,
    )


def test_sample_depends_only_on_seed(corpus):
    def count_mixed_rows(docs_df, **options):
        plan = mixing.plan_mix(
            docs_df,
            mixing.fixed_weights({"hot": 1, "small": 1}),
            max_epochs=3.5,
            **options,
        )
        return count_row_tuples(mixing.apply_mix(docs_df, plan))

    baseline = count_mixed_rows(corpus)
    assert (
        baseline
        == count_mixed_rows(corpus.repartition(7), lane_bits=2)
        != count_mixed_rows(corpus, seed=1)
    )
    assert {(row[2:], count) for row, count in baseline.items()} == {
        (("hot", "x", "y", "z"), 1),
        (("small", "x", "y", "z"), 3),
        (("small", "x", "y", "z"), 4),
    }


def test_handles_dirty_rows_and_drops_unlisted_sources(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c d", None),
        (2, None, None),
        (3, "e f g h i j", "other"),
    ]
    docs_df = frame(spark, "doc_id long, text string, source string", rows)
    mixed_df = mixing.apply_mix(
        docs_df, mixing.plan_mix(docs_df, mixing.fixed_weights({None: 1}))
    )
    assert count_row_tuples(mixed_df) == Counter(rows[:4] * 2)
    assert not any(
        operator in get_formatted_plan(mixed_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
