"""Tests for exact top-k vector search, checked against brute-force scoring."""

import duckdb
import numpy as np
import pytest

from quayside.jobs.listing import read_expected_sql
from quayside.llm import jobs, search
from tests.support.tables import assert_same_rows, dicts, frame, count_row_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def test_job_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = (
        connection.sql(read_expected_sql(jobs.nearest_embeddings))
        .to_arrow_table()
        .to_pylist()
    )
    assert_same_rows(dicts(jobs.nearest_embeddings(spark, corpus_dir)), expected)


@pytest.mark.parametrize("greatest", [1, 100, 10**8], ids=["ties", "narrow", "wide"])
def test_top_k_with_small_blocks_matches_brute_force(spark, greatest):
    matrix = np.random.default_rng(greatest).integers(
        -greatest, greatest + 1, (300, 21)
    )
    matrix[100:200] = matrix[0]
    vectors_df = frame(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    block_options = {"query_block": 8, "candidate_block": 70, "step_dimensions": 4}
    result_df = search.top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        4,
        exclude_own=True,
        **block_options,
    )
    neg_scores = (-matrix @ matrix.T).tolist()
    expected = [
        (query_id, rank, neighbor_id, -neg_score)
        for query_id in range(0, 300, 10)
        for rank, (neg_score, neighbor_id) in enumerate(
            sorted((neg_scores[query_id][i], i) for i in range(300) if i != query_id)[
                :4
            ],
            1,
        )
    ]
    assert sorted(count_row_tuples(result_df).elements()) == expected


def test_score_bounds_prune_nearly_all_candidates():
    matrix = np.random.default_rng(0).normal(0, 30, (5000, 64)).astype(np.int32)
    candidate_indices, scores = search.ColumnarBlock(np.arange(5000), matrix).survivors(
        matrix[0], 5, 16, None
    )
    assert (
        len(candidate_indices) < 10
        and scores.tolist() == (matrix[candidate_indices] @ matrix[0]).tolist()
    )


def test_handles_null_duplicate_and_variable_length_vectors(spark):
    rows = [
        (1, [1, 2]),
        (2, [5]),
        (2, [5]),
        (3, []),
        (None, [9, 9]),
        (4, None),
        (5, [None]),
    ]
    vectors_df = frame(spark, f"{VECTOR_SCHEMA}, score string", rows)
    result_df = search.top_k(vectors_df.filter("vec_id = 2"), vectors_df, 9)
    assert sorted(count_row_tuples(result_df).elements()) == [
        (2, 1, 2, 25),
        (2, 2, 2, 25),
        (2, 3, 1, 5),
        (2, 4, 3, 0),
    ]
    assert not count_row_tuples(search.top_k(vectors_df, vectors_df.limit(0), 9))


def test_raises_when_scores_could_overflow(spark):
    vectors_df = frame(spark, VECTOR_SCHEMA, [(1, [2**40])])
    with pytest.raises(Exception, match="may not fit 64 bits"):
        search.top_k(vectors_df, vectors_df, 1).collect()
