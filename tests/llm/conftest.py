"""Dataset fixtures for the corpus job tests."""

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_COLUMNS, EDGE_CASE_TEXTS, prose
from tests.support.tables import frame, read_rows

EMBEDDING_COLUMNS = "vec_id long, embedding array<float>"


def write_corpus(spark, output_dir, docs, embeddings):
    pq.write_table(
        frame(spark, DOCUMENT_COLUMNS, docs).toArrow(),
        output_dir / "documents.parquet",
        row_group_size=10,
    )
    pq.write_table(
        frame(spark, EMBEDDING_COLUMNS, embeddings).toArrow(),
        output_dir / "embeddings.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:8],
        *(prose(seed, rng.randint(1, 200)) for seed in range(40)),
    ]
    sources = ["a", "B", "", "é", "￿", "😀", None]
    docs = [
        (7 * n - 20, text, rng.choice(["en", "de", None]), rng.choice(sources), None)
        for n, text in enumerate(texts)
    ]
    rng.shuffle(docs)
    invalid_vectors = [
        None,
        [1.0, None, 0.0],
        [float("nan"), 0.0, 0.0],
        [0.0, float("-inf"), 0.0],
    ]
    vectors = [
        *([rng.choice([-0.5, 0.0, 0.001, 0.5]) for _ in range(3)] for _ in range(60)),
        *invalid_vectors,
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        docs,
        [(25 * n - 100, v) for n, v in enumerate(vectors)],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def texts(corpus_dir):
    """Return the texts in `corpus_dir`, keyed by document ID."""
    return {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
