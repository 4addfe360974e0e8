"""Tests for the sharded token store, checked against the tokenizers library and NumPy arrays."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quayside.llm import jobs
from quayside.llm.pieces import PieceCache
from quayside.llm.piecewise_tokenizer import PiecewiseTokenizer
from quayside.llm.token_store import Shard, write_tokens
from quayside.llm.wavelet import WaveletMatrix
from tests.llm.corpus import prose, make_dirty_documents
from tests.support.tables import count_row_tuples


def reference_token_ids(texts, name=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(jobs.tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(
    spark, corpus_dir, texts
):
    expected, start = [], 0
    for doc_id, token_ids in zip(
        sorted(texts), reference_token_ids(texts[doc_id] for doc_id in sorted(texts))
    ):
        expected.append(
            (
                doc_id,
                start,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 0], "<u4").tobytes()),
            )
        )
        start += len(token_ids) + 1
    assert (
        sorted(count_row_tuples(jobs.stored_tokens(spark, corpus_dir)).elements())
        == expected
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    rng = random.Random(2)
    fragments = [*"ab1.'s   \n\t\r\x85\xa0  　—日", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    tokenizer = PiecewiseTokenizer(
        jobs.tokenizer_path(name).read_text(encoding="utf-8")
    )
    for batch in (pa.array(texts), pa.array(texts)[1000:], pa.array(["", ""])):
        assert tokenizer.encode(batch).to_pylist() == reference_token_ids(
            batch.to_pylist(), name
        )


def test_piece_cache_encodes_correctly_within_size_limit():
    cache = PieceCache(max_bytes=5000)
    for seed in range(20):
        text = f"{prose(0, 20)} {prose(seed, 50)}"
        encoded = cache.encode(
            pa.array([text]), lambda pieces: [list(piece.encode()) for piece in pieces]
        )
        assert (
            encoded.to_pylist() == [list(text.encode())] and cache.known.nbytes <= 5000
        )


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("n_ids", [1, 3, 50_000, 200_000])
def test_wavelet_matrix_queries_match_numpy(size, n_ids):
    token_ids = np.random.default_rng(size).zipf(1.2, size) % n_ids
    matrix = WaveletMatrix.of(token_ids)
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(size)).tolist()
        == token_ids.tolist()
    )
    for token_id in {*token_ids[:8].tolist(), 0, 2, n_ids - 1, -1, 1 << 30}:
        assert (
            matrix.locate(token_id).tolist()
            == np.flatnonzero(token_ids == token_id).tolist()
        )
        assert matrix.count(token_id, size // 3, size) == np.count_nonzero(
            token_ids[size // 3 :] == token_id
        )


def test_multi_shard_store_supports_lookup_by_position_and_token_id(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [prose(1, 5), None, *(prose(n, n) for n in range(2, 40))]
    docs_df = make_dirty_documents(spark, texts, "shard", "start")
    tokenizer_file = jobs.tokenizer_path(jobs.TOKENIZER_FILE)
    store = write_tokens(
        docs_df,
        f"{tmp_path}/store [1]",
        tokenizer_file,
        end_id=50_256,
        shard_tokens=200,
    )
    expected_docs = zip(
        [None, 0, *range(40)], reference_token_ids([texts[-1], texts[0], *texts])
    )
    token_stream = [
        (token_id, doc_id, offset)
        for doc_id, token_ids in expected_docs
        for offset, token_id in enumerate([*token_ids, 50_256])
    ]

    assert set(count_row_tuples(store.tokens_between(190, 900))) == {
        (position, token_stream[position][0]) for position in range(190, 900)
    }
    assert not count_row_tuples(
        store.tokens_between(len(token_stream), len(token_stream) + 5)
    )
    assert set(count_row_tuples(store.counts([50_256, 50_255]))) == {
        (50_256, 42),
        (50_255, 0),
    }
    eos_occurrences = {
        (position, *location)
        for position, (token_id, *location) in enumerate(token_stream)
        if token_id == 50_256
    }
    assert set(count_row_tuples(store.occurrences(50_256))) == eos_occurrences

    shard_files = sorted((tmp_path / "store [1]" / "shards").glob("*.parquet"))
    shards = [
        Shard.from_record(record)
        for (record,) in (pq.read_table(path).to_pylist() for path in shard_files)
    ]
    assert len(shards) > 5 and [
        token_id for shard in shards for token_id in shard.tokens.to_array()
    ] == [token_id for token_id, _, _ in token_stream]
