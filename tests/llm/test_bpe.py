"""Test byte-level BPE against tiktoken and a brute-force merge implementation."""

import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import bpe, jobs
from quayside.llm.rank_queue import RankQueue, merge_pairs
from tests.llm.corpus import collect_by_doc_id, documents, make_dirty_documents
from tests.support.tables import dicts, frame


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(jobs.tokenizer_path(jobs.RANK_FILE))


def reference_encoder(vocabulary):
    ranks = dict(vocabulary.ranks)
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.split_pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir, texts, vocabulary):
    actual = collect_by_doc_id(jobs.bpe_round_trip(spark, corpus_dir))
    encode = reference_encoder(vocabulary)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        text = texts[doc_id] or ""
        token_ids = encode(text)
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, token_ids)), text)
        ]
        assert list(row.values()) == [doc_id, len(token_ids), *digests]


def test_multilingual_vocabulary_matches_tiktoken_on_random_unicode(spark):
    vocabulary = bpe.Vocabulary.from_file(
        jobs.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    rng = random.Random(1)
    chars = [*map(chr, range(0x530)), *"日本語😀 　", *" \n's" * 80]
    texts = ["".join(rng.choices(chars, k=200)) for _ in range(100)]
    actual = collect_by_doc_id(bpe.encode(documents(spark, texts), vocabulary))
    assert [actual[doc_id]["token_ids"] for doc_id in range(100)] == list(
        map(reference_encoder(vocabulary), texts)
    )


def test_letter_and_digit_classes_match_tiktoken_in_all_unicode_planes(
    spark, vocabulary
):
    code_points = [
        *range(0x80, 0xD800, 7),
        *range(0xE000, 0x40000, 7),
        *range(0x40000, 0x110000, 997),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert collect_by_doc_id(bpe.encode(documents(spark, [text]), vocabulary))[0][
        "token_ids"
    ] == reference_encoder(vocabulary)(text)


def test_encode_uses_custom_split_pattern(spark, vocabulary):
    line_vocab = bpe.Vocabulary(vocabulary.ranks, r"[^\n]+|\n")
    text = "Hello,  world.\n\nIt's 12345!"
    assert collect_by_doc_id(bpe.encode(documents(spark, [text]), line_vocab))[0][
        "token_ids"
    ] == reference_encoder(line_vocab)(text)


def test_queue_pops_by_rank_then_position_across_levels():
    rng, queue = random.Random(0), RankQueue(300_000)
    boundary_ranks = [0, 255, 256, 65_535, 65_536, 299_999]
    entries = [
        (rng.choice([*boundary_ranks, rng.randrange(300_000)]), n % 97)
        for n in range(2000)
    ]
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries) and not list(queue.drain())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("ab", min_size=1, max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_merge_pairs_matches_brute_force_even_if_merge_creates_lower_rank_pair(
    piece, merged_tokens
):
    ranks = {
        token.encode(): rank for rank, token in enumerate(["a", "b", *merged_tokens])
    }
    parts = [letter.encode() for letter in piece]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    assert merge_pairs(piece.encode(), ranks, RankQueue(len(ranks))) == [
        ranks[part] for part in parts
    ]


def test_round_trip_preserves_dirty_rows_and_extra_columns(spark, vocabulary):
    docs_df = make_dirty_documents(
        spark, ["hello", None, "é"], "token_ids", "decoded", "a.b"
    )
    rows = dicts(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    assert len(rows) == 5
    assert all(
        row["decoded"] == (row["text"] or "").encode() and row["a.b"] == "a.b"
        for row in rows
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    tokens_df = frame(
        spark, "token_ids array<int>", [[64, 65], [], None, [64, None], [-1], [10**6]]
    ).coalesce(1)
    assert [row["decoded"] for row in dicts(bpe.decode(tokens_df, vocabulary))] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
