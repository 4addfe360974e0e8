"""Byte-level BPE encoding and decoding. Both are map-only and use a broadcast vocabulary."""

import base64
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from quayside.llm.frames import expand_struct
from quayside.llm.pieces import PieceCache
from quayside.llm.rank_queue import RankQueue, merge_pairs
from quayside.llm.text import valid_utf8_text
from quayside.llm.workers import make_batch_udf, lengths_to_offsets

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_TOKENS = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank (also the token id), plus the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if not all(0 <= rank < MAX_TOKENS for rank in self.ranks.values()):
            raise ValueError(f"Ranks must lie between 0 and {MAX_TOKENS - 1}")

    @classmethod
    def from_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            split_pattern,
        )

    @property
    def size(self) -> int:
        return max(self.ranks.values()) + 1


class _Codec:
    """Per-worker state reused across tasks: vocabulary lookup structures and a cache of encoded pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # This regex engine classifies letters and digits as tiktoken does; the `regex` module has newer Unicode tables.
        self.splitter = pre_tokenizers.Split(
            Regex(vocabulary.split_pattern), "removed", invert=True
        )
        self.queue = RankQueue(vocabulary.size)
        self.memo = PieceCache() if vocabulary.split_pattern == SPLIT_PATTERN else None
        id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(vocabulary.size)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self.memo.encode(texts, self._encode_each)
            if self.memo
            else self._encode_each(texts.to_pylist())
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens))), ids, None
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ranks = self.vocabulary.ranks
        ids = array("i")
        offsets = [0]
        for text in texts:
            for pre_token in (
                match.encode() for match, _ in self.splitter.pre_tokenize_str(text)
            ):
                ids.extend(
                    [ranks[pre_token]]
                    if pre_token in ranks
                    else merge_pairs(pre_token, ranks, self.queue)
                )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column with the BPE encoding of each full text. Special tokens are treated as plain text.

    Null or empty text yields an empty array. Rows are encoded independently, so document ids may be null or duplicated.
    """
    return docs.withColumn(
        "token_ids",
        _make_codec_udf(docs, vocabulary, _Codec.encode, "array<int>")(
            valid_utf8_text()
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the bytes for `token_ids`. A slice of ids may split a multi-byte character.

    An empty array yields empty bytes. The result is null if the array is null or has a null or out-of-vocabulary id.
    """
    return df.withColumn(
        "decoded",
        _make_codec_udf(df, vocabulary, _Codec.decode, "binary")(F.col("token_ids")),
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python UDF call instead of two."""
    round_trip_udf = _make_codec_udf(
        docs,
        vocabulary,
        _Codec.round_trip,
        "struct<token_ids: array<int>, decoded: binary>",
    )
    return expand_struct(docs, round_trip_udf(valid_utf8_text()))


def _make_codec_udf(
    df: DataFrame, vocabulary: Vocabulary, method: Callable, return_type: str
) -> Callable:
    broadcast_codec = df.sparkSession.sparkContext.broadcast(_Codec(vocabulary))
    return make_batch_udf(
        df.sparkSession, lambda batch: method(broadcast_codec.value, batch), return_type
    )
