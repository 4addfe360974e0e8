"""Batch text encoding with the `tokenizers` library."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm.pieces import SPLIT_CHARS, SPECIAL_TOKEN_START_CHARS, PieceCache
from quayside.llm.workers import lengths_to_offsets

_WORDS_PER_CALL = 256


class PiecewiseTokenizer:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Plain byte-level tokenizers are called only for uncached pieces. All other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.definition = tokenizer_json
        self.memo = (
            PieceCache() if _is_plain_byte_level(json.loads(tokenizer_json)) else None
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if self.memo:
            return self.memo.encode(texts, self._encode_pieces)
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    @cached_property
    def _starts_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that start with a space."""
        space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ")[0][0]
        vocabulary = self.tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(space)
            ]
        ] = True
        return mask

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Encode each piece. Plain words are batched, which halves the cost, then split again at their leading spaces."""
        is_word = np.array(
            [piece[0] == " " and piece[1:].isalpha() for piece in pieces], bool
        )
        words, non_words = (
            np.array(pieces, object)[mask].tolist() for mask in (is_word, ~is_word)
        )
        batches = (
            "".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.array(
            [token_id for batch in batches for token_id in self._ids(batch)], np.int32
        )
        word_ids = pa.ListArray.from_arrays(
            np.append(np.flatnonzero(self._starts_word[ids]), len(ids)), ids
        )
        piece_ids = pa.concat_arrays(
            [word_ids, pa.array(map(self._ids, non_words), word_ids.type)]
        )
        return piece_ids.take(
            np.where(
                is_word,
                lengths_to_offsets(is_word)[:-1],
                len(words) + lengths_to_offsets(~is_word)[:-1],
            )
        )


def _is_plain_byte_level(config: dict) -> bool:
    def may_be_split(token: dict) -> bool:
        text = token["content"]
        strips_whitespace = token["lstrip"] or token["rstrip"]
        return (
            strips_whitespace
            or text[0] not in SPECIAL_TOKEN_START_CHARS
            or any(char in text for char in SPLIT_CHARS)
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["model"].get("dropout")
        )
        and not any(map(may_be_split, config["added_tokens"]))
    )
