"""Split texts into pieces and cache their token ids, so each worker tokenizes a distinct word only once."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 64 * 1024**2
# Punctuation and whitespace, excluding characters commonly used in special tokens.
SPLIT_CHARS = "!\"#$%&'()*+,-./:;=?@\t\n\v\f\r "
SPECIAL_TOKEN_START_CHARS = "<["

_CACHE_SCHEMA = pa.schema({"piece": pa.large_string(), "ids": pa.list_(pa.int32())})
_LETTER, _STOP, _BLANK, _MAY_BE_BLANK = 1, 2, 4, 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[[byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
_BYTE_CLASSES[list(SPLIT_CHARS.encode())] = _STOP
_BYTE_CLASSES[list(b"\t\n\v\f\r ")] |= _BLANK | _MAY_BE_BLANK
# Non-ASCII whitespace starts with one of these bytes in UTF-8, and a special token acts as the end of the text.
_BYTE_CLASSES[[0xC2, 0xE1, 0xE2, 0xE3, *SPECIAL_TOKEN_START_CHARS.encode()]] = (
    _MAY_BE_BLANK
)


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat array of pieces, and return it with each text's offsets into that array.

    Splits occur only where the standard byte-level regex ends a pre-token regardless of context: between a letter and
    one of `SPLIT_CHARS`, before the last whitespace character of a run, and after it unless it is a space.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8)
    is_last_whitespace = (classes[:-1] & _BLANK != 0) & (
        classes[1:] & _MAY_BE_BLANK == 0
    )
    is_last_whitespace[
        offsets[(offsets > offsets[0]) & (offsets < offsets[-1])] - offsets[0] - 1
    ] = False
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (classes[:-1] == _LETTER) & (
        classes[1:] & _STOP != 0
    ) | is_last_whitespace & (data[:-1] != ord(" "))
    is_split[:-2] |= is_last_whitespace
    is_split[offsets - offsets[0]] = True
    splits = np.flatnonzero(is_split) + offsets[0]
    return pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    ), splits.searchsorted(offsets)


class PieceCache:
    """Arrow-backed cache of token ids by piece. Evicts the newer, typically rarer half on exceeding `max_bytes`."""

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self.max_bytes = max_bytes
        self.known = _CACHE_SCHEMA.empty_table()

    def encode(
        self,
        texts: pa.Array,
        encode_misses: Callable[[list[str]], Sequence[Sequence[int]]],
    ) -> pa.ListArray:
        """Return the token ids of each text, calling `encode_misses` for pieces that are not cached."""
        pieces, text_offsets = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        piece_ids = self._ids_of(dict_encoded.dictionary, encode_misses).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            piece_ids.offsets.take(text_offsets), piece_ids.values
        )

    def _ids_of(self, unique_pieces: pa.Array, encode_misses: Callable) -> pa.ListArray:
        match_indices = pc.index_in(self.known["piece"], unique_pieces)
        hits = match_indices.drop_null().to_numpy()
        cached_ids = self.known["ids"].filter(match_indices.is_valid())
        misses = np.delete(np.arange(len(unique_pieces)), hits)
        new_pieces = unique_pieces.take(misses)
        new_ids = pa.array(
            encode_misses(new_pieces.to_numpy(False).tolist()),
            _CACHE_SCHEMA.field("ids").type,
        )
        if len(misses):
            updated = pa.concat_tables(
                [self.known, pa.table([new_pieces, new_ids], _CACHE_SCHEMA)]
            )
            self.known = (
                updated
                if updated.nbytes <= self.max_bytes
                else self.known[: len(self.known) // 2]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )
