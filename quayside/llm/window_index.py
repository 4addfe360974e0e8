"""A MinHash LSH index that finds candidate matches between text windows and templates.

A template of m shingles is matched against sliding windows with stride s and width 2s, where s is the smallest power
of two >= m, so every passage of the template's length is fully contained in some window. A window that contains a
fraction c of the template has a Jaccard similarity with it of at least cm / (2s + m - cm). Each window size uses
enough bands for that worst case to collide with the required probability.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 20
_SHINGLES_PER_CHUNK = 2048


def min_bands_for_similarity(
    similarity: float, band_rows: int, miss_rate: float
) -> int:
    """Return the fewest bands that keep the false negative rate within `miss_rate` at this Jaccard similarity."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_rows)))
    )


def shingle_hashes(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Return a 32-bit hash for each shingle of `shingle_words` consecutive words."""
    count = max(len(word_hashes) - shingle_words + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for start in range(shingle_words):
        hashes = (
            hashes ^ (hashes >> 29) ^ word_hashes[start : start + count]
        ) * _HASH_MULTIPLIER
    return (hashes >> 32).astype(np.uint32)


@dataclass(frozen=True)
class _WindowSizeIndex:
    """Templates of one window size, indexed by band key. `sieve` is a prefilter on the high bits of each key."""

    n_bands: int
    templates: dict[int, list[int]]
    sieve: np.ndarray


class WindowIndex:
    """An LSH index of tokenized templates. A template shorter than a shingle is treated as one shorter shingle."""

    def __init__(
        self,
        templates: Sequence[Sequence[bytes]],
        shingle_words: int,
        min_containment: float,
        miss_rate: float,
        band_rows: int = 2,
    ):
        self.band_rows = band_rows
        grouped = defaultdict(dict)
        n_bands = defaultdict(int)
        for template_id, words in enumerate(templates):
            length = min(shingle_words, len(words))
            shingles = shingle_hashes(_word_hashes(words), length)
            stride, size = 1 << (len(shingles) - 1).bit_length(), len(
                np.unique(shingles)
            )
            overlap = min(
                count for count in range(size + 1) if count / size >= min_containment
            )
            min_bands = min_bands_for_similarity(
                overlap / (_width(stride) + size - overlap), band_rows, miss_rate
            )
            grouped[length, stride][template_id] = shingles
            n_bands[length, stride] = max(n_bands[length, stride], min_bands)
        shape = (band_rows, 1, max(n_bands.values(), default=0))
        self.multipliers = (
            np.random.default_rng(0).integers(0, 1 << 32, shape, np.uint32) | 1
        )
        self.levels: dict[int, dict[int, _WindowSizeIndex]] = {}
        for (length, stride), template_shingles in grouped.items():
            self.levels.setdefault(length, {})[stride] = self._level(
                template_shingles, n_bands[length, stride]
            )

    def candidates(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (template ID, start word, end word) once for each window and template that share a band key."""
        word_hashes = _word_hashes(words)
        for length, levels in self.levels.items():
            shingles = shingle_hashes(word_hashes, length)
            max_stride = max(levels)
            step = max(_SHINGLES_PER_CHUNK, max_stride)
            for offset in range(0, len(shingles), step):
                for template_id, start, width in set(
                    self._probe(shingles[offset : offset + step + max_stride], levels)
                ):
                    if start < step:
                        yield template_id, offset + start, min(
                            offset + start + width + length - 1, len(words)
                        )

    def _probe(
        self, shingles: np.ndarray, levels: dict[int, _WindowSizeIndex]
    ) -> Iterator[tuple[int, int, int]]:
        """Hash each shingle once, then take minima over blocks of doubling size; a window is two adjacent blocks."""
        blocks = self._permuted(
            shingles, max(level.n_bands for level in levels.values())
        )
        for power in range(max(levels).bit_length()):
            stride = 1 << power
            if level := levels.get(stride):
                windows = blocks[..., : level.n_bands].copy()
                if stride > 1:
                    np.minimum(
                        windows[:, :-1],
                        blocks[:, 1:, : level.n_bands],
                        out=windows[:, :-1],
                    )
                keys = _band_keys(windows).ravel()
                for index in np.flatnonzero(
                    level.sieve.take(keys >> (32 - _PREFILTER_BITS))
                ).tolist():
                    for template_id in level.templates.get(int(keys[index]), ()):
                        yield template_id, index // level.n_bands * stride, _width(
                            stride
                        )
            odd_blocks = blocks[:, 1::2]
            blocks = blocks[:, ::2].copy()
            np.minimum(
                blocks[:, : odd_blocks.shape[1]],
                odd_blocks,
                out=blocks[:, : odd_blocks.shape[1]],
            )

    def _permuted(self, shingles: np.ndarray, n_bands: int) -> np.ndarray:
        """Apply every MinHash permutation to every shingle. The result is indexed by (row, shingle, band)."""
        return shingles[:, None] * self.multipliers[..., :n_bands]

    def _level(
        self, template_shingles: dict[int, np.ndarray], n_bands: int
    ) -> _WindowSizeIndex:
        templates = defaultdict(list)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        for template_id, shingles in template_shingles.items():
            for key in _band_keys(
                self._permuted(shingles, n_bands).min(axis=1)
            ).tolist():
                templates[key].append(template_id)
                prefilter[key >> (32 - _PREFILTER_BITS)] = True
        return _WindowSizeIndex(n_bands, dict(templates), prefilter)


def _width(stride: int) -> int:
    return 2 * stride if stride > 1 else 1


def _word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    keys = signatures[0] * np.uint32(0x9E3779B1)
    for row in signatures[1:]:
        keys = (keys ^ row) * np.uint32(0x9E3779B1)
    return keys
