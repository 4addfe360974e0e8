"""A wavelet matrix (Claude and Navarro, 2012) that stores an id sequence as bit planes supporting rank and select."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

BLOCK_BITS = 512
_CHUNK_SIZE = 1 << 15
_WORD_OFFSETS = np.arange(0, BLOCK_BITS, 64)


@dataclass(frozen=True)
class BitPlane:
    """A bit vector stored in blocks of eight little-endian 64-bit words, with the number of ones before each block.

    There is always at least one trailing padding bit, so `rank` is also defined one position past the last bit.
    """

    blocks: np.ndarray
    ones_before: np.ndarray
    n_zeros: int

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        n_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        blocks = (
            np.pad(packed, (0, n_bytes - len(packed)))
            .view("<u8")
            .reshape(-1, len(_WORD_OFFSETS))
        )
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(
            blocks,
            (popcounts.cumsum() - popcounts).astype("<u4"),
            len(bits) - int(popcounts.sum()),
        )

    @classmethod
    def from_record(cls, record: dict) -> "BitPlane":
        blocks = np.frombuffer(record["bits"], "<u8").reshape(-1, len(_WORD_OFFSETS))
        return cls(
            blocks, np.frombuffer(record["ones_before"], "<u4"), record["n_zeros"]
        )

    def to_record(self) -> dict:
        return {
            "bits": self.blocks.tobytes(),
            "ones_before": self.ones_before.tobytes(),
            "n_zeros": self.n_zeros,
        }

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block_indices, bit_offsets = np.divmod(positions, BLOCK_BITS)
        n_bits = np.clip(bit_offsets[:, None] - _WORD_OFFSETS, 0, 64).astype(np.uint64)
        prefix_bits = self.blocks[block_indices] & ~(~np.uint64(0) << n_bits)
        return self.ones_before[block_indices] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the r-th occurrence (zero-based) of `bit` for each r in `ranks`."""
        ones_before = self.ones_before.astype(np.int64)
        block_ranks = (
            ones_before
            if bit
            else np.arange(len(ones_before)) * BLOCK_BITS - ones_before
        )
        block_indices = block_ranks.searchsorted(ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block_indices, return_inverse=True)
        matches = np.flatnonzero(_unpack_bits(self.blocks[unique_blocks]) == bit)
        return (
            block_indices * BLOCK_BITS
            + matches[
                matches.searchsorted(inverse * BLOCK_BITS)
                + ranks
                - block_ranks[block_indices]
            ]
            % BLOCK_BITS
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given `bits` to their positions in the next plane, where zeros precede ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    """One plane per id bit, most significant first. Each plane is ordered by a stable sort on the previous plane."""

    size: int
    planes: Sequence[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id, planes = int(ids.max(initial=1)), []
        ids = ids.astype(np.min_scalar_type(max_id))
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            mask_chunk_pairs = product((~bits, bits), _chunk_slices(len(ids)))
            ids = np.concatenate(
                [ids[chunk].compress(mask[chunk]) for mask, chunk in mask_chunk_pairs]
            )
        return cls(len(ids), planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions without decoding the whole sequence."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            ids = 2 * ids + bits
            positions = plane.descend(positions, bits)
        return ids

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token_id` in [`start`, `end`) using two rank queries per plane."""
        return len(
            range(
                *self._bottom_range(token_id, start, self.size if end is None else end)
            )
        )

    def locate(self, token_id: int) -> np.ndarray:
        """Return the positions of `token_id` in ascending order, using select queries from the bottom plane up."""
        positions = np.arange(*self._bottom_range(token_id, 0, self.size))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = (token_id >> shift) & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def to_array(self) -> np.ndarray:
        """Decode the full id sequence by inverting each plane's stable sort, from the bottom plane up."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = _unpack_bits(plane.blocks)[: self.size]
            restored_ids = np.empty_like(ids)
            offset = 0
            ids[plane.n_zeros :] |= 1 << shift
            for mask, chunk in product((~bits, bits), _chunk_slices(self.size)):
                indices = np.flatnonzero(mask[chunk])
                restored_ids[chunk][indices] = ids[offset : offset + len(indices)]
                offset += len(indices)
            ids = restored_ids
        return ids

    def _bottom_range(self, token_id: int, start: int, end: int) -> list[int]:
        if not 0 <= token_id < 1 << len(self.planes):
            return [0, 0]
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(bounds, (token_id >> shift) & 1)
        return bounds.tolist()


def _chunk_slices(size: int) -> list[slice]:
    """Split `size` elements into slices small enough for their index arrays to fit in the CPU cache."""
    return [
        slice(start, start + _CHUNK_SIZE)
        for start in range(0, max(size, 1), _CHUNK_SIZE)
    ]


def _unpack_bits(blocks: np.ndarray) -> np.ndarray:
    return np.unpackbits(blocks.view(np.uint8).ravel(), bitorder="little").view(bool)
