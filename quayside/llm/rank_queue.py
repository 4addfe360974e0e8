"""Byte-pair encoding (BPE) merges in near-linear time, using a priority queue backed by a hierarchical bitmap."""

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

_WORD_BITS = 256


class RankQueue:
    """A bucket priority queue of positions, ordered by rank and then by position.

    A two-level bitmap tracks occupancy: the lower level has one bit per non-empty bucket, and the upper level one
    bit per non-zero lower word. Low ranks map to high bits, so `bit_length` acts as find-first-set.
    """

    def __init__(self, n_ranks: int):
        self._last_rank = n_ranks - 1
        self._buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self._words = [0] * (n_ranks // _WORD_BITS + 1)
        self._summary = 0
        self._bits = [1 << shift for shift in range(max(_WORD_BITS, len(self._words)))]

    def push(self, rank: int, position: int) -> None:
        word_index, shift = divmod(self._last_rank - rank, _WORD_BITS)
        self._words[word_index] |= self._bits[shift]
        self._summary |= self._bits[word_index]
        heappush(self._buckets[rank], position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield (rank, position) until the queue is empty, including entries pushed during iteration."""
        buckets = self._buckets
        words = self._words
        bits = self._bits
        last_rank = self._last_rank
        while self._summary:
            word_index = self._summary.bit_length() - 1
            shift = words[word_index].bit_length() - 1
            rank = last_rank - word_index * _WORD_BITS - shift
            position = heappop(buckets[rank])
            if not buckets[rank]:
                words[word_index] ^= bits[shift]
                if not words[word_index]:
                    self._summary ^= bits[word_index]
            yield rank, position


def merge_pairs(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Repeatedly merge the lowest-ranked, leftmost pair and return the ranks of the resulting tokens.

    Tokens form a doubly linked list indexed by start position. Queue entries invalidated by a merge are deleted
    lazily: they are skipped when their rank no longer matches the current rank at their position. `queue` must be
    empty on entry and is empty on return.
    """
    size = len(piece)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size - 1))
    pair_ranks = [ranks.get(piece[start : start + 2]) for start in range(size - 1)] + [
        None
    ]
    for start, rank in enumerate(pair_ranks):
        if rank is not None:
            queue.push(rank, start)
    for rank, start in queue.drain():
        if pair_ranks[start] != rank:
            continue
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        pair_ranks[right_start] = pair_ranks[start] = None
        if start:
            left_start = prev_start[start]
            rank = pair_ranks[left_start] = ranks.get(piece[left_start:end])
            if rank is not None:
                queue.push(rank, left_start)
        if end < size:
            prev_start[end] = start
            rank = pair_ranks[start] = ranks.get(piece[start : next_start[end]])
            if rank is not None:
                queue.push(rank, start)
    tokens, start = [], 0
    while start < size:
        tokens.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return tokens
