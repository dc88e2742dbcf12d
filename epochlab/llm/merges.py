"""Standard byte-pair merging, used for the leaves and boundary windows of the encoding trees.

Two adjacent tokens can merge if their concatenation is in the vocabulary. The lowest-ranked pair
merges first, with ties broken by leftmost position. A token's rank is also its id.
"""

from collections.abc import Mapping
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from epochlab.llm.tasks import lengths_to_offsets

# Sentinel for byte positions that do not start a token.
INSIDE_TOKEN = -1

_NO_RANK = (1 << 31) - 1
_SHORT_RANGE_BYTES = 64


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, end)`` ranges."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


class BpeMerger:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._merged = np.array([*pair_ranks.values(), _NO_RANK])

    def encode_ranges(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Encode each range independently, writing each id to ``tokens`` at its start offset."""
        is_short = ends - starts <= _SHORT_RANGE_BYTES
        self._merge_in_step(data, starts[is_short], ends[is_short], tokens)
        # Cache long ranges: they come from repeating patterns, so many are identical.
        merge_long = cache(self._merge_by_heap)
        for start, end in zip(starts[~is_short], ends[~is_short]):
            tokens[start:end] = merge_long(data[start:end].tobytes())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _merge_in_step(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Apply one merge per range in each vectorized pass, dropping ranges with no merges left."""
        positions = expand_ranges(starts, ends)
        sizes = ends - starts
        tokens[positions] = ids = self._byte_ids[data[positions]]
        ranks = self._rank(ids, np.roll(ids, -1))
        while len(sizes):
            offsets = lengths_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_RANK
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_RANK
            left = best[can_merge] & 0xFFFFFFFF
            tokens[positions[left]] = ids[left] = ranks[left]
            tokens[positions[left + 1]] = INSIDE_TOKEN
            ranks[left] = self._rank(ids[left], ids.take(left + 2, mode="clip"))
            ranks[left - 1] = self._rank(ids[left - 1], ids[left])
            active = np.repeat(can_merge, sizes)
            active[left + 1] = False
            active = np.flatnonzero(active)
            positions = positions[active]
            ids = ids[active]
            ranks = ranks[active]
            sizes = sizes[can_merge] - 1

    def _merge_by_heap(self, data: bytes) -> list[int]:
        """Encode a long range with a min-heap, avoiding the quadratic cost of a pass per merge."""
        size = len(data)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))

        def make_entry(start: int, middle: int, end: int) -> tuple:
            return self._ranks.get(data[start:end], _NO_RANK), start, middle, end

        heap = [make_entry(pos, pos + 1, pos + 2) for pos in range(size - 1)]
        heapify(heap)
        while heap and heap[0][0] != _NO_RANK:
            _, start, middle, end = heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start > 0:
                    heappush(heap, make_entry(prev_starts[start], start, end))
                if end < size:
                    heappush(heap, make_entry(start, end, ends[end]))
        return [
            self._ranks[data[pos:end]] if end else INSIDE_TOKEN
            for pos, end in enumerate(ends)
        ]
