"""Apply byte-pair encoding (BPE) merges to words, lowest rank first and leftmost on ties."""

from __future__ import annotations

import heapq

import numpy as np

from gaugeline.llm.arrays import lengths_to_offsets

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
MAX_SHORT_WORD = 96

_UNMERGEABLE = np.iinfo(np.int32).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """Lookup table of merge rules, given as `(left id, right id, merged id)` rows in rank order."""

    def __init__(self, rules: np.ndarray) -> None:
        self._merged = rules[:, 2].astype(np.int32)
        bits = (4 * len(rules) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        keys = _pair_keys(rules[:, 0], rules[:, 1])
        # Use an open-addressing hash table so that pair lookups can be vectorized.
        self._keys = np.full(2**bits + len(rules), -1)
        self._ranks = np.full(len(self._keys), _UNMERGEABLE, np.int32)
        for rank, (key, slot) in enumerate(
            zip(keys.tolist(), self._slots(keys).tolist())
        ):
            while self._keys[slot] not in (-1, key):
                slot += 1
            self._keys[slot], self._ranks[slot] = key, rank

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word of `symbols`, delimited by `offsets`, and return tokens and offsets."""
        lengths = np.diff(offsets)
        tokens = np.full(len(symbols), -1, np.int32)
        is_short = lengths <= MAX_SHORT_WORD
        self._merge_short(symbols, offsets[:-1][is_short], lengths[is_short], tokens)
        for start, length in zip(offsets[:-1][~is_short], lengths[~is_short]):
            tokens[start : start + length] = self._merge_long(
                symbols[start : start + length]
            )
        return tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[offsets]

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Merge short words with vectorized scans, writing the results into `tokens`.

        Each word is a row of parts and a row of ranks for the boundaries between them. Each step
        finds the lowest rank per row, removes that boundary and updates the two adjacent ranks.
        All rows are then one part shorter, and words of that length are added to the batch.
        """
        max_width = lengths.max(initial=1)
        initial_ranks = self._ranks_of(symbols[:-1], symbols[1:])
        active_starts = np.empty(0, np.int64)
        parts = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            active_starts = np.concatenate([active_starts, new_starts])
            parts = np.concatenate([parts, symbols[new_starts[:, None] + columns]])
            ranks = np.concatenate(
                [ranks, initial_ranks[new_starts[:, None] + columns[:-1]]]
            )
            if width == 1:
                tokens[active_starts] = parts[:, 0]
                return

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks < _UNMERGEABLE
            tokens[active_starts[~can_merge, None] + columns] = parts[~can_merge]
            active_starts = active_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            min_ranks = min_ranks[can_merge]

            keep_mask = columns != merge_pos[:, None]
            parts = parts[can_merge][keep_mask].reshape(len(merge_pos), width - 1)
            ranks = ranks[can_merge][keep_mask[:, :-1]].reshape(
                len(merge_pos), width - 2
            )
            parts[np.arange(len(merge_pos)), merge_pos] = self._merged[min_ranks]
            for boundaries in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((boundaries >= 0) & (boundaries < width - 2))
                pos = boundaries[rows]
                ranks[rows, pos] = self._ranks_of(
                    parts[rows, pos], parts[rows, pos + 1]
                )

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Merge one long word using a heap and a linked list. Removed parts are set to -1."""
        parts = symbols.tolist()
        ranks = [*self._ranks_of(symbols[:-1], symbols[1:]).tolist(), _UNMERGEABLE]
        prev_pos = list(range(-1, len(parts)))
        next_pos = list(range(1, len(parts) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < _UNMERGEABLE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            parts[pos], parts[removed] = self._merged.item(rank), -1
            ranks[pos] = ranks[removed] = _UNMERGEABLE
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(parts):
                    ranks[left] = self._rank_of(parts[left], parts[next_pos[left]])
                    if ranks[left] < _UNMERGEABLE:
                        heapq.heappush(heap, (ranks[left], left))
        return parts

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        slots = self._slots(keys)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._ranks[slots]

    def _rank_of(self, left: int, right: int) -> int:
        key = left << 32 | right
        slot = key * int(_HASH_MULTIPLIER) % 2**64 >> int(self._shift)
        while self._keys.item(slot) not in (-1, key):
            slot += 1
        return self._ranks.item(slot)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _HASH_MULTIPLIER >> self._shift).view(np.int64)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
