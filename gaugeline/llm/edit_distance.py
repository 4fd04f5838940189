"""Banded bit-parallel edit distance (Hyyrö, 2003), vectorised over string pairs.

Only diagonals within `limit` of the main diagonal can hold a distance up to `limit`. Each column of
that band is encoded as two bit vectors: the positive (`vp`) and negative (`vn`) vertical deltas.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gaugeline.llm.arrays import flatten_code_points

MAX_LIMIT = 31

_COLUMN_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 20_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class BandedDistance:
    """Code point Levenshtein distances between strings in an array, exact up to `limit`."""

    def __init__(self, strings: pa.Array, limit: int) -> None:
        codes, offsets = flatten_code_points(strings)
        self._limit, self._width = limit, 2 * limit + 1
        self._word = np.min_scalar_type(2**self._width)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        padded = np.pad(codes, (limit, _COLUMN_BATCH_SIZE + 2 * limit))
        self._stretches = sliding_window_view(padded, _COLUMN_BATCH_SIZE + 2 * limit)
        self._parities = _bigram_parities(codes, offsets)

    def plausible(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Cheaply prune pairs that must exceed `limit`: an edit changes at most four bigrams."""
        is_candidate = (
            np.bitwise_count(self._parities[left] ^ self._parities[right])
            <= 4 * self._limit
        )
        return left[is_candidate], right[is_candidate]

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the edit distance for each pair of string indices, capped at `limit + 1`."""
        distances = np.full(len(left), self._limit + 1)
        in_band = np.flatnonzero(
            np.abs(self._lengths[left] - self._lengths[right]) <= self._limit
        )
        for start in range(0, len(in_band), _PAIR_BATCH_SIZE):
            pairs = in_band[start : start + _PAIR_BATCH_SIZE]
            distances[pairs] = self._sweep(left[pairs], right[pairs])
        return np.minimum(distances, self._limit + 1)

    def _sweep(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Score the diagonal that ends in the last cell, stopping early if it exceeds the limit."""
        length_diffs = self._lengths[left] - self._lengths[right]
        scores = np.abs(length_diffs)
        diagonal_masks = (1 << (length_diffs + self._limit)).astype(self._word)
        vn = np.full(len(left), 2**self._limit - 1, self._word)
        vp, band_mask = ~vn, 2**self._width - 1
        active = np.flatnonzero(self._lengths[right] > 0)
        column = 0
        while len(active):
            matches = self._matches(left[active], right[active], column)
            # A column that strictly decreases and then increases is unchanged as long as the row
            # at its minimum matches.
            band_vn = vn[active] & band_mask
            is_unimodal = ((band_vn & (band_vn + 1)) == 0) & (
                ((vp[active] | band_vn) & band_mask) == band_mask
            )
            needs_update = ~is_unimodal | (
                (np.bitwise_and.reduce(matches, axis=1) & (band_vn + 1)) == 0
            )
            if len(pairs := active[needs_update]):
                vp[pairs], vn[pairs], cost = _myers_step(
                    matches[needs_update], vp[pairs], vn[pairs], diagonal_masks[pairs]
                )
                scores[pairs] += cost
            column += _COLUMN_BATCH_SIZE
            active = active[
                (scores[active] <= self._limit)
                & (self._lengths[right[active]] > column)
            ]
        return scores

    def _matches(self, left: np.ndarray, right: np.ndarray, column: int) -> np.ndarray:
        """Return a bitmask of matching band rows per pair and column; all ones past the end."""
        rows = self._stretches[self._starts[left] + column]
        columns = self._stretches[self._starts[right] + column][:, self._limit :]
        matches = np.zeros((len(left), _COLUMN_BATCH_SIZE), self._word)
        for bit in range(self._width):
            equal = (
                rows[:, bit : bit + _COLUMN_BATCH_SIZE]
                == columns[:, :_COLUMN_BATCH_SIZE]
            )
            matches |= equal * self._word.type(1 << bit)
        past_end = column + np.arange(_COLUMN_BATCH_SIZE) >= self._lengths[right, None]
        matches[past_end] = 2**self._width - 1
        return matches


def _bigram_parities(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each string's bigrams into 64 buckets and return the count parities as a bitmask."""
    padded = np.append(0, codes).astype(np.uint32)
    buckets = (padded * _HASH_MULTIPLIER + np.roll(padded, 1)) * _HASH_MULTIPLIER >> 26
    prefix_xor = np.bitwise_xor.accumulate(np.uint64(1) << buckets)
    return (
        prefix_xor[offsets[1:]] ^ prefix_xor[np.minimum(offsets[:-1] + 1, offsets[1:])]
    )


def _myers_step(
    matches: np.ndarray, vp: np.ndarray, vn: np.ndarray, diagonal_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Myers' step, shifting the band down a row per column, and count target diagonal edits."""
    cost = np.zeros(len(diagonal_masks), np.uint8)
    for eq in np.ascontiguousarray(matches.T):
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp = vn | ~(d0 | vp)
        hn = d0 & vp
        d0_shifted = d0 >> 1
        vp, vn = hn | ~(d0_shifted | hp), d0_shifted & hp
        cost += (d0 & diagonal_masks) == 0
    return vp, vn, cost
