"""Order MinHash sketches of word shingles, with banded edit distance to verify candidate pairs.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from spokewise.llm.runtime import positions_in_runs, run_starts

# Floating-point tolerance, so that pairs exactly at the threshold still match.
ROUNDING = 1e-6

_ODD = np.uint64(0x9E3779B97F4A7C15)
_RANKS_AT_ONCE = 2**20
_COLUMNS_AT_ONCE = 512


@dataclass(frozen=True)
class OrderMinHash:
    """Locality-sensitive hashing for texts whose shingle sequences reach an edit ``similarity``.

    Each of the ``n_hashes`` hashes combines the ``n_minima`` lowest-ranked shingles in text order.
    Texts at the default threshold share a hash with 99.9% probability, rising with similarity.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 32
    n_minima: int = 4

    @cached_property
    def _permutations(self) -> np.ndarray:
        return _mix_hash(
            np.arange(1, self.n_hashes + 1, dtype=np.uint64) * _ODD
        ) | np.uint64(1)

    def shingles(self, text: str) -> np.ndarray:
        """Hash each lowercased word n-gram. A text shorter than one n-gram yields one shingle."""
        words = np.fromiter(
            map(xxh3_64_intdigest, text.lower().encode().split()), np.uint64
        )
        hashes = np.zeros(max(len(words) - self.shingle_words + 1, 1), np.uint64)
        for shift in range(min(self.shingle_words, len(words))):
            hashes = hashes * _ODD + words[shift : shift + len(hashes)]
        return hashes

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        unique_hashes = hash_with_occurrence_index(shingles)
        k = min(self.n_minima, len(shingles))
        batches = np.array_split(
            self._permutations, 1 + unique_hashes.size * self.n_hashes // _RANKS_AT_ONCE
        )
        partitioned = (
            np.argpartition(np.outer(batch, unique_hashes), k - 1) for batch in batches
        )
        min_positions = np.concatenate(
            [np.sort(indices[:, :k]) for indices in partitioned]
        )
        hashes = self._permutations
        for column in shingles[min_positions].T:
            hashes = hashes * _ODD + column
        return hashes.view(np.int64)

    def allowed_edits(self, length: int | np.ndarray) -> np.ndarray:
        """Return the maximum allowed edit distance in shingles, given the longer text's length."""
        return np.floor((1 - self.similarity) * length + ROUNDING).astype(np.int64)


def hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so that repeats get distinct hashes."""
    order = np.argsort(shingles, kind="stable")
    occurrences = np.empty_like(shingles)
    occurrences[order] = positions_in_runs(
        np.diff(run_starts(shingles[order]), append=len(order))
    )
    return _mix_hash(shingles + occurrences * _ODD)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _ODD
    return values ^ values >> np.uint64(29)


def within_edit_distance(first: list, second: list, limit: int) -> bool:
    """Check whether the edit distance is at most ``limit``, using banded bit-parallel alignment.

    Each column of the dynamic programming matrix is stored as two bit vectors, ``vp`` and ``vn``,
    marking its positive and negative vertical deltas (Myers, 1999). Cells outside the band are
    assumed to be reached by insertions and deletions only, which never underestimates the distance.
    """
    columns, rows = sorted((first, second), key=len)
    length_diff = len(rows) - len(columns)
    if length_diff > limit or not columns:
        return length_diff <= limit
    slack = (limit - length_diff) // 2
    top = bottom = cost_at_top = vp = vn = 0
    for left in range(0, len(columns), _COLUMNS_AT_ONCE):
        symbols = columns[left : left + _COLUMNS_AT_ONCE]
        n_added = min(len(rows), left + len(symbols) + length_diff + slack) - bottom
        vp |= ((1 << n_added) - 1) << (bottom - top)
        n_dropped = max(0, left - slack) - top
        cost_at_top += (vp % (1 << n_dropped)).bit_count() - (
            vn % (1 << n_dropped)
        ).bit_count()
        top = top + n_dropped
        bottom = bottom + n_added
        vp = vp >> n_dropped
        vn = vn >> n_dropped

        band_mask = (1 << (bottom - top)) - 1
        match_masks = dict.fromkeys(symbols, 0)
        for row, symbol in enumerate(rows[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        for match_mask in map(match_masks.get, symbols):
            diag_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | (band_mask ^ (diag_zero | vp))) << 1 | 1
            hn = (vp & diag_zero) << 1
            vp = (hn | (band_mask ^ (hp | diag_zero))) & band_mask
            vn = hp & diag_zero & band_mask
        cost_at_top += len(symbols)
    return cost_at_top + vp.bit_count() - vn.bit_count() <= limit
