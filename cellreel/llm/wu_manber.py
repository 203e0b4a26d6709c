"""Wu-Manber multi-pattern search over texts encoded as sequences of word ids."""

from typing import NamedTuple, Self

import numpy as np

from cellreel.llm.arrays import RaggedArray, mix64, concat_ranges

BLOCK_WORDS = 3
# Each segment of this many words is scanned by its own cursor. All cursors advance in lockstep.
_SEGMENT_LENGTH = 256


class PatternTable(NamedTuple):
    """Lookup tables for a set of distinct, equal-length patterns."""

    # One row of word ids per pattern.
    patterns: np.ndarray
    # Indexed by block hash: how far a window ending in that block can shift without missing a match.
    shifts: np.ndarray
    # The sorted bucket keys of the patterns, and the pattern index for each key.
    keys: np.ndarray
    members: np.ndarray

    @classmethod
    def build(cls, patterns: np.ndarray) -> Self:
        length = patterns.shape[1]
        block_size = min(BLOCK_WORDS, length)
        words = patterns.ravel()
        starts = np.arange(len(patterns)) * length
        shifts = np.full(
            1 << (4 * patterns.size).bit_length(),
            min(length - block_size + 1, 255),
            "u1",
        )
        for shift in reversed(range(shifts[0])):
            hashes = _block_hashes(
                words, starts + length - block_size - shift, block_size
            )
            shifts[hashes & (len(shifts) - 1)] = shift
        keys = _bucket_keys(words, starts, length)
        pattern_ids = np.argsort(keys)
        return cls(patterns, shifts, keys[pattern_ids], pattern_ids)

    def search(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset in ``texts.values`` and pattern index of every match within a text."""
        length = self.patterns.shape[1]
        starts = self._unskippable(texts)
        keys = _bucket_keys(texts.values, starts, length)
        left = np.searchsorted(self.keys, keys)
        n_hits = np.searchsorted(self.keys, keys, "right") - left
        starts = np.repeat(starts, n_hits)
        pattern_ids = self.members[concat_ranges(left, n_hits)]
        for offset in range(length):
            is_match = (
                texts.values[starts + offset] == self.patterns[pattern_ids, offset]
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _unskippable(self, texts: RaggedArray) -> np.ndarray:
        """Return the start offsets of candidate windows, i.e. those with a shift of zero."""
        length = self.patterns.shape[1]
        block_size = min(BLOCK_WORDS, length)
        n_windows = np.maximum(texts.sizes - length + 1, 0)
        n_cursors = -(-n_windows // _SEGMENT_LENGTH)
        cursors = np.repeat(
            texts.bounds[:-1], n_cursors
        ) + _SEGMENT_LENGTH * concat_ranges(0, n_cursors)
        ends = np.minimum(
            cursors + _SEGMENT_LENGTH,
            np.repeat(texts.bounds[:-1] + n_windows, n_cursors),
        )
        candidates = [cursors[:0]]
        while len(cursors):
            hashes = _block_hashes(
                texts.values, cursors + length - block_size, block_size
            )
            shifts = self.shifts[hashes & (len(self.shifts) - 1)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidates)


def _block_hashes(words: np.ndarray, starts: np.ndarray, block_size: int) -> np.ndarray:
    packed = np.zeros(len(starts), np.int64)
    for offset in range(block_size):
        packed = (packed << 21) + words[starts + offset]
    return mix64(packed)


def _bucket_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Pack each window's suffix hash (the bucket, high bits) and prefix hash into one key."""
    block_size = min(BLOCK_WORDS, length)
    suffix_hashes = _block_hashes(words, starts + length - block_size, block_size)
    return suffix_hashes << 32 | _block_hashes(words, starts, block_size) >> 32
