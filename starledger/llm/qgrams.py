"""Approximate search for short patterns: a q-gram filter on diagonal bands, then banded alignment.

By the q-gram lemma, a pattern of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) of its q-grams with the text. They lie on k + 1 neighbouring diagonals, so all fall
in one of a set of overlapping bands (Rasmussen, Stoye and Myers, 2006). Aligning only the bands
that reach that threshold therefore produces no false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from starledger.llm.arrays import sliding_uint64_view, expand_ranges, split_by_weight

Q = 8
HITS_AT_ONCE, BANDS_AT_ONCE = 2**20, 2**12


class PatternIndex:
    """A q-gram hash index over patterns, each an array of at least ``Q`` non-zero code points."""

    def __init__(self, patterns: Sequence[np.ndarray], error_rate: float):
        self.lengths = np.array([len(pattern) for pattern in patterns])
        # Cap the edit budget so that every match keeps at least one q-gram intact.
        self.budgets = np.minimum(
            (self.lengths * error_rate).astype(int), self.lengths // Q - 1
        )
        self.min_shared = self.lengths + 1 - Q * (self.budgets + 1)
        self.width, self.stride = self.lengths.max(), self.budgets.max() + 1
        self.patterns = np.zeros((len(patterns), self.width), np.uint32)
        self.patterns[np.arange(self.width) < self.lengths[:, None]] = np.concatenate(
            patterns
        )

        positions = np.flatnonzero(np.arange(self.width) <= self.lengths[:, None] - Q)
        qgrams = _pack_qgrams(self.patterns.ravel())[positions]
        self.slot_bits = len(qgrams).bit_length() + 2
        slots = self._slots(qgrams)
        slot_order = np.argsort(slots)
        self.grams = qgrams[slot_order]
        self.owners, self.offsets = np.divmod(
            positions[slot_order].astype(np.int32), int(self.width)
        )
        sizes = np.bincount(slots + 1, minlength=2**self.slot_bits + 1)
        self.slot_starts = np.cumsum(sizes, dtype=np.int32)
        self.is_used = sizes[1:] > 0

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (pattern id, start, end, edits) arrays for all matches within the edit budget.

        A match may be reported twice. No match spans a run of ``stride`` zeros, so such runs can
        delimit concatenated texts, and ``text`` must begin and end with one.
        """
        for hit_pattern_ids, diagonals in self._shared_grams(text):
            pattern_ids, first_diagonals = self._full_bands(hit_pattern_ids, diagonals)
            for start in range(0, len(pattern_ids), BANDS_AT_ONCE):
                batch = slice(start, start + BANDS_AT_ONCE)
                yield self._align(text, pattern_ids[batch], first_diagonals[batch])

    def _slots(self, qgrams: np.ndarray) -> np.ndarray:
        hashes = qgrams * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self.slot_bits)).view(np.int64)

    def _shared_grams(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pattern id and diagonal of each q-gram hit, in overlapping batches."""
        qgrams = _pack_qgrams(text)
        slots = self._slots(qgrams)
        positions = np.flatnonzero(self.is_used[slots])
        starts = self.slot_starts[slots[positions]]
        sizes = self.slot_starts[slots[positions] + 1] - starts
        for batch_start, batch_end in split_by_weight(sizes, HITS_AT_ONCE):
            batch = slice(batch_start, batch_end + self.width + self.stride)
            entries = expand_ranges(starts[batch], sizes[batch])
            text_positions = np.repeat(positions[batch], sizes[batch])
            is_match = self.grams[entries] == qgrams[text_positions]
            entries = entries[is_match]
            yield self.owners[entries], text_positions[is_match] - self.offsets[entries]

    def _full_bands(
        self, hit_pattern_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the candidate bands, two strides wide, that meet the q-gram lemma's threshold."""
        bins = diagonals // self.stride
        # Each pattern gets a range of bin keys, padded with an unused key on either side.
        first_bin = bins.min(initial=0) - 1
        num_bins = bins.max(initial=0) - first_bin + 2
        key_dtype = np.int32 if num_bins * len(self.patterns) < 2**31 else np.int64
        keys = np.sort(
            (hit_pattern_ids * num_bins + (bins - first_bin)).astype(key_dtype)
        )
        pattern_ids = keys // key_dtype(num_bins)
        # Keys are sorted, so a band meets the threshold if its last required hit is still inside it.
        last_hit_indices = np.arange(-1, len(keys) - 1) + self.min_shared[pattern_ids]
        bin_distance = keys.take(last_hit_indices, mode="clip") - keys
        is_candidate = (bin_distance <= 1) & (last_hit_indices < len(keys))
        candidates = np.union1d(
            keys[is_candidate], keys[is_candidate & (bin_distance == 0)] - 1
        )
        pattern_ids, bands = np.divmod(candidates, num_bins)
        return pattern_ids, (bands + first_bin) * self.stride

    def _align(
        self, text: np.ndarray, pattern_ids: np.ndarray, first_diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a semi-global alignment of each pattern against the text within its band.

        Each DP cell stores ``edits * band_width`` plus the diagonal on which its path started.
        """
        band_width = int(2 * self.stride)
        offsets = np.arange(band_width, dtype=np.int32)[:, None]
        pattern_chars = self.patterns[pattern_ids].T
        region = text.take(
            first_diagonals + np.arange(self.width + band_width)[:, None], mode="clip"
        )
        costs = np.repeat(offsets, len(pattern_ids), axis=1)
        lengths = self.lengths[pattern_ids]
        for row in range(self.width):
            next_costs = costs + np.int32(band_width) * (
                region[row : row + band_width] != pattern_chars[row]
            )
            np.minimum(next_costs[:-1], costs[1:] + band_width, out=next_costs[:-1])
            next_costs = (
                np.minimum.accumulate(next_costs - band_width * offsets)
                + band_width * offsets
            )
            costs = np.where(row < lengths, next_costs, costs)
        edits, start_offsets = np.divmod(costs.min(axis=0), band_width)
        starts = first_diagonals + start_offsets
        ends = first_diagonals + costs.argmin(axis=0) + lengths
        is_match = edits <= self.budgets[pattern_ids]
        return pattern_ids[is_match], starts[is_match], ends[is_match], edits[is_match]


def _pack_qgrams(code_points: np.ndarray) -> np.ndarray:
    """Pack each q-gram's low bytes into a uint64. Low-byte collisions can only add candidates."""
    return sliding_uint64_view(code_points.astype(np.uint8)).copy()
