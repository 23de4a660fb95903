"""An FM-index over the passages of one shard, with search vectorised across query passages.

Neither the text nor its suffix array is retained. The Burrows-Wheeler transform and each suffix's owner are stored
in wavelet trees. Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact
Matches on Compressed Full-Text Indexes" (2010): extend a match by backward search, and on failure fall back to the
parent longest common prefix (LCP) interval.
"""

import numpy as np

from ticketlake.llm.arrays import distinct_rows, lengths_to_offsets


class WaveletTree:
    """A sequence of small integers stored as one bit vector per level, in the pointerless wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(symbols.max(initial=1)).bit_length())):
            bits = (symbols >> shift & 1).astype(bool)
            words = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            cumulative_ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self._levels.append(
                (shift, words, cumulative_ones, len(bits) - cumulative_ones[-1])
            )
            symbols = symbols[np.argsort(bits, kind="stable")]

    def leaf_positions(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the leaf level along each symbol's path.

        The difference between two results is the number of times the symbol occurs between the input positions.
        """
        for shift, words, cumulative_ones, num_zeros in self._levels:
            ones = _rank1(words, cumulative_ones, positions)
            positions = positions - ones
            positions += (symbols >> shift & 1) * (num_zeros + ones - positions)
        return positions

    def has_smaller(self, limits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Check whether each range `[bounds[0], bounds[1])` contains a symbol below the corresponding limit."""
        found = (limits >> len(self._levels) > 0) & (bounds[0] < bounds[1])
        for shift, words, cumulative_ones, num_zeros in self._levels:
            ones = _rank1(words, cumulative_ones, bounds)
            bit = limits >> shift & 1
            bounds = bounds - ones
            found |= (bit > 0) & (bounds[0] < bounds[1])
            bounds += bit * (num_zeros + ones - bounds)
        return found


class FMIndex:
    """An FM-index over passages of the given `lengths`, each with one owner. Symbol and owner ids are zero-based."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols + 1, lengths_to_offsets(lengths)[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(
            np.repeat(owners.astype(np.int32), lengths + 1)[suffix_array]
        )
        first_rows = lengths_to_offsets(np.bincount(text))[:-1]
        first_leaves = self._transform.leaf_positions(
            np.arange(len(first_rows)), np.zeros_like(first_rows)
        )
        self._leaf_to_row = first_rows - first_leaves
        self._size = len(text)
        self._common = lcp.astype(np.min_scalar_type(lcp.max()))
        self._parents = np.stack(
            [_previous_smaller(lcp), len(text) - _previous_smaller(lcp[::-1])[::-1]]
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each query position, among indexed passages with a lower owner id."""
        offsets = lengths_to_offsets(lengths)
        statistics = np.zeros(len(symbols), np.int64)
        active_queries = np.flatnonzero(lengths)
        positions = offsets[active_queries + 1] - 1
        match_lengths = np.zeros(len(active_queries), np.int64)
        bounds = np.repeat([[0], [self._size]], len(active_queries), axis=1)
        while len(active_queries):
            next_bounds, can_extend = self._backward_step(
                symbols[positions].astype(np.int64) + 1, bounds, owners[active_queries]
            )
            use_parent = ~can_extend & (match_lengths > 0)
            lcp_index = np.where(
                self._common[bounds[0]] >= self._common[bounds[1]], bounds[0], bounds[1]
            )
            bounds = np.where(can_extend, next_bounds, self._parents[:, lcp_index])
            match_lengths = np.where(
                can_extend, match_lengths + 1, self._common[lcp_index]
            )
            statistics[positions] = match_lengths
            positions -= ~use_parent
            remaining = np.flatnonzero(positions >= offsets[active_queries])
            active_queries = active_queries[remaining]
            positions = positions[remaining]
            match_lengths = match_lengths[remaining]
            bounds = bounds.take(remaining, 1)
        return statistics

    def _backward_step(
        self, symbols: np.ndarray, bounds: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prepend a symbol to each match. Return the new interval and whether it contains a lower owner id."""
        in_alphabet = symbols < len(self._leaf_to_row)
        symbols = symbols * in_alphabet
        next_bounds = (
            self._transform.leaf_positions(symbols, bounds) + self._leaf_to_row[symbols]
        )
        return next_bounds, in_alphabet & self._owners.has_smaller(owners, next_bounds)


def _rank1(
    words: np.ndarray, cumulative_ones: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_index = positions >> 6
    return cumulative_ones.take(word_index) - np.bitwise_count(
        words.take(word_index) >> (positions & 63).view(np.uint64)
    )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP array padded with 0 at both ends.

    Each 0 in the text is treated as a unique passage terminator, so comparisons never cross passage boundaries.
    """
    is_terminator = text == 0
    ranks = [distinct_rows([text, np.cumsum(is_terminator) * is_terminator])[1]]
    while ranks[-1].max() < len(text) - 1:
        ranks.append(
            distinct_rows([ranks[-1], np.roll(ranks[-1], -(1 << (len(ranks) - 1)))])[1]
        )
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[ranks.pop()] = np.arange(len(text))
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 for zeros. The first value must be 0."""
    nearest = np.arange(-1, len(values) - 1, dtype=np.int32) * (values > 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
