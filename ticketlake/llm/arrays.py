"""NumPy helpers for ragged arrays: variable-length lists stored as a flat array plus start offsets."""

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including the first row."""
    return np.flatnonzero(_differs_from_previous(columns))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the shifts and multipliers of the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def fast_row_hash(columns: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """Compute a fast, order-sensitive 64-bit row hash of integer columns. Only the upper 32 bits are well mixed."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.view(f"u{column.itemsize}")
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def combined_hash(columns: list[np.ndarray] | np.ndarray) -> np.ndarray:
    """Apply `splitmix64` to `fast_row_hash` so that all bits are well mixed."""
    return splitmix64(fast_row_hash(columns))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    return combined_hash(
        [hashes[shift : shift + num_windows] for shift in range(width)]
    )


def argsort_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Return the indices of a stable lexicographic row sort, with the first column most significant.

    Values must be non-negative and fit in 63 bits together with a row index. Each pass packs as many columns as fit
    into one sort key with the row index in the low bits, which is several times faster than `np.lexsort`.
    """
    row_bits = len(columns[0]).bit_length()
    pending = [(column, int(column.max(initial=1)).bit_length()) for column in columns]
    order = None
    while pending:
        column, used_bits = pending.pop()
        sort_key = column.astype(np.int64)
        while pending and used_bits + pending[-1][1] + row_bits <= 63:
            column, bits = pending.pop()
            sort_key |= np.left_shift(column, used_bits, dtype=np.int64)
            used_bits += bits
        sort_key = sort_key if order is None else sort_key.take(order)
        sort_key <<= row_bits
        sort_key |= np.arange(len(sort_key))
        sort_key.sort()
        sort_key &= (1 << row_bits) - 1
        order = sort_key if order is None else order.take(sort_key)
    return order


def deduplicate_sorted_rows(
    columns: list[np.ndarray], order: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the rows in `order` without consecutive duplicates, and each input row's index in the result."""
    sorted_columns = [column.take(order) for column in columns]
    is_start = _differs_from_previous(sorted_columns)
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_start, dtype=np.int32) - 1
    starts = np.flatnonzero(is_start)
    return [column.take(starts) for column in sorted_columns], inverse


def distinct_rows(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows in `argsort_rows` order, and each input row's index in the result."""
    return deduplicate_sorted_rows(columns, argsort_rows(columns))


def row_hash32(columns: list[np.ndarray], seed: int = 0) -> np.ndarray:
    """Compute a dtype-independent 32-bit row hash of non-negative integers. Much faster than a 64-bit hash."""
    hashes = np.uint32(seed)
    for column in columns:
        hashes ^= hashes >> 15
        hashes += column.astype(np.int32, copy=False).view(np.uint32)
        if column.itemsize > 4:
            hashes += (column >> 32).astype(np.uint32) * 0xC2B2AE35
        hashes *= 0x9E3779B1
    return hashes


def last_occurrence_indices(columns: list[np.ndarray]) -> np.ndarray:
    """Return the index of each row's last occurrence, without sorting."""
    last_indices, pending = _assign_hash_slots(columns, seed := 1)
    while len(pending):
        slot_rows, collisions = _assign_hash_slots(
            [column.take(pending) for column in columns], seed := seed + 1
        )
        last_indices[pending] = pending.take(slot_rows)
        pending = pending.take(collisions)
    return last_indices


def representative_indices(last_indices: np.ndarray) -> np.ndarray:
    """Return the distinct row indices in the output of `last_occurrence_indices`."""
    return np.flatnonzero(
        last_indices == np.arange(len(last_indices), dtype=last_indices.dtype)
    )


def inverse_indices(unique_indices: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
    """Map each row to its representative's position in the `representative_indices` output, given in any order."""
    positions = np.empty_like(last_indices)
    positions[unique_indices] = np.arange(len(unique_indices), dtype=positions.dtype)
    return positions.take(last_indices)


def counting_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small non-negative integers, using Arrow's counting sort on 12 bits per pass."""
    order = None
    for shift in range(0, int(values.max(initial=1)).bit_length(), 12):
        digits = (values if order is None else values.take(order) >> shift) & 0xFFF
        digit_order = pc.array_sort_indices(digits).to_numpy().view(np.int64)
        order = digit_order if order is None else order.take(digit_order)
    return order


def _assign_hash_slots(
    columns: list[np.ndarray], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash rows into slots. Return the last row written to each row's slot, and the rows that differ from it."""
    rows = np.arange(len(columns[0]), dtype=np.int32)
    bits = max(18, (3 * len(rows) // 2).bit_length())
    slots = (row_hash32(columns, seed) >> 32 - bits).astype(np.int64)
    table = np.empty(1 << bits, np.int32)
    table[slots] = rows
    slot_rows = table.take(slots, mode="wrap")
    overwritten = np.flatnonzero(slot_rows != rows)
    overwritten_by = slot_rows.take(overwritten).astype(np.int64)
    is_collision = np.zeros(len(overwritten), bool)
    for column in columns:
        is_collision |= column.take(overwritten) != column.take(overwritten_by)
    return slot_rows, overwritten.compress(is_collision)


def _differs_from_previous(columns: Sequence[np.ndarray]) -> np.ndarray:
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs
