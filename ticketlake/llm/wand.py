"""Inverted index with block-max WAND search, vectorized across many short queries.

Follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011), with a fixed threshold
instead of a top-k heap: it returns every item whose weights for the query terms sum to at least 1.
"""

import numpy as np

from ticketlake.llm.arrays import ranges, run_starts


class InvertedIndex:
    """Weighted posting lists. `terms` and `items` must use contiguous zero-based ids, and weights must be positive."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = 16,
    ):
        # End each posting list with a zero-weight sentinel whose item id exceeds all real ids.
        term_count = terms.max() + 1
        self._end = items.max() + 1
        terms = np.append(terms, np.arange(term_count))
        items = np.append(items, np.full(term_count, self._end))
        order = np.lexsort([items, terms])
        terms = terms[order]
        items = items[order]
        weights = np.append(weights, np.zeros(term_count))[order]
        self._keys = terms * (self._end + 1) + items

        list_starts = run_starts(terms)
        block_starts = np.flatnonzero(
            ranges(0, np.diff(list_starts, append=len(terms))) % block_size == 0
        )
        block_last_indices = np.append(block_starts[1:], len(terms)) - 1
        self._block_keys = self._keys[block_last_indices]
        self._block_items = items[block_last_indices]
        self._block_bounds = np.maximum.reduceat(weights, block_starts)

        # A cursor is its posting's rank by item id, so sorting cursors also sorts them by item.
        item_order = np.argsort(items, kind="stable")
        self._cursor_at = np.argsort(item_order).astype(np.int32)
        self._exhausted = len(terms) - 1
        self._first_cursors = np.append(
            self._cursor_at[list_starts], np.int32(self._exhausted)
        )
        self._items = items[item_order].astype(np.int32)
        self._weights = weights[item_order]
        self._list_keys = (self._keys - items)[item_order]
        self._list_bounds = np.maximum.reduceat(weights, list_starts)[
            terms[item_order]
        ] * (self._items < self._end)

    def search(self, queries: np.ndarray) -> list[tuple[int, int, float]]:
        """Return (query, item, score) per hit. Each query is a row of terms; duplicates count once and -1 is padding."""
        cursors = np.sort(
            self._first_cursors[np.pad(queries, ((0, 0), (0, 1)), constant_values=-1)],
            axis=1,
        )
        cursors[:, 1:][cursors[:, 1:] == cursors[:, :-1]] = self._exhausted
        active_queries, hits = np.arange(len(queries)), []
        while len(active_queries):
            cursors.sort(axis=1)
            cursors = cursors[:, : (cursors.min(axis=0) < self._exhausted).sum() + 1]
            can_reach_threshold = (
                np.cumsum(self._list_bounds.take(cursors), axis=1) >= 1
            )
            active_rows = np.flatnonzero(can_reach_threshold[:, -1])
            active_queries = active_queries[active_rows]
            cursors = cursors[active_rows]
            pivots, scores = self._advance(
                cursors, can_reach_threshold[active_rows].argmax(axis=1)
            )
            is_hit = scores >= 1
            hits += zip(
                active_queries[is_hit].tolist(),
                pivots[is_hit].tolist(),
                scores[is_hit].tolist(),
            )
        return hits

    def _advance(
        self, cursors: np.ndarray, pivot_columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance cursors past each query's pivot in place. Return the pivots and scores (0 if pruned by block bounds)."""
        all_rows = np.arange(len(cursors))
        items = self._items.take(cursors)
        pivots = items[all_rows, pivot_columns]
        should_advance = items <= pivots[:, None]
        advancing_cursors = cursors[should_advance]
        counts = should_advance.sum(axis=1)
        rows = np.repeat(all_rows, counts)
        starts = np.cumsum(counts) - counts
        list_keys = self._list_keys[advancing_cursors]

        blocks = np.searchsorted(self._block_keys, list_keys + pivots[rows])
        is_candidate = np.add.reduceat(self._block_bounds[blocks], starts) >= 1
        # If the pivot is pruned, no hit is possible until one of these blocks ends or the next list's item is reached.
        skip_targets = np.minimum(
            np.minimum.reduceat(self._block_items[blocks], starts) + 1,
            items[all_rows, counts],
        )
        postings = np.searchsorted(
            self._keys, list_keys + np.where(is_candidate, pivots, skip_targets)[rows]
        )

        target_cursors = self._cursor_at[postings]
        on_pivot = self._items[target_cursors] == pivots[rows]
        next_cursors = self._cursor_at[postings + on_pivot]
        cursors[should_advance] = np.where(
            self._items[next_cursors] < self._end, next_cursors, self._exhausted
        )
        return pivots, np.add.reduceat(self._weights[target_cursors] * on_pivot, starts)
