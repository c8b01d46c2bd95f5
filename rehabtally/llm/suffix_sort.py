"""Sort byte strings with multikey quicksort (Bentley and Sedgewick, 1997)."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np


class SortedStrings(NamedTuple):
    """Sorted string indices and each one's longest common prefix (LCP) length with its predecessor."""

    order: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> Self:
        lengths = np.array([len(string) for string in strings], np.int64)
        width = 8 * (int(lengths.max(initial=0)) // 8 + 2)
        byte_matrix = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
        # Use the length as the last sort key to distinguish padding from real zero bytes.
        keys = byte_matrix.view(">u8")
        keys[:, -1] = lengths
        order = multikey_quicksort(keys)
        byte_matrix = byte_matrix[order]
        lengths = lengths[order]
        mismatches = byte_matrix[1:] != byte_matrix[:-1]
        mismatches[:, -1] = True
        lcp = np.zeros(len(order), np.int64)
        lcp[1:] = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        return cls(order, lcp)

    def ranks(self) -> np.ndarray:
        return self._by_string(np.arange(len(self.order)))

    def longest_shared(self) -> np.ndarray:
        """Return each string's maximum LCP length with any other string."""
        return self._by_string(np.maximum(self.shared, np.roll(self.shared, -1)))

    def shared_with_ends(self, full_length: int) -> np.ndarray:
        """Return each string's maximum LCP length with the first or last string in sort order.

        The first and last strings themselves get ``full_length``.
        """
        lcp_with_first = np.minimum.accumulate([full_length, *self.shared[1:]])
        lcp_with_last = np.minimum.accumulate([full_length, *self.shared[:0:-1]])[::-1]
        return self._by_string(np.maximum(lcp_with_first, lcp_with_last))

    def _by_string(self, sorted_values: np.ndarray) -> np.ndarray:
        values = np.empty_like(sorted_values)
        values[self.order] = sorted_values
        return values


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each range of rows is three-way partitioned around a pivot in one column, and rows equal to the
    pivot advance to the next column. Each step is vectorized across all active ranges.
    """
    order = np.arange(len(keys))
    positions = order.copy()
    range_ids = np.zeros_like(order)
    columns = np.zeros_like(order)
    rng = np.random.default_rng(0)
    while len(positions):
        sizes = np.bincount(range_ids)
        values = keys[order[positions], columns]
        pivots = np.repeat(values[np.cumsum(sizes) - 1 - rng.integers(sizes)], sizes)
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], partition_ids = (
            order[positions[permutation]],
            partition_ids[permutation],
        )
        columns = columns + (partition_ids % 3 == 1)
        is_active = (np.bincount(partition_ids)[partition_ids] > 1) & (
            columns < keys.shape[1]
        )
        positions = positions[is_active]
        partition_ids = partition_ids[is_active]
        columns = columns[is_active]
        range_ids = np.cumsum(np.diff(partition_ids, prepend=partition_ids[:1]) > 0)
    return order
