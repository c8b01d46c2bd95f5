"""Count aggregation by key, with rows packed into compressed blocks for the shuffle.

A corpus has nearly as many distinct trigrams as words. Shuffled as Spark rows, they would be
several times the size of the corpus; in blocks, an n-gram and its count take about four bytes.
Counts are pre-aggregated map-side and hash-partitioned on the full key to avoid skew from frequent
words.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import zstandard

from rehabtally.llm.tokens import distinct, downcast_unsigned, row_hashes

_BUFFER_ROWS = 1_000_000


class Counts(NamedTuple):
    """A batch of unsigned integer key columns and the value columns to sum per key."""

    keys: Sequence[np.ndarray]
    values: Sequence[np.ndarray]

    @classmethod
    def of(cls, keys: Sequence[np.ndarray]) -> Self:
        """Count the occurrences of each key."""
        unique_indices, codes = distinct(row_hashes(keys))
        return cls(
            [key[unique_indices] for key in keys],
            [downcast_unsigned(np.bincount(codes))],
        )

    @classmethod
    def empty(cls, n_key_cols: int, n_value_cols: int) -> Self:
        empty_col = np.empty(0, np.uint8)
        return cls([empty_col] * n_key_cols, [empty_col] * n_value_cols)

    @property
    def size(self) -> int:
        return len(self.keys[0])

    def summed(self) -> Self:
        """Sum the value columns, returning one row per key."""
        unique_indices, codes = distinct(row_hashes(self.keys))
        sums = [
            downcast_unsigned(np.bincount(codes, weights=value))
            for value in self.values
        ]
        return type(self)([key[unique_indices] for key in self.keys], sums)


def partial_sums(batches: Iterable[Counts]) -> Iterator[Counts]:
    """Pre-aggregate counts in a bounded buffer, flushing when a merge leaves it over half full."""
    buffer: list[Counts] = []
    for batch in batches:
        buffer.append(batch)
        if sum(counts.size for counts in buffer) > _BUFFER_ROWS:
            buffer = [_merge_counts(buffer)]
            if 2 * buffer[0].size > _BUFFER_ROWS:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def total(batches: Iterable[Counts], start: Counts) -> Counts:
    """Sum a stream of counts by key. Memory use scales with distinct keys, not stream length."""
    buffer, pending_rows = [start], 0
    for batch in batches:
        buffer.append(batch)
        pending_rows += batch.size
        if pending_rows > 2 * _BUFFER_ROWS or len(buffer) > _BUFFER_ROWS // 100:
            buffer, pending_rows = [_merge_counts(buffer)], 0
    return _merge_counts(buffer)


def to_blocks(counts: Counts, shard_ids: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Serialize counts into one compressed block per shard.

    The first key column is delta-encoded, and columns are compressed one byte plane at a time.
    """
    order = np.argsort(counts.keys[0])
    order = order[np.argsort(downcast_unsigned(shard_ids)[order], kind="stable")]
    shard_ids = shard_ids[order]
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    first_key_col, *other_cols = (
        column[order] for column in (*counts.keys, *counts.values)
    )
    deltas = first_key_col - np.roll(first_key_col, 1)
    deltas[starts] = first_key_col[starts]
    planes = [_byte_planes(column) for column in (deltas, *other_cols)]
    header = bytes([len(counts.keys), len(planes), *map(len, planes)])
    planes = np.concatenate(planes)
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in zip(starts, [*starts[1:], counts.size]):
        stream = compressor.compressobj(size=planes[:, start:end].size)
        chunks = [header]
        for plane in planes[:, start:end]:
            chunks.append(stream.compress(plane.tobytes()))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        yield int(shard_ids[start]), b"".join([*chunks, stream.flush()])


def from_block(block: bytes) -> Counts:
    n_key_cols = block[0]
    widths = block[2 : 2 + block[1]]
    payload = np.frombuffer(zstandard.decompress(block[2 + len(widths) :]), np.uint8)
    columns = []
    for planes in np.split(
        payload.reshape(sum(widths), -1), np.cumsum(list(widths))[:-1]
    ):
        width = 1 << (len(planes) - 1).bit_length()
        value_bytes = np.zeros((planes.shape[1], width), np.uint8)
        for byte_index, plane in enumerate(planes):
            value_bytes[:, byte_index] = plane
        columns.append(value_bytes.view(f"<u{width}").ravel())
    columns[0] = downcast_unsigned(np.cumsum(columns[0], dtype=np.uint64))
    return Counts(columns[:n_key_cols], columns[n_key_cols:])


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Split a column into little-endian byte planes, dropping unused high-order bytes."""
    n_bytes = max(1, (int(column.max(initial=0)).bit_length() + 7) // 8)
    little_endian = column.astype(column.dtype.newbyteorder("<"), copy=False)
    return little_endian.view(np.uint8).reshape(-1, column.itemsize).T[:n_bytes].copy()


def _merge_counts(batches: Sequence[Counts]) -> Counts:
    keys = [
        np.concatenate(column) for column in zip(*(batch.keys for batch in batches))
    ]
    values = [
        np.concatenate(column) for column in zip(*(batch.values for batch in batches))
    ]
    return Counts(keys, values).summed()
