"""A read-only map from hashes to counts, stored as sorted arrays in memory-mapped files.

Each shard covers an equal hash range and is written by the task that aggregated it, so the table
is never collected to the driver. Workers on the same machine share the mapped pages.
"""

import itertools
import posixpath
import uuid
from collections.abc import Sequence
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from rehabtally.llm.tokens import distinct, row_hashes

_DIRECTORY_ENTRIES = (1 << 16) + 1
_MAX_SHARED_ROWS = (1 << 16) - 1
# Linux limits each process to about 65,000 memory mappings.
_MAX_MAPPED_SHARDS = 8192


class Shard:
    """A single shard file: a header, value rows, and the sorted keys split into three parts.

    A directory holds the start offset for each 16-bit key prefix, so prefixes are not stored.
    When most keys share a few value rows (e.g. n-grams seen once), the rows are dictionary-encoded
    and the row index is stored in the key's low bits.
    """

    def __init__(self, content: pa.Buffer) -> None:
        reader = pa.BufferReader(content)

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(count * np.dtype(dtype).itemsize), dtype
            )

        n_keys, n_cols, n_rows, self._code_mask = read_array("<i8", 4).tolist()
        self._values = read_array("<i8", n_cols * n_rows).reshape(n_cols, n_rows)
        self._directory = read_array("<i4", _DIRECTORY_ENTRIES)
        self._middles = read_array("<u4", n_keys)
        self._lows = read_array("<u2", n_keys)

    @staticmethod
    def encode(keys: np.ndarray, values: Sequence[np.ndarray]) -> list[np.ndarray]:
        row_indices, codes = distinct(row_hashes(values))
        if 0 < len(row_indices) <= min(_MAX_SHARED_ROWS, len(keys) // 2):
            code_mask = (1 << len(row_indices).bit_length()) - 1
            keys = np.sort(keys & ~np.uint64(code_mask) | codes.astype(np.uint64))
        else:
            code_mask, row_indices = 0, np.argsort(keys)
            keys = keys[row_indices]
        prefixes, mid_bits, low_bits = _split_keys(keys)
        return [
            np.array([len(keys), len(values), len(row_indices), code_mask], "<i8"),
            *(value[row_indices].astype("<i8") for value in values),
            np.cumsum(np.bincount(prefixes + 1, minlength=_DIRECTORY_ENTRIES)).astype(
                "<i4"
            ),
            mid_bits,
            low_bits,
        ]

    def search(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key, with zeros for missing keys."""
        if not self._values.size:
            return np.zeros((len(self._values), len(keys)), np.int64)
        prefixes, mid_bits, low_bits = _split_keys(keys & ~np.uint64(self._code_mask))
        lower, upper = (
            self._directory.take(prefixes + n).astype(np.intp) - 1 for n in (0, 1)
        )
        for bit in reversed(range(int((upper - lower).max()).bit_length())):
            probe = np.minimum(lower + (1 << bit), upper)
            lower += (probe - lower) * (self._middles.take(probe) < mid_bits)
        row_indices = np.zeros(len(keys), np.intp)
        found = np.zeros(len(keys), bool)
        for step in itertools.count(1):
            positions = lower + step
            is_candidate = (positions <= upper) & (
                self._middles.take(positions, mode="clip") == mid_bits
            )
            if not is_candidate.any():
                return self._values.take(row_indices, axis=1) * found
            codes = self._lows.take(positions, mode="clip") ^ low_bits
            matches = is_candidate & (codes <= self._code_mask)
            row_indices = np.where(
                matches, codes if self._code_mask else positions, row_indices
            )
            found |= matches


class HashArrays:
    """A sharded lookup table stored as ``<name>-<shard>`` files in a folder."""

    def __init__(self, folder: str, name: str, n_shards: int) -> None:
        self.folder = folder
        self.name = name
        self.shards = n_shards
        self._span = np.uint64(-(-(1 << 63) // n_shards))
        self._mapped: dict[int, Shard] = {}

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(1)) // self._span).astype(np.int32)

    def write(
        self, shard: int, hashes: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write a shard atomically. The write is idempotent, so task retries are safe."""
        fs, folder = FileSystem.from_uri(self.folder.replace("s3a://", "s3://", 1))
        path = f"{folder}/{self._file(shard)}"
        temp_path = f"{path}.{uuid.uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as stream:
            for section in Shard.encode(self._keys(hashes), values):
                stream.write(section.tobytes())
        fs.move(temp_path, path)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of values per hash (zeros if missing). ``hashes`` must be non-empty."""
        order = np.argsort(hashes)
        shard_ids = self.shard_of(hashes[order])
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        groups = zip(
            shard_ids[starts].tolist(), np.split(self._keys(hashes[order]), starts[1:])
        )
        values = np.hstack([self._map(shard).search(keys) for shard, keys in groups])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return values.take(inverse_order, axis=1)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Scale each hash's offset within its shard to the full 64-bit range, preserving order."""
        return (hashes >> np.uint64(1)) % self._span * np.uint64(2 * self.shards)

    def _map(self, shard: int) -> Shard:
        if shard not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            with pa.memory_map(
                f"{_resolve_local_path(self.folder)}/{self._file(shard)}"
            ) as file:
                self._mapped[shard] = Shard(file.read_buffer())
        return self._mapped[shard]

    def _file(self, shard: int) -> str:
        return f"{self.name}-{shard:06d}"


def distribute_for_mmap(spark: SparkSession, folder: str) -> None:
    """Distribute a remote folder to every executor. Mounted folders are memory-mapped in place."""
    if not _is_mounted(folder):
        spark.sparkContext.addFile(folder, recursive=True)


def _split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (keys >> 48).astype(np.intp), (keys >> 16).astype("<u4"), keys.astype("<u2")


def _is_mounted(folder: str) -> bool:
    return urlparse(folder).scheme in ("", "file")


def _resolve_local_path(folder: str) -> str:
    if _is_mounted(folder):
        return FileSystem.from_uri(folder)[1]
    return SparkFiles.get(posixpath.basename(folder))
