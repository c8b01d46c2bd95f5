"""Minimizer-based suffix sampling and comparison for finding all repeated fixed-length windows.

A window's anchor is its minimizer: the seed (byte k-mer) with the smallest hash (Roberts et al.,
2004). Identical windows have the same anchor offset, and adjacent windows usually share an anchor,
so only suffixes starting at an anchor are sorted. Each suffix stores the bytes of its windows.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rehabtally.llm.suffix_sort import SortedStrings
from rehabtally.llm.tokens import row_hashes

_MAX_SEED_BYTES = 24
_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_MASK = np.uint64((1 << 28) - 1)

# A byte range within a document: (id_hash, text_hash, start, end).
Span = tuple[int, int, int, int]


class Suffix(NamedTuple):
    """The ``text`` at offset ``start`` in a document, whose windows all share one ``anchor``."""

    text: bytes
    anchor: int
    id_hash: int
    text_hash: int
    start: int

    @property
    def span(self) -> Span:
        return self.id_hash, self.text_hash, self.start, self.start + len(self.text)

    def cut(self, start: int, end: int) -> "Suffix":
        text = self.text[start:end]
        anchor = self.anchor - start
        return Suffix(text, anchor, self.id_hash, self.text_hash, self.start + start)


@dataclass(frozen=True)
class Windows:
    """Duplicate detection over sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 8:
            raise ValueError("A window has at least 8 bytes")

    @property
    def seed(self) -> int:
        return min(_MAX_SEED_BYTES, 8 * max(1, self.length // 16))

    def suffixes(self, text: bytes, id_hash: int, text_hash: int) -> Iterator[Suffix]:
        """Yield suffixes that together cover each window of the text exactly once."""
        for offset in range(0, len(text) - self.length + 1, _WINDOWS_PER_CHUNK):
            chunk = text[offset : offset + _WINDOWS_PER_CHUNK + self.length - 1]
            anchors = self._anchors(chunk)
            starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
            stops = [*starts[1:], len(anchors)]
            for start, stop, anchor in zip(starts, stops, anchors[starts].tolist()):
                content = chunk[start : stop + self.length - 1]
                yield Suffix(
                    content, anchor - start, id_hash, text_hash, offset + start
                )

    def readings(self, suffixes: Iterable[Suffix], forward: bool) -> list[bytes]:
        """Return each suffix's sort key: its bytes read forward or backward from the seed."""
        if forward:
            return [suffix.text[suffix.anchor :] for suffix in suffixes]
        last_seed_offset = self.seed - 1
        return [
            suffix.text[suffix.anchor + last_seed_offset :: -1] for suffix in suffixes
        ]

    def compare(
        self, suffixes: Sequence[Suffix], forward: bool
    ) -> tuple[list[Span], list[Suffix]]:
        """Find repeated spans in a bucket of suffixes, range-partitioned by the chosen sort key.

        Also returns suffixes trimmed to the windows that may recur in another bucket. This is only
        possible for windows whose key is a prefix of the bucket's first or last sort key.
        """
        if not suffixes:
            return [], []
        primary = SortedStrings.of(self.readings(suffixes, forward))
        key_lengths = np.array([len(key) for key in self.readings(suffixes, forward)])
        text_lengths = np.array([len(suffix.text) for suffix in suffixes])
        min_prefix = self.length - (text_lengths - key_lengths)
        candidates = np.flatnonzero(primary.longest_shared() >= min_prefix)
        secondary = SortedStrings.of(
            self.readings((suffixes[i] for i in candidates), not forward)
        )
        min_lengths, max_lengths = self._repeated_reaches(
            primary, candidates, secondary
        )
        repeats = zip(candidates.tolist(), min_lengths.tolist(), max_lengths.tolist())
        spans = [
            self._part(suffixes[i], lo, hi, forward).span for i, lo, hi in repeats if hi
        ]
        boundary_lcp = np.minimum(primary.shared_with_ends(self.length), key_lengths)
        return spans, [
            self._part(suffixes[i], int(min_prefix[i]), int(boundary_lcp[i]), forward)
            for i in np.flatnonzero(boundary_lcp >= min_prefix)
        ]

    def each_window(self, suffix: Suffix) -> Iterator[Suffix]:
        for start in range(len(suffix.text) - self.length + 1):
            yield suffix.cut(start, start + self.length)

    def _anchors(self, chunk: bytes) -> np.ndarray:
        """Find each window's anchor with a sliding minimum by doubling, taking the leftmost tie."""
        num_seeds = len(chunk) - self.seed + 1
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1).copy()
        hashes = row_hashes(
            [words[start : start + num_seeds] for start in range(0, self.seed, 8)]
        )
        minima = hashes & ~_POSITION_MASK | np.arange(num_seeds, dtype=np.uint64)
        width = 1
        seeds_per_window = self.length - self.seed + 1
        while width < seeds_per_window:
            step = min(width, seeds_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & _POSITION_MASK

    def _repeated_reaches(
        self, primary: SortedStrings, candidates: np.ndarray, secondary: SortedStrings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max ``primary`` prefix lengths of each candidate's repeated windows.

        Suffixes share a window if they fall in the same longest common prefix (LCP) interval in
        both sort orders. Both lengths are 0 for candidates with no repeated window.
        """
        primary_ranks = primary.ranks()[candidates]
        primary_lcp = primary.longest_shared()[candidates]
        secondary_ranks = secondary.ranks()
        secondary_lcp = secondary.longest_shared()
        min_lengths, max_lengths = np.zeros((2, len(candidates)), np.int64)
        for primary_len in range(self.seed, self.length + 1):
            secondary_len = self.length + self.seed - primary_len
            eligible = np.flatnonzero(
                (primary_lcp >= primary_len) & (secondary_lcp >= secondary_len)
            )
            if len(eligible) > 1:
                primary_groups = np.cumsum(primary.shared < primary_len)[
                    primary_ranks[eligible]
                ]
                group_keys = (
                    primary_groups << 32
                    | np.cumsum(secondary.shared < secondary_len)[
                        secondary_ranks[eligible]
                    ]
                )
                _, group_ids, counts = np.unique(
                    group_keys, return_inverse=True, return_counts=True
                )
                repeated = eligible[counts[group_ids] > 1]
                min_lengths[repeated[max_lengths[repeated] == 0]] = primary_len
                max_lengths[repeated] = primary_len
        return min_lengths, max_lengths

    def _part(
        self, suffix: Suffix, min_length: int, max_length: int, forward: bool
    ) -> Suffix:
        """Trim a suffix to the windows covering ``min_length`` to ``max_length`` sort key bytes."""
        if forward:
            return suffix.cut(
                suffix.anchor + min_length - self.length, suffix.anchor + max_length
            )
        seed_end = suffix.anchor + self.seed
        return suffix.cut(seed_end - max_length, seed_end - min_length + self.length)


def deduplicate_suffixes(suffixes: Iterable[Suffix]) -> tuple[list[Span], list[Suffix]]:
    """Return the spans of all suffixes with duplicate text, and one suffix per distinct text."""
    first_by_text: dict[bytes, Suffix] = {}
    duplicate_spans: set[Span] = set()
    for suffix in suffixes:
        first = first_by_text.setdefault(suffix.text, suffix)
        if first is not suffix:
            duplicate_spans.update((first.span, suffix.span))
    return list(duplicate_spans), list(first_by_text.values())


def merge_spans(spans: Iterable[tuple]) -> list[tuple]:
    """Merge overlapping or adjacent spans with the same key. A span is ``(*key, start, end)``."""
    merged: list[tuple] = []
    for span in sorted(spans):
        if merged and merged[-1][:-2] == span[:-2] and span[-2] <= merged[-1][-1]:
            merged[-1] = (*merged[-1][:-1], max(merged[-1][-1], span[-1]))
        else:
            merged.append(span)
    return merged
