"""Tokenize texts into arrays of token hashes and build n-grams over them."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

_EXPECTED_DISTINCT = 400_000
_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts. Each text is terminated by an end token."""

    hashes: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def windows(self, values: np.ndarray, width: int, padding: int) -> list[np.ndarray]:
        """Return the sliding window of ``width`` values ending at each token, as columns."""
        columns, starts = [values], self.starts
        while len(columns) < width:
            lagged = np.roll(columns[0], 1)
            lagged[starts] = padding
            columns.insert(0, lagged)
        return columns


def tokenize_exact_words(texts: Sequence[bytes]) -> Tokens:
    """Split texts on ASCII whitespace, preserving case. Each distinct word is hashed once."""
    # A single trailing space makes the split emit an empty word, which serves as the end token.
    terminated = pa.array(
        [(text.rstrip() + b" ").lstrip() for text in texts], pa.large_binary()
    )
    word_lists = pc.ascii_split_whitespace(terminated.view(pa.large_string()))
    encoded = word_lists.values.view(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return Tokens(
        hashes[encoded.indices.to_numpy()], np.diff(word_lists.offsets).astype(np.int64)
    )


def words(texts: Sequence[bytes]) -> Tokens:
    """Tokenize texts into words, lowercasing ASCII letters only."""
    return tokenize_exact_words([text.lower() for text in texts])


def tokenize_characters(texts: Sequence[bytes]) -> Tokens:
    """Tokenize by character, preserving case. The hash is code point + 1; 0 is the end token."""
    decoded = [text.decode(errors="replace") + " " for text in texts]
    lengths = np.array([len(text) for text in decoded])
    hashes = code_points("".join(decoded)) + 1
    hashes[np.cumsum(lengths) - 1] = 0
    return Tokens(hashes, lengths)


TOKENIZERS = {"words": words, "characters": tokenize_characters}


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row across the given unsigned integer columns."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column
        hashes *= _MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MULTIPLIER
    return hashes


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and each value's factor code."""
    codes, uniques = pd.factorize(
        values, size_hint=min(len(values), _EXPECTED_DISTINCT)
    )
    unique_indices = np.empty(len(uniques), np.intp)
    unique_indices[codes] = np.arange(len(values))
    return unique_indices, codes


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)
