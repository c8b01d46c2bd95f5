"""Near-duplicate text clustering with banded MinHash (Broder, 1997).

Two texts that share 70% of their shingles are linked with 99% probability, and each connected
component is a cluster. This is intentionally more permissive than SimHash, where changing a single
word often exceeds the distance threshold.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from rehabtally.llm.components import connected_components
from rehabtally.llm.tokens import row_hashes, words
from rehabtally.operators.lookup import Lookup, join_lookups

_SHINGLE_WORDS = 4
_SIGNATURES = 16
_MINHASHES_PER_SIGNATURE = 4


def minhash_signatures(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Compute int64 MinHash band signatures for each text, ignoring spacing and ASCII case.

    Near-duplicates are likely to share at least one signature.
    """
    tokens = words(texts)
    shingles = row_hashes(tokens.windows(tokens.hashes, _SHINGLE_WORDS, padding=0))
    shingles, starts = shingles.astype(np.uint32), tokens.starts
    seeds = np.arange(_SIGNATURES * _MINHASHES_PER_SIGNATURE, dtype=np.uint64)
    multipliers = (row_hashes([seeds]).astype(np.uint32) | 1).reshape(_SIGNATURES, -1)
    minhashes = (
        [np.minimum.reduceat(shingles * m, starts) for m in band]
        for band in multipliers
    )
    return list(np.column_stack(list(map(row_hashes, minhashes))).view(np.int64))


def find_cluster_roots(texts_df: DataFrame) -> DataFrame:
    """Map each text to the smallest key in its near-duplicate cluster.

    ``texts_df`` must have a long ``key`` column and a ``signatures`` column. Returns (key, root)
    rows, excluding keys that are their own root.
    """
    bands_df = texts_df.select("key", explode("signatures").alias("signature"))
    buckets_df = bands_df.groupBy("signature").agg(
        F.min("key").alias("root"), F.max("key").alias("last")
    )
    root_lookup = Lookup.of(
        buckets_df.filter(col("root") != col("last")).drop("last"), ["signature"]
    )
    edges_df = (
        join_lookups(bands_df, root_lookup, how="inner")
        .select("key", "root")
        .distinct()
    )
    return connected_components(edges_df).toDF("key", "root")
