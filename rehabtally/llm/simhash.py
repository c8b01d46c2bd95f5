"""Near-duplicate detection using SimHash (Charikar, 2002) with exact tiled comparison.

Distinct fingerprints are grouped into tiles by popcount. The popcounts of two fingerprints differ
by at most their Hamming distance, so tile pairs whose popcounts differ by more than the radius are
pruned. The rest are compared using XOR and popcount. To avoid quadratic growth with corpus size,
tiles are built within LSH buckets (zones), chosen so that every matching pair shares a bucket.

A null or blank text has fingerprint zero and is matched like any other text.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rehabtally.llm.bloom import BloomFilter
from rehabtally.llm.columns import null_to_empty, unwrap_rows, wrap_rows
from rehabtally.llm.components import EDGE_SCHEMA, connected_components, star_edges
from rehabtally.llm.exact_dedup import keep_first_per_key, dedup_sort_key
from rehabtally.llm.tasks import map_texts
from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.session import checkpoint, get_shuffle_partitions

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_CELLS_PER_BATCH = 1 << 16
_MAX_AGREEING_BLOCKS = 4


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detector with configurable similarity and partitioning settings.

    Shingles have ``shingle_words`` words, and fingerprints match at a Hamming distance of at most
    ``radius``. ``tile_size`` and ``zone_size`` are fingerprint counts and never affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    tile_size: int = 2048
    zone_size: int = 32768

    def mark(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the ID, fingerprint (a long) and component_id for each row of ``docs``.

        component_id is the smallest ID in the row's connected component, or null if all are null.
        """
        hashed_df = self._fingerprints(docs, col(id_col).alias("id"), text_col)
        groups_df = self._with_roots(
            hashed_df.groupBy("fingerprint").agg(F.min("id").alias("id"))
        )
        min_ids_df = groups_df.groupBy("root").agg(F.min("id").alias("component_id"))
        components_df = join_lookups(groups_df, Lookup.of(min_ids_df, ["root"])).select(
            "fingerprint", "component_id"
        )
        marked_df = join_lookups(hashed_df, Lookup.of(components_df, ["fingerprint"]))
        return marked_df.select(col("id").alias(id_col), "fingerprint", "component_id")

    def drop(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Deduplicate ``docs``, keeping exactly one row with the smallest ID per component.

        All columns are preserved. Documents without a near duplicate are not shuffled.
        """
        key = md5(null_to_empty(text_col))
        key_hash = xxhash64("key")
        hashed_df = self._fingerprints(docs, key.alias("key"), text_col)
        counts_df = self._with_roots(hashed_df.groupBy("fingerprint", "key").count())
        dup_roots_df = (
            counts_df.groupBy("root")
            .agg(F.sum("count").alias("rows"))
            .filter(col("rows") > 1)
        )
        dup_keys_df = join_lookups(
            counts_df.select("key", "root"),
            Lookup.of(dup_roots_df, ["root"]),
            how="semi",
        )
        roots = Lookup.of(dup_keys_df, ["key"])
        keyed_df = wrap_rows(docs, key=key, rank=dedup_sort_key(id_col, text_col))
        candidates_df, unique_df = BloomFilter.of(roots.table, key_hash).split(
            keyed_df, key_hash
        )
        component_key = coalesce(col("root").cast("string"), "key")
        rekeyed_df = join_lookups(keep_first_per_key(candidates_df), roots).withColumn(
            "key", component_key
        )
        return unwrap_rows(unique_df.unionByName(keep_first_per_key(rekeyed_df)))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return near-duplicate edges between distinct fingerprints.

        The edges yield the same connected components as the full set of pairs within the radius.
        """
        masks = build_bucket_masks(fingerprints.count(), self.radius, self.zone_size)
        buckets = (
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
        )
        bucketed_df = fingerprints.select(
            "fingerprint",
            explode(array(*buckets)).alias("zone"),
            bit_count("fingerprint").alias("ones"),
        )
        n_tiles = ceil(count("*") / self.tile_size).alias("parts")
        tile_counts = Lookup.of(
            bucketed_df.groupBy("zone", "ones").agg(n_tiles), ["zone", "ones"]
        )
        tile_key = _tile("ones", pmod(xxhash64("fingerprint"), "parts")).alias("tile")
        tile_fingerprints = collect_list("fingerprint").alias("content")
        tiles_df = (
            join_lookups(bucketed_df, tile_counts)
            .groupBy(tile_key)
            .agg(tile_fingerprints)
        )
        join_key = explode(array_distinct(array("left", "right")))
        candidates_df = _candidate_tile_pairs(
            tile_counts.table, self.radius
        ).withColumn("tile", join_key)
        joined_df = candidates_df.join(tiles_df, "tile")
        shuffled_df = joined_df.repartition(
            get_shuffle_partitions(joined_df.sparkSession), "left", "right"
        )
        pairs_df = shuffled_df.groupBy("left", "right").agg(
            collect_list("content").alias("tiles")
        )
        radius = self.radius

        def compare_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair in (pair for batch in batches for pair in batch["tiles"]):
                left = pair[0].values.to_numpy()
                right = pair[-1].values.to_numpy()
                if len(
                    edges := star_edges(*_find_pairs_within_radius(left, right, radius))
                ):
                    yield edges

        return pairs_df.select("tiles").mapInArrow(compare_tiles, EDGE_SCHEMA)

    def _fingerprints(
        self, docs: DataFrame, id_expr: Column, text_col: str
    ) -> DataFrame:
        shingle_words = self.shingle_words

        def hash_texts(texts: Sequence[bytes]) -> list[list[int]]:
            return [[fingerprint(text, shingle_words) for text in texts]]

        return checkpoint(
            map_texts(docs, hash_texts, "fingerprint long", [id_expr], text_col)
        )

    def _with_roots(self, df: DataFrame) -> DataFrame:
        """Add a root column with the smallest fingerprint in each row's connected component."""
        df = checkpoint(df)
        edges_df = self.links(checkpoint(df.select("fingerprint").distinct()))
        roots_df = connected_components(edges_df).toDF("fingerprint", "root")
        joined_df = join_lookups(df, Lookup.of(roots_df, ["fingerprint"]))
        return checkpoint(joined_df.withColumn("root", coalesce("root", "fingerprint")))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed long by bitwise majority vote over XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def build_bucket_masks(n_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Build bit masks such that every pair within ``radius`` shares at least one bucket.

    Buckets target about ``bucket_size`` fingerprints. With the bits split into radius + k blocks,
    matching fingerprints are equal in at least k blocks. A single zero mask puts everything in one
    bucket, which is best when multiple masks would add more comparisons than they save.
    """
    n_bits = (n_fingerprints // bucket_size).bit_length()
    candidates = [[0]]
    for k in range(1, _MAX_AGREEING_BLOCKS + 1):
        blocks = [range(start, 63, radius + k) for start in range(radius + k)]
        bit_positions = (
            sorted(itertools.chain(*c)) for c in itertools.combinations(blocks, k)
        )
        candidates.append(
            [sum(1 << bit for bit in bits[:n_bits]) for bits in bit_positions]
        )
    return min(
        candidates, key=lambda masks: sum(0.5 ** mask.bit_count() for mask in masks)
    )


def _tile(popcount_col: str, tile_index: Column) -> Column:
    return struct("zone", col(popcount_col).alias("ones"), tile_index.alias("part"))


def _candidate_tile_pairs(tile_counts: DataFrame, radius: int) -> DataFrame:
    """Return unique same-bucket tile pairs whose popcounts differ by at most ``radius``."""
    popcount = explode(sequence("ones", col("ones") + radius))
    right_df = tile_counts.toDF("zone", "other_ones", "other_parts")
    pairs_df = tile_counts.withColumn("other_ones", popcount).join(
        right_df, ["zone", "other_ones"]
    )
    for name in ("part", "other_part"):
        pairs_df = pairs_df.withColumn(
            name, explode(sequence(lit(0), col(f"{name}s") - 1))
        )
    left = _tile("ones", col("part"))
    right = _tile("other_ones", col("other_part"))
    return pairs_df.filter(left <= right).select(
        left.alias("left"), right.alias("right")
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs within the Hamming radius, comparing tiles in batches that fit the CPU cache."""
    batch_size = max(1, _CELLS_PER_BATCH // len(right))
    flat_indices = []
    for start in range(0, len(left), batch_size):
        xor = (left[start : start + batch_size, None] ^ right).view(np.uint64)
        flat_indices.append(
            start * len(right) + np.flatnonzero(np.bitwise_count(xor) <= radius)
        )
    left_indices, right_indices = np.divmod(np.concatenate(flat_indices), len(right))
    return left[left_indices], right[right_indices]
