"""Distributed connected components for graphs of any size.

Each iteration applies the large-star and small-star operations of Kiveris et al. (2014). The
small-star step is extended to contract all edges in a partition, so few iterations are needed.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from rehabtally.operators.lookup import Lookup, join_lookups
from rehabtally.session import checkpoint, checkpoint_state

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component.

    ``edges_df`` has two long columns, in either order. Nulls, self-loops and duplicate edges are
    ignored.
    """
    endpoints = greatest(*edges_df.columns).alias("node"), least(
        *edges_df.columns
    ).alias("root")
    edges_df = checkpoint(
        edges_df.select(*endpoints).filter(col("node") != col("root"))
    )
    n_edges = edges_df.count()
    while n_edges:
        partitioned_df = edges_df.repartition(
            math.ceil(n_edges / edges_per_task), "node"
        )
        stars_df = checkpoint(partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        min_roots_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        parent_lookup = Lookup.of(min_roots_df, ["root"])
        joined_df = checkpoint_state(join_lookups(stars_df, parent_lookup))
        [(n_edges, n_updated)] = joined_df.agg(count("*"), count("above")).collect()
        if not n_updated and n_edges == parent_lookup.size.rows:
            return stars_df
        edges_df = joined_df.select("node", coalesce("above", "root").alias("root"))
    return edges_df


def star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        yield star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        )
