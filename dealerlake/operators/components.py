"""Connected components, for grouping records that are transitively linked by shared values.

The graph is contracted iteratively, following Boegeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020). Each node merges into its lowest-ranked candidate, using a new
pseudo-random ranking per iteration. Each iteration removes a constant fraction of the nodes, so
even a long chain needs only O(log n) iterations. This implementation extends the candidates from
direct neighbours to all nodes reachable within a chunk of edges.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from dealerlake.storage.scratch import materialize

# Approximate number of edges each task buffers in memory.
CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Label each ``node`` of a graph with its ``component``, identified by a representative node.

    ``edges`` has two columns of the same type. Self-loops and null endpoints are ignored.
    """
    edges = _materialize_edges(edges.toDF("a", "b"))
    merges = []
    for seed in count():
        merges.append(
            materialize(_find_merge_targets(edges, seed, chunk_size), "merges")
        )
        edges = _materialize_edges(
            _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        )
        if edges.isEmpty():
            break

    labels = merges.pop()
    while merges:
        labels = materialize(_relabel(merges.pop(), "component", labels), "labels")
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component."""
    df = df.withColumn("component", col(node_col))
    return _relabel(df, "component", connected_components(edges))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(
        edges.where(col("a") != col("b")).select(*endpoints).distinct(), "edges"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    labelled = df.join(labels.toDF(column, "_label"), column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _find_merge_targets(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Find the lowest-ranked node reachable from each node within any single chunk of edges.

    The helpers are nested so Spark serialises them by value and executors don't need this library.
    """

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield pa.Table.from_batches(buffer)
                    buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    def find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
        """Return the lowest node in each node's component via union-find with path compression."""
        parent = np.arange(num_nodes)
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return parent

    def find_chunk_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            encoded = pa.concat_arrays(
                chunk["a"].chunks + chunk["b"].chunks
            ).dictionary_encode()
            codes = encoded.indices.to_numpy()
            ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
            ranks[codes] = np.concatenate([chunk["rank_a"], chunk["rank_b"]])
            rank_order = np.argsort(ranks)
            nodes = encoded.dictionary.take(rank_order)
            root_indices = find_roots(
                np.argsort(rank_order)[codes].reshape(2, -1), len(nodes)
            )
            yield pa.record_batch({"node": nodes, "root": nodes.take(root_indices)})

    def hash_rank(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    ranked = edges.withColumns({"rank_a": hash_rank("a"), "rank_b": hash_rank("b")})
    node_type = edges.schema["a"].dataType.simpleString()
    roots = ranked.mapInArrow(find_chunk_roots, f"node {node_type}, root {node_type}")
    min_rank_root = F.min(struct(hash_rank("root"), "root"))["root"]
    return roots.groupBy("node").agg(min_rank_root.alias("component"))
