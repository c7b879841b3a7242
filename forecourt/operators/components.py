"""Connected components of a large graph, by randomized contraction.

Each iteration maps every node to a representative among the nodes it is known to be connected to,
then relabels the edges to link representatives. Representatives are chosen by a hash reseeded per
iteration, so each iteration is expected to remove at least a quarter of the nodes regardless of
topology: the iteration count is logarithmic in path length. Fully contracted components drop out,
and the edge count never increases. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from forecourt.operators.joins import lookup
from forecourt.session import materialize

EDGES_PER_TASK = 1_000_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(F.col("a") < F.col("b")).distinct())


def _select_representatives(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Map each node to its `leader`, the lowest-hash node connected to it within any partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (partition := list(batches)):
            return
        a, b, hash_a, hash_b = (
            col.to_numpy() for col in pa.Table.from_batches(partition).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hashes = np.r_[hash_a, hash_b][first_idx]
        by_hash = np.argsort(hashes, kind="stable")
        nodes = nodes[by_hash]
        hashes = hashes[by_hash]
        endpoints = np.argsort(by_hash)[endpoints]
        parent = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch(
            [nodes, nodes[parent], hashes[parent]], ["node", "leader", "hash"]
        )

    # Range partitioning on both endpoints colocates a node's edges but splits high-degree nodes.
    return (
        edges.repartitionByRange(num_partitions, "a", "b")
        .select("a", "b", xxhash64("a", lit(seed)), xxhash64("b", lit(seed)))
        .mapInArrow(find_local_components, "node bigint, leader bigint, hash bigint")
        .groupBy("node")
        .agg(min_by("leader", "hash").alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    mapping = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = lookup(df, mapping, [column])
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each `node` linked to another; `edges` has bigints `a` and `b`.

    A component is identified by one of its nodes. No task holds much more than `edges_per_task`
    edges, regardless of component size. The first iteration uses all cores, and later iterations
    use the fewest partitions that this limit allows.
    """
    mappings = []
    edges = _normalize_edges(edges)
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    while num_edges := edges.count():
        num_partitions = max(
            math.ceil(num_edges / edges_per_task), 1 if mappings else num_cores
        )
        mappings.append(
            materialize(
                _select_representatives(edges, num_partitions, seed=len(mappings))
            )
        )
        if num_partitions == 1:
            break
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    components = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, "leader", components))
    return components.toDF("node", "component")
