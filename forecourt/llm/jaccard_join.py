"""Near-duplicate grouping using an exact Jaccard self-join on word shingles.

1. Count PartEnum signatures over the corpus. Each document keeps the rarest signatures it needs
   and joins the cluster of each one's leader, the first document with that signature. Most
   documents join no cluster.
2. Split clusters into bounded-size tiles and compute all overlaps within a tile with a matrix
   product. Each task emits only a spanning forest of the similarity edges.
3. In multi-tile clusters, compare the documents outside the largest component with every other
   tile. No edge between components is missed, and the number of comparisons stays linear rather
   than quadratic in the number of duplicates.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.arrays import parent_indices
from forecourt.llm.bitmaps import build_bitmap, filter_by_bitmap
from forecourt.llm.partenum import Signatures, shingle_sets
from forecourt.llm.shards import Shard, ShardedCorpus, lookup_key_counts
from forecourt.llm.tables import find_hot_keys, salted_join, store
from forecourt.operators.components import connected_components
from forecourt.session import materialize

# Minimum document weight in shingles, which also bounds the number of rows per tile.
_MIN_WEIGHT = 256
_COLUMNS_PER_PRODUCT = 2048


def _build_sets_with_signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `leaders` and `shingles` (null if no leaders) per `row`."""

    def signature_keys(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        signatures = Signatures.of(
            *shingle_sets(shard.texts, width), shard.has_id, percent
        )
        return shard.routing.keys(signatures.hashes), shard.rows()[signatures.owners()]

    def choose_leaders(shard: Shard, key_counts: pa.Table) -> list:
        shingles, offsets = shingle_sets(shard.texts, width)
        signatures = Signatures.of(shingles, offsets, shard.has_id, percent)
        keys = shard.routing.keys(signatures.hashes)
        counts, first_rows = lookup_key_counts(key_counts, keys)
        selected = signatures.rarest(keys, counts)
        doc_indices = signatures.owners()[selected]
        order = np.argsort(doc_indices, kind="stable")
        leader_offsets = np.searchsorted(doc_indices[order], np.arange(len(offsets)))
        leader_rows = first_rows[selected[order]].tolist()
        leaders = [
            sorted(set(leader_rows[start:stop]))
            for start, stop in pairwise(leader_offsets)
        ]
        packed_sets = [
            shingles[start:stop].tobytes() if doc_leaders else None
            for doc_leaders, (start, stop) in zip(leaders, pairwise(offsets))
        ]
        return [shard.rows(), shard.id_column(), np.diff(offsets), leaders, packed_sets]

    corpus = ShardedCorpus(docs)
    ddl = "row bigint, doc_id bigint, n_shingles bigint, leaders array<bigint>, shingles binary"
    return store(
        corpus.receive(corpus.tally(signature_keys), choose_leaders, ddl),
        "shingle-sets",
    )


def _join_by_key(key: str, df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join `df` to `lookup`, salting hot keys.

    `lookup` has one row per key, and its `rows` column counts the matching rows in `df`.
    """
    lookup = materialize(lookup)
    return salted_join(
        df, lookup.drop("rows"), [key], find_hot_keys(lookup, key, "rows")
    )


def _cluster_members(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each `row` of every multi-row `cluster`, with its `weight` and the cluster's `tiles`.

    A large group of near-duplicates has many leaders. Their clusters are merged under each leader's
    own first leader, to avoid verifying a document once per leader.
    """
    with_leaders = sets.filter(size("leaders") > 0)
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    assignments = with_leaders.select(
        "row", "doc_id", weight, explode("leaders").alias("leader")
    )
    leader_refs = assignments.select(
        "leader", col("leader").alias("cluster"), lit(1).alias("rows")
    )
    leader_clusters = (
        leader_refs.union(with_leaders.select("row", array_min("leaders"), lit(0)))
        .groupBy("leader")
        .agg(F.min("cluster").alias("cluster"), F.sum("rows").alias("rows"))
    )
    members = materialize(
        _join_by_key("leader", assignments, leader_clusters).drop("leader").distinct()
    )
    num_tiles = ceil(F.sum("weight") / tile_shingles).alias("tiles")
    clusters = members.groupBy("cluster").agg(count("*").alias("rows"), num_tiles)
    return materialize(
        _join_by_key("cluster", members, clusters.filter(col("rows") > 1))
    )


def _similarity_mask(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets that meet the Jaccard threshold."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, columns, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[columns] > 1
    rows = parent_indices(sizes)[is_shared]
    columns = np.cumsum(doc_freqs > 1)[columns[is_shared]] - 1
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence = np.zeros(
            (len(sets), columns[in_chunk].max() - start + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    overlaps *= 100 + percent
    overlaps -= percent * sizes
    return overlaps >= percent * sizes[:, None]


def _spanning_forest_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest of a symmetric adjacency matrix."""
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    while unvisited.any():
        queue = [unvisited.argmax()]
        unvisited[queue] = False
        for node in queue:
            for neighbour in np.flatnonzero(adjacency[node] & unvisited):
                unvisited[neighbour] = False
                queue.append(neighbour)
                yield node, neighbour


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges `a`, `b` connecting similar rows that share a `cluster` and a `places` entry."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            ids, shingles = zip(
                *((row[3], np.frombuffer(row[4], np.uint64)) for row in group)
            )
            yield from (
                (ids[a], ids[b])
                for a, b in _spanning_forest_edges(_similarity_mask(shingles, percent))
            )

    def emit_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(find_edges(batches), 10_000):
            yield pa.record_batch(list(np.array(edges).T), ["a", "b"])

    candidate_sets = filter_by_bitmap(
        sets, xxhash64("row"), build_bitmap(candidates, xxhash64("row"))
    )
    return materialize(
        candidates.join(candidate_sets.select("row", "shingles"), "row")
        .select("cluster", inline("places").alias("x", "y"), "doc_id", "shingles")
        .repartition("cluster", "x", "y")
        .sortWithinPartitions("cluster", "x", "y")
        .mapInArrow(emit_edge_batches, "a bigint, b bigint")
    )


def _tile_id(num_tiles: Column | str, seed: Column) -> Column:
    return pmod(xxhash64("row", seed), num_tiles)


def _within_tile_candidates(members: DataFrame) -> DataFrame:
    """Assign rows to tiles for within-tile comparison.

    Multi-tile clusters are hashed with two seeds, which connects a dense group across its tiles.
    """
    seeds = sequence(lit(1), least(lit(2), "tiles"))
    tile_keys = transform(seeds, lambda seed: struct(seed, _tile_id("tiles", seed)))
    return members.withColumn("places", tile_keys)


def _cross_tile_candidates(
    members: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Pair all tiles of a cluster, unless both are in its largest component (the core)."""
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    component_sizes = labelled.groupBy("cluster", "component").agg(
        F.sum("weight").alias("weight"), count("*").alias("rows")
    )
    cluster_stats = component_sizes.groupBy("cluster").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        ceil(F.max("weight") / tile_shingles).alias("core_tiles"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("loose_tiles"),
        F.sum("rows").alias("rows"),
    )
    in_core = col("component") == col("core")
    non_core_tiles = col("loose_tiles")
    seed = lit(0)
    tile = when(in_core, non_core_tiles + _tile_id("core_tiles", seed)).otherwise(
        _tile_id(non_core_tiles, seed)
    )
    paired_tiles = sequence(
        lit(0),
        when(in_core, non_core_tiles).otherwise(non_core_tiles + col("core_tiles")) - 1,
    )
    tile_pairs = transform(
        array_remove(paired_tiles, col("tile")),
        lambda other: struct(least("tile", other), greatest("tile", other)),
    )
    unresolved = _join_by_key(
        "cluster", labelled, cluster_stats.filter(non_core_tiles > 0)
    )
    return unresolved.withColumn("tile", tile).withColumn("places", tile_pairs)


def group_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80, tile_shingles: int = 1 << 18
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent`. Words are split on ASCII whitespace, and A to Z are lowercased. Shingles are
    compared by 64-bit hash. `tile_shingles` bounds per-task memory and does not affect the
    result.

    A text without words matches nothing. Rows with the same id share a component. A row with a
    null id matches nothing and has a null `component_id`.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    sets = _build_sets_with_signatures(docs, width, percent)
    members = _cluster_members(sets, tile_shingles)
    components = connected_components(
        _verify_candidates(_within_tile_candidates(members), sets, percent)
    )
    if not (multi_tile_members := members.filter(col("tiles") > 1)).isEmpty():
        cross_tile_edges = _verify_candidates(
            _cross_tile_candidates(multi_tile_members, components, tile_shingles),
            sets,
            percent,
        )
        components = connected_components(cross_tile_edges.union(components))

    doc_components = components.toDF("doc_id", "component")
    min_doc_id = F.min("doc_id").alias("component_id")
    component_ids = doc_components.groupBy("component").agg(
        min_doc_id, count("*").alias("rows")
    )
    return sets.join(
        _join_by_key("component", doc_components, component_ids), "doc_id", "left"
    ).select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )
