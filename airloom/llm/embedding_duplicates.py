"""Cluster near-duplicate embeddings using lattice LSH, verifying candidates by cosine similarity.

Identical vectors are deduplicated first. Each task verifies a tile of candidates with one matrix multiplication and
returns edge counts and a spanning forest instead of the pairs. Vectors within half the threshold angle of a hub
form a clique, so the edges inside a large, dense cluster are counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    when,
)

from airloom.llm.batches import map_arrow_column
from airloom.llm.candidates import CandidateTiles, explode_shared_buckets
from airloom.llm.lattice import LatticeHash
from airloom.operators.components import connected_components
from airloom.operators.keys import lookup_join
from airloom.session import get_partition_count
from airloom.sources.scratch import materialize

COSINE_THRESHOLD = 0.95


def embedding_components(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = 0.995,
    block_vectors: int = 1024,
) -> DataFrame:
    """Find connected components, linking vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the minimum ID in its component) and ``kept`` (whether the row has that ID). Pairs below the
    threshold are never linked. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability.

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, has no edges. Vectors
    of different dimensions are never linked. Duplicate rows are linked to each other. A row with a null ID can have
    edges but is never marked ``kept``. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    rows = embeddings.select(
        "vec_id",
        when(_is_valid_vector(col("embedding")), col("embedding")).alias("vector"),
    )
    vectors = materialize(
        rows.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("lowest"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    lattice = LatticeHash.tuned(vectors.count(), threshold, recall)
    candidates = CandidateTiles(
        explode_shared_buckets(materialize(_compute_lsh_buckets(vectors, lattice))),
        block_vectors,
    )

    def verify_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
        def count_tile_edges(tile: pa.Table) -> pa.Table:
            return _count_edges(tile, min_cosine)

        by_tile = tiles.join(vectors.drop("lowest"), "node").groupBy("tile")
        return materialize(
            by_tile.applyInArrow(
                count_tile_edges, "node long, anchor long, copies long, n_links long"
            )
        )

    # The epsilon prevents rounding error from linking a pair just below the similarity threshold.
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    cliques = (
        verify_tiles(candidates.hub_tiles(), half_angle_cosine)
        .select("node", "anchor", "copies")
        .distinct()
    )
    clique_sizes = cliques.groupBy("anchor").agg(F.sum("copies").alias("size"))
    clique_edges = lookup_join(cliques, clique_sizes, ["anchor"]).selectExpr(
        "node", "anchor", "size - copies AS n_links"
    )
    edges = clique_edges.union(
        verify_tiles(candidates.tiles(cliques), threshold).drop("copies")
    )

    nodes = (
        vectors.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(edges.select("node", "anchor")), "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .transform(materialize)
    )
    components = nodes.groupBy("root").agg(F.min("lowest").alias("component_id"))
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        rows, lookup_join(nodes, components, ["root"]), ["vector"], "left"
    ).select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _compute_lsh_buckets(vectors: DataFrame, lattice: LatticeHash) -> DataFrame:
    def hash_batch(batch: pa.Array) -> pa.Array:
        buckets = np.empty(
            (len(batch), lattice.tables * (lattice.blocks + 1)), np.int64
        )
        for indices, matrix, norms in _group_by_dimension(batch):
            buckets[indices] = lattice.buckets(matrix / norms[:, None])
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * buckets.shape[1], buckets.ravel()
        )

    # Repartition explicitly because hashing is CPU-intensive relative to the input size.
    repartitioned = vectors.repartition(
        get_partition_count(vectors.sparkSession)
    ).select("node", lit(1).alias("weight"), "vector")
    return map_arrow_column(repartitioned, "vector", "buckets array<long>", hash_batch)


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices, rescaled matrix and row norms."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        # Scaling by a power of two is exact and avoids overflow or underflow when squaring extreme values.
        matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
        yield indices, matrix, np.linalg.norm(matrix, axis=1)


def _count_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the linked row count and tile-local component root for each vector that has edges in the tile."""
    tile = tile.sort_by([("side", "ascending"), ("node", "ascending")])
    nodes, sides, copies = (
        tile[name].to_numpy() for name in ("node", "side", "copies")
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for indices, matrix, norms in _group_by_dimension(tile["vector"].combine_chunks()):
        left = sides[indices] <= 0
        right = sides[indices] >= 0
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        adjacency[np.ix_(indices[left], indices[right])] = cosines >= min_cosine
    adjacency = np.triu(adjacency, 1)
    adjacency |= adjacency.T
    has_edges = adjacency.any(1)
    adjacency = adjacency[np.ix_(has_edges, has_edges)]
    nodes = nodes[has_edges]
    copies = copies[has_edges]
    anchors = nodes[_component_roots(adjacency)]
    return pa.table(
        {
            "node": nodes,
            "anchor": anchors,
            "copies": copies,
            "n_links": adjacency @ copies,
        }
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (roots < 0))
    return roots
