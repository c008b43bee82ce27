"""Cluster near-duplicate documents, using Order MinHash to find candidates and banded alignment to verify them.

The *similarity* of two texts is the fraction of matches in the best alignment of their word shingles:
``matches / (shingles of both - matches)``. If order is preserved, this equals the Jaccard similarity of the
shingles, and each moved passage lowers it. A cluster (class) is a connected component of the similarity graph.

Exact duplicates are removed first, and only sketches are shuffled to find candidates. Texts that share only
boilerplate would inflate its buckets, so they are filtered out based on their unique shingles. Candidate pairs exist
only within a task, which aligns two texts only if they are not yet connected and share enough shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from airloom.llm.alignment import count_banded_matches
from airloom.llm.batches import (
    map_arrow_column,
    lengths_to_offsets,
    slice_batches,
    segment_sums,
)
from airloom.llm.candidates import CandidateTiles, explode_shared_buckets
from airloom.llm.columns import content_hash, sanitize_text
from airloom.llm.order_minhash import OrderMinHash, rehash_repeated_shingles
from airloom.llm.sieve import split_by_bloom_filter
from airloom.operators.components import connected_components
from airloom.operators.keys import lookup_join
from airloom.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.8
BLOCK_SHINGLES = 1 << 19
# Minimum weight of a text in shingles, which limits the number of texts per block.
_MIN_WEIGHT = 256
# Prevents floating-point error from rejecting pairs exactly at the threshold.
_EPSILON = 1e-9
_MULTIPLE_SENTINEL = -1


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    sketcher: OrderMinHash = OrderMinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's lowest id (``class_id``) and row count (``class_size``).

    Full texts are compared, ignoring case and differences in whitespace. Texts shorter than one shingle match
    only if their words are identical, so null and empty texts form one cluster. Rows with null or duplicate ids
    are clustered by text like any other row. Other columns are ignored.
    """
    rows, assignments = _cluster_documents(
        documents, threshold, sketcher, block_shingles
    )
    return lookup_join(rows, assignments, ["address"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    sketcher: OrderMinHash = OrderMinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the lowest ``doc_id`` (nulls last) and preserving all columns."""
    _, assignments = _cluster_documents(documents, threshold, sketcher, block_shingles)
    rows = documents.select(
        struct("*").alias("row"), content_hash(sanitize_text()).alias("address")
    )
    duplicate_hashes = materialize(
        assignments.filter(col("class_size") > 1).select("address", "leads")
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        rows, duplicate_hashes, ["address"]
    )
    # Spark also applies this window limit before the shuffle, so each task sends only one row per distinct text.
    row_number = F.row_number().over(
        Window.partitionBy("address").orderBy(col("row.doc_id").asc_nulls_last())
    )
    deduplicated = possible_duplicates.withColumn("place", row_number).filter(
        col("place") == 1
    )
    representatives = deduplicated.join(duplicate_hashes, "address", "left").filter(
        coalesce("leads", lit(True))
    )
    return unique_rows.select("row.*").union(representatives.select("row.*"))


def _cluster_documents(
    documents: DataFrame, threshold: float, sketcher: OrderMinHash, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's content hash (``address``), and each hash's cluster and representative flag (``leads``)."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    hashed = documents.select(
        "doc_id",
        content_hash(sanitize_text()).alias("address"),
        sanitize_text().alias("text"),
    )
    rows = materialize(_compute_sketches(hashed, sketcher))
    distinct_texts = materialize(
        rows.groupBy("address")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "address",
            "doc_id",
            "copies",
            "sketch.*",
        )
    )
    bucket_members = explode_shared_buckets(distinct_texts)

    # The id hash selects one copy of each text. It also salts the join key, spreading the other copies across tasks.
    id_hash = xxhash64("doc_id").alias("copy")
    candidate_keys = materialize(
        distinct_texts.join(bucket_members.select("node").distinct(), "node").select(
            "node", "address", id_hash
        )
    )
    possible_matches, _ = split_by_bloom_filter(
        hashed.select("address", id_hash, "text"), candidate_keys, ["address", "copy"]
    )
    matched = possible_matches.join(candidate_keys, ["address", "copy"])
    candidate_texts = materialize(
        matched.select("node", "text").dropDuplicates(["node"])
    )
    bucket_members = materialize(
        bucket_members.join(
            _find_mostly_unique_texts(candidate_texts, sketcher, threshold),
            "node",
            "left_anti",
        )
    )
    candidates = CandidateTiles(bucket_members, block_shingles)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, sketcher, threshold)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return (
            tiles.join(candidate_texts, "node")
            .groupBy("tile")
            .applyInArrow(find_tile_edges, "node long, other long")
        )

    hub_edges = materialize(find_edges(candidates.hub_tiles()))
    core_nodes = hub_edges.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    roots = connected_components(
        hub_edges.union(find_edges(candidates.tiles(core_nodes)))
    )

    with_roots = distinct_texts.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    representative = F.min(struct(isnull("doc_id"), "doc_id", "address"))
    clusters = with_roots.groupBy("root").agg(
        representative.alias("leader"), F.sum("copies").alias("class_size")
    )
    is_representative = col("address") == col("leader.address")
    assignments = lookup_join(with_roots, clusters, ["root"]).withColumns(
        {"class_id": col("leader.doc_id"), "leads": is_representative}
    )
    return rows, assignments.select("address", "class_id", "class_size", "leads")


def _compute_sketches(documents: DataFrame, sketcher: OrderMinHash) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles = sketcher.shingles(texts)
        weights = pa.array(
            [max(len(hashes), _MIN_WEIGHT) for hashes in shingles], pa.int32()
        )
        buckets = pa.array(map(sketcher.buckets, shingles), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([weights, buckets], ["weight", "buckets"])

    return map_arrow_column(
        documents,
        "text",
        "sketch struct<weight int, buckets array<long>>",
        sketch_batch,
    )


def _find_mostly_unique_texts(
    candidate_texts: DataFrame, sketcher: OrderMinHash, threshold: float
) -> DataFrame:
    """Find texts with too many unique shingles to reach the similarity threshold with any other candidate."""

    def map_shingles_to_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            rehashed = [
                rehash_repeated_shingles(hashes)
                for hashes in sketcher.shingles(batch["text"])
            ]
            sizes = np.array([len(hashes) for hashes in rehashed])
            shingles, first_indices, counts = np.unique(
                np.concatenate(rehashed), return_index=True, return_counts=True
            )
            row_indices = np.repeat(np.arange(len(sizes)), sizes)[first_indices]
            nodes = np.where(
                counts > 1, _MULTIPLE_SENTINEL, batch["node"].to_numpy()[row_indices]
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "node": nodes,
                    "size": sizes[row_indices],
                }
            )

    return (
        candidate_texts.mapInArrow(
            map_shingles_to_nodes, "shingle long, node long, size long"
        )
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("slices"),
            F.min("size").alias("size"),
        )
        .filter((col("node") != _MULTIPLE_SENTINEL) & (col("slices") == 1))
        .groupBy("node", "size")
        .count()
        .filter(1 - col("count") / col("size") < threshold - _EPSILON)
    )


def _spanning_links(
    tile: pa.Table, sketcher: OrderMinHash, threshold: float
) -> pa.Table:
    """Return edges that link the texts in a tile to the lowest node of their connected component."""
    tile = tile.sort_by("node")
    nodes, sides, groups = (tile[name].to_numpy() for name in ("node", "side", "group"))
    shingles = [
        hashes
        for batch in slice_batches(tile.to_batches(), "text")
        for hashes in sketcher.shingles(batch["text"])
    ]
    sizes = np.array([len(hashes) for hashes in shingles])
    overlaps = _ShingleOverlapCounter(shingles)
    # Texts in the same core are already connected, so the first one represents the group.
    _, first_indices, group_indices = np.unique(
        np.where(groups < 0, groups, nodes), return_index=True, return_inverse=True
    )
    component = first_indices[group_indices]
    unvisited = np.ones(len(nodes), bool)
    # Visit texts with the fewest unique shingles first, since they link to the most other texts.
    for current in np.argsort(sizes - overlaps.n_shared, kind="stable"):
        unvisited[current] = False
        min_matches = np.ceil(
            (sizes + sizes[current]) * threshold / (1 + threshold) - _EPSILON
        ).astype(int)
        can_match = (
            np.minimum(overlaps.n_shared, overlaps.n_shared[current]) >= min_matches
        )
        candidates = np.flatnonzero(
            unvisited
            & can_match
            & (sides == -sides[current])
            & (component != component[current])
        )
        overlap_counts = overlaps.between(current, candidates)
        has_min_overlap = overlap_counts >= min_matches[candidates]
        for candidate, n_common in zip(
            candidates[has_min_overlap], overlap_counts[has_min_overlap]
        ):
            low, high = sorted(component[[current, candidate]])
            if low != high and _meets_alignment_threshold(
                shingles[current],
                shingles[candidate],
                int(n_common),
                int(min_matches[candidate]),
            ):
                component[component == high] = low
    linked_indices = first_indices[component[first_indices] != first_indices]
    return pa.table(
        {"node": nodes[linked_indices], "other": nodes[component[linked_indices]]}
    )


def _meets_alignment_threshold(
    first: np.ndarray, second: np.ndarray, n_common: int, min_matches: int
) -> bool:
    """Check whether enough shingles align. Try a narrower band first, since most duplicates preserve shingle order."""
    return any(
        count_banded_matches(first.tolist(), second.tolist(), target) >= min_matches
        for target in (n_common, min_matches)
    )


class _ShingleOverlapCounter:
    """Count the shingles shared between texts regardless of order, giving an upper bound on alignment matches."""

    def __init__(self, shingles: list[np.ndarray]):
        rehashed = [rehash_repeated_shingles(hashes) for hashes in shingles]
        sorted_hashes = np.sort(np.concatenate(rehashed))
        # Index only shingles found in multiple texts, plus the largest hash to keep searchsorted results in bounds.
        shared = np.unique(
            np.append(
                sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]],
                sorted_hashes[-1],
            )
        )
        indices_by_text = (np.searchsorted(shared, hashes) for hashes in rehashed)
        self._shared = [
            indices[shared[indices] == hashes]
            for indices, hashes in zip(indices_by_text, rehashed)
        ]
        self._marks = np.zeros(len(shared), bool)
        self.n_shared = np.array([len(indices) for indices in self._shared])

    def between(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        self._marks[self._shared[text_index]] = True
        hits = self._marks[
            np.concatenate([self._shared[candidate] for candidate in candidates])
        ]
        self._marks[self._shared[text_index]] = False
        return segment_sums(hits, lengths_to_offsets(self.n_shared[candidates]))
