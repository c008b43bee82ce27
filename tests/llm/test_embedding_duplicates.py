"""Test the E8 lattice against its definition, and duplicate links against brute-force cosine similarity."""

import math
from itertools import product

import numpy as np
import pytest

from airloom.llm.embedding_duplicates import embedding_components
from airloom.llm.lattice import (
    LatticeHash,
    nearest_lattice_points,
    nearest_root_vectors,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
STEPS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_quantization_finds_nearest_lattice_point_and_root_vector():
    points = np.random.default_rng(1).normal(0, 3, (5000, 8))
    quantized = nearest_lattice_points(points)
    residuals = points - quantized
    assert (
        len(STEPS) == 240
        and (quantized.sum(1) % 2 == 0).all()
        and (np.ptp(quantized % 1, axis=1) == 0).all()
    )
    assert (residuals @ STEPS.T <= 1).all()
    assert (
        nearest_root_vectors(residuals) == STEPS[(residuals @ STEPS.T).argmax(1)]
    ).all()


@pytest.mark.parametrize("n_vectors", [1000, 100_000, 10_000_000])
def test_pairs_at_threshold_share_a_bucket_and_unrelated_pairs_rarely_collide(
    n_vectors,
):
    anchors, unrelated = map(units, np.random.default_rng(2).normal(size=(2, 500, 64)))
    similar = 0.95 * anchors + math.sqrt(1 - 0.95**2) * units(
        unrelated - anchors * (anchors * unrelated).sum(1, keepdims=True)
    )
    anchor_buckets, similar_buckets, unrelated_buckets = map(
        LatticeHash.tuned(n_vectors, 0.95, 0.995).buckets, (anchors, similar, unrelated)
    )
    assert (
        np.mean(
            [bool(set(a) & set(b)) for a, b in zip(anchor_buckets, similar_buckets)]
        )
        >= 0.98
    )
    assert np.isin(anchor_buckets, unrelated_buckets).sum() / 500**2 * n_vectors < 30


@pytest.mark.parametrize("block_vectors", [1024, 30])
def test_links_and_components_match_brute_force_for_any_block_size(
    spark, block_vectors
):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(60, 32))
    cluster = centroids[0] + rng.normal(size=(150, 32)) * rng.uniform(
        0.02, 0.35, (150, 1)
    )
    pairs = np.repeat(centroids[3:], 2, axis=0) + rng.normal(0, 0.2, (114, 32))
    chain = [
        math.cos(angle) * centroids[1] + math.sin(angle) * centroids[2]
        for angle in np.arange(0, 2, 0.2)
    ]
    vectors = rng.permutation(
        np.concatenate([cluster, cluster[:20], 3 * cluster[:5], pairs, chain])
    )
    reachability = adjacency = units(vectors) @ units(vectors).T >= 0.95
    for _ in range(6):
        reachability = reachability @ reachability
    expected = [
        (n, adjacency[n].sum() - 1, component.argmax(), bool(component.argmax() == n))
        for n, component in enumerate(reachability)
    ]
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors)))
    assert_same_rows(
        embedding_components(vectors_df, recall=0.99999, block_vectors=block_vectors),
        expected,
    )


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.1]),
        (22, [1.0] * 3),
    ]
    result = embedding_components(
        with_conflicting_columns(
            make_df(spark, VECTOR_SCHEMA, [*enumerate(invalid_vectors), *rows]),
            "vector",
            "kept",
        )
    )
    expected_linked = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(
        result, [(n, 0, n, True) for n in [*range(12), 22]] + expected_linked
    )
