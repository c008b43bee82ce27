"""Test MinHash sketches, banded alignment and near-duplicate clustering against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airloom.llm import near_duplicates
from airloom.llm.alignment import count_banded_matches
from airloom.llm.candidates import CandidateTiles, explode_shared_buckets
from airloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from airloom.llm.order_minhash import OrderMinHash
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    generate_words,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def count_reference_matches(left, right) -> int:
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(prev_row[j] + 1 if a == b else max(row[-1], prev_row[j + 1]))
    return row[-1]


def compute_reference_clusters(texts: list[str]) -> list[int]:
    word_lists = [text.lower().split() for text in texts]
    shingles = [
        list(zip(*(words[shift:] for shift in range(5)))) or [tuple(words)]
        for words in word_lists
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if (
            labels[i] != labels[j]
            and set(a) & set(b)
            and 9 * count_reference_matches(a, b) >= 4 * (len(a) + len(b))
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return words


def count_shared_buckets(*texts: str) -> int:
    minhash = OrderMinHash()
    return len(np.intersect1d(*map(minhash.buckets, minhash.shingles(pa.array(texts)))))


@settings(deadline=None, max_examples=500)
@given(st.text("abc", max_size=25), st.text("abc", max_size=25), st.integers(0, 25))
def test_banded_alignment_is_exact_when_threshold_is_met(left, right, min_matches):
    optimal = count_reference_matches(left, right)
    actual = count_banded_matches(left, right, min_matches)
    assert actual == optimal if optimal >= min_matches else actual <= optimal


def test_sketches_are_sensitive_to_order_and_repetition():
    passages = [generate_text(seed, 200) for seed in range(8)]
    assert count_shared_buckets(" ".join(passages), "\n".join(passages).upper()) == 32
    assert count_shared_buckets(" ".join(passages), " ".join(reversed(passages))) == 0
    assert count_shared_buckets(f"{passages[0]} " * 2, f"{passages[0]} " * 10) == 0


@pytest.mark.parametrize("n_shingles", [5, 10, 20, 100])
def test_pairs_at_similarity_threshold_share_a_bucket(n_shingles):
    pairs = [
        (
            generate_text(seed, n_shingles + 4),
            generate_text(seed, n_shingles * 4 // 5 + 4),
        )
        for seed in range(300)
    ]
    assert sum(count_shared_buckets(*pair) > 0 for pair in pairs) >= 298


@pytest.mark.parametrize("block_shingles", [1 << 19, 2000])
def test_clusters_match_brute_force_for_any_block_size(spark, block_shingles):
    rng = random.Random(1)
    word_lists = [
        apply_random_edits(generate_words(0, 60), rng.randrange(4), rng)
        for _ in range(60)
    ]
    word_lists += [
        apply_random_edits(generate_words(seed % 20 + 1, 50), rng.randrange(3), rng)
        for seed in range(50)
    ]
    word_lists += [
        generate_words(50, 40) + generate_words(seed, rng.randrange(12))
        for seed in range(100, 130)
    ]
    word_lists += [
        generate_words(51, 100)[start : start + 50] for start in range(0, 50, 4)
    ]
    texts = [" ".join(words) for words in word_lists]
    expected = compute_reference_clusters(texts)
    assert 40 < len(set(expected)) < 120
    clusters = near_duplicate_classes(
        make_documents_df(spark, texts), block_shingles=block_shingles
    )
    assert_same_rows(
        clusters,
        [
            (doc_id, label, expected.count(label))
            for doc_id, label in enumerate(expected)
        ],
    )


def test_edge_case_rows_are_clustered_and_deduplicated_by_text(spark):
    long = generate_text(1, 150_000)
    short = generate_text(2, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two words more"),
    ]
    rows += [
        (7, long),
        (8, f"{long} end"),
        (9, short),
        (9, short),
        (None, short),
        (9, "else"),
        (None, "alone"),
    ]
    documents = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, rows), "address", "row", "place", "node", "class_id"
    )
    cluster_ids = [1, 1, 1, 4, 4, 6, 7, 7, 9, 9, 9, 9, None]
    sizes = [3, 3, 3, 2, 2, 1, 2, 2, 3, 3, 3, 1, 1]
    assert_same_rows(
        near_duplicate_classes(documents),
        list(zip([row[0] for row in rows], cluster_ids, sizes)),
    )
    assert_same_rows(
        drop_near_duplicates(documents),
        [rows[i] + ("other",) * 5 for i in (0, 3, 5, 6, 8, 11, 12)],
    )


def test_texts_that_only_share_a_passage_are_never_compared(spark, monkeypatch):
    def fail_if_called(*args):
        raise AssertionError("a tile was made")

    monkeypatch.setattr(near_duplicates, "_spanning_links", fail_if_called)
    texts = [
        f"{generate_text(0, 80)} {generate_text(seed, 25)}" for seed in range(1, 500)
    ]
    assert sum(count_shared_buckets(texts[0], other) > 0 for other in texts[1:21]) > 10
    assert near_duplicate_classes(make_documents_df(spark, texts)).where(
        "class_size = 1"
    ).count() == len(texts)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_df(spark, TEXT_SCHEMA, [])).isEmpty()


def test_each_candidate_pair_appears_in_exactly_one_tile(spark):
    rng = random.Random(2)
    buckets = [
        [*rng.sample(range(1, 300), 2), *[0] * (node % 3 == 0)] for node in range(150)
    ]
    nodes = make_df(
        spark,
        "node long, weight int, buckets array<long>",
        [(n, 1, ids) for n, ids in enumerate(buckets)],
    )
    tiles = (
        CandidateTiles(explode_shared_buckets(nodes), 8)
        .tiles(nodes.limit(0))
        .toPandas()
    )
    joined = tiles.merge(tiles, on="tile").query(
        "node_x < node_y and side_x + side_y == 0"
    )
    pairs = list(zip(joined.node_x, joined.node_y))
    assert len(pairs) == len(set(pairs)) and tiles.tile.value_counts().max() < 40
    assert set(pairs) >= {
        (a, b)
        for a, b in combinations(range(150), 2)
        if set(buckets[a]) & set(buckets[b])
    }


def test_hot_bucket_resolved_by_its_hub_scales_linearly(spark):
    nodes = spark.range(20_000).selectExpr(
        "id AS node", "1 AS weight", "array(1, 2) AS buckets"
    )
    candidates = CandidateTiles(explode_shared_buckets(nodes), 100)
    assert candidates.hub_tiles().count() == 19_999 + 200
    assert candidates.tiles(nodes).isEmpty()
