"""Test the Bloom filter split, which allows false positives but never false negatives."""

import pytest

from airloom.llm.sieve import split_by_bloom_filter


@pytest.mark.parametrize(
    "max_words, most_doubtful", [(1000, 1300), (50, 6000), (1, 20_000)]
)
def test_split_preserves_rows_and_has_no_false_negatives(
    spark, max_words, most_doubtful
):
    splits = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 20), ["id"], max_words
    )
    candidate_ids, unmatched_ids = (
        [row_id for (row_id,) in df.collect()] for df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert (
        all(row_id % 20 for row_id in unmatched_ids)
        and len(candidate_ids) <= most_doubtful
    )
