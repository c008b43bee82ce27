"""Test document chunking against the tokenizer's output, and bin packing against its lower bound."""

import math
import random
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airloom.llm.bin_search import best_fit_decreasing, improve_packing
from airloom.llm.packing import assemble_sequences, tokenize_and_split, pack_sequences
from airloom.llm.tables import tokenizer_file
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "bins, fills",
    [
        pytest.param([[6], [4]], [10], id="move"),
        pytest.param([[5, 4], [5, 3]], [7, 10], id="one for one"),
        pytest.param([[5, 2, 2], [5, 3]], [7, 10], id="two for one"),
        pytest.param([[4, 4], [3, 3, 3], [3]], [10, 10], id="a swap and then a move"),
    ],
)
def test_moves_and_swaps_consolidate_bins(bins, fills):
    assert sorted(map(sum, improve_packing(bins, 10, 20))) == fills


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_local_search_preserves_items_and_never_lowers_squared_fill(lengths):
    initial_bins = best_fit_decreasing(lengths, 50)
    bins = improve_packing(initial_bins, 50, 20)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(items) <= 50 for items in bins
    )
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def test_local_search_removes_most_excess_bins_left_by_best_fit():
    rng = random.Random(1)
    lengths = [rng.randint(800, 1700) for _ in range(3000)]
    initial_bins = best_fit_decreasing(lengths, 4096)
    lower_bound = math.ceil(sum(lengths) / 4096)
    assert (
        len(improve_packing(initial_bins, 4096, 20)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_sharded_packing_is_contiguous_and_near_optimal(spark):
    rng = random.Random(2)
    lengths = [min(int(rng.lognormvariate(4, 1)) + 1, 512) for _ in range(6000)] + [
        None,
        0,
        513,
    ]
    df = with_conflicting_columns(
        make_df(spark, "length long", [(n,) for n in lengths]),
        "item",
        "row",
        "shard",
        "offset",
    )
    packed = pack_sequences(df, 512, shard_size=500).toPandas()
    assigned = packed.dropna().sort_values(["sequence_id", "offset"])
    ends = assigned.groupby("sequence_id").length.cumsum()
    assert len(packed) == len(lengths) and sorted(assigned.length) == sorted(
        lengths[:-3]
    )
    assert (
        (assigned.offset + assigned.length == ends).all()
        and ends.max() == 512
        and set(packed["item"]) == {"other"}
    )
    assert assigned.sequence_id.nunique() <= math.ceil(sum(lengths[:-3]) / 512) + 1


def test_documents_round_trip_through_packed_sequences(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(1, 30_000),
        *(generate_text(seed, seed) for seed in range(30)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )

    packed = pack_sequences(
        tokenize_and_split(
            with_conflicting_columns(
                make_df(spark, TEXT_SCHEMA, rows), "ids", "length"
            ),
            path,
            1,
            64,
        ),
        64,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    actual = Counter()
    for chunk in packed.collect():
        sequence = sequences[chunk.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
        actual[
            sequence.doc_ids[sequence.offsets.index(chunk.offset)],
            chunk.piece,
            chunk.start,
            *ids,
        ] += 1
    assert actual == expected
    assert pack_sequences(
        tokenize_and_split(make_df(spark, TEXT_SCHEMA, []), path, 1)
    ).isEmpty()
