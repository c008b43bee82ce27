"""Compare document scores with a recursive context-tree weighting (CTW) reference and a unigram baseline."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from airloom.llm.lm_scoring import score_documents
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def count_context_bits(text: bytes, depth: int) -> Counter:
    """Count the occurrences of each (byte context, bit prefix, next bit) in a text."""
    padded = b"\xff" * depth + text + b"\xff"
    counts = Counter()
    for ngram, count in Counter(
        padded[i : i + depth + 1] for i in range(len(text) + 1)
    ).items():
        bits = f"{ngram[-1]:08b}"
        counts.update({(ngram[:-1], bits[:i], int(bits[i])): count for i in range(8)})
    return counts


def compute_weighted_log_prob(counts: Counter, depth: int, level: int = 0) -> float:
    """Return the CTW log probability for ``counts``, which is keyed by (context, bit)."""
    zeros, ones = (
        sum(count for (_, bit), count in counts.items() if bit == value)
        for value in (0, 1)
    )
    kt_log_prob = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if level == depth:
        return kt_log_prob
    children = defaultdict(Counter)
    for (context, bit), count in counts.items():
        children[context[-1 - level]][context, bit] = count
    split_log_prob = sum(
        compute_weighted_log_prob(child, depth, level + 1)
        for child in children.values()
    )
    return max(kt_log_prob, split_log_prob) + math.log(
        (1 + math.exp(-abs(kt_log_prob - split_log_prob))) / 2
    )


def compute_reference_scores(rows: list[tuple], depth: int) -> list[tuple]:
    rows = [
        (doc_id, doc_id is not None and doc_id % 3 == 1, (text or "").encode().lower())
        for doc_id, text in rows
    ]
    trees = defaultdict(Counter)
    word_counts = Counter()
    for _, _, text in (row for row in rows if not row[1]):
        word_counts.update([*text.split(), "end"])
        for (context, prefix, bit), count in count_context_bits(text, depth).items():
            trees[prefix][context, bit] += count
    train_log_probs = {
        prefix: compute_weighted_log_prob(tree, depth) for prefix, tree in trees.items()
    }
    expected = []
    for doc_id, held_out, text in rows:
        tokens, total = [*text.split(), "end"], word_counts.total()
        unigram_score = sum(
            math.log10(
                (word_counts[token] + 0.5) / (total + 0.5 * (len(word_counts) + 1))
            )
            for token in tokens
        )
        log_prob = sum(
            count
            * (
                compute_weighted_log_prob(
                    trees[prefix] + Counter([(context, bit)]), depth
                )
                - train_log_probs.get(prefix, 0)
            )
            for (context, prefix, bit), count in count_context_bits(text, depth).items()
        )
        counts = len(tokens), sum(token in word_counts for token in tokens), total
        expected.append(
            (
                doc_id,
                held_out,
                *counts,
                unigram_score,
                log_prob / math.log(10),
                -log_prob / math.log(2) / (len(text) + 1),
            )
        )
    return expected


@pytest.mark.parametrize("depth, head_size", [(0, 1000), (2, 0), (4, 30)])
def test_scores_match_reference_for_any_broadcast_size(spark, depth, head_size):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 12, 8) for seed in range(6)),
        "THE END " * 300,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    documents = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, rows).repartition(2), "held_out", "row", "score"
    )
    assert_same_rows(
        score_documents(documents, col("doc_id") % 3 == 1, depth, head_size),
        compute_reference_scores(rows, depth),
    )


def test_held_out_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    held_out_text = generate_text(2, 300)
    texts = [
        generate_text(1, 400_000),
        held_out_text,
        "".join(random.Random(1).sample(held_out_text, len(held_out_text))),
    ]
    scored = (
        score_documents(make_documents_df(spark, texts), col("doc_id") > 0)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        scored[0].n_tokens == 400_001
        and scored[1].bits_per_byte < 2 < 6 < scored[2].bits_per_byte
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores = score_documents(make_documents_df(spark, ["a b"]), lit(True), depth=1)
    assert_same_rows(scores, [(0, True, 3, 0, 0, 0.0, 32 * math.log10(0.5), 8.0)])


def test_task_memory_is_bounded_in_both_passes(spark, monkeypatch):
    documents = spark.range(0, 400, numPartitions=1).selectExpr(
        "id AS doc_id", "array_join(sequence(id * 1000, id * 1000 + 999), ' ') AS text"
    )
    calls = []
    map_in_arrow = type(documents).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        calls.append((df, func))
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(documents), "mapInArrow", spy_map_in_arrow)
    scored = score_documents(documents, col("doc_id") < 100, depth=1)
    totals = scored.groupBy("held_out", "n_tokens", "n_known", "train_tokens").count()
    assert_same_rows(
        totals, [(True, 1001, 1, 300_300, 100), (False, 1001, 1001, 300_300, 300)]
    )
    assert len(calls) == 2
    for df, func in calls:
        batches, baseline_bytes = df.toArrow().to_batches(), pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            peak_arrow_bytes = max(
                pa.total_allocated_bytes() - baseline_bytes for _ in func(iter(batches))
            )
            _, peak_python_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert peak_arrow_bytes + peak_python_bytes < 40 * 2**20
