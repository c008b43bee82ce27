"""Test text statistics against a pure-Python reference, and learned quality rules on held-out rows."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from airloom.llm import quality
from airloom.llm.decision_list import learn_decision_list
from airloom.llm.tables import SCHEMAS, read_table
from airloom.sources.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    ngram_counts = Counter(ngrams)
    repeated = {
        start + shift
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for shift in range(5)
    }
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "😀#", "\n", "\r"], k=rng.randrange(70)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        f"a b c d e {generate_text(1, 40)} a b c d e",
        generate_text(2, 100_000, 20),
    ]
    statistics = quality.with_statistics(
        with_conflicting_columns(
            make_documents_df(spark, texts), "n_words", "base_failed", "counts"
        )
    )
    expected = [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(statistics.select("doc_id", *COUNT_COLUMNS), expected)


def test_recovers_true_rules_from_noisy_labels_regardless_of_partitioning(spark):
    feature_names = ["x", "y", "z", "noise"]
    df = spark.range(8000).withColumns(
        {name: pmod(xxhash64("id", lit(name)), 100) / 100 for name in feature_names}
    )
    true_label = expr("x > 0.7 AND y <= 0.4 OR z > 0.9")
    train_df = df.filter("id < 4000")
    noisy_label = true_label != (col("id") % 33 == 0)
    model = learn_decision_list(train_df, feature_names, noisy_label)
    assert model == learn_decision_list(
        train_df.repartition(3), feature_names, noisy_label
    )
    rule_features = [
        sorted(condition.statistic for condition in rule) for rule in model.rules
    ]
    assert sorted(rule_features[:2]) == [["x", "y"], ["z"]]
    assert (
        df.filter("id >= 4000")
        .filter(model.first_match().isNotNull() != true_label)
        .count()
        < 40
    )


def test_learned_rules_generalize_to_held_out_documents(spark, medium_dir):
    statistics = materialize(
        quality.with_statistics(read_table(spark, medium_dir, "documents")).drop("text")
    )
    labels = read_table(spark, medium_dir, "labels")
    rules = quality.learn_quality_rules(statistics, labels.filter("doc_id % 2 = 0"))
    predictions = (
        quality.with_verdict(statistics, rules)
        .join(labels, "doc_id")
        .filter("doc_id % 2 = 1 AND NOT base_failed")
    )
    confusion = Counter(map(tuple, predictions.select("quality", "kept").collect()))
    assert (
        confusion[0, False] > 10 * confusion[0, True]
        and confusion[1, True] > 50 * confusion[1, False]
    )


def test_filters_rows_by_text_regardless_of_their_ids_and_labels(spark):
    clean = [(n, generate_text(n, 30)) for n in range(20)]
    # Synthetic low-quality documents.
    low_quality = [(n, generate_text(n, 30).replace(" ", "## ")) for n in range(20, 40)]
    edge_cases = [clean[0], (None, clean[1][1]), (39, clean[2][1])]
    documents = make_df(
        spark,
        TEXT_SCHEMA,
        [*clean, *low_quality, *edge_cases, (0, None), (None, low_quality[0][1])],
    )
    documents = with_conflicting_columns(documents, "kept", "key", "row", "quality")
    labels = [(n, int(n < 20), None) for n in range(5, 35)] + [
        (20, 1, 0),
        (None, 0, 0),
        (1, None, None),
    ]
    filtered = quality.drop_rejected(
        documents, make_df(spark, SCHEMAS["labels"], labels)
    )
    assert_same_rows(filtered, [row + ("other",) * 4 for row in clean + edge_cases])
    assert (
        quality.drop_rejected(documents, make_df(spark, SCHEMAS["labels"], [])).count()
        == 44
    )
