"""Score documents with a byte-level context-tree model and a word-level unigram baseline.

The corpus is read twice and no text is shuffled. The first pass counts all words and n-grams. The second sums the
log probabilities per document: frequent keys are looked up in a size-limited broadcast table, and the remaining
keys are joined. This avoids pruning the models as they grow and keeps hot keys out of those joins.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from airloom.llm.batches import slice_batches, split_words, segment_sums, utf8_bytes
from airloom.llm.columns import sanitize_text
from airloom.llm.context_tree import MAX_DEPTH, byte_probabilities
from airloom.sources.scratch import materialize

# This byte never occurs in UTF-8. It terminates each text and pads the context before its first byte.
_END_BYTE = 0xFF
_MAX_FREQUENT_WORD_BYTES = 48
# These limit task memory without affecting results. Each byte of a slice expands to several 8-byte values.
_SLICE_BYTES = 1 << 19
_COUNT_BATCH_SIZE = 250_000
_PARTIAL_SCORE_TYPE = (
    "struct<n_keys long, n_found long, log10_p double, missed array<{}>>"
)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    depth: int = 4,
    max_broadcast_keys: int = 400_000,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every full ``text`` after ASCII lowercasing.

    ``score`` is the log10 probability of the text's bytes and end marker, given up to ``depth`` bytes of context, and
    ``bits_per_byte`` is their mean code length. ``base_score`` is the log10 probability of its ``n_tokens`` tokens
    (words and end marker), each with probability ``(count + 0.5) / (train_tokens + 0.5 * (distinct tokens + 1))``.
    ``n_known`` is the number of those tokens seen in training.

    Each row is a separate document, even if its ``doc_id`` is null or duplicated. Null text is treated as empty,
    null ``held_out`` as false, and other columns are ignored. Without training data, each byte costs 8 bits.
    ``max_broadcast_keys`` limits the size of each broadcast table and does not affect the scores.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be between 0 and {MAX_DEPTH}")
    texts = documents.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    counts = materialize(_count_keys(texts, depth))
    ngram_counts = counts.filter(isnotnull("gram"))
    ngram_model = materialize(
        byte_probabilities(ngram_counts, depth)
        .join(ngram_counts, "gram")
        .selectExpr("gram AS key", "n_all", "log10_p")
    )
    # Word probabilities are stored relative to the unknown-word probability, so unknown words need no rows.
    word_counts = counts.filter(isnotnull("word") & (col("n_train") > 0))
    word_model = word_counts.selectExpr(
        "word AS key", "n_all", "log10(2 * n_train + 1) AS log10_p"
    )

    partial_scores = materialize(
        _score_frequent_keys(
            texts,
            _collect_frequent_keys(word_model, max_broadcast_keys),
            _collect_frequent_keys(ngram_model, max_broadcast_keys),
            depth,
        )
    )
    scores = partial_scores.withColumns(
        {kind: col(kind).dropFields("missed") for kind in ("words", "grams")}
    )
    for kind, model in ("words", word_model), ("grams", ngram_model):
        scores = _add_rare_key_scores(
            scores,
            partial_scores.select("row", explode(f"{kind}.missed").alias("key")),
            model,
            kind,
        )

    n_end_tokens, n_words, n_distinct = _totals(counts)
    unknown_prob = 0.5 / (
        n_words + n_end_tokens + 0.5 * (n_distinct + (n_end_tokens > 0) + 1)
    )
    n_tokens = col("words.n_keys") + 1
    return scores.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("words.n_found") + int(n_end_tokens > 0)).alias("n_known"),
        lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
        (
            col("words.log10_p")
            + math.log10(2 * n_end_tokens + 1)
            + n_tokens * math.log10(unknown_prob)
        ).alias("base_score"),
        col("grams.log10_p").alias("score"),
        (col("grams.log10_p") / log10(lit(0.5)) / col("grams.n_keys")).alias(
            "bits_per_byte"
        ),
    )


def _keys(
    texts: pa.Array, depth: int
) -> dict[str, tuple[pa.DictionaryArray, np.ndarray]]:
    """Extract words and n-grams as flat, dictionary-encoded arrays with per-text offsets."""
    lowercased = pc.ascii_lower(texts)
    words, word_offsets = split_words(lowercased)
    ngrams, ngram_offsets = _extract_ngrams(*utf8_bytes(lowercased), depth)
    return {
        "word": (words.dictionary_encode(), word_offsets),
        "gram": (ngrams.dictionary_encode(), ngram_offsets),
    }


def _extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[pa.Array, np.ndarray]:
    # The first padding byte before each text is also the end marker of the previous text.
    padded = np.insert(data, np.repeat(offsets, depth + 1), _END_BYTE)
    ngrams = np.zeros(len(padded) - depth - 1, np.int64)
    for start in range(1, depth + 2):
        ngrams <<= 8
        ngrams |= padded[start : start + len(ngrams)]
    is_scored = padded[depth + 1 :] != _END_BYTE
    is_scored[offsets[1:] + (depth + 1) * np.arange(len(offsets) - 1)] = True
    return pa.array(ngrams[is_scored]), offsets + np.arange(len(offsets))


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    """Count occurrences of each ``word`` and ``gram`` in the full corpus and in the training set."""
    schema = pa.schema(
        {
            "word": pa.string(),
            "gram": pa.int64(),
            "n_all": pa.int64(),
            "n_train": pa.int64(),
        }
    )

    def merge_counts(kind: str, count_tables: list[pa.Table]) -> list[pa.RecordBatch]:
        combined = pa.concat_tables(count_tables)
        sums = _aggregate_counts(
            kind,
            combined[kind].combine_chunks().dictionary_encode(),
            combined["n_all"],
            combined["n_train"],
        )
        return pa.concat_tables(
            [schema.empty_table(), sums], promote_options="default"
        ).to_batches(1 << 16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
            for kind, (keys, offsets) in _keys(batch["text"], depth).items():
                buffers[kind].append(
                    _aggregate_counts(
                        kind, keys, None, np.repeat(is_train, np.diff(offsets))
                    )
                )
                if sum(map(len, buffers[kind])) >= _COUNT_BATCH_SIZE:
                    yield from merge_counts(kind, buffers.pop(kind))
        while buffers:
            yield from merge_counts(*buffers.popitem())
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    partial_counts = texts.select("held_out", "text").mapInArrow(
        count_partition, "word string, gram long, n_all long, n_train long"
    )
    return partial_counts.groupBy("word", "gram").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def _aggregate_counts(
    kind: str, keys: pa.DictionaryArray, n_all: ArrayLike | None, n_train: ArrayLike
) -> pa.Table:
    """Sum ``n_all`` and ``n_train`` by key. If ``n_all`` is None, it defaults to 1 per occurrence."""
    key_indices = keys.indices.to_numpy()
    n_keys = len(keys.dictionary)
    sums = [
        np.bincount(key_indices, counts, n_keys).astype(np.int64)
        for counts in (n_all, n_train)
    ]
    return pa.table([keys.dictionary, *sums], [kind, "n_all", "n_train"])


def _totals(counts: DataFrame) -> tuple[int, int, int]:
    """Return the number of texts, words and distinct words in the training set."""
    is_end = col("gram").bitwiseAND(255) == _END_BYTE
    is_word = isnotnull("word")
    sums = [F.sum(when(condition, col("n_train"))) for condition in (is_end, is_word)]
    return tuple(
        total or 0
        for total in counts.filter(col("n_train") > 0)
        .agg(*sums, count_if(is_word))
        .first()
    )


def _collect_frequent_keys(model: DataFrame, max_keys: int) -> pa.Table:
    """Collect up to ``max_keys`` of the most frequent keys, using a histogram to avoid a global sort."""
    short_keys = model.filter(
        octet_length(col("key").cast("string")) <= _MAX_FREQUENT_WORD_BYTES
    )
    banded = short_keys.withColumn("band", floor(8 * log2("n_all")))
    cumulative_keys, cutoff_band = 0, -1
    for band, n_keys in sorted(banded.groupBy("band").count().collect(), reverse=True):
        cumulative_keys += n_keys
        if cumulative_keys > max_keys:
            cutoff_band = band
            break
    return banded.filter(col("band") > cutoff_band).select("key", "log10_p").toArrow()


def _score_frequent_keys(
    texts: DataFrame, frequent_words: pa.Table, frequent_ngrams: pa.Table, depth: int
) -> DataFrame:
    """Score each row's frequent ``words`` and ``grams`` by broadcast lookup, listing unmatched keys in ``missed``."""
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(
        {"word": frequent_words, "gram": frequent_ngrams}
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            keys_by_kind = _keys(batch["text"], depth)
            scores = {
                f"{kind}s": _compute_partial_scores(broadcast_tables.value[kind], *keys)
                for kind, keys in keys_by_kind.items()
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "held_out": batch["held_out"]} | scores
            )
        pa.default_memory_pool().release_unused()

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, words {_PARTIAL_SCORE_TYPE.format('string')}, grams {_PARTIAL_SCORE_TYPE.format('long')}"
    return texts.mapInArrow(score_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _compute_partial_scores(
    frequent_keys: pa.Table, keys: pa.DictionaryArray, offsets: np.ndarray
) -> pa.StructArray:
    # Build the hash table on the slice's much smaller key set, so no task has to index the broadcast table.
    match_indices = pc.index_in(frequent_keys["key"], value_set=keys.dictionary)
    matched = match_indices.drop_null().to_numpy()
    n_keys = len(keys.dictionary)
    log10_p = np.zeros(n_keys)
    is_unmatched = np.ones(n_keys, bool)
    log10_p[matched], is_unmatched[matched] = (
        frequent_keys["log10_p"].filter(match_indices.is_valid()).to_numpy(),
        False,
    )
    key_indices = keys.indices.to_numpy()
    unmatched_positions = np.flatnonzero(is_unmatched[key_indices])
    unmatched_offsets = np.searchsorted(unmatched_positions, offsets)
    fields = {
        "n_keys": np.diff(offsets),
        "n_found": np.diff(offsets - unmatched_offsets),
        "log10_p": segment_sums(log10_p[key_indices], offsets),
        "missed": pa.ListArray.from_arrays(
            unmatched_offsets, keys.dictionary.take(key_indices[unmatched_positions])
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _add_rare_key_scores(
    scores: DataFrame, rare_keys: DataFrame, model: DataFrame, kind: str
) -> DataFrame:
    """Join rare keys to the model and add their counts and log probabilities to each row's ``kind`` struct."""
    matched = rare_keys.join(model, "key")
    rare_scores = matched.groupBy("row").agg(
        count("*").alias("n_found"), F.sum("log10_p").alias("log10_p")
    )
    updated_struct = col(kind)
    for name in "n_found", "log10_p":
        updated_struct = updated_struct.withField(
            name, col(kind)[name] + coalesce(name, lit(0))
        )
    return (
        scores.join(rare_scores, "row", "left")
        .withColumn(kind, updated_struct)
        .drop("n_found", "log10_p")
    )
