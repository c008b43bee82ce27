"""Judging documents by their statistics: two fixed rules, then a decision list learned from labels.

Statistics are computed within each row by built-in functions, so no word or line is ever shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from airloom.llm.columns import WORD, content_hash, let, sanitize_text
from airloom.llm.decision_list import DecisionList, learn_decision_list
from airloom.llm.sieve import split_by_bloom_filter
from airloom.operators.keys import lookup_join
from airloom.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# What rules may test besides the number of words, as numerator and denominator.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add counts over each whole ``text``, the ratios between them, and whether it fails the fixed rules.

    ASCII white space parts words, and only lines with a word count as lines. ``n_dup_lines`` are equal to an
    earlier line. ``n_repeat_words`` lie in a window of five words that occurs twice or more. ``base_failed``
    means fewer than ten words, or over a fifth of them repeated. A null or empty text has zeros and fails.
    """
    counts = let(sanitize_text(), _split_and_count)
    names = documents.select(counts.alias("counts")).schema["counts"].dataType.names
    # A generator keeps later filters from copying these expressions, which would count everything again.
    counted = documents.drop(*names).select("*", inline(array(counts)))
    ratios = {
        name: coalesce(try_divide(*terms), lit(0.0)) for name, terms in _RATIOS.items()
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return counted.withColumns(
        ratios | {"base_failed": (col("n_words") < MIN_WORDS) | too_repetitive}
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, **settings
) -> DecisionList:
    """Learn what marks a ``quality`` of 0 among the labelled documents that pass the fixed rules.

    Null labels and ids are ignored, and of several labels for one ``doc_id`` the lowest counts. Without
    labels there are no rules. ``settings`` go to ``learn_decision_list``.
    """
    lowest = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    tested = ["n_words", *_RATIOS]
    labelled = lookup_join(
        statistics.filter(~col("base_failed")).select("doc_id", *tested),
        lowest,
        ["doc_id"],
    )
    return learn_decision_list(labelled, tested, col("quality") == 0, **settings)


def with_verdict(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``kept``, and for the other rows the rule that they were ``rejected_by``. Each row is judged alone."""
    reason = when(col("base_failed"), "base_failed").otherwise(rules.first_match())
    return statistics.withColumns({"kept": reason.isNull(), "rejected_by": reason})


def drop_rejected(documents: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Learn rules from the labelled documents, and return the rows that are kept, unchanged and repeats included."""
    # With the id in it, this key spreads the copies of a text over all tasks.
    key = struct(
        content_hash(sanitize_text()).alias("address"), xxhash64("doc_id").alias("copy")
    ).alias("key")
    statistics = materialize(
        with_statistics(documents.select("doc_id", "text", key)).drop("text")
    )
    judged = with_verdict(
        statistics, learn_quality_rules(statistics, labels, **settings)
    )
    rejected = materialize(judged.filter(~col("kept")).select("key", "kept").distinct())
    doubtful, clean = split_by_bloom_filter(
        documents.select(struct("*").alias("row"), key), rejected, ["key"]
    )
    cleared = doubtful.join(rejected, "key", "left").filter(isnull("kept"))
    return clean.select("row.*").union(cleared.select("row.*"))


def _split_and_count(text: Column) -> Column:
    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        array(words, lines),
        lambda parts: _build_counts_struct(text, parts[0], parts[1]),
    )


def _build_counts_struct(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    def starts_of_repeats(ordered: Column) -> Column:
        def is_repeat(entry: Column, at: Column) -> Column:
            return (entry.window == get(ordered, at - 1).window) | (
                entry.window == get(ordered, at + 1).window
            )

        return sort_array(F.filter(ordered, is_repeat).start)

    def n_covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    def count(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda window, at: struct(window.alias("window"), at.alias("start")),
        )
        repeated = let(let(sort_array(entries), starts_of_repeats), n_covered)
        # Most texts repeat nothing and are spared the sort.
        return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
            repeated
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    # Inside an array function, ``slice`` would copy all the words for every window.
    windows = transform(
        starts,
        lambda at: array_join(
            array(*[words[at + n] for n in range(WINDOW_WORDS)]), " "
        ),
    )
    return when(size(words) <= WINDOW_WORDS, 0).otherwise(let(windows, count))
