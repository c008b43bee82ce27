"""Bloom filter pre-filtering to avoid shuffling large rows in selective joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    pmod,
    shiftright,
    xxhash64,
)

# Each filter word takes about 40 bytes when broadcast; this limit keeps the filter small enough for every executor.
MAX_WORDS = 1 << 20
_BITS_PER_KEY = 3
_MIN_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    Uses a blocked Bloom filter in which each key sets three bits of one 64-bit word. If the key count exceeds the
    filter's maximum capacity, all rows are candidates. ``keys_df`` is read several times and should be materialized.
    """
    n_keys = keys_df.count()
    if n_keys > max_words * _MAX_KEYS_PER_WORD:
        return df, df.limit(0)
    word_index = pmod(
        xxhash64(*on), min(n_keys // _MIN_KEYS_PER_WORD + 1, max_words)
    ).alias("_word")
    # shiftleft uses only the lowest six bits of the shift amount.
    shifts = [shiftright(F.hash(*on), 6 * n) for n in range(_BITS_PER_KEY)]
    mask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        [call_function("shiftleft", expr("1L"), n) for n in shifts],
    )
    bloom_df = keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(broadcast(bloom_df), "_word", "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(may_match).drop("_word", "_bits"), joined_df.filter(
        ~may_match
    ).drop("_word", "_bits")
