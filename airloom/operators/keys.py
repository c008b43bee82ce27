"""Deduplication and join helpers that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, max_by, min_by, pmod, sequence, struct

NUM_SALT_BUCKETS = 16


def get_snapshot_keys(*dfs: DataFrame) -> list[str]:
    """Return ``["snapshot_ts"]`` if every DataFrame has that column, otherwise an empty list.

    Feeds and per-snapshot catalogues have the column; archives and static catalogues do not. Including the
    result in its keys lets a transformation handle both, and process any number of snapshots in one plan.
    """
    return ["snapshot_ts"] if all("snapshot_ts" in df.columns for df in dfs) else []


def deduplicate_by_load_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest ``row_id`` for each key."""
    value_columns = [name for name in df.columns if name not in (*keys, "row_id")]
    # Aggregating each column separately allows a hash aggregation; a whole-row struct would require a sort.
    return df.groupBy(*keys).agg(
        F.min("row_id").alias("row_id"),
        *[min_by(name, "row_id").alias(name) for name in value_columns]
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key according to ``order_by``."""
    return _select_row_per_key(df, keys, min_by, order_by)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row for each key according to ``order_by``."""
    return _select_row_per_key(df, keys, max_by, order_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func, order_by
) -> DataFrame:
    row_struct = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_func(row_struct, struct(*order_by)).alias("row"))
        .select(*keys, "row.*")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that may be too large to broadcast.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides read directly from a
    shuffle. A lookup table just aggregated by the join key would not, hence the rebalance hint.
    """
    return df.join(lookup_df.hint("rebalance"), list(on), how)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Join to a lookup table on a salted key. Use instead of ``lookup_join`` before aggregating by the join key.

    In that case Spark would keep a hot key in one task to avoid an extra shuffle for the aggregation. Salting
    distributes the key and still allows AQE to split it further.
    """
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return (
        df.withColumn("salt", pmod(F.hash(spread_by), NUM_SALT_BUCKETS))
        .join(replicated_df, [*on, "salt"])
        .drop("salt")
    )
