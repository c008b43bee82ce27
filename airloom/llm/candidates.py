"""Candidate generation: co-locate items that share a hash bucket without materializing their pairs.

Items that share buckets are grouped, and a group too large for one task is split into blocks. A *tile* is a block
or a pair of blocks, and receives the items that may form a candidate pair in it. Each candidate pair is compared
in exactly one tile, and an item is shuffled once per tile rather than once per bucket or pair.

A group's tile count is quadratic in its block count, so a multi-block group is first compared with its *hub*,
the item with the most bucket collisions. The items resolved by that pass form a *core* whose members need no
pairwise comparison, so a group of near-duplicates takes linear work regardless of its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from airloom.operators.keys import lookup_join
from airloom.sources.scratch import materialize


def explode_shared_buckets(items_df: DataFrame) -> DataFrame:
    """Explode ``buckets`` to one row per item and shared bucket, with its non-negative ``node`` and ``weight``."""
    exploded_df = items_df.select("node", "weight", explode("buckets").alias("bucket"))
    bucket_stats_df = exploded_df.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("lowest")
    )
    return materialize(
        exploded_df.join(materialize(bucket_stats_df.filter(col("size") > 1)), "bucket")
    )


class CandidateTiles:
    """Tile assignments (``tile``, ``node``, ``side``, ``group``) for the output of ``explode_shared_buckets``.

    Two items in a tile should be compared if their sides sum to 0. Each block has a total weight of about
    ``block_weight``.
    """

    def __init__(self, members_df: DataFrame, block_weight: int):
        self._members = members_df
        self._block_weight = block_weight
        self._placed = self._cut_into_blocks(materialize(self._groups()))

    def hub_tiles(self) -> DataFrame:
        """Return tiles pairing each block of a multi-block group (side 1) with the group's hub (side -1)."""
        is_hub = col("node") == col("hub")
        blocks = when(is_hub, sequence(lit(0), col("n_blocks") - 1)).otherwise(
            array("block")
        )
        assignments_df = self._placed.filter(col("n_blocks") > 1).withColumn(
            "block", explode(blocks)
        )
        side = when(is_hub, -1).otherwise(1)
        return assignments_df.select(
            concat_ws(" ", "group", "block").alias("tile"),
            "node",
            side.alias("side"),
            "group",
        )

    def tiles(self, core_df: DataFrame) -> DataFrame:
        """Return tiles covering all candidate pairs, except same-group pairs with both nodes in ``core_df``.

        Each core becomes a separate group with a negative id.
        """
        node_blocks_df = self._placed
        if not core_df.isEmpty():
            flagged_df = node_blocks_df.join(
                core_df.select("node", lit(True).alias("in_core")), "node", "left"
            )
            group = when(col("in_core"), -1 - col("group")).otherwise(col("group"))
            node_blocks_df = self._cut_into_blocks(
                flagged_df.select("node", group.alias("group"), "weight", "mates")
            )
        bucket_blocks_df = self._members.select("node", "bucket").join(
            node_blocks_df.select("node", "group", "block"), "node"
        )
        block_ranges_df = bucket_blocks_df.groupBy(
            "bucket", col("group").alias("host")
        ).agg(F.min("block").alias("first"), F.max("block").alias("last"))
        assignments_df = (
            lookup_join(bucket_blocks_df, block_ranges_df, ["bucket"])
            .filter((col("host") != col("group")) | (col("group") >= 0))
            .groupBy("node", "group", "block", "host")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("host_block", explode(sequence("first", "last")))
        )
        source_key = concat_ws(" ", "group", "block")
        target_key = concat_ws(" ", "host", "host_block")
        tile = concat_ws(
            " ", least(source_key, target_key), greatest(source_key, target_key)
        )
        side = (
            when(source_key < target_key, -1)
            .when(source_key > target_key, 1)
            .otherwise(0)
        )
        return assignments_df.select(
            tile.alias("tile"), "node", side.alias("side"), "group"
        )

    def _groups(self) -> DataFrame:
        """Group items by the minimum node id within two bucket hops. Any grouping would yield the same pairs."""
        members_df = self._members
        min_neighbour_df = members_df.groupBy("node").agg(
            F.min("lowest").alias("group")
        )
        bucket_groups_df = (
            members_df.join(min_neighbour_df, "node")
            .groupBy("bucket")
            .agg(F.min("group").alias("group"))
        )
        return (
            lookup_join(members_df, bucket_groups_df, ["bucket"])
            .groupBy("node", "weight")
            .agg(F.min("group").alias("group"), F.sum("size").alias("mates"))
        )

    def _cut_into_blocks(self, grouped_df: DataFrame) -> DataFrame:
        n_blocks = least(count("*"), ceil(F.sum("weight") / self._block_weight))
        # Break ties by node id so a retried task cannot pick a second hub for the same group.
        hub = F.max(struct("mates", "node")).node
        group_stats_df = grouped_df.groupBy("group").agg(
            n_blocks.alias("n_blocks"), hub.alias("hub")
        )
        block = pmod(xxhash64("node"), col("n_blocks"))
        return materialize(
            lookup_join(grouped_df, group_stats_df, ["group"]).withColumn(
                "block", block
            )
        )
