"""Exact spatial joins implemented as equi-joins on grid cells. Both sides need ``st_x`` and ``st_y`` coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from airloom.functions.geo import euclidean_distance
from airloom.operators.keys import lookup_join
from airloom.session import get_partition_count
from airloom.sources.scratch import materialize

# Level 0 is a single cell covering all coordinates. Each subsequent level splits a cell into an 8 x 8 grid.
_GRID_EXTENT_M = 2.0**26
_SPLITS_PER_AXIS = 8
_MAX_GRID_LEVEL = 18
CELL_CAPACITY = 256
# A site or bounding box takes under 100 bytes, so this many entries are safe to broadcast.
MAX_BROADCAST_ENTRIES = 200_000
SITES_PER_SALT = 128


def radius_join(
    points: DataFrame,
    sites: DataFrame,
    radius_m: float,
    scope_keys: Sequence[str] = (),
    sites_per_salt: int = SITES_PER_SALT,
) -> DataFrame:
    """Join each point to the sites at most ``radius_m`` away that match it on ``scope_keys``.

    Returns the point columns, the site columns except coordinates, and ``dist_m``. The cell width equals the
    radius, so a point is compared only with the sites in its 3 x 3 cell neighbourhood, once each.

    A dense cell has small input but quadratic output, a skew that adaptive query execution cannot detect. Such
    cells are salted: their sites are hashed into salt buckets and their points are replicated to every bucket.
    """

    def get_cell_index(axis: str) -> Column:
        return floor(col(axis) / radius_m)

    def explode_adjacent_cells(axis: str) -> Column:
        return explode(sequence(get_cell_index(axis) - 1, get_cell_index(axis) + 1))

    point_cells = points.withColumn(
        "cell_x", explode_adjacent_cells("st_x")
    ).withColumn("cell_y", explode_adjacent_cells("st_y"))
    site_cells = sites.withColumns(
        {"cell_x": get_cell_index("st_x"), "cell_y": get_cell_index("st_y")}
    ).withColumnsRenamed({"st_x": "site_x", "st_y": "site_y"})
    join_keys = [*scope_keys, "cell_x", "cell_y"]
    salt_counts = site_cells.groupBy(*join_keys).agg(
        ceil(count("*") / sites_per_salt).alias("n_salts")
    )
    skewed_cells = salt_counts.filter(col("n_salts") > 1)
    if not skewed_cells.isEmpty():

        def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
            df = (
                lookup_join(df, skewed_cells, join_keys, "left")
                .withColumn("salt", salt)
                .drop("n_salts")
            )
            return df.repartition(
                get_partition_count(df.sparkSession, 4), *join_keys, "salt"
            )

        n_salts = coalesce("n_salts", lit(1))
        point_cells = salt_and_repartition(
            point_cells, explode(sequence(lit(0), n_salts - 1))
        )
        site_cells = salt_and_repartition(
            site_cells, pmod(xxhash64(*site_cells.columns), n_salts)
        )
        join_keys = [*join_keys, "salt"]
    return (
        point_cells.join(site_cells, join_keys)
        .withColumn("dist_m", _distance_to(col("site_x"), col("site_y")))
        .filter(col("dist_m") <= radius_m)
        .drop("cell_x", "cell_y", "salt", "site_x", "site_y")
    )


def nearest_join(
    points: DataFrame,
    sites: DataFrame,
    point_id: str,
    site_id: str,
    scope_keys: Sequence[str] = (),
    cell_capacity: int = CELL_CAPACITY,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Find each point's nearest site with matching ``scope_keys``, at any distance, breaking ties by lowest id.

    Returns the scope keys, both ids and ``dist_m``. The search descends a hierarchical grid until no cell
    holds more than ``cell_capacity`` sites. Each level prunes the cells that cannot contain a point's nearest
    site, so neither dense clusters nor sparse regions force a comparison with every site.
    """
    site_locations = materialize(
        sites.groupBy(*scope_keys, "st_x", "st_y").agg(F.min(site_id).alias(site_id))
    )
    n_locations, max_locations_per_scope = (
        site_locations.groupBy(*scope_keys)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    cell_counts_by_level = (
        _select_grid_levels(site_locations, scope_keys, cell_capacity)
        if max_locations_per_scope > cell_capacity
        else {}
    )

    def join_on_cell(
        candidates: DataFrame, cell_contents: DataFrame, n_entries: int
    ) -> DataFrame:
        join_keys = [*scope_keys, "cell"]
        if n_entries <= max_broadcast_entries:
            return candidates.join(broadcast(cell_contents), join_keys)
        return lookup_join(candidates, cell_contents, join_keys)

    # Points are small but CPU-intensive, so partition by core count rather than data size. Use range partitioning
    # because Spark would optimize away a hash repartition if the points had just been grouped by the same keys.
    candidates = points.select(
        *scope_keys, point_id, "st_x", "st_y", _get_grid_cell(0).alias("cell")
    )
    candidates = candidates.repartitionByRange(
        points.sparkSession.sparkContext.defaultParallelism, *scope_keys, point_id
    )
    level = 0
    for next_level, n_cells in cell_counts_by_level.items():
        candidates = _refine_candidate_cells(
            join_on_cell(
                candidates,
                _compute_bounding_boxes(site_locations, scope_keys, level, next_level),
                n_cells,
            ),
            scope_keys,
            point_id,
        )
        level = next_level

    sites_by_cell = site_locations.groupBy(
        *scope_keys, _get_grid_cell(level).alias("cell")
    ).agg(collect_list(struct("st_x", "st_y", site_id)).alias("members"))
    site_distances = transform(
        "members",
        lambda site: struct(
            _distance_to(site.st_x, site.st_y).alias("dist_m"),
            site[site_id].alias(site_id),
        ),
    )
    return (
        join_on_cell(candidates, sites_by_cell, n_locations)
        .select(*scope_keys, point_id, array_min(site_distances).alias("best"))
        .groupBy(*scope_keys, point_id)
        .agg(F.min("best").alias("best"))
        .select(*scope_keys, point_id, f"best.{site_id}", "best.dist_m")
    )


def _distance_to(x: Column, y: Column) -> Column:
    return euclidean_distance(x - col("st_x"), y - col("st_y"))


def _get_grid_cell(level: Column | int) -> Column:
    cell_width = _GRID_EXTENT_M / F.pow(lit(_SPLITS_PER_AXIS), level)
    return struct(
        *[
            floor((col(axis) + _GRID_EXTENT_M / 2) / cell_width).alias(axis)
            for axis in ("st_x", "st_y")
        ]
    )


def _select_grid_levels(
    site_locations: DataFrame, scope_keys: Sequence[str], cell_capacity: int
) -> dict[int, int]:
    """Return the grid levels to search, mapped to their number of occupied cells.

    Starts at the finest level with few enough cells to scan exhaustively, and ends at the coarsest level where
    no cell exceeds ``cell_capacity``.
    """
    level_stats = (
        site_locations.withColumn(
            "level", explode(sequence(lit(1), lit(_MAX_GRID_LEVEL)))
        )
        .groupBy("level", *scope_keys, _get_grid_cell(col("level")))
        .count()
        .groupBy("level", *scope_keys)
        .agg(F.max("count").alias("fullest"), count("*").alias("cells"))
        .groupBy("level")
        .agg(
            F.max("fullest").alias("fullest"),
            F.max("cells").alias("cells"),
            F.sum("cells").alias("total"),
        )
        .collect()
    )
    last_level = min(
        (stats.level for stats in level_stats if stats.fullest <= cell_capacity),
        default=_MAX_GRID_LEVEL,
    )
    first_level = max(
        (
            stats.level
            for stats in level_stats
            if stats.cells <= cell_capacity and stats.level <= last_level
        ),
        default=1,
    )
    return {
        stats.level: stats.total
        for stats in sorted(level_stats)
        if first_level <= stats.level <= last_level
    }


def _compute_bounding_boxes(
    site_locations: DataFrame,
    scope_keys: Sequence[str],
    parent_level: int,
    child_level: int,
) -> DataFrame:
    """For each parent cell, collect its few occupied child cells, each with the bounding box of its sites."""
    return (
        site_locations.groupBy(
            *scope_keys,
            _get_grid_cell(parent_level).alias("cell"),
            _get_grid_cell(child_level).alias("child"),
        )
        .agg(
            F.min("st_x").alias("west"),
            F.max("st_x").alias("east"),
            F.min("st_y").alias("south"),
            F.max("st_y").alias("north"),
            min_by("st_y", "st_x").alias("westmost_y"),
        )
        .groupBy(*scope_keys, "cell")
        .agg(
            collect_list(
                struct("child", "west", "east", "south", "north", "westmost_y")
            ).alias("boxes")
        )
    )


def _refine_candidate_cells(
    candidates: DataFrame, scope_keys: Sequence[str], point_id: str
) -> DataFrame:
    """Expand each point's cells into child cells, pruning those whose bounding box is farther than a known site."""
    x = col("st_x")
    y = col("st_y")
    zero = lit(0.0)

    def distance_to_box(box: Column) -> Column:
        return euclidean_distance(
            greatest(box.west - x, x - box.east, zero),
            greatest(box.south - y, y - box.north, zero),
        )

    distance_upper_bound = array_min(
        transform("boxes", lambda box: _distance_to(box.west, box.westmost_y))
    )
    point_columns = [*scope_keys, point_id, "st_x", "st_y"]
    return (
        candidates.withColumn("reach", distance_upper_bound)
        .select(
            *point_columns,
            "reach",
            explode(
                F.filter("boxes", lambda box: distance_to_box(box) <= col("reach"))
            ).alias("box"),
        )
        .withColumn(
            "reach", F.min("reach").over(Window.partitionBy(*scope_keys, point_id))
        )
        .filter(distance_to_box(col("box")) <= col("reach"))
        .select(*point_columns, col("box.child").alias("cell"))
    )
