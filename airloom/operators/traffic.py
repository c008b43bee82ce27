"""Traffic reading cleanup and aggregation around each air station.

Stations with the same coordinates have the same nearby traffic. Aggregates are therefore computed once per
distinct location and joined back to the stations last, so co-located stations never fan out the readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    hour,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from airloom.domain import (
    RING_RADII_M,
    SEARCH_RADIUS_M,
    TRAFFIC_COLUMNS,
    TRAFFIC_DECAY_M,
    TRAFFIC_RADIUS_M,
)
from airloom.functions.geo import decay_weight
from airloom.functions.parsing import number
from airloom.functions.times import parse_header_hour
from airloom.operators.catalogs import LOCATION_COLUMNS, filter_located_sites
from airloom.operators.components import connected_components
from airloom.operators.keys import lookup_join, get_snapshot_keys
from airloom.operators.spatial import radius_join
from airloom.sources.scratch import materialize

_LOCATION_COLUMNS = ["longitud", "latitud"]


def traffic_readings(feed: DataFrame) -> DataFrame:
    """Parse the feed's header hour into ``fecha`` and its three measures into numbers."""
    measures = {name: number(col(name)) for name in TRAFFIC_COLUMNS}
    return feed.withColumns(
        measures | {"fecha": parse_header_hour(col("fecha_hora"))}
    ).drop("fecha_hora")


def clean_traffic(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Left join readings to the sensor catalogue. Unmatched rows have null sensor columns, including ``id``."""
    join_keys = [*get_snapshot_keys(readings, sensors), "idelem"]
    return lookup_join(
        readings, sensors.withColumn("idelem", col("id")), join_keys, "left"
    ).select(
        "row_id",
        "snapshot_ts",
        "id",
        "cod_cent",
        "fecha",
        *TRAFFIC_COLUMNS,
        *LOCATION_COLUMNS,
    )


def find_station_sensor_pairs(
    stations: DataFrame,
    sensors: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    ring_radii_m: Sequence[int] = RING_RADII_M,
) -> DataFrame:
    """Return all station-sensor pairs within the radius, with ``dist_m`` and a cumulative flag for each ring."""
    pairs = radius_join(
        filter_located_sites(stations).select("estacion", "st_x", "st_y"),
        filter_located_sites(sensors).select("id", "st_x", "st_y"),
        radius_m,
    )
    ring_flags = [
        (col("dist_m") <= ring_radius).alias(f"buffer_{ring_radius}")
        for ring_radius in ring_radii_m
    ]
    return pairs.select("estacion", "id", "dist_m", *ring_flags)


def compute_weighted_traffic(
    readings: DataFrame,
    stations: DataFrame,
    sensors: DataFrame,
    radius_m: float = TRAFFIC_RADIUS_M,
    decay_m: float = TRAFFIC_DECAY_M,
) -> DataFrame:
    """Sum each measure over nearby readings, weighted by distance decay, for each station and ``fecha``.

    The sums are not normalized by total weight, since more nearby sensors mean more traffic. Nulls are ignored
    and an all-null group sums to 0. ``n_readings`` is the reading count. Each snapshot is aggregated separately.
    """
    snapshot_keys = get_snapshot_keys(stations, sensors)
    weights = _find_nearby_sensors(stations, sensors, radius_m).withColumn(
        "weight", decay_weight(col("dist_m"), decay_m)
    )
    weighted_sums = [
        zeroifnull(F.sum(col(name) * col("weight"))).alias(f"{name}_w")
        for name in TRAFFIC_COLUMNS
    ]
    # Pre-aggregate each sensor's readings before the join fans them out to nearby locations.
    traffic_by_location = (
        readings.filter(col("fecha").isNotNull())
        .groupBy(*get_snapshot_keys(readings), "idelem", "fecha")
        .agg(
            *[F.sum(name).alias(name) for name in TRAFFIC_COLUMNS],
            count("*").alias("n_readings"),
        )
        .join(weights, [*snapshot_keys, "idelem"])
        .groupBy(*get_snapshot_keys(readings), *_LOCATION_COLUMNS, "fecha")
        .agg(*weighted_sums, F.sum("n_readings").alias("n_readings"))
    )
    return _join_stations_by_location(traffic_by_location, stations)


def aggregate_traffic_by_ring(
    readings: DataFrame,
    stations: DataFrame,
    sensors: DataFrame,
    ring_radii_m: Sequence[int] = RING_RADII_M,
) -> DataFrame:
    """Return sensor counts, reading counts and mean measures per station, ring and hour of day.

    Negative values indicate sensor faults and are excluded from the means.
    """

    def null_if_negative(name: str) -> Column:
        return when(col(name) >= 0, col(name))

    traffic_by_sensor = (
        readings.filter(col("fecha").isNotNull())
        .groupBy("idelem", hour("fecha").alias("hour"))
        .agg(
            count("*").alias("n_readings"),
            *[
                F.sum(null_if_negative(name)).alias(f"sum_{name}")
                for name in TRAFFIC_COLUMNS
            ],
            *[
                count(null_if_negative(name)).alias(f"n_{name}")
                for name in TRAFFIC_COLUMNS
            ],
        )
    )
    means = [
        try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"mean_{name}")
        for name in TRAFFIC_COLUMNS
    ]
    traffic_by_location = (
        traffic_by_sensor.join(
            _find_nearby_sensors(stations, sensors, max(ring_radii_m)), "idelem"
        )
        .withColumn("ring_m", explode(lit(list(ring_radii_m))))
        .filter(col("dist_m") <= col("ring_m"))
        .groupBy(*_LOCATION_COLUMNS, "ring_m", "hour")
        .agg(
            count("*").alias("n_sensors"),
            F.sum("n_readings").alias("n_readings"),
            *means,
        )
    )
    return _join_stations_by_location(traffic_by_location, stations)


def find_shared_sensor_groups(
    stations: DataFrame, sensors: DataFrame, radius_m: float = TRAFFIC_RADIUS_M
) -> DataFrame:
    """Group stations that share a sensor, directly or transitively, into connected components.

    Returns each located station with ``group_id`` (the group's lowest station code), ``n_stations`` and ``n_sensors``.
    """
    # A cell's diagonal is shorter than the radius, so in a cell with both stations and sensors all are connected.
    # One station and one sensor represent the rest, so a dense cell's pairs are deduplicated as they are generated.
    grid_cell = struct(
        *[floor(col(axis) * 1.5 / radius_m).alias(axis) for axis in ("st_x", "st_y")]
    )
    sites = (
        filter_located_sites(stations)
        .select("estacion", "st_x", "st_y")
        .unionByName(
            filter_located_sites(sensors).select("id", "st_x", "st_y"),
            allowMissingColumns=True,
        )
        .withColumn("square", grid_cell)
    )
    cell_representatives = (
        sites.groupBy("square")
        .agg(F.min("estacion").alias("node"), F.min("id").alias("unit"))
        .dropna()
    )
    representative_ids = {
        "node": coalesce("node", "estacion"),
        "unit": coalesce("unit", "id"),
    }
    sites = materialize(
        lookup_join(sites, cell_representatives, ["square"], "left").withColumns(
            representative_ids
        )
    )
    stations = sites.filter(col("estacion").isNotNull())
    sensors = sites.filter(col("id").isNotNull())

    station_locations = stations.groupBy("st_x", "st_y").agg(
        F.min("node").alias("node")
    )
    pairs = radius_join(
        station_locations, sensors.select("unit", "st_x", "st_y").distinct(), radius_m
    )
    station_sensor_edges = materialize(pairs.select("node", "unit").distinct())
    # Linking a sensor's stations to the one with the lowest code gives the same components as linking every pair.
    hubs = station_sensor_edges.groupBy("unit").agg(F.min("node").alias("hub"))
    components = connected_components(
        lookup_join(station_sensor_edges, hubs, ["unit"]).select("node", "hub")
    )

    def assign_group_ids(df: DataFrame) -> DataFrame:
        return df.join(components, "node", "left").select(
            "estacion", "id", coalesce("root", "node").alias("group_id")
        )

    station_groups = assign_group_ids(
        lookup_join(stations.drop("node"), station_locations, ["st_x", "st_y"])
    )
    group_sizes = (
        station_groups.union(
            assign_group_ids(
                lookup_join(sensors, hubs, ["unit"]).withColumn("node", col("hub"))
            )
        )
        .groupBy("group_id")
        .agg(count("estacion").alias("n_stations"), count("id").alias("n_sensors"))
    )
    return lookup_join(station_groups, group_sizes, ["group_id"]).select(
        "estacion", "group_id", "n_stations", "n_sensors"
    )


def _get_distinct_locations(stations: DataFrame) -> DataFrame:
    """Return the distinct station locations."""
    coordinates = [F.min(axis).alias(axis) for axis in ("st_x", "st_y")]
    return (
        filter_located_sites(stations)
        .groupBy(*get_snapshot_keys(stations), *_LOCATION_COLUMNS)
        .agg(*coordinates)
    )


def _find_nearby_sensors(
    stations: DataFrame, sensors: DataFrame, radius_m: float
) -> DataFrame:
    snapshot_keys = get_snapshot_keys(stations, sensors)
    located_sensors = filter_located_sites(sensors).select(
        *snapshot_keys, col("id").alias("idelem"), "st_x", "st_y"
    )
    return materialize(
        radius_join(
            _get_distinct_locations(stations), located_sensors, radius_m, snapshot_keys
        ).drop("st_x", "st_y")
    )


def _join_stations_by_location(
    traffic_by_location: DataFrame, stations: DataFrame
) -> DataFrame:
    join_keys = [*get_snapshot_keys(stations), *_LOCATION_COLUMNS]
    snapshot_keys = get_snapshot_keys(traffic_by_location)
    value_columns = [
        name
        for name in traffic_by_location.columns
        if name not in (*snapshot_keys, *_LOCATION_COLUMNS)
    ]
    return (
        stations.select(*join_keys, "estacion")
        .join(traffic_by_location, join_keys)
        .select(*snapshot_keys, "estacion", *value_columns)
    )
