"""Hourly weather readings and assignment of the nearest weather station to each air station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, col, exists, min_by, when

from airloom.domain import VALID_FLAG, WEATHER_COLUMNS, WEATHER_CODES
from airloom.functions.parsing import number
from airloom.operators.catalogs import filter_located_sites
from airloom.operators.keys import lookup_join, get_snapshot_keys
from airloom.operators.readings import (
    filter_valid_days,
    group_hours_by_day,
    valid_readings,
)
from airloom.operators.spatial import nearest_join

STATION_DETAIL_COLUMNS = ["altitud_meteo", "nom_estacion_meteo"]

_COORDINATE_RENAMES = {
    "longitud": "lon_meteo",
    "latitud": "lat_meteo",
    "st_x": "st_x_meteo",
    "st_y": "st_y_meteo",
}


def get_weather_readings(wide_df: DataFrame, since: Column | None = None) -> DataFrame:
    """Return the valid readings of the six weather variables, with ``estacion`` renamed to ``estacion_meteo``."""
    weather_df = wide_df.filter(col("magnitud").isin(*WEATHER_CODES.values()))
    return valid_readings(weather_df, since).withColumnRenamed(
        "estacion", "estacion_meteo"
    )


def get_reporting_stations(wide_df: DataFrame) -> DataFrame:
    """Return the distinct ``estacion_meteo`` values that would appear in ``pivot_hourly_weather``.

    Short-circuits on each day's first valid value instead of unpivoting.
    """
    valid_days = filter_valid_days(
        wide_df.filter(col("magnitud").isin(*WEATHER_CODES.values()))
    )
    has_valid_value = exists(
        arrays_zip("raw_values", "flags"),
        lambda reading: (reading.flags == VALID_FLAG)
        & number(reading.raw_values).isNotNull(),
    )
    return (
        valid_days.filter(has_valid_value)
        .select(col("estacion").alias("estacion_meteo"))
        .distinct()
    )


def pivot_hourly_weather(wide_df: DataFrame, since: Column | None = None) -> DataFrame:
    """Pivot to one row per station and hour with each variable's first non-null value, dropping all-null rows.

    Conditional aggregation needs only one shuffle and produces all six columns even if a code never occurs.
    """
    load_order = when(col("valor").isNotNull(), col("row_id"))
    pivot_columns = [
        min_by("valor", when(col("magnitud") == code, load_order)).alias(name)
        for name, code in WEATHER_CODES.items()
    ]
    return (
        get_weather_readings(wide_df, since)
        .groupBy(*get_snapshot_keys(wide_df), "estacion_meteo", "ts")
        .agg(*pivot_columns)
        .filter(coalesce(*WEATHER_COLUMNS).isNotNull())
    )


def group_weather_by_day(wide_df: DataFrame, since: Column | None = None) -> DataFrame:
    """Group hourly weather into one row per station and day, with the hourly values in the ``weather`` map."""
    return group_hours_by_day(
        pivot_hourly_weather(wide_df, since),
        [*get_snapshot_keys(wide_df), "estacion_meteo"],
        WEATHER_COLUMNS,
        "weather",
    )


def clean_weather(hourly_weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Filter ``pivot_hourly_weather`` output to stations that measure all six variables and add station details."""
    stations = (
        sites.filter("capable").drop("capable").withColumnsRenamed(_COORDINATE_RENAMES)
    )
    detail_columns = [
        name for name in stations.columns if name not in hourly_weather.columns
    ]
    join_keys = [*get_snapshot_keys(hourly_weather, sites), "estacion_meteo"]
    return lookup_join(hourly_weather, stations, join_keys).select(
        *hourly_weather.columns, *detail_columns
    )


def assign_nearest_weather_station(
    air_stations: DataFrame, weather: DataFrame, weather_sites: DataFrame
) -> DataFrame:
    """Assign each air station the nearest ``capable`` weather station that has at least one row in ``weather``.

    Adds ``estacion_meteo``, ``distance_to_meteo`` and the weather station's details, all null if the air
    station has no coordinates or there is no candidate. Snapshots, if present, are matched independently.
    """
    snapshot_keys = get_snapshot_keys(air_stations, weather)
    site_keys = [*get_snapshot_keys(weather, weather_sites), "estacion_meteo"]
    candidates = (
        weather.select(*snapshot_keys, "estacion_meteo")
        .distinct()
        .join(filter_located_sites(weather_sites).filter("capable"), site_keys)
    )
    nearest = nearest_join(
        filter_located_sites(air_stations),
        candidates,
        "estacion",
        "estacion_meteo",
        snapshot_keys,
    )
    assignments = lookup_join(
        nearest, weather_sites.select(*site_keys, *STATION_DETAIL_COLUMNS), site_keys
    )
    return air_stations.join(
        assignments.withColumnRenamed("dist_m", "distance_to_meteo"),
        [*snapshot_keys, "estacion"],
        "left",
    )
