"""Normalize the three catalogs to one typed row per site, with projected coordinates.

Duplicate codes keep their first occurrence. Coordinates are projected here, once per site rather than
once per reading.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airloom.domain import CAPABILITY_COLUMNS, CAPABILITY_FLAG
from airloom.functions.geo import with_utm_coordinates
from airloom.functions.parsing import parse_coordinate, number
from airloom.functions.predicates import all_of
from airloom.operators.keys import deduplicate_by_load_order, get_snapshot_keys
from airloom.sources.scratch import materialize

LOCATION_COLUMNS = ["longitud", "latitud", "st_x", "st_y"]


def with_parsed_coordinates(catalog: DataFrame) -> DataFrame:
    """Parse ``longitud`` and ``latitud`` as numbers."""
    return catalog.withColumns(
        {name: parse_coordinate(col(name)) for name in ("longitud", "latitud")}
    )


def project_catalog(catalog: DataFrame) -> DataFrame:
    """Parse each catalog row's coordinates and add its UTM position in metres."""
    return with_utm_coordinates(with_parsed_coordinates(catalog))


def has_all_weather_variables() -> Column:
    """Return whether a weather catalog row is flagged for all six variables; never null."""
    return all_of(col(name).eqNullSafe(CAPABILITY_FLAG) for name in CAPABILITY_COLUMNS)


def air_sites(catalog: DataFrame) -> DataFrame:
    """Return the air stations with ``estacion``, ``nom_estacion``, ``altitud`` and location columns."""
    attributes = {"nom_estacion": col("nombre"), "altitud": number(col("altitud"))}
    return _deduplicate_catalog(
        catalog.withColumnRenamed("codigo_corto", "estacion"), "estacion", attributes
    )


def weather_sites(catalog: DataFrame) -> DataFrame:
    """Return the weather stations with ``estacion_meteo``, name, altitude, ``capable`` and location columns."""
    attributes = {
        "nom_estacion_meteo": col("nombre"),
        "altitud_meteo": number(col("altitud")),
        "capable": has_all_weather_variables(),
    }
    return _deduplicate_catalog(
        catalog.withColumnRenamed("codigo_corto", "estacion_meteo"),
        "estacion_meteo",
        attributes,
    )


def traffic_sites(catalog: DataFrame) -> DataFrame:
    """Return the traffic sensors with ``id``, ``cod_cent`` and location columns."""
    return _deduplicate_catalog(catalog, "id", {"cod_cent": col("cod_cent")})


def filter_located_sites(sites: DataFrame) -> DataFrame:
    """Keep only sites with projected coordinates."""
    return sites.filter(col("st_x").isNotNull())


@dataclass(frozen=True)
class Sites:
    """Site lookup tables built from the three catalogs."""

    air: DataFrame
    weather: DataFrame
    traffic: DataFrame

    @classmethod
    def from_catalogs(
        cls, air: DataFrame, weather: DataFrame, traffic: DataFrame
    ) -> "Sites":
        # Materialize the air stations because a dataset's query plan references them several times.
        return cls(
            materialize(air_sites(air)), weather_sites(weather), traffic_sites(traffic)
        )


def _deduplicate_catalog(
    catalog: DataFrame, key_column: str, attributes: dict[str, Column]
) -> DataFrame:
    keys = [*get_snapshot_keys(catalog), key_column]
    sites = project_catalog(catalog.filter(col(key_column).isNotNull())).select(
        "row_id",
        *keys,
        *[value.alias(name) for name, value in attributes.items()],
        *LOCATION_COLUMNS
    )
    return deduplicate_by_load_order(sites, keys).drop("row_id")
