"""Air readings enriched with station metadata."""

from pyspark.sql import Column, DataFrame

from airloom.domain import SERIES_HOUR_KEY
from airloom.operators.catalogs import LOCATION_COLUMNS
from airloom.operators.keys import lookup_join, get_snapshot_keys
from airloom.operators.readings import pack_hours, valid_readings

AIR_COLUMNS = [
    "row_id",
    *SERIES_HOUR_KEY,
    "valor",
    "nom_estacion",
    "altitud",
    *LOCATION_COLUMNS,
]


def clean_air(
    wide_df: DataFrame, sites: DataFrame, since: Column | None = None
) -> DataFrame:
    """Return valid readings with station name, altitude and location, which are null for stations not in the catalog.

    Stations are joined to the daily rows before those are exploded into 24 times as many hourly rows.
    """
    daily_df = lookup_join(
        pack_hours(wide_df),
        sites,
        [*get_snapshot_keys(wide_df, sites), "estacion"],
        "left",
    )
    return valid_readings(daily_df, since).select(
        *get_snapshot_keys(wide_df), *AIR_COLUMNS
    )
