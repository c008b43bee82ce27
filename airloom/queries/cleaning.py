"""Data cleaning and data quality queries over the loaded feeds and archives."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airloom.domain import SERIES_HOUR_KEY
from airloom.models.selection import active_models
from airloom.operators import air, quality, readings, sketches, traffic, weather
from airloom.operators.features import get_valid_readings
from airloom.plans import upkeep
from airloom.queries.inputs import AS_OF, Inputs, resolve_workspace


def unpivot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the air archive's wide daily rows into typed hourly rows, without filtering."""
    hourly_readings = readings.unpivot_hours(
        Inputs(spark, data_dir).days("air_archive")
    )
    return hourly_readings.select(
        "row_id", "hora", *SERIES_HOUR_KEY, "valor", "validacion"
    )


def clean_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings from the last 48 hours of each air snapshot, with station details."""
    inputs = Inputs(spark, data_dir)
    return air.clean_air(
        inputs.days("air_feed"), inputs.air_sites(), readings.get_live_cutoff()
    )


def clean_air_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the valid air readings from the archive files covering the last six months, with station details."""
    return Inputs(spark, data_dir).history(as_of).air_clean()


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 48 hours of each weather snapshot, one row per fully equipped station and hour."""
    inputs = Inputs(spark, data_dir)
    hourly_weather = weather.pivot_hourly_weather(
        inputs.days("weather_feed"), readings.get_live_cutoff()
    )
    return weather.clean_weather(hourly_weather, inputs.weather_sites())


def clean_weather_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return weather from the archives covering the last six months, one row per fully equipped station and hour."""
    return Inputs(spark, data_dir).history(as_of).weather_clean()


def clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all traffic readings with typed columns and sensor details."""
    inputs = Inputs(spark, data_dir)
    return traffic.clean_traffic(inputs.traffic_readings(), inputs.traffic_sites())


def dedup_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Deduplicate the history to one valid row per series and hour."""
    return get_valid_readings(
        Inputs(spark, data_dir).history(as_of).first_readings()
    ).drop("described")


def upsert_live_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the air snapshots into the current readings table, which is seeded from the archive."""
    inputs = Inputs(spark, data_dir)
    workspace = resolve_workspace(spark, out_dir)
    return upkeep.upsert_live_readings(
        inputs.days("air_archive"), inputs.days("air_feed"), workspace
    )


def rejected_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the archived air readings that fail validation, each with its rejection reason."""
    quarantine = resolve_workspace(spark, out_dir).table("quarantine")
    quarantine.replace(
        quality.get_rejected_readings(Inputs(spark, data_dir).days("air_archive"))
    )
    return quarantine.read()


def stage_row_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the rows remaining after each pipeline stage, from the yearly archives to the training features."""
    return quality.count_rows_by_stage(Inputs(spark, data_dir).history(as_of))


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each series (station and measurement code) with its time range and whether it has a model."""
    inputs = Inputs(spark, data_dir)
    valid_df = readings.valid_readings(inputs.days("air_archive"))
    return quality.build_series_inventory(
        valid_df, active_models(inputs["station_models"])
    )


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay until live air readings first become valid, and their revisions across snapshots."""
    return quality.summarize_reading_revisions(Inputs(spark, data_dir).days("air_feed"))


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_hours: int = quality.MIN_STUCK_HOURS
) -> DataFrame:
    """Find runs where an archived series repeats the same value for at least ``min_hours`` (12 by default)."""
    return quality.find_stuck_runs(
        Inputs(spark, data_dir).days("air_archive"), min_hours
    )


def weather_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the hours with partially or entirely missing weather data for each station and month."""
    return quality.compute_weather_coverage(
        Inputs(spark, data_dir).history(as_of).dataset()
    )


def unplaced_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stations and sensors that report data but have no usable location in their catalogue."""
    inputs = Inputs(spark, data_dir)
    unlocated_by_network = {
        "air": quality.find_unlocated_sources(
            inputs["air_feed"], "estacion", inputs.air_sites(), "estacion"
        ),
        "meteo": quality.find_unlocated_sources(
            inputs["weather_feed"], "estacion", inputs.weather_sites(), "estacion_meteo"
        ),
        "traffic": quality.find_unlocated_sources(
            inputs["traffic_feed"], "idelem", inputs.traffic_sites(), "id"
        ),
    }
    return reduce(
        DataFrame.union,
        [
            df.select(lit(network).alias("network"), "*")
            for network, df in unlocated_by_network.items()
        ],
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pollutant's monthly quantiles across the network."""
    return sketches.estimate_reading_quantiles(
        readings.valid_readings(Inputs(spark, data_dir).days("air_archive"))
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting and working traffic sensors per hour."""
    return sketches.estimate_active_sensors(Inputs(spark, data_dir).traffic_readings())
