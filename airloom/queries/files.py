"""Queries over the fetched files. Unreadable files produce no rows and are recorded in ``unreadable_files``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, when

from airloom.domain import SERIES_HOUR_KEY, TRAFFIC_COLUMNS
from airloom.functions.parsing import number
from airloom.functions.times import parse_snapshot_time
from airloom.operators.catalogs import (
    has_all_weather_variables,
    with_parsed_coordinates,
)
from airloom.operators.readings import unpivot_hours
from airloom.operators.site_versions import build_site_versions
from airloom.operators.traffic import traffic_readings
from airloom.plans.upkeep import combine_archives
from airloom.queries.inputs import AS_OF, Inputs, resolve_workspace
from airloom.sources import landed
from airloom.sources.landed import FileLayout, ParsedFiles, get_current_files
from airloom.sources.scratch import scratch_scope

_RECORD_KEYS = ["file_id", "record_no"]
_READING_COLUMNS = [*_RECORD_KEYS, "hora", *SERIES_HOUR_KEY, "valor", "validacion"]


def land_raw_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive every fetched feed and catalogue file, and return metadata for all archived objects."""
    archive = resolve_workspace(spark, out_dir).raw_archive
    archive.store(Inputs(spark, data_dir)["landed_files"])
    return archive.objects().select(
        "object_path",
        "file_id",
        "category",
        parse_snapshot_time(col("snapshot_id")).alias("snapshot_ts"),
        length("payload").cast("bigint").alias("n_bytes"),
        sha2("payload", 256).alias("sha256"),
    )


def scan_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_id: str = "20260401_030514",
) -> DataFrame:
    """Read one snapshot from the raw archive and check that each of its files can be parsed."""
    archive = resolve_workspace(spark, out_dir).raw_archive
    archive.store(Inputs(spark, data_dir)["landed_files"])
    files_df = archive.objects([snapshot_id])
    metadata_df = files_df.select(
        "file_id", "category", "kind", "file_name", col("time").alias("time_key")
    )
    return metadata_df.join(
        ParsedFiles(files_df, landed.SNAPSHOT_LAYOUTS).summary(), "file_id"
    )


def scan_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently landed file for each feed and catalogue."""
    return landed.get_latest_matching_files(Inputs(spark, data_dir)["landed_files"])


def scan_air_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the landed air quality CSV files into typed hourly readings."""
    return unpivot_hours(
        _load_records(spark, data_dir, out_dir, landed.AIR_MEASURE)
    ).select(*_READING_COLUMNS)


def scan_weather_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the landed weather JSON documents into typed hourly readings."""
    return unpivot_hours(
        _load_records(spark, data_dir, out_dir, landed.WEATHER_MEASURE)
    ).select(*_READING_COLUMNS)


def scan_traffic_xml(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the landed traffic XML files into sensor readings, each timestamped with its source file's hour."""
    records_df = _load_records(spark, data_dir, out_dir, landed.TRAFFIC_MEASURE)
    return traffic_readings(records_df).select(
        *_RECORD_KEYS, "fecha", "idelem", *TRAFFIC_COLUMNS
    )


def scan_station_catalogs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the landed air quality and weather station catalogues into one typed table."""
    records_df = _load_records(
        spark, data_dir, out_dir, landed.AIR_STATIONS, landed.WEATHER_STATIONS
    )
    attribute_columns = ["nombre", "altitud", "longitud", "latitud", "capable"]
    return _cast_catalog_columns(records_df).select(
        *_RECORD_KEYS, "category", "codigo_corto", *attribute_columns
    )


def scan_traffic_catalog_lenient(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the landed traffic sensor catalogues, tolerating invalid UTF-8 bytes."""
    records_df = _load_records(spark, data_dir, out_dir, landed.TRAFFIC_STATIONS)
    return with_parsed_coordinates(records_df).select(
        *_RECORD_KEYS, "id", "cod_cent", "nombre", "longitud", "latitud"
    )


def catalog_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the version history of each station and sensor, tracking location, name and equipment changes."""
    workspace = resolve_workspace(spark, out_dir)
    versions_table = workspace.table("site_versions")
    with scratch_scope():
        parsed = ParsedFiles(
            get_current_files(Inputs(spark, data_dir).fetched_files()),
            landed.CATALOG_LAYOUTS,
        )
        parsed.report_unreadable(workspace.unreadable_files)
        keys = {
            "site_id": coalesce("codigo_corto", "id"),
            "snapshot_ts": parse_snapshot_time(col("snapshot_id")),
        }
        versions_table.replace(
            build_site_versions(
                _cast_catalog_columns(parsed.records()).withColumns(keys)
            )
        )
    return versions_table.read()


def union_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Union the yearly archive files by column name and return hourly readings for the last six months."""
    tables = combine_archives(
        Inputs(spark, data_dir)["landed_files"],
        resolve_workspace(spark, out_dir),
        as_of,
    )
    return tables["air"].union(tables["weather"])


def _load_records(
    spark: SparkSession, data_dir: str, out_dir: str | None, *layouts: FileLayout
) -> DataFrame:
    parsed = ParsedFiles(
        get_current_files(Inputs(spark, data_dir)["landed_files"]), layouts
    )
    parsed.report_unreadable(resolve_workspace(spark, out_dir).unreadable_files)
    return parsed.records()


def _cast_catalog_columns(records_df: DataFrame) -> DataFrame:
    capable = when(
        col("category") == landed.WEATHER_STATIONS.category, has_all_weather_variables()
    )
    return with_parsed_coordinates(records_df).withColumns(
        {"altitud": number(col("altitud")), "capable": capable}
    )
