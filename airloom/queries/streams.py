"""Streaming jobs over a data directory.

Each job reads its input tables as file streams, processes all available data, then stops and returns its output.
Rerunning with the same ``out_dir`` processes only the files added since the previous run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airloom.domain import TARGET_CODE
from airloom.queries.inputs import Inputs, resolve_workspace
from airloom.streaming.monitoring import DailyScorecard, LiveAlerts
from airloom.streaming.readings import (
    CurrentWeather,
    FirstReadings,
    Ingest,
    SeriesFeatures,
)
from airloom.streaming.snapshots import Enrich, Score, SnapshotStatus
from airloom.streaming.traffic import TrafficHistory


def stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each air quality and weather file into valid hourly readings as it lands."""
    return Ingest(
        Inputs(spark, data_dir).stream("landed_files"),
        resolve_workspace(spark, out_dir),
    ).catch_up()


def stream_dedup_late(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate air quality readings across overlapping snapshots, accepting data up to 48 hours late."""
    return FirstReadings(
        Inputs(spark, data_dir).stream("air_feed"), resolve_workspace(spark, out_dir)
    ).catch_up()


def stream_series_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update lag and rolling features incrementally, correcting subsequent rows when a late reading fills a gap."""
    return SeriesFeatures(
        Inputs(spark, data_dir).stream("air_feed"), resolve_workspace(spark, out_dir)
    ).catch_up()


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert weather readings from each snapshot, keeping one current row per station and hour."""
    inputs = Inputs(spark, data_dir)
    workspace = resolve_workspace(spark, out_dir)
    return CurrentWeather(
        inputs.stream("weather_feed"), inputs.weather_sites(), workspace
    ).catch_up()


def stream_traffic_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate weighted traffic per station and hour, deduplicating readings by sensor and hour."""
    inputs = Inputs(spark, data_dir)
    workspace = resolve_workspace(spark, out_dir)
    traffic_stream = inputs.stream("traffic_feed")
    return TrafficHistory(
        traffic_stream, inputs.air_sites(), inputs.traffic_sites(), workspace
    ).catch_up()


def stream_snapshot_ready(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mark each snapshot as ready once its air quality, weather and traffic feeds have all arrived."""
    return SnapshotStatus(
        Inputs(spark, data_dir).feed_streams(), resolve_workspace(spark, out_dir)
    ).catch_up()


def stream_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each snapshot's dataset as soon as its three feeds have arrived."""
    inputs = Inputs(spark, data_dir)
    return Enrich(
        inputs.feed_streams(), inputs.sites(), resolve_workspace(spark, out_dir)
    ).catch_up()


def stream_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    code: int = TARGET_CODE,
    stations: Sequence[int] | None = None,
) -> DataFrame:
    """Score every snapshot as it arrives, and log each station-hour exactly once."""
    inputs = Inputs(spark, data_dir)
    workspace = resolve_workspace(spark, out_dir, models_dir)
    workspace.registry.save_active(inputs["station_models"])
    return Score(
        inputs.feed_streams(), inputs.sites(), workspace, code, stations
    ).catch_up()


def stream_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each station's daily accuracy metrics as predictions are logged."""
    return DailyScorecard(
        Inputs(spark, data_dir).stream("prediction_log"),
        resolve_workspace(spark, out_dir),
    ).catch_up()


def stream_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise alerts as predictions are logged, comparing each error with the station's running mean error."""
    return LiveAlerts(
        Inputs(spark, data_dir).stream("prediction_log"),
        resolve_workspace(spark, out_dir),
    ).catch_up()
