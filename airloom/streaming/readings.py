"""Streaming jobs for air quality and weather readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    lit,
    shiftright,
    some,
    when,
)

from airloom.domain import (
    LIVE_HOURS,
    SERIES_KEY,
    SERIES_HOUR_KEY,
    WEATHER_COLUMNS,
    WEATHER_CODES,
)
from airloom.functions.times import hours_interval, timestamp_ntz_literal, with_date
from airloom.operators.features import WARM_UP_ROWS, series_window, with_earlier_values
from airloom.operators.readings import (
    SERIES_DAY,
    VERSIONED_VALUE_TYPE,
    get_live_cutoff,
    pack_hours,
    valid_readings,
    build_versioned_value,
)
from airloom.operators.weather import get_weather_readings
from airloom.plans.workspace import Workspace
from airloom.session import get_partition_count
from airloom.sources.landed import (
    AIR_MEASURE,
    WEATHER_MEASURE,
    ParsedFiles,
    repartition_files,
)
from airloom.sources.scratch import materialize
from airloom.streaming.first_arrivals import FirstArrivals
from airloom.streaming.job import StreamJob, lacks_batch

_KEY_SCHEMA = "estacion bigint, magnitud int, ts timestamp_ntz"
# Duplicate rows for a day are co-located and combined in one task, but only within blocks of 2**16 loaded rows.
_BLOCK_BITS = 16


class Ingest(StreamJob):
    """Parses air and weather files into valid readings as they land. Corrupt files are reported and skipped."""

    name = "ingest"

    def __init__(self, landed_files: DataFrame, workspace: Workspace):
        super().__init__(
            landed_files.filter(AIR_MEASURE.applies() | WEATHER_MEASURE.applies()),
            workspace,
        )
        self._readings = self.table(
            "readings",
            f"file_id bigint, record_no int, category string, snapshot_id string, {_KEY_SCHEMA}, valor double",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if lacks_batch(self._readings, batch_id):
            parsed = ParsedFiles(
                repartition_files(batch_df), [AIR_MEASURE, WEATHER_MEASURE]
            )
            parsed.report_unreadable(self.workspace.unreadable_files)
            readings = valid_readings(parsed.records())
            columns = [
                "file_id",
                "record_no",
                "category",
                "snapshot_id",
                *SERIES_HOUR_KEY,
                "valor",
            ]
            self._readings.append(readings.select(*columns), batch=batch_id)

    def result(self) -> DataFrame:
        return self._readings.read()


def _repartition_feed(feed: DataFrame) -> DataFrame:
    """Repartition a wide-format feed across the cores, since a snapshot may arrive as a single file."""
    daily_df = pack_hours(feed).select(
        "row_id", "snapshot_ts", *SERIES_DAY, "raw_values", "flags"
    )
    return daily_df.repartition(
        get_partition_count(feed.sparkSession),
        *SERIES_DAY,
        shiftright("row_id", _BLOCK_BITS),
    )


class _AirArrivals(FirstArrivals):
    """Deduplicates air readings, keeping each from the first snapshot in which it is valid and live."""

    def __init__(self, air_feed: DataFrame, workspace: Workspace):
        readings = valid_readings(_repartition_feed(air_feed), get_live_cutoff())
        projected_df = readings.select(
            *SERIES_HOUR_KEY, "valor", "snapshot_ts", "row_id"
        )
        super().__init__(air_feed, projected_df, SERIES_KEY, "ts", workspace)


class FirstReadings(_AirArrivals):
    """Emits each air reading once, ignoring later revisions and retractions."""

    name = "first_readings"

    def result(self) -> DataFrame:
        return self.firsts.read().drop("row_id", "ts_date")


class SeriesFeatures(_AirArrivals):
    """Incrementally updates lag and rolling features, recomputing the rows that follow a late-arriving reading.

    The state is the tail of each series: the hours that can still change and the 24 preceding rows, which may
    be arbitrarily old.
    """

    name = "series_features"
    _VALUES = ["valor", "valor_lag1", "valor_lag24", "valor_roll24", "valor_std24"]

    def __init__(self, air_feed: DataFrame, workspace: Workspace):
        super().__init__(air_feed, workspace)
        value_schema = ", ".join(f"{name} double" for name in self._VALUES)
        self._features = self.table(
            "features",
            f"{_KEY_SCHEMA}, {value_schema}, ts_date date",
            partition_by="ts_date",
        )
        self._tails = self.table("tails", f"{_KEY_SCHEMA}, valor double")

    def on_arrival(
        self, changes_df: DataFrame, current_df: DataFrame, batch_id: int
    ) -> None:
        if not lacks_batch(self._tails, batch_id):
            return
        (latest_snapshot_ts,) = changes_df.agg(F.max("snapshot_ts")).first()
        retained_df = (
            self._tails.read()
            .join(changes_df, SERIES_HOUR_KEY, "left_anti")
            .withColumn("is_new", lit(False))
        )
        series_df = retained_df.unionByName(
            changes_df.select(*SERIES_HOUR_KEY, "valor", lit(True).alias("is_new"))
        )
        window = series_window(series_df)
        live_cutoff = timestamp_ntz_literal(latest_snapshot_ts) - hours_interval(
            LIVE_HOURS
        )
        series_df = materialize(
            # A faulty reading also counts as a change, since it may have replaced a usable one.
            series_df.withColumn(
                "changed",
                some("is_new").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .filter(col("valor") >= 0)
            .withColumn(
                "in_tail",
                coalesce(
                    lead("ts", WARM_UP_ROWS).over(window) >= live_cutoff, lit(True)
                ),
            )
            .transform(with_earlier_values)
        )
        if lacks_batch(self._features, batch_id):
            updated_df = with_date(
                series_df.filter("changed").select(*SERIES_HOUR_KEY, *self._VALUES)
            )
            stale_keys = updated_df.select(*SERIES_HOUR_KEY, "ts_date").union(
                changes_df.select(*SERIES_HOUR_KEY, "ts_date")
            )
            partitions = self._features.partitions_of(stale_keys)
            unchanged_df = self._features.read(partitions).join(
                stale_keys, SERIES_HOUR_KEY, "left_anti"
            )
            self._features.replace(
                unchanged_df.unionByName(updated_df), partitions, batch=batch_id
            )
        self._tails.replace(
            series_df.filter("in_tail").select(*SERIES_HOUR_KEY, "valor"),
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        return self._features.read().drop("ts_date")


class CurrentWeather(StreamJob):
    """Maintains one row per capable station and hour, taking each variable from the latest snapshot that has it.

    Every value is stored with its source version, so rows may arrive out of order and replays are idempotent.
    """

    name = "current_weather"
    _KEYS = ["estacion_meteo", "ts"]
    _SOURCES = [f"{name}_source" for name in WEATHER_COLUMNS]

    def __init__(
        self, weather_feed: DataFrame, weather_sites: DataFrame, workspace: Workspace
    ):
        super().__init__(_repartition_feed(weather_feed), workspace)
        self._capable = weather_sites.filter("capable")
        value_schema = ", ".join(
            f"{name} double, {name}_source {VERSIONED_VALUE_TYPE}"
            for name in WEATHER_COLUMNS
        )
        schema = f"estacion_meteo bigint, ts timestamp_ntz, {value_schema}, updated_at timestamp_ntz, ts_date date"
        self._weather = self.table("weather", schema, partition_by="ts_date")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_by_code = (
            get_weather_readings(batch_df, get_live_cutoff())
            .groupBy(*self._KEYS, "magnitud")
            .agg(
                F.max(when(col("valor").isNotNull(), build_versioned_value())).alias(
                    "source"
                )
            )
        )
        source_columns = [
            when(col("magnitud") == code, col("source")).alias(source)
            for source, code in zip(self._SOURCES, WEATHER_CODES.values())
        ]
        hourly_df = self._newest(latest_by_code.select(*self._KEYS, *source_columns))
        updates_df = materialize(
            hourly_df.join(self._capable, "estacion_meteo", "left_semi")
        )
        self._weather.merge(
            updates_df,
            lambda existing, incoming: self._newest(existing.unionByName(incoming)),
        )

    def result(self) -> DataFrame:
        return self._weather.read().select(*self._KEYS, *WEATHER_COLUMNS, "updated_at")

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = {
            name: col(source).valor
            for name, source in zip(WEATHER_COLUMNS, self._SOURCES)
        }
        updated_at = greatest(*[col(source).snapshot_ts for source in self._SOURCES])
        return (
            df.groupBy(*self._KEYS)
            .agg(*[F.max(source).alias(source) for source in self._SOURCES])
            .withColumns(value_columns | {"updated_at": updated_at})
            .filter(col("updated_at").isNotNull())
            .transform(with_date)
        )
