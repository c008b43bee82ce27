"""Build the hourly dataset used for scoring and the historical dataset used for training."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    size,
    when,
)

from airloom.domain import (
    HISTORY_MONTHS,
    LIVE_HOURS,
    WEIGHTED_TRAFFIC_COLUMNS,
    VALID_FLAG,
    WEATHER_COLUMNS,
)
from airloom.functions.predicates import all_of, all_not_null
from airloom.functions.times import (
    calendar_parts,
    hours_interval,
    subtract_months,
    timestamp_ntz_literal,
    years_covering,
)
from airloom.operators.air import AIR_COLUMNS, clean_air
from airloom.operators.catalogs import Sites
from airloom.operators.features import filter_series
from airloom.operators.keys import get_snapshot_keys
from airloom.operators.readings import (
    DATE_COLUMNS,
    filter_valid_days,
    group_hours_by_day,
    is_first_reading,
    get_live_cutoff,
    pack_hours,
    valid_readings,
    with_first_valid,
    with_hour_of,
)
from airloom.operators.traffic import traffic_readings, compute_weighted_traffic
from airloom.operators.weather import (
    STATION_DETAIL_COLUMNS,
    assign_nearest_weather_station,
    clean_weather,
    get_reporting_stations,
    group_weather_by_day,
    pivot_hourly_weather,
    get_weather_readings,
)
from airloom.session import run_concurrently
from airloom.sources.scratch import materialize

FEED_NAMES = ("air", "weather", "traffic")

_COLUMNS = [
    *AIR_COLUMNS,
    "estacion_meteo",
    "distance_to_meteo",
    *WEATHER_COLUMNS,
    *STATION_DETAIL_COLUMNS,
]


@dataclass(frozen=True)
class Feeds:
    """DataFrames for the three live feeds, covering any number of snapshots."""

    air: DataFrame
    weather: DataFrame
    traffic: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the feeds keyed by their names in ``FEED_NAMES``."""
        return {name: getattr(self, name) for name in FEED_NAMES}

    def of_snapshots(self, snapshots: list[datetime]) -> "Feeds":
        """Filter every feed to the given snapshots."""
        in_snapshots = col("snapshot_ts").isin(
            [timestamp_ntz_literal(snapshot) for snapshot in snapshots]
        )
        return Feeds(
            **{name: feed.filter(in_snapshots) for name, feed in self.by_name().items()}
        )

    def newest_ready(self) -> tuple[list[datetime], "Feeds"]:
        """Return the timestamp and rows of the latest ready snapshot. Both are empty if none is ready.

        Filtering on a timezone-naive timestamp does not prune Parquet row groups. The additional ``row_id``
        (load order) filter does, which avoids decoding older snapshots.
        """
        min_row_ids = [
            F.min(when(col("feed") == name, col("row_id"))).alias(name)
            for name in FEED_NAMES
        ]
        ready_df = self._all_rows().groupBy("snapshot_ts").agg(*min_row_ids).dropna()
        if (latest := ready_df.orderBy(desc("snapshot_ts")).first()) is None:
            return [], self.of_snapshots([])
        pruned_feeds = Feeds(
            **{
                name: feed.filter(col("row_id") >= latest[name])
                for name, feed in self.by_name().items()
            }
        )
        return [latest.snapshot_ts], pruned_feeds.of_snapshots([latest.snapshot_ts])

    def status(self) -> DataFrame:
        """Return per-feed row counts for each snapshot, flagged ``ready`` if all three feeds have rows."""
        return (
            self._all_rows()
            .groupBy("snapshot_ts")
            .agg(
                *[
                    count_if(col("feed") == name).alias(f"n_{name}")
                    for name in FEED_NAMES
                ]
            )
            .withColumn("ready", all_of(col(f"n_{name}") > 0 for name in FEED_NAMES))
        )

    def ready_snapshots(self) -> list[datetime]:
        """Collect the timestamps of ready snapshots in ascending order. Expect about one per hour."""
        return sorted(
            snapshot
            for (snapshot,) in self.status()
            .filter("ready")
            .select("snapshot_ts")
            .collect()
        )

    def _all_rows(self) -> DataFrame:
        feed_dfs = [
            feed.selectExpr("snapshot_ts", "row_id", f"'{name}' AS feed")
            for name, feed in self.by_name().items()
        ]
        return reduce(DataFrame.union, feed_dfs)


def hourly_dataset(
    feeds: Feeds, sites: Sites, live_hours: int = LIVE_HOURS
) -> DataFrame:
    """Enrich each snapshot's live air readings with nearest-station weather and nearby traffic.

    Readings must have a value and all six weather variables; the traffic sums are nullable. Snapshots are
    processed independently, and every snapshot in ``feeds`` is assumed to be ready.
    """
    cutoff = get_live_cutoff(live_hours)
    station_keys = ["snapshot_ts", "estacion"]

    def prepare_weather() -> tuple[DataFrame, DataFrame]:
        weather_by_day = materialize(group_weather_by_day(feeds.weather, cutoff))
        reporting_stations = (
            feeds.air.select(*station_keys)
            .distinct()
            .join(sites.air, [*get_snapshot_keys(sites.air), "estacion"])
        )
        return weather_by_day, materialize(
            assign_nearest_weather_station(
                reporting_stations, weather_by_day, sites.weather
            )
        )

    def prepare_traffic() -> DataFrame:
        weighted_traffic = compute_weighted_traffic(
            traffic_readings(feeds.traffic), sites.air, sites.traffic
        )
        return materialize(
            group_hours_by_day(
                weighted_traffic.withColumnRenamed("fecha", "ts"),
                station_keys,
                WEIGHTED_TRAFFIC_COLUMNS,
                "traffic",
            )
        )

    (weather, stations), traffic = run_concurrently(
        feeds.air.sparkSession, prepare_weather, prepare_traffic
    )
    daily_df = pack_hours(feeds.air).join(
        traffic, [*station_keys, *DATE_COLUMNS], "left"
    )
    return (
        _join_readings_with_weather(daily_df, stations, weather, cutoff)
        .filter(all_not_null(["valor", *WEATHER_COLUMNS]))
        .transform(with_hour_of, "traffic")
        .selectExpr("snapshot_ts", *_COLUMNS, *WEIGHTED_TRAFFIC_COLUMNS)
        .withColumns(calendar_parts(col("ts")))
    )


def _join_readings_with_weather(
    air: DataFrame, stations: DataFrame, weather: DataFrame, cutoff: Column
) -> DataFrame:
    """Join valid readings to their station and to the weather for the same hour, with no fallback to other hours.

    All joins run at daily grain. Weather station details are null for readings without weather data.
    """
    snapshot_keys = get_snapshot_keys(air)
    daily_df = (
        pack_hours(air)
        .join(stations, [*snapshot_keys, "estacion"], "left")
        .join(weather, [*snapshot_keys, "estacion_meteo", *DATE_COLUMNS], "left")
    )
    has_weather = coalesce(*WEATHER_COLUMNS).isNotNull()
    readings = with_hour_of(valid_readings(daily_df, cutoff), "weather")
    return readings.withColumns(
        {name: when(has_weather, col(name)) for name in STATION_DETAIL_COLUMNS}
    )


class HistoryPipeline:
    """Pipeline that builds the dataset for the ``months`` before ``as_of`` from the yearly archives.

    Shared intermediate stages are computed lazily and cached. ``source`` returns a fingerprint of the inputs,
    which lets a job detect a dataset that it has already built.
    """

    def __init__(
        self,
        air_archive: DataFrame,
        weather_archive: DataFrame,
        air_sites: DataFrame,
        weather_sites: DataFrame,
        as_of: datetime,
        months: int = HISTORY_MONTHS,
        source: Callable[[], str] | None = None,
    ):
        year_filter = col("file_year").isin(years_covering(as_of, months))
        self.as_of = as_of
        self.months = months
        self._source = source
        self.cutoff = subtract_months(as_of, months)
        self.air_raw = air_archive.filter(year_filter)
        self.weather_raw = weather_archive.filter(year_filter)
        self._air_sites = air_sites
        self._weather_sites = weather_sites

    @cached_property
    def source(self) -> str:
        """The input fingerprint. Defaults to a random UUID so unknown inputs never match a previous build."""
        return self._source() if self._source else uuid.uuid4().hex

    def air_clean(self) -> DataFrame:
        """Return valid air readings from the selected yearly files, without applying the cutoff."""
        return clean_air(self.air_raw, self._air_sites)

    def weather_clean(self) -> DataFrame:
        """Return hourly weather for ``capable`` stations from the selected files, without applying the cutoff."""
        return clean_weather(
            pivot_hourly_weather(self.weather_raw), self._weather_sites
        )

    def nearest(self) -> DataFrame:
        """Return the reporting air stations that have an assigned weather station."""
        air_stations = (
            valid_readings(self.air_raw)
            .select("estacion")
            .distinct()
            .join(self._air_sites, "estacion")
        )
        weather_stations = get_reporting_stations(self.weather_raw)
        return assign_nearest_weather_station(
            air_stations, weather_stations, self._weather_sites
        ).filter(col("estacion_meteo").isNotNull())

    def dataset(self) -> DataFrame:
        """Return air readings since the cutoff joined to hourly weather, including duplicates and incomplete rows."""
        return self._dataset_of(self.air_raw, lit(True))

    def first_readings(
        self, code: int | None = None, stations: Sequence[int] | None = None
    ) -> DataFrame:
        """Return ``dataset`` deduplicated to the first reading per series and hour, flagged ``is_first``.

        If ``code`` is given, ``filter_series`` restricts the result to that code and ``stations``.
        """
        air = (
            self.air_raw
            if code is None
            else filter_series(self.air_raw, code, stations)
        )
        daily_df, _ = run_concurrently(
            air.sparkSession, lambda: with_first_valid(air), lambda: self._weather_days
        )
        return self._dataset_of(daily_df, is_first_reading()).withColumn(
            "is_first", lit(True)
        )

    def row_counts(self) -> DataFrame:
        """Return ``n_rows`` for each ``stage`` up to the dataset, without fully building any stage."""

        def count_valid_hours(predicate: Callable[[Column], Column]) -> Column:
            return F.sum(
                size(
                    F.filter(
                        "flags",
                        lambda flag, index: (flag == VALID_FLAG) & predicate(index + 1),
                    )
                )
            )

        station_counts = (
            filter_valid_days(self.air_raw)
            .groupBy("estacion")
            .agg(
                count_valid_hours(lambda _: lit(True)).alias("valid"),
                count_valid_hours(
                    lambda hour: col("day_start") + hours_interval(hour)
                    >= timestamp_ntz_literal(self.cutoff)
                ).alias("recent"),
            )
        )
        # Encode each day's non-null hours as a bitmask to reduce shuffle size.
        daily_weather_counts = (
            get_weather_readings(self.weather_raw)
            .filter(col("valor").isNotNull())
            .groupBy("estacion_meteo", col("ts") - hours_interval(col("hora")))
            .agg(expr("bit_count(bit_or(shiftleft(1, hora)))").alias("n_hours"))
            .join(self._weather_sites.filter("capable"), "estacion_meteo", "left_semi")
        )
        return unpivot_stage_counts(
            self.air_raw.agg(count("*").alias("air_raw")),
            self.weather_raw.agg(count("*").alias("weather_raw")),
            daily_weather_counts.agg(F.sum("n_hours").alias("weather_clean")),
            station_counts.join(self._stations, "estacion", "left").agg(
                F.sum("valid").alias("air_clean"),
                count("estacion_meteo").alias("nearest"),
                F.sum("recent").alias("historical"),
            ),
        )

    def _dataset_of(self, air: DataFrame, condition: Column) -> DataFrame:
        readings = _join_readings_with_weather(
            air, self._stations, self._weather_days, timestamp_ntz_literal(self.cutoff)
        )
        return (
            readings.filter(condition)
            .selectExpr(*_COLUMNS)
            .withColumns(calendar_parts(col("ts")))
        )

    @cached_property
    def _weather_days(self) -> DataFrame:
        assigned_stations = self._stations.select(
            col("estacion_meteo").alias("estacion")
        )
        return materialize(
            group_weather_by_day(
                self.weather_raw.join(assigned_stations, "estacion", "left_semi"),
                timestamp_ntz_literal(self.cutoff),
            )
        )

    @cached_property
    def _stations(self) -> DataFrame:
        # The cutoff is not applied here: a weather station is a candidate regardless of the age of its readings.
        return materialize(
            assign_nearest_weather_station(
                self._air_sites,
                get_reporting_stations(self.weather_raw),
                self._weather_sites,
            )
        )


def unpivot_stage_counts(*count_dfs: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames with one count column per stage into ``stage`` and ``n_rows`` columns."""
    return reduce(
        DataFrame.union,
        [df.unpivot([], df.columns, "stage", "n_rows") for df in count_dfs],
    ).fillna(0)
