"""Load the input tables of a data directory and prepare them for operators and jobs."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airloom.domain import HISTORY_MONTHS, TARGET_CODE
from airloom.operators import catalogs
from airloom.operators.datasets import FEED_NAMES, Feeds, HistoryPipeline
from airloom.operators.features import build_features
from airloom.operators.readings import pack_hours
from airloom.operators.traffic import traffic_readings
from airloom.plans.workspace import Workspace
from airloom.sources.folder import Folder
from airloom.sources.scratch import create_scratch_folder
from airloom.sources.tables import Tables, repartition_if_small

# Default reference timestamp that queries use as the current time.
AS_OF = datetime(2026, 4, 1)


class Inputs(Tables):
    """The input tables of a data directory, plus derived inputs shared by several queries."""

    def days(self, table_name: str) -> DataFrame:
        """Load one of the four wide tables and prepare it for unpivoting."""
        return repartition_if_small(pack_hours(self[table_name]))

    def traffic_readings(self) -> DataFrame:
        """Return the traffic feed as typed readings."""
        return traffic_readings(self["traffic_feed"])

    def air_sites(self) -> DataFrame:
        """Return the air quality station catalogue entries."""
        return catalogs.air_sites(self["air_stations"])

    def weather_sites(self) -> DataFrame:
        """Return the weather station catalogue entries."""
        return catalogs.weather_sites(self["weather_stations"])

    def traffic_sites(self) -> DataFrame:
        """Return the traffic sensor catalogue entries."""
        return catalogs.traffic_sites(self["traffic_sensors"])

    def sites(self) -> catalogs.Sites:
        """Return the entries of all three catalogues."""
        return catalogs.Sites.from_catalogs(
            self["air_stations"], self["weather_stations"], self["traffic_sensors"]
        )

    def feeds(self) -> Feeds:
        """Return the three live feeds as batch DataFrames."""
        return Feeds(
            self.days("air_feed"), self.days("weather_feed"), self["traffic_feed"]
        )

    def feed_version(self) -> str:
        """Return the ``version`` of the hourly datasets' source tables. Call this before reading any of them."""
        feed_tables = [f"{name}_feed" for name in FEED_NAMES]
        return self.version(
            *feed_tables, "air_stations", "weather_stations", "traffic_sensors"
        )

    def feed_streams(self) -> Feeds:
        """Return the three live feeds as streaming DataFrames."""
        return Feeds(*[self.stream(f"{name}_feed") for name in FEED_NAMES])

    def history(self, as_of: datetime, months: int = HISTORY_MONTHS) -> HistoryPipeline:
        """Build the history pipeline for the archived months before ``as_of``."""
        archives = self.days("air_archive"), self.days("weather_archive")
        get_version = partial(
            self.version,
            "air_archive",
            "weather_archive",
            "air_stations",
            "weather_stations",
        )
        return HistoryPipeline(
            *archives,
            self.air_sites(),
            self.weather_sites(),
            as_of,
            months,
            get_version,
        )

    def fetched_files(self) -> DataFrame:
        """Union the landed files with any additional files, such as older deliveries and catalogues."""
        has_extra_files = Folder(self.spark, self.data_dir).exists(
            "further_files.parquet"
        )
        return (
            self["landed_files"].union(self["further_files"])
            if has_extra_files
            else self["landed_files"]
        )

    def target_features(
        self,
        as_of: datetime,
        code: int = TARGET_CODE,
        stations: Sequence[int] | None = None,
    ) -> DataFrame:
        """Build historical features for the target measurement code, optionally filtered to ``stations``."""
        return build_features(self.history(as_of).first_readings(code, stations))


def resolve_workspace(
    spark: SparkSession, out_dir: str | None, models_dir: str | None = None
) -> Workspace:
    """Return a workspace at ``out_dir``, defaulting to a new folder in the shared checkpoint directory."""
    return Workspace(spark, out_dir or create_scratch_folder(spark), models_dir)
