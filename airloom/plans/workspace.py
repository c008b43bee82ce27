"""Layout of the output directory that jobs use to share results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from airloom.models.registry import ModelRegistry
from airloom.sources.dataset_store import SnapshotDatasets
from airloom.sources.landed import UNREADABLE_SCHEMA
from airloom.sources.prediction_log import PredictionLog
from airloom.sources.published import PublishedTable
from airloom.sources.raw_archive import RawArchive


@dataclass(frozen=True)
class Workspace:
    """An output directory. Models are stored under it unless ``models_dir`` is set."""

    spark: SparkSession
    root: str
    models_dir: str | None = None

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: str | None = None, **table_options
    ) -> PublishedTable:
        """Return a table in the workspace. If ``schema`` is given, it can be read before the first write."""
        return PublishedTable(self.spark, self.path(name), schema, **table_options)

    @property
    def raw_archive(self) -> RawArchive:
        """The archive of unmodified downloaded files."""
        return RawArchive(self.spark, self.path("raw"))

    @property
    def unreadable_files(self) -> PublishedTable:
        """The table of downloaded files that failed to parse, with the failure reason."""
        return self.table("unreadable_files", UNREADABLE_SCHEMA)

    @property
    def datasets(self) -> SnapshotDatasets:
        """The per-snapshot datasets of air readings enriched with weather and traffic."""
        return SnapshotDatasets(self.spark, self.path("hourly_datasets"))

    @property
    def history(self) -> PublishedTable:
        """The historical dataset used as the base for retraining."""
        return self.table("historical_dataset")

    @property
    def registry(self) -> ModelRegistry:
        """The registry of per-series models."""
        return ModelRegistry(self.spark, self.models_dir or self.path("models"))

    @property
    def log(self) -> PredictionLog:
        """The log of past predictions."""
        return PredictionLog(self.spark, self.path("predictions"))
