"""Model registry that tracks the active model and version history of each series."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    input_file_name,
    lit,
    size,
    split,
)

from airloom.domain import SERIES_KEY
from airloom.models.selection import (
    MODEL_KEY,
    active_models,
    get_forests,
    select_preferred_models,
)
from airloom.models.trees import FOREST_TYPE
from airloom.sources.published import JournaledStore
from airloom.sources.scratch import materialize

_SCHEMAS = {
    "versions": (
        "estacion bigint, magnitud int, model_id bigint, origin string, saved_at timestamp_ntz, rmse double, "
        "n_trees int, n_nodes bigint, n_train bigint, n_test bigint, baseline_rmse double, active boolean"
    ),
    "forests": f"estacion bigint, magnitud int, model_id bigint, part int, forest {FOREST_TYPE}",
}
FOREST_WRITE_OPTIONS = {
    # Keep row groups small: each row is a whole forest, and readers decode a full row group at once.
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    # With dictionary encoding disabled, the v2 writer delta-encodes the child indices.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#forest.left.list.element": "false",
    "parquet.enable.dictionary#forest.right.list.element": "false",
    "compression": "zstd",
}


class StagedForests(NamedTuple):
    """Forests written to the registry directory but not yet activated."""

    name: str
    rows: DataFrame


class ModelRegistry(JournaledStore):
    """Versioned model store. Commits are atomic, so an interruption never leaves a series partially updated."""

    def versions(self) -> DataFrame:
        """Return the metadata and ``active`` flag of every saved model version."""
        return self._read("versions")

    def entries(self) -> DataFrame:
        """Return the metadata of each series' active model."""
        return self.versions().filter("active").drop("active")

    def forests(self) -> DataFrame:
        """Return the forest of each series' active model."""
        return self._read("forests")

    def save(self, models: DataFrame) -> None:
        """Register model files. A newer model replaces a series' active model regardless of its score.

        A published model never replaces a locally trained one, and already registered files are skipped.
        """
        new_models = materialize(
            _extract_model_metadata(models).join(
                self.versions(), MODEL_KEY, "left_anti"
            )
        )
        if new_models.isEmpty():
            return
        preferred = select_preferred_models(
            self.entries().unionByName(new_models)
        ).select(*SERIES_KEY, col("model_id").alias("best"))
        versions = new_models.join(preferred, SERIES_KEY).withColumn(
            "active", col("model_id") == col("best")
        )
        self._commit(
            versions.drop("best"),
            self.stage(get_forests(models, versions.filter("active"))),
        )

    def save_active(self, models: DataFrame) -> None:
        """Save each series' active model from ``models``, so that newly added models are served immediately."""
        new_models = materialize(
            active_models(models).join(self.versions(), MODEL_KEY, "left_anti")
        )
        if new_models.isEmpty():
            return
        model_files = models.join(new_models, MODEL_KEY, "left_semi")
        if self.exists():
            self.save(model_files)
        else:
            self.activate(
                _extract_model_metadata(model_files),
                self.stage(get_forests(model_files)),
            )

    def add_missing(self, models: DataFrame) -> None:
        """Register the active model from ``models`` only for series that have no model yet."""
        missing = materialize(
            active_models(models).join(self.entries(), SERIES_KEY, "left_anti")
        )
        if not missing.isEmpty():
            model_files = models.join(missing, MODEL_KEY, "left_semi")
            self.activate(
                _extract_model_metadata(model_files),
                self.stage(get_forests(model_files)),
            )

    def stage(self, forests: DataFrame) -> StagedForests:
        """Write forests to their final location, where they can be evaluated before ``activate``."""
        name = self._write(forests, **FOREST_WRITE_OPTIONS)
        return StagedForests(name, self._folder.read_parquet([name], forests.schema))

    def activate(self, entries: DataFrame, staged: StagedForests, **notes) -> None:
        """Promote the staged forests to active models, with ``entries`` as their metadata."""
        self._commit(entries.withColumn("active", lit(True)), staged, **notes)

    def _commit(self, new_versions: DataFrame, staged: StagedForests, **notes) -> None:
        changed_series = staged.rows.select(*SERIES_KEY).distinct()
        folders = self.notes().get("forests", [])
        # Models are read hourly but change monthly, so it is worth dropping superseded forests on write. Only the
        # folders that contain them are rewritten.
        if stale_folders := self._folders_with(changed_series) if folders else []:
            unchanged = self._folder.read_parquet(
                stale_folders, _SCHEMAS["forests"]
            ).join(changed_series, SERIES_KEY, "left_anti")
            folders = [
                *(name for name in folders if name not in stale_folders),
                self.stage(unchanged).name,
            ]
        existing_versions = (
            self.versions()
            .join(new_versions, MODEL_KEY, "left_anti")
            .join(changed_series.withColumn("changed", lit(True)), SERIES_KEY, "left")
            .withColumn("active", col("active") & col("changed").isNull())
            .drop("changed")
        )
        self.record(
            versions=[self._write(existing_versions.unionByName(new_versions))],
            forests=[*folders, staged.name],
            **notes,
        )

    def _folders_with(self, series: DataFrame) -> list[str]:
        folder = element_at(split(input_file_name(), "/"), -2).alias("folder")
        matched = (
            self.forests()
            .select(*SERIES_KEY, folder)
            .join(series, SERIES_KEY, "left_semi")
        )
        return [name for (name,) in matched.select("folder").distinct().collect()]

    def _read(self, table: str) -> DataFrame:
        return self._folder.read_parquet(self.notes().get(table, []), _SCHEMAS[table])


def _extract_model_metadata(models: DataFrame) -> DataFrame:
    return models.select(
        *MODEL_KEY,
        "origin",
        "saved_at",
        "rmse",
        size("trees").alias("n_trees"),
        aggregate(
            "trees", lit(0).cast("bigint"), lambda acc, tree: acc + size(tree)
        ).alias("n_nodes"),
        lit(None).cast("bigint").alias("n_train"),
        lit(None).cast("bigint").alias("n_test"),
        lit(None).cast("double").alias("baseline_rmse"),
    )
