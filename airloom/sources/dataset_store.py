"""Stores that publish completed datasets for downstream jobs."""

import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from airloom.functions.times import time_key, format_time_partition_key
from airloom.sources.published import PublishedTable, JournaledStore

# Wide enough for both a table's load order and a record's position across the fetched files.
_ROW_ID_TYPE = "decimal(31,0)"


def sanitize_run_id(run_id: str) -> str:
    """Convert a run ID to a folder name, replacing special characters such as ``:``, ``+`` and ``.`` with ``_``."""
    return re.sub(r"[^\w-]", "_", run_id)


class SnapshotDatasets:
    """Hourly datasets, stored as one Parquet partition per snapshot and keyed by run ID."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = PublishedTable(
            spark, location, partition_by="run_id", gather=False
        )

    def publish(
        self,
        df: DataFrame,
        snapshots: Iterable[datetime],
        run_id: str | None = None,
        source_version: str | None = None,
    ) -> None:
        """Overwrite the given snapshots' partitions, even if they become empty, and leave all others unchanged.

        The run ID defaults to the snapshot timestamp; a scheduler may pass ``run_id`` for a single snapshot.
        ``source_version`` identifies inputs whose latest ready snapshot is in this batch, for lookup by ``newest_of``.
        """
        run_ids = {
            snapshot: (
                sanitize_run_id(run_id)
                if run_id
                else format_time_partition_key(snapshot)
            )
            for snapshot in snapshots
        }
        if run_id and len(run_ids) > 1:
            raise ValueError("a run id names the dataset of one snapshot")
        existing_runs = self._runs()
        new_runs = {snapshot.isoformat(): name for snapshot, name in run_ids.items()}
        replaced_ids = {
            *new_runs.values(),
            *(existing_runs[ts] for ts in new_runs if ts in existing_runs),
        }
        runs = {
            ts: name for ts, name in existing_runs.items() if name not in replaced_ids
        } | new_runs
        output_df = df.withColumn(
            "run_id",
            lit(sanitize_run_id(run_id)) if run_id else time_key(col("snapshot_ts")),
        )
        if "row_id" in output_df.columns:
            output_df = output_df.withColumn("row_id", col("row_id").cast(_ROW_ID_TYPE))
        if len(run_ids) > 1:
            # Rebalance to avoid small files: otherwise every task writes one file per snapshot in a backlog.
            output_df = output_df.hint("rebalance", "run_id")
        latest_by_source = (
            {source_version: max(new_runs)} if source_version and new_runs else {}
        )
        latest_id = runs[max(runs)] if runs else None
        single_run_id = min(run_ids.values()) if len(run_ids) == 1 else None
        self._table.replace(
            output_df,
            replaced_ids,
            single_run_id,
            runs=runs,
            latest=latest_id,
            newest_of=latest_by_source,
        )

    def newest_of(self, source_version: str) -> datetime | None:
        """Return the latest ready snapshot for ``source_version`` if the last publish used it, otherwise ``None``."""
        snapshot_ts = self._table.notes().get("newest_of", {}).get(source_version)
        return datetime.fromisoformat(snapshot_ts) if snapshot_ts else None

    def read(self, snapshots: Iterable[datetime] | None = None) -> DataFrame:
        """Read the given published snapshots, or all of them by default."""
        runs = self._runs()
        run_ids = (
            None
            if snapshots is None
            else [runs.get(snapshot.isoformat()) for snapshot in snapshots]
        )
        return self._table.read(run_ids).drop("run_id")

    def read_latest(self) -> DataFrame:
        """Read the dataset of the latest committed snapshot."""
        return self._table.read([self._table.notes().get("latest")]).drop("run_id")

    def latest_location(self) -> str | None:
        """Return the path of the latest committed snapshot's dataset, or ``None`` if it has no rows."""
        return next(
            iter(self._table.locations([self._table.notes().get("latest")])), None
        )

    def _runs(self) -> dict[str, str]:
        return self._table.notes().get("runs", {})


class StationDatasets(JournaledStore):
    """Parquet datasets partitioned by station.

    The journal records only the root folder, since the list of stations grows with the network.
    """

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite all stations' datasets; readers see the previous version until the write commits."""
        self.record(
            datasets=[
                self._write(df.hint("rebalance", "estacion"), "estacion"),
                df.schema.jsonValue(),
            ]
        )

    def read(self, station: int | None = None) -> DataFrame:
        """Read all stations, or one station's partition without scanning the others."""
        root, schema = self._required("datasets")
        path = root if station is None else f"{root}/estacion={station}"
        return self._folder.read_parquet(
            [path] if self._folder.exists(path) else [], StructType.fromJson(schema)
        )
