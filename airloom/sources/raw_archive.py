"""Raw archive of fetched files, stored byte for byte and partitioned by category and snapshot time."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    size,
    substring,
    when,
    xxhash64,
)

from airloom.functions.times import SNAPSHOT_ID_FORMAT, parse_snapshot_time
from airloom.sources.landed import get_latest_fetches
from airloom.sources.published import JournaledStore
from airloom.sources.tables import SCHEMAS

CATEGORIES = ("air", "meteo", "traffic")
SNAPSHOT_KINDS = ("measure", "stations")

# Partition columns below the category, mapped to their (offset, length) in a snapshot id.
_DATE_PARTITION_SLICES = {
    "year": (0, 4),
    "month": (4, 2),
    "day": (6, 2),
    "time": (9, 4),
}
# Declare partition columns as strings; type inference would read time=0305 as 305.
_SCHEMA = SCHEMAS["landed_files"] + "".join(
    f", {column} string" for column in _DATE_PARTITION_SLICES
)


def filter_snapshot_files(landed_files: DataFrame) -> DataFrame:
    """Return the feed and catalog files whose snapshot id is a valid timestamp."""
    return landed_files.filter(
        col("kind").isin(*SNAPSHOT_KINDS)
        & parse_snapshot_time(col("snapshot_id")).isNotNull()
    )


def get_landing_status(landed_files: DataFrame) -> DataFrame:
    """Return each snapshot's ``n_files`` count, ``landed`` categories and ``complete`` flag.

    A category has landed once it has both a measure file and a stations file, readable or not. ``digest``
    is a hash of the snapshot's file ids, used for change detection.
    """

    def category_if_landed(category: str):
        kinds = collect_set(when(col("category") == category, col("kind")))
        return when(size(kinds) == len(SNAPSHOT_KINDS), category)

    landed_categories = array_compact(array(*map(category_if_landed, CATEGORIES)))
    digest = bit_xor(xxhash64("file_id"))
    return (
        filter_snapshot_files(landed_files)
        .groupBy("snapshot_id")
        .agg(
            count("*").alias("n_files"),
            digest.alias("digest"),
            landed_categories.alias("landed"),
        )
        .withColumn("complete", size("landed") == len(CATEGORIES))
    )


def get_latest_complete_snapshot(landed_files: DataFrame) -> str | None:
    """Return the id of the latest snapshot for which all three categories have landed."""
    return (
        get_landing_status(landed_files)
        .filter("complete")
        .agg(F.max("snapshot_id"))
        .first()[0]
    )


def time_of(snapshot_id: str) -> datetime:
    """Parse a snapshot id into a datetime."""
    return datetime.strptime(snapshot_id, SNAPSHOT_ID_FORMAT)


class RawArchive(JournaledStore):
    """Stores payloads as Parquet rows under ``category=/year=/month=/day=/time=``.

    Storing rows instead of one object per fetch avoids millions of small files. The archive is append-only:
    a retry is stored alongside the original fetch and supersedes it at read time.
    """

    def store(self, landed_files: DataFrame) -> None:
        """Append fetches that are not yet archived, committing the landing status only after the write.

        Snapshots whose incoming files match the archived ones are skipped without accessing their folders.
        """
        files, status = filter_snapshot_files(landed_files), self.status()
        incoming_digests = (
            get_landing_status(files).select("snapshot_id", "digest").collect()
        )
        changed_ids = [
            snapshot_id
            for snapshot_id, digest in incoming_digests
            if digest != status.get(snapshot_id, {}).get("digest")
        ]
        if not changed_ids:
            return
        new_files = files.filter(col("snapshot_id").isin(changed_ids)).join(
            self.fetches(changed_ids), "file_id", "left_anti"
        )
        partition_columns = {
            name: substring("snapshot_id", offset + 1, length)
            for name, (offset, length) in _DATE_PARTITION_SLICES.items()
        }
        output_df = new_files.withColumns(partition_columns).hint(
            "rebalance", "category", *partition_columns
        )
        self._folder.append_parquet(output_df, "category", *partition_columns)
        status |= {
            row.snapshot_id: row.asDict()
            for row in get_landing_status(self.fetches(changed_ids)).collect()
        }
        self.record(snapshots=status, newest=max(status))

    def status(self) -> dict[str, dict]:
        """Return the ``get_landing_status`` result for every archived snapshot, keyed by snapshot id."""
        return self.notes().get("snapshots", {})

    def newest_snapshot(self) -> str | None:
        """Return the id of the latest snapshot with at least one archived file."""
        return self.notes().get("newest")

    def fetches(self, snapshot_ids: Iterable[str]) -> DataFrame:
        """Return all archived fetches for the given snapshots, reading only their partitions."""
        snapshot_ids = list(snapshot_ids)
        return self._read_folders(snapshot_ids).filter(
            col("snapshot_id").isin(snapshot_ids)
        )

    def objects(self, snapshot_ids: Iterable[str] | None = None) -> DataFrame:
        """Return the latest fetch per ``object_path`` for the given snapshots (default: all)."""
        snapshot_ids = list(self.status() if snapshot_ids is None else snapshot_ids)
        path_segments = [
            concat(lit(f"{column}="), column) for column in _DATE_PARTITION_SLICES
        ]
        path = concat_ws("/", "category", *path_segments, "file_name")
        latest_fetches = get_latest_fetches(
            self._read_folders(snapshot_ids).withColumn("object_path", path),
            ["object_path"],
        )
        return latest_fetches.filter(col("snapshot_id").isin(snapshot_ids))

    def _read_folders(self, snapshot_ids: list[str]) -> DataFrame:
        date_paths = {
            "/".join(
                f"{column}={snapshot_id[offset : offset + length]}"
                for column, (offset, length) in _DATE_PARTITION_SLICES.items()
            )
            for snapshot_id in snapshot_ids
        }
        candidates = [
            f"{category}/{path}"
            for category in self._folder.glob("category=*")
            for path in date_paths
        ]
        return self._folder.read_parquet(
            [name for name in candidates if self._folder.exists(name)], _SCHEMA
        )
