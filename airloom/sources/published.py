"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table. Here every write
goes to a new folder and is committed by a small journal entry listing the table's folders. Nothing is
deleted, which also gives readers snapshot isolation. Each store supports only one writer at a time.
"""

import bisect
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airloom.sources.folder import Folder


class JournaledStore:
    """An output folder with a journal of numbered JSON files, the latest of which holds the current metadata."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def __str__(self) -> str:
        return self._folder.uri

    def exists(self) -> bool:
        """Return whether the store has any commits."""
        return self._journal_length() > 0

    def notes(self) -> dict:
        """Return the metadata as of the latest commit."""
        length = self._journal_length()
        return (
            json.loads(self._folder.read_text(_get_journal_entry_path(length - 1)))
            if length
            else {}
        )

    def record(self, **updates) -> None:
        """Atomically commit metadata updates, preserving all other keys."""
        version = self._journal_length()
        temp_path = f"_journal/{uuid.uuid4().hex}.draft"
        self._folder.write_text(temp_path, json.dumps(self.notes() | updates))
        self._folder.rename(temp_path, _get_journal_entry_path(version))

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders, which can be deleted once no job is reading or writing them."""
        metadata_json = json.dumps(self.notes())
        return [
            self._folder / name
            for name in self._folder.glob("write=*")
            if name not in metadata_json
        ]

    def _new_folder(self) -> str:
        return f"write=w{uuid.uuid4().hex}"

    def _write(
        self, df: DataFrame, partition_by: str | None = None, **options: str
    ) -> str:
        """Write to a new subfolder and return its name. The data is not visible until it is committed."""
        name = self._new_folder()
        df.write.options(**options).parquet(
            self._folder / name, partitionBy=partition_by
        )
        return name

    def _required(self, key: str):
        metadata = self.notes()
        if key not in metadata:
            raise FileNotFoundError(f"nothing has been published at {self}")
        return metadata[key]

    def _journal_length(self) -> int:
        """Count entries by binary search to avoid listing a long journal. Relies on contiguous version numbers."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_get_journal_entry_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


class PublishedTable(JournaledStore):
    """A Parquet table, optionally partitioned by one non-null column such as a date or a run id.

    With ``gather``, writes are rebalanced to produce few files per partition while still splitting large
    partitions across tasks. The shuffle is not worth its cost if writes usually target a single partition.

    Extra keyword arguments to the write methods are metadata committed atomically with the data, for
    example the id of the source micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None = None,
        partition_by: str | None = None,
        gather: bool = True,
    ):
        super().__init__(spark, location)
        self._schema = schema
        self._partition_by = partition_by
        self._gather = gather

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current table, or only the given partitions without listing files in the others."""
        return self._read(self._folders(partitions))

    def last_written(self) -> DataFrame:
        """Read only the rows from the most recent write."""
        return self._read(self.notes().get("last_written", []))

    def locations(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current Parquet folder paths for the table or the given partitions."""
        return [self._folder / name for name in self._folders(partitions)]

    def partitions(self) -> list[str]:
        """Return the sorted values of all non-empty partitions."""
        return sorted(set(map(_parse_partition_value, self._folders())))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        values = (
            df.select(self._partition_by)
            .distinct()
            .select(col(self._partition_by).cast("string"))
        )
        return [value for (value,) in values.collect()]

    def append(self, df: DataFrame, **metadata) -> None:
        """Append rows to the table."""
        self.replace(df, [], **metadata)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        target_partition: str | None = None,
        **metadata,
    ) -> None:
        """Overwrite the whole table, or only the given partitions.

        Retained and new rows are read with the same schema, so columns may be added but cannot change type.
        If all rows belong to one partition, pass it as ``target_partition`` to skip the sort on write.
        """
        retained = sorted(set(self._folders()) - set(self._folders(partitions)))
        if retained and (
            conflicts := _find_type_changes(
                StructType.fromJson(self._required("schema")), df.schema
            )
        ):
            raise ValueError(
                f"the columns {conflicts} have other types in the rows that {self} keeps"
            )
        column = self._partition_by
        if target_partition:
            written = self._write_partition(df.drop(column), target_partition)
        else:
            name = self._write(
                df.hint("rebalance", column) if column and self._gather else df, column
            )
            written = self._folder.glob(f"{name}/{column}=*") if column else [name]
        self.record(
            folders=retained + written,
            schema=df.schema.jsonValue(),
            **{"last_written": written} | metadata,
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **metadata,
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``."""
        affected_partitions = (
            self.partitions_of(updates) if self._partition_by else None
        )
        self.replace(
            merge_fn(self.read(affected_partitions), updates),
            affected_partitions,
            **metadata,
        )

    def upsert(self, updates: DataFrame, keys: list[str], **metadata) -> None:
        """Insert rows, replacing any existing rows with the same keys."""
        self.merge(
            updates,
            lambda existing, new: existing.join(new, keys, "left_anti").unionByName(
                new
            ),
            **metadata,
        )

    def compact(self) -> None:
        """Rewrite each partition fragmented by appends into a single folder."""
        partitions = None
        if self._partition_by:
            partitions = [
                name
                for name, count in Counter(
                    map(_parse_partition_value, self._folders())
                ).items()
                if count > 1
            ]
        self.replace(
            self.read(partitions),
            partitions,
            last_written=self.notes().get("last_written", []),
        )

    def _write_partition(self, df: DataFrame, partition: str) -> list[str]:
        """Write one partition and return its folder in a list, or an empty list if it has no rows."""
        name = f"{self._new_folder()}/{self._partition_by}={partition}"
        df.write.parquet(self._folder / name)
        return [] if self._folder.read_parquet([name], df.schema).isEmpty() else [name]

    def _folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        folders = self.notes().get("folders", [])
        if partitions is None:
            return folders
        requested_partitions = set(partitions)
        return [
            name
            for name in folders
            if _parse_partition_value(name) in requested_partitions
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        return self._folder.read_parquet(
            folders, self._schema or StructType.fromJson(self._required("schema"))
        )


class PublishedSet(JournaledStore):
    """A set of related tables that are replaced in a single atomic commit."""

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite the whole set with the given tables."""
        self.record(
            tables={
                name: [self._write(df), df.schema.jsonValue()]
                for name, df in tables.items()
            }
        )

    def read(self) -> dict[str, DataFrame]:
        """Return the tables by name, all from the same commit."""
        return {
            name: self._folder.read_parquet([folder], StructType.fromJson(schema))
            for name, (folder, schema) in self._required("tables").items()
        }


def _find_type_changes(old: StructType, new: StructType) -> list[str]:
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (old, new)
    )
    return [
        name for name, dtype in new_types.items() if old_types.get(name, dtype) != dtype
    ]


def _parse_partition_value(folder_name: str) -> str:
    return folder_name.rpartition("=")[2]


def _get_journal_entry_path(version: int) -> str:
    return f"_journal/{version}.json"
