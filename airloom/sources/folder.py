"""Hadoop file system helpers for folders of Parquet data and small text files."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._fs.makeQualified(self._path(location)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._path(self / name))

    def size(self) -> int:
        """Return the total size in bytes of all files at this location."""
        return self._fs.getContentSummary(self._path(self.uri)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        statuses = self._fs.globStatus(self._path(f"{escape_glob(self.uri)}/{pattern}"))
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or []
        )

    def read_parquet(
        self, subfolders: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Read zero or more Parquet subfolders, deriving partition columns from paths such as ``day=01``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not subfolders:
            return empty_table(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self.uri)
        return reader.parquet(
            *[escape_glob(self / name) for name in subfolders]
        ).selectExpr(*schema.names)

    def append_parquet(self, df: DataFrame, *partition_by: str) -> None:
        """Append rows to the plain Parquet table in this folder."""
        # Use a random attempt ID; with the default, this write would also commit files left by a killed job.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.parquet(self.uri, mode="append", partitionBy=list(partition_by))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._path(self / name), self._path(self / new_name)
        ):
            raise FileExistsError(f"{self / new_name} was written by another job")

    def make_temporary(self, name: str) -> "TemporaryFolder":
        """Create a temporary subfolder that is deleted by ``discard`` or on application exit."""
        if self.exists(name):
            raise FileExistsError(self / name)
        return TemporaryFolder(self._fs, self._path(self / name))


class TemporaryFolder:
    """A temporary folder owned by the current run. These are the only folders that the library deletes."""

    def __init__(self, fs, path):
        self._fs, self._path = fs, path
        self.uri = path.toString()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def discard(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in path)
