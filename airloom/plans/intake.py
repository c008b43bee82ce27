"""Incremental ingestion of downloaded files into the landed files table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, substring_index
from pyspark.sql.types import StructType

from airloom.functions.parsing import parse_integer
from airloom.operators.ordering import number_rows
from airloom.sources.folder import Folder, empty_table
from airloom.sources.scratch import scratch_scope
from airloom.sources.tables import SCHEMAS

# For example measure_air_20260401_030514.csv, stations_meteo_20260401_030514_north.csv or archive_air_2025.csv.
_FILE_NAME_PATTERN = (
    r"\A(measure|stations|archive)_(air|meteo|traffic)_(?:(\d{8}_\d{6})|(\d{4}))[._]"
)


def take_in_files(spark: SparkSession, download_dir: str, table_dir: str) -> DataFrame:
    """Append new or re-downloaded files under ``download_dir`` to the landed files Parquet table.

    The kind, category and snapshot or year are parsed from the file name; files that do not match the pattern
    are skipped. Returns the appended rows.
    """
    schema = StructType.fromDDL(SCHEMAS["landed_files"])
    empty_table(spark, schema).write.parquet(table_dir, mode="ignore")
    existing_files = spark.read.schema(schema).parquet(table_dir)
    max_file_id = existing_files.agg(F.max("file_id")).first()[0] or 0

    file_name = substring_index("path", "/", -1)
    kind, category, snapshot_id, year = (
        regexp_extract(file_name, _FILE_NAME_PATTERN, group) for group in range(1, 5)
    )
    files = (
        spark.read.format("binaryFile")
        .load(download_dir, recursiveFileLookup=True)
        .filter(file_name.rlike(_FILE_NAME_PATTERN))
        .withColumns(
            {
                "file_name": file_name,
                "modified_at": col("modificationTime").cast("timestamp_ntz"),
            }
        )
    )
    join_keys = ["file_name", "modified_at"]
    metadata_columns = {
        "kind": kind,
        "category": category,
        "snapshot_id": snapshot_id,
        "file_year": parse_integer(year, "int"),
    }
    with scratch_scope():
        # Assign row numbers using file metadata only, to avoid sorting the payloads.
        new_files = files.select("path", *join_keys).join(
            existing_files, join_keys, "left_anti"
        )
        new_rows = (
            number_rows(new_files, [], ["modified_at", "path"], "number")
            .join(files.select("path", col("content").alias("payload")), "path")
            .withColumns(metadata_columns | {"file_id": col("number") + max_file_id})
        )
        Folder(spark, table_dir).append_parquet(new_rows.select(*schema.names))
    return (
        spark.read.schema(schema)
        .parquet(table_dir)
        .filter(col("file_id") > max_file_id)
    )
