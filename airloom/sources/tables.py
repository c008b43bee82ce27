"""Batch and streaming readers for the network's input tables, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, shiftright, xxhash64

from airloom.domain import CAPABILITY_COLUMNS, HOUR_COLUMNS, TRAFFIC_COLUMNS
from airloom.sources.folder import escape_glob


def _build_string_schema(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


_WEATHER_DAY_SCHEMA = (
    "provincia int, municipio int, estacion bigint, magnitud int, ano int, mes int, dia int, "
    + _build_string_schema(*HOUR_COLUMNS)
)
_AIR_DAY_SCHEMA = f"{_WEATHER_DAY_SCHEMA}, punto_muestreo string"

# A forest is an array of trees; each tree is an array of nodes, root first. Leaf nodes have no feature.
_TREES_TYPE = "array<array<struct<feature string, threshold double, left_node int, right_node int, leaf_value double>>>"

_FETCH_SCHEMA = (
    "file_id bigint, snapshot_id string, category string, kind string, file_year int, file_name string, "
    "modified_at timestamp_ntz, payload binary"
)

SCHEMAS = {
    "air_feed": f"row_id bigint, snapshot_ts timestamp_ntz, {_AIR_DAY_SCHEMA}",
    "air_archive": f"row_id bigint, file_year int, {_AIR_DAY_SCHEMA}",
    "weather_feed": f"row_id bigint, snapshot_ts timestamp_ntz, {_WEATHER_DAY_SCHEMA}",
    "weather_archive": f"row_id bigint, file_year int, {_WEATHER_DAY_SCHEMA}",
    "traffic_feed": (
        f"row_id bigint, snapshot_ts timestamp_ntz, fecha_hora string, idelem bigint, {_build_string_schema(*TRAFFIC_COLUMNS)}"
    ),
    "air_stations": (
        "row_id bigint, codigo_corto bigint, "
        + _build_string_schema(
            "nombre", "direccion", "nom_tipo", "altitud", "longitud", "latitud"
        )
    ),
    "weather_stations": (
        "row_id bigint, codigo_corto bigint, "
        + _build_string_schema(
            "nombre", "altitud", *CAPABILITY_COLUMNS, "longitud", "latitud"
        )
    ),
    "traffic_sensors": "row_id bigint, id bigint, "
    + _build_string_schema("cod_cent", "nombre", "longitud", "latitud"),
    "station_display": "estacion bigint, latitud double, longitud double, nombre string",
    "prediction_log": (
        "estacion bigint, magnitud int, ts timestamp_ntz, created_at timestamp_ntz, "
        "y_real double, y_pred double"
    ),
    "station_models": (
        "model_id bigint, estacion bigint, magnitud int, origin string, saved_at timestamp_ntz, rmse double, "
        f"trees {_TREES_TYPE}"
    ),
    "landed_files": _FETCH_SCHEMA,
    "further_files": _FETCH_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Reads tables from ``data_dir``, where each is a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def version(self, *names: str) -> str:
        """Fingerprint the tables' file metadata to detect added, removed or rewritten files without opening them."""
        files = self.spark.read.format("binaryFile").load(
            [f"{self.data_dir}/{name}.parquet" for name in names],
            recursiveFileLookup=True,
        )
        return compute_digest(files.select("path", "length", "modificationTime"))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, including files added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The path must be a glob for the file source to accept a single file as well as a folder.
        return reader.parquet(f"{escape_glob(self.data_dir)}/{{{name}.parquet}}")


def compute_digest(df: DataFrame) -> str:
    """Return a short, order-independent digest of a set of distinct rows."""
    return "{}:{}".format(*df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first())


def repartition_if_small(
    df: DataFrame, load_order_column: str = "row_id", block_bits: int = 8
) -> DataFrame:
    """Repartition a table with fewer partitions than cores to parallelize expensive per-row work.

    Larger tables are returned unchanged. Blocks of consecutively loaded rows stay in the same partition, so
    that tasks can still partially aggregate them before the next shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.select(load_order_column).rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, shiftright(load_order_column, block_bits))
