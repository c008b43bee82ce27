"""Select the latest landed files and parse them into records that match the input table schemas."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    every,
    explode,
    length,
    lit,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)

from airloom.domain import HOUR_COLUMNS, TRAFFIC_COLUMNS, WEATHER_CODES
from airloom.functions.parsing import drop_invalid_utf8, parse_integer
from airloom.functions.predicates import matches_glob
from airloom.functions.times import parse_snapshot_time
from airloom.session import run_concurrently
from airloom.sources.formats import csv_records, json_records, xml_records
from airloom.sources.published import PublishedTable
from airloom.sources.scratch import materialize
from airloom.sources.tables import repartition_if_small

logger = logging.getLogger(__name__)

FILE_COLUMNS = ["file_id", "snapshot_id", "category", "kind", "file_year", "file_name"]
UNREADABLE_SCHEMA = (
    "file_id bigint, snapshot_id string, category string, kind string, file_year int, file_name string, "
    "problem string"
)

_INTEGER_COLUMN_TYPES = {
    **dict.fromkeys(["estacion", "codigo_corto", "id", "idelem"], "bigint"),
    **dict.fromkeys(["provincia", "municipio", "magnitud", "ano", "mes", "dia"], "int"),
}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True, eq=False)
class FileLayout:
    """The record parser for a file type, and the mapping from output columns to its source fields."""

    category: str
    kind: str
    split: Callable[[DataFrame, list[str]], DataFrame]
    columns: dict[str, str]
    tolerates_bad_bytes: bool = False

    def applies(self) -> Column:
        """Return a predicate that matches landed files with this layout."""
        return (col("category") == self.category) & (col("kind") == self.kind)


_DAY_KEYS = [
    "provincia",
    "municipio",
    "estacion",
    "magnitud",
    "punto_muestreo",
    "ano",
    "mes",
    "dia",
]
_DAILY_COLUMN_MAP = {name: name.upper() for name in [*_DAY_KEYS, *HOUR_COLUMNS]}
_SITE_COLUMN_MAP = {
    "nombre": "ESTACION",
    "altitud": "ALTITUD",
    "longitud": "LONGITUD",
    "latitud": "LATITUD",
}
_CAPABILITY_COLUMN_MAP = {
    f"{name}_{code}": f"{name.upper()} ({code})" for name, code in WEATHER_CODES.items()
}

AIR_MEASURE = FileLayout(
    "air", "measure", partial(csv_records, id_name="ESTACION"), _DAILY_COLUMN_MAP
)
AIR_ARCHIVE = FileLayout(
    "air", "archive", partial(csv_records, id_name="ESTACION"), _DAILY_COLUMN_MAP
)
WEATHER_ARCHIVE = FileLayout(
    "meteo", "archive", partial(csv_records, id_name="ESTACION"), _DAILY_COLUMN_MAP
)
WEATHER_MEASURE = FileLayout(
    "meteo", "measure", partial(json_records, list_name="records"), _DAILY_COLUMN_MAP
)
TRAFFIC_MEASURE = FileLayout(
    "traffic",
    "measure",
    partial(xml_records, root="pms", header="fecha_hora", element="pm"),
    {name: name for name in ["fecha_hora", "idelem", *TRAFFIC_COLUMNS]},
)
AIR_STATIONS = FileLayout(
    "air",
    "stations",
    partial(csv_records, id_name="CODIGO_CORTO"),
    {"codigo_corto": "CODIGO_CORTO", **_SITE_COLUMN_MAP},
)
WEATHER_STATIONS = FileLayout(
    "meteo",
    "stations",
    partial(csv_records, id_name="CÓDIGO_CORTO"),
    {"codigo_corto": "CÓDIGO_CORTO", **_SITE_COLUMN_MAP, **_CAPABILITY_COLUMN_MAP},
)
TRAFFIC_STATIONS = FileLayout(
    "traffic",
    "stations",
    partial(csv_records, id_name="id"),
    {name: name for name in ["id", "cod_cent", "nombre", "longitud", "latitud"]},
    tolerates_bad_bytes=True,
)
FEED_LAYOUTS = (AIR_MEASURE, WEATHER_MEASURE, TRAFFIC_MEASURE)
CATALOG_LAYOUTS = (AIR_STATIONS, WEATHER_STATIONS, TRAFFIC_STATIONS)
SNAPSHOT_LAYOUTS = (*FEED_LAYOUTS, *CATALOG_LAYOUTS)

# Glob patterns for the six files that make up a snapshot.
FILE_PATTERNS = (
    "measure_air_*.csv",
    "measure_meteo_*.json",
    "measure_traffic_*.xml",
    "stations_air_*.csv",
    "stations_meteo_*.csv",
    "stations_traffic_*.csv",
)


def repartition_files(files: DataFrame) -> DataFrame:
    """Distribute files across all cores so that even a small table is parsed in parallel."""
    return repartition_if_small(files, "file_id", block_bits=0)


def get_latest_fetches(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate files by ``keys``, keeping the row with the highest ``file_id``.

    Superseded ids are computed without reading the payloads. Retries are rare, so these ids can usually
    be broadcast, which avoids shuffling the payloads.
    """
    latest_ids = files.groupBy(*keys).agg(F.max("file_id").alias("file_id"))
    superseded_ids = materialize(
        files.select("file_id").join(latest_ids, "file_id", "left_anti")
    )
    return repartition_files(files).join(superseded_ids, "file_id", "left_anti")


def get_current_files(landed_files: DataFrame) -> DataFrame:
    """Return the landed files that have not been superseded by a retry."""
    return get_latest_fetches(landed_files, ["snapshot_id", "category", "file_name"])


def get_latest_matching_files(
    landed_files: DataFrame, patterns: Sequence[str] = FILE_PATTERNS
) -> DataFrame:
    """Return the latest landed file for each glob pattern, logging an error for patterns with no match."""
    matched_patterns = array_compact(
        array(*[when(matches_glob(col("file_name"), p), p) for p in patterns])
    )
    file_metadata = struct("modified_at", "file_id", "file_name", "snapshot_id")
    latest_files = materialize(
        landed_files.select(
            explode(matched_patterns).alias("pattern"), file_metadata.alias("file")
        )
        .groupBy("pattern")
        .agg(F.max("file").alias("file"), F.count("*").alias("n_matches"))
        .select("pattern", "file.*", "n_matches")
    )
    file_id_by_pattern = dict(latest_files.select("pattern", "file_id").collect())
    for pattern in patterns:
        if pattern not in file_id_by_pattern:
            logger.error("no landed file matches %s", pattern)
    # Predicate pushdown lets the scan skip the payloads of nearly all other files.
    file_sizes = landed_files.filter(
        col("file_id").isin(list(file_id_by_pattern.values()))
    ).select("file_id", length("payload").cast("bigint").alias("n_bytes"))
    return latest_files.join(file_sizes, "file_id").select(
        "pattern",
        "file_id",
        "file_name",
        "snapshot_id",
        "modified_at",
        "n_bytes",
        "n_matches",
    )


class ParsedFiles:
    """Records parsed from a set of files, materialized so that each file is parsed only once."""

    def __init__(self, files: DataFrame, layouts: Sequence[FileLayout]):
        parsed_dfs = run_concurrently(
            files.sparkSession,
            *[partial(_parse_files, files, layout) for layout in layouts],
        )
        self._by_layout = dict(zip(layouts, parsed_dfs))
        self._rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), parsed_dfs
        )

    def records(self, layout: FileLayout | None = None) -> DataFrame:
        """Return the records of one layout (default: all), with the columns of the matching input table.

        ``row_id`` orders records by file and then by position in the file, mirroring a table's load order.
        """
        df = (self._by_layout[layout] if layout else self._rows).filter(
            col("record_no").isNotNull()
        )
        row_id = col("file_id").cast("decimal(19,0)") * 2**31 + col("record_no")
        return df.drop("problem").withColumn("row_id", row_id)

    def by_snapshot(self, layout: FileLayout) -> DataFrame:
        """Return a layout's ``records`` with ``snapshot_ts``, which operators use to distinguish snapshots."""
        return self.records(layout).withColumn(
            "snapshot_ts", parse_snapshot_time(col("snapshot_id"))
        )

    def summary(self) -> DataFrame:
        """Return the ``readable`` flag and ``n_records`` count for each ``file_id``."""
        return self._rows.groupBy("file_id").agg(
            every(col("problem").isNull()).alias("readable"),
            F.count("record_no").alias("n_records"),
        )

    def unreadable(self) -> DataFrame:
        """Return the corrupt files that produced no records, with the reason in ``problem``."""
        return self._rows.filter(col("problem").isNotNull()).select(
            *FILE_COLUMNS, "problem"
        )

    def report_unreadable(self, report_table: PublishedTable) -> None:
        """Log a warning if any files are unreadable, and append those not yet listed to ``report_table``."""
        unreadable_files = self.unreadable()
        if count := unreadable_files.count():
            report_table.append(
                unreadable_files.join(report_table.read(), "file_id", "left_anti")
            )
            logger.warning("%d unreadable files, listed in %s", count, report_table)


def _parse_files(files: DataFrame, layout: FileLayout) -> DataFrame:
    payload, text = col("payload"), col("text")
    decoded = (
        drop_invalid_utf8(payload)
        if layout.tolerates_bad_bytes
        else try_validate_utf8(payload)
    )
    documents = (
        files.filter(layout.applies())
        .select(*FILE_COLUMNS, decoded.alias("text"))
        .withColumn("decoded", text.isNotNull())
        .withColumn(
            "text",
            when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
                text
            ),
        )
    )
    records = layout.split(documents, list(layout.columns.values())).selectExpr(
        *FILE_COLUMNS,
        "if(decoded, problem, 'not UTF-8') AS problem",
        "record_no",
        *[
            f"nullif(record.`{source_field}`, '') AS {column}"
            for column, source_field in layout.columns.items()
        ],
    )
    int_types = {
        name: dtype
        for name, dtype in _INTEGER_COLUMN_TYPES.items()
        if name in layout.columns
    }
    # Parse in one array transform: per-column expressions would make the generated code too large to JIT-compile.
    parsed_ints = transform(
        array(*int_types), lambda field: parse_integer(field, "bigint")
    )
    casts = {
        name: col("numbers")[index].try_cast(dtype)
        for index, (name, dtype) in enumerate(int_types.items())
    }
    return materialize(
        records.withColumn("numbers", parsed_ints).withColumns(casts).drop("numbers")
    )
