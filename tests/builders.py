"""Test data builders and helpers. All stations, names and values are synthetic."""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.domain import CAPABILITY_COLUMNS, HOURS
from airloom.sources.published import JournaledStore
from airloom.sources.tables import SCHEMAS

START = datetime(2026, 3, 28)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null). ``schema`` is DDL or a table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_day_row(
    row_id: int, station: int | None, code: int, day: date, hours: dict, **overrides
) -> dict:
    """Build a wide-format row for one day.

    ``hours`` maps an hour to a string, which is flagged as valid, or to a ``(text, flag)`` tuple. Missing hours
    get placeholders.
    """
    row = {
        "row_id": row_id,
        "estacion": station,
        "magnitud": code,
        "ano": day.year,
        "mes": day.month,
        "dia": day.day,
    }
    for hour in HOURS:
        reading = hours.get(hour, ("0", "N"))
        row[f"h{hour:02d}"], row[f"v{hour:02d}"] = (
            reading if isinstance(reading, tuple) else (reading, "V")
        )
    return row | {"file_year": day.year} | overrides


def make_catalog_row(
    row_id: int, code: int | None, longitude, latitude, **overrides
) -> dict:
    """Build a row that is compatible with all three catalog schemas."""
    site = {
        "longitud": str(longitude),
        "latitud": str(latitude),
        "altitud": "600",
        "nombre": f"Site {code}",
    }
    return (
        {"row_id": row_id, "codigo_corto": code, "id": code}
        | site
        | dict.fromkeys(CAPABILITY_COLUMNS, "X")
        | overrides
    )


def make_landed_file(
    file_id: int, category: str, kind: str, payload: bytes | str, **overrides
) -> dict:
    return {
        "file_id": file_id,
        "snapshot_id": "20260401_030514",
        "category": category,
        "kind": kind,
        "file_name": f"{kind}_{category}_{file_id}",
        "modified_at": START,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    } | overrides


def make_hourly_readings(
    spark: SparkSession, n_stations: int, n_hours: int
) -> DataFrame:
    """Build a dataset with one valid reading per station and hour, starting at station 1 and ``START``."""
    return spark.range(n_stations * n_hours).selectExpr(
        "id AS row_id",
        f"id DIV {n_hours} + 1 AS estacion",
        "12 AS magnitud",
        f"timestamp_ntz'{START}' + INTERVAL 1 HOUR * (id % {n_hours}) AS ts",
        *[
            f"double(id % 7) AS {name}"
            for name in ("valor", "vv", "dv", "t", "hr", "pb", "p")
        ],
        *[
            f"'1' AS {name}"
            for name in (
                "nom_estacion",
                "altitud",
                "nom_estacion_meteo",
                "altitud_meteo",
            )
        ],
    )


def make_stump(
    feature: str, threshold: float, left_value: float, right_value: float
) -> list[dict]:
    return [
        {"feature": feature, "threshold": threshold, "left_node": 1, "right_node": 2},
        {"leaf_value": left_value},
        {"leaf_value": right_value},
    ]


def read_table(data_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def write_tables(output_dir: Path, **tables: list | pa.Table) -> str:
    """Write every table to ``output_dir`` as Parquet and return the path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


_NULLABLE_COLUMNS_BY_TABLE = {
    "prediction_log": {"y_real", "y_pred"},
    "station_models": {"rmse"},
    "station_display": set(),
}
_NON_NULL_COLUMNS = {"row_id", "snapshot_ts", "file_year"}


def write_edge_case_copy(data_dir: str, output_dir: Path) -> str:
    """Copy a data directory, injecting edge cases into every table except the raw ``*_files`` tables."""
    for name in SCHEMAS:
        table = read_table(data_dir, name)
        if not name.endswith("_files"):
            table = pa.Table.from_pylist(
                _inject_edge_cases(name, table.to_pylist()), table.schema
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _inject_edge_cases(table_name: str, rows: list[dict]) -> list[dict]:
    rng = random.Random(table_name)
    nullable_columns = sorted(
        _NULLABLE_COLUMNS_BY_TABLE.get(table_name, rows[0].keys() - _NON_NULL_COLUMNS)
    )
    if table_name != "station_display":
        duplicates = [dict(row) for row in rng.sample(rows, len(rows) // 6)]
        for offset, row in enumerate(duplicates, 1):
            new_id = rng.choice([-1, 1]) * (2**62 + offset)
            row.update({key: new_id for key in row.keys() & {"row_id", "model_id"}})
            row.update(
                {
                    key: rng.choice(["7", "-1", "", "1e2"])
                    for key in row.keys() & {"h05", "carga"}
                }
            )
            if "ts" in row:
                row["ts"] += timedelta(minutes=rng.choice([0, 0, 20, 61]))
        rows = rows + duplicates
    for row in rows:
        if nullable_columns and rng.random() < 0.08:
            row[rng.choice(nullable_columns)] = None
        for key in row.keys() & {"estacion", "codigo_corto", "id", "idelem"}:
            if row[key] is not None:
                row[key] += [0, 2**62, -(2**62)][row[key] % 3]
        if "snapshot_ts" in row and row["snapshot_ts"].second % 2:
            row["snapshot_ts"] += timedelta(milliseconds=250)
    rng.shuffle(rows)
    return rows


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def counted_calls(owner: type, *methods: str):
    """Spy on the given methods within the block and yield their call counts by name."""
    call_counts = Counter()

    def make_spy(name: str, method):
        return lambda *args, **kwargs: call_counts.update([name]) or method(
            *args, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch:
        for name in methods:
            patch.setattr(owner, name, make_spy(name, getattr(owner, name)))
        yield call_counts


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit(number: int):
    """Simulate a crash after the data is written but before the n-th commit, and assert that the block raises."""
    original_record, calls = JournaledStore.record, []

    def record_or_crash(store, **changes):
        calls.append(changes)
        if len(calls) >= number:
            raise SimulatedCrash("stopped by the test")
        original_record(store, **changes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(JournaledStore, "record", record_or_crash)
        yield


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += map(node.children().apply, range(node.children().size()))
    return counts
