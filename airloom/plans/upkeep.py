"""Maintenance jobs for the stored readings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airloom.domain import HISTORY_MONTHS, SERIES_KEY
from airloom.functions.times import with_date, years_covering
from airloom.operators import current_readings
from airloom.operators.readings import unpivot_hours
from airloom.plans.workspace import Workspace
from airloom.sources.landed import (
    AIR_ARCHIVE,
    WEATHER_ARCHIVE,
    ParsedFiles,
    get_current_files,
)
from airloom.sources.published import PublishedSet
from airloom.sources.scratch import materialize, scratch_scope

_ARCHIVE_COLUMNS = [
    "file_id",
    "category",
    "file_year",
    "record_no",
    "hora",
    "provincia",
    "municipio",
    *SERIES_KEY,
    "punto_muestreo",
    "ts",
    "valor",
    "validacion",
]


def combine_archives(
    landed_files: DataFrame,
    workspace: Workspace,
    as_of: datetime,
    months: int = HISTORY_MONTHS,
) -> dict[str, DataFrame]:
    """Union the yearly files covering the lookback period by column name into the ``air`` and ``weather`` tables."""
    layouts = {"air": AIR_ARCHIVE, "weather": WEATHER_ARCHIVE}
    tables = PublishedSet(workspace.spark, workspace.path("combined_archives"))
    with scratch_scope():
        files = get_current_files(landed_files).filter(
            col("file_year").isin(years_covering(as_of, months))
        )
        parsed = ParsedFiles(files, list(layouts.values()))
        parsed.report_unreadable(workspace.unreadable_files)
        tables.replace(
            {
                name: unpivot_hours(parsed.records(layout)).select(*_ARCHIVE_COLUMNS)
                for name, layout in layouts.items()
            }
        )
    return tables.read()


def upsert_live_readings(
    archive: DataFrame, feed: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert snapshots into the current readings table, seeded from the archive, and return its current values.

    Only the date partitions present in the snapshots are read and rewritten by the merge.
    """
    table = workspace.table(
        "current_readings",
        f"{current_readings.SCHEMA}, ts_date date",
        partition_by="ts_date",
    )
    if not table.exists():
        table.replace(with_date(current_readings.archived_values(archive)))
    with scratch_scope():
        updates = materialize(with_date(current_readings.live_values(feed)))
        table.merge(
            updates,
            lambda existing, incoming: with_date(
                current_readings.merge_live(existing, incoming)
            ),
        )
    return current_readings.current_values(table.read())
