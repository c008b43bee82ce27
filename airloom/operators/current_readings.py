"""Merge the archive and overlapping snapshots into one current value per series and hour.

Each row records the source of its value, and the newer source takes precedence. Merging is therefore
commutative and idempotent, so duplicate, late and partial snapshots are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from airloom.domain import SERIES_HOUR_KEY
from airloom.operators.readings import (
    VERSIONED_VALUE_TYPE,
    first_readings,
    get_live_cutoff,
    valid_readings,
    build_versioned_value,
)

SCHEMA = f"estacion bigint, magnitud int, ts timestamp_ntz, archived struct<valor double>, live {VERSIONED_VALUE_TYPE}"


def archived_values(archive: DataFrame) -> DataFrame:
    """Build the initial table from each hour's first valid archive reading, stored in the ``archived`` struct."""
    return first_readings(archive).select(
        *SERIES_HOUR_KEY, struct("valor").alias("archived")
    )


def live_values(feed: DataFrame) -> DataFrame:
    """Return each hour's live reading from the latest snapshot that contains it, as the ``live`` struct."""
    return (
        valid_readings(feed, get_live_cutoff())
        .groupBy(*SERIES_HOUR_KEY)
        .agg(F.max(build_versioned_value()).alias("live"))
    )


def merge_live(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``live_values`` into the table. Rows are never deleted, even if a snapshot revokes a validity flag."""
    joined = stored.join(
        updates.select(*SERIES_HOUR_KEY, col("live").alias("arrived")),
        SERIES_HOUR_KEY,
        "full",
    )
    return joined.select(
        *SERIES_HOUR_KEY, "archived", greatest("live", "arrived").alias("live")
    )


def current_values(stored: DataFrame) -> DataFrame:
    """Return each hour's current ``valor``, its source ``snapshot_ts`` and its ``outcome`` relative to the archive."""
    archived, live = col("archived"), col("live")
    valor = when(live.isNull(), archived.valor).otherwise(live.valor)
    outcome = (
        when(archived.isNull(), "inserted")
        .when(valor.eqNullSafe(archived.valor), "unchanged")
        .otherwise("updated")
    )
    return stored.select(
        *SERIES_HOUR_KEY,
        valor.alias("valor"),
        "live.snapshot_ts",
        outcome.alias("outcome"),
    )
