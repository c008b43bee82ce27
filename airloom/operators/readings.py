"""Convert between wide daily rows and hourly readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    day,
    element_at,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    month,
    posexplode,
    struct,
    transform,
    when,
    year,
)

from airloom.domain import HOUR_COLUMNS, HOURS, LIVE_HOURS, SERIES_KEY, VALID_FLAG
from airloom.functions.parsing import number
from airloom.functions.predicates import all_not_null
from airloom.functions.times import hours_interval, make_day_start
from airloom.operators.keys import get_snapshot_keys
from airloom.sources.scratch import materialize

DATE_COLUMNS = ["ano", "mes", "dia"]
SERIES_DAY = [*SERIES_KEY, *DATE_COLUMNS]
VERSIONED_VALUE_TYPE = (
    "struct<snapshot_ts timestamp_ntz, earliness bigint, valor double>"
)


def pack_hours(wide_df: DataFrame) -> DataFrame:
    """Pack the 48 hour columns into the ``raw_values`` and ``flags`` arrays. No-op if already packed.

    Call this before any join or shuffle: Spark's generated code for 60-column rows is too large for the
    JIT compiler and runs several times slower.
    """
    if "raw_values" in wide_df.columns:
        return wide_df
    return wide_df.selectExpr(
        *[f"`{name}`" for name in wide_df.columns if name not in HOUR_COLUMNS],
        f"array({', '.join(HOUR_COLUMNS[0::2])}) AS raw_values",
        f"array({', '.join(HOUR_COLUMNS[1::2])}) AS flags",
    )


def unpivot_hours(wide_df: DataFrame) -> DataFrame:
    """Unpivot each wide row into 24 rows with ``hora``, ``ts``, ``raw_value``, ``valor`` and ``validacion``.

    Hours are 1-based offsets from the date, so hour 24 is midnight of the next day. Each value stays paired
    with the flag from its source row, and no shuffle is required.
    """
    return _explode_hours(_with_day_start(wide_df))


def filter_valid_days(wide_df: DataFrame) -> DataFrame:
    """Return packed daily rows that have a station, a measurement code and a valid date, added as ``day_start``."""
    return _with_day_start(wide_df).filter(all_not_null([*SERIES_KEY, "day_start"]))


def valid_readings(wide_df: DataFrame, since: Column | None = None) -> DataFrame:
    """Return readings flagged as valid that have a station, a code and a timestamp, at or after ``since`` if given.

    ``valor`` may still be null or negative.
    """
    daily_df = filter_valid_days(wide_df)
    is_valid = col("validacion") == VALID_FLAG
    if since is None:
        return _explode_hours(daily_df).filter(is_valid)
    # Compare offsets within the day to avoid date arithmetic on every reading.
    min_offset = col("min_offset")
    daily_df = daily_df.withColumn("min_offset", since - col("day_start")).filter(
        min_offset <= hours_interval(len(HOURS))
    )
    return (
        _explode_hours(daily_df)
        .filter(is_valid & (hours_interval(col("hora")) >= min_offset))
        .drop("min_offset")
    )


def group_hours_by_day(
    hourly_df: DataFrame, keys: Sequence[str], value_columns: Sequence[str], name: str
) -> DataFrame:
    """Aggregate hourly rows into a map from ``hora`` to ``value_columns`` for each key and day.

    Expects one row per key and hour. As in the wide format, each day includes the following midnight.
    Joining the result to wide rows and looking up hours after the unpivot shuffles 1/24 as many rows as an
    hourly join.
    """
    hour_start = col("ts") - hours_interval(1)
    date_parts = [
        extract(hour_start).alias(column)
        for extract, column in zip((year, month, day), DATE_COLUMNS)
    ]
    entries = collect_list(struct(F.hour(hour_start) + 1, struct(*value_columns)))
    return hourly_df.groupBy(*keys, *date_parts).agg(
        map_from_entries(entries).alias(name)
    )


def with_hour_of(readings: DataFrame, name: str) -> DataFrame:
    """Replace a map column from ``group_hours_by_day`` with its values for each reading's hour (null if absent)."""
    # A generator evaluates the lookup once; plain column expressions would repeat it in every filter on them.
    return readings.select("*", inline(array(col(name)[col("hora")]))).drop(name)


def with_first_valid(wide_df: DataFrame) -> DataFrame:
    """Add ``first_valid``, an array of the lowest ``row_id`` flagged valid per hour, for days with duplicates.

    The column is null for other days and is used by ``is_first_reading``. Detecting duplicates at daily
    grain avoids shuffling 24 times as many rows.
    """
    daily_df = pack_hours(wide_df)
    keys = [*get_snapshot_keys(wide_df), *SERIES_DAY]
    min_row_ids_sql = ", ".join(
        f"min(row_id) FILTER (WHERE flags[{hour - 1}] = '{VALID_FLAG}')"
        for hour in HOURS
    )
    duplicate_days = materialize(
        daily_df.groupBy(*keys)
        .agg(
            expr(f"array({min_row_ids_sql})").alias("first_valid"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .drop("copies")
    )
    return daily_df.join(duplicate_days, keys, "left")


def is_first_reading() -> Column:
    """Return a predicate for whether a valid reading is the first for its hour. Requires ``with_first_valid``."""
    return coalesce(element_at("first_valid", col("hora")) == col("row_id"), lit(True))


def first_readings(wide_df: DataFrame) -> DataFrame:
    """Deduplicate to the first valid reading per series and hour, within each snapshot if there are any."""
    return (
        valid_readings(with_first_valid(wide_df))
        .filter(is_first_reading())
        .drop("first_valid")
    )


def with_first_values(wide_df: DataFrame) -> DataFrame:
    """Deduplicate readings like ``first_readings``, but without unpivoting.

    Returns daily rows with ``first_valid`` and a 24-element ``first_values`` array, whose elements are null
    for hours in which the row does not hold the first valid reading.
    """

    def parse_if_first_valid(raw_value: Column, index: Column) -> Column:
        is_first = coalesce(get("first_valid", index) == col("row_id"), lit(True))
        return when((get("flags", index) == VALID_FLAG) & is_first, number(raw_value))

    return filter_valid_days(with_first_valid(wide_df)).withColumn(
        "first_values", transform("raw_values", parse_if_first_valid)
    )


def get_live_cutoff(live_hours: int = LIVE_HOURS) -> Column:
    """Return the earliest timestamp considered live, relative to each row's snapshot."""
    return col("snapshot_ts") - hours_interval(live_hours)


def build_versioned_value() -> Column:
    """Wrap a live reading's ``valor`` in a version struct whose maximum is the latest snapshot's first row."""
    return struct("snapshot_ts", bitwise_not("row_id").alias("earliness"), "valor")


def _with_day_start(wide_df: DataFrame) -> DataFrame:
    return pack_hours(wide_df).withColumn(
        "day_start", make_day_start(*map(col, DATE_COLUMNS))
    )


def _explode_hours(daily_df: DataFrame) -> DataFrame:
    hour_index = col("hour_index")
    reading_columns = {
        "hora": hour_index + 1,
        "ts": col("day_start") + hours_interval(hour_index + 1),
        "valor": number(col("raw_value")),
        "validacion": get("flags", hour_index),
    }
    return (
        daily_df.select("*", posexplode("raw_values").alias("hour_index", "raw_value"))
        .withColumns(reading_columns)
        .drop(*DATE_COLUMNS, "day_start", "raw_values", "flags", "hour_index")
    )
