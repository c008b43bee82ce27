"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift timestamps
that fall in the daylight saving gap. This module avoids them, so results are the same in every time zone.
"""

import calendar
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    format_string,
    hour,
    lit,
    minute,
    regexp_replace,
    replace,
    timestamp_seconds,
    try_make_timestamp_ntz,
    when,
)

SNAPSHOT_ID_FORMAT = "%Y%m%d_%H%M%S"

_SNAPSHOT_ID_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"
_HEADER_TIME_PATTERN = (
    r"\A(\d\d?)/(\d\d?)/(19\d\d|2[01]\d\d|2200) (\d\d?):[0-5]\d:[0-5]\d\z"
)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``F.lit`` alone would apply the system time zone."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return expr("INTERVAL 1 HOUR") * hours


def make_day_start(year: Column, month: Column, day: Column) -> Column:
    """Return midnight on the given date, or null if the date is invalid or outside the years 1900 to 2200."""
    zero = lit(0)
    return when(
        year.between(1900, 2200),
        try_make_timestamp_ntz(year, month, day, zero, zero, zero),
    )


def floor_hour(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + hours_interval(hour(ts))


def ceil_hour(ts: Column) -> Column:
    """Round ``ts`` up to the hour, leaving exact hours unchanged."""
    return floor_hour(ts - expr("INTERVAL 1 MICROSECOND")) + hours_interval(1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def to_utc_instant(ts: Column) -> Column:
    """Interpret a naive timestamp as a UTC ``TIMESTAMP`` at second precision. Watermarks require that type."""
    return timestamp_seconds(
        (ts - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("bigint")
    )


def parse_header_hour(text: Column) -> Column:
    """Parse a traffic header timestamp like ``31/03/2026 8:02:11``, truncated to the hour; null if invalid."""
    return _parse_timestamp(text, _HEADER_TIME_PATTERN, "$3-$2-$1 $4:00:00")


def parse_snapshot_time(snapshot_id: Column) -> Column:
    """The time of a snapshot id like ``20260401_030514``, or null if it is no real time."""
    return _parse_timestamp(snapshot_id, _SNAPSHOT_ID_PATTERN, "$1-$2-$3 $4:$5:$6")


def _parse_timestamp(text: Column, pattern: str, iso_template: str) -> Column:
    # Other formats match the catch-all alternative, which leaves the groups empty so the cast returns null.
    return regexp_replace(text, rf"{pattern}|(?s)\A.*", iso_template).try_cast(
        "timestamp_ntz"
    )


def time_key(ts: Column) -> Column:
    """Format a timestamp as a path-safe partition key, such as ``2026-04-01T03_05_14``."""
    return replace(regexp_replace(ts.cast("string"), "[:.]", "_"), lit(" "), lit("T"))


def format_time_partition_key(dt: datetime) -> str:
    """Format a Python datetime the same way as ``time_key``."""
    text = dt.isoformat().rstrip("0") if dt.microsecond else dt.isoformat()
    return text.replace(":", "_").replace(".", "_")


def clock_label(ts: Column) -> Column:
    """Format a timestamp as a dashboard label, such as ``08:00 31/03``."""
    return format_string(
        "%02d:%02d %02d/%02d", hour(ts), minute(ts), F.day(ts), F.month(ts)
    )


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Extract ``hour``, ``day``, ``month`` and ``year`` columns from a timestamp."""
    return {
        "hour": hour(ts),
        "day": F.day(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }


def with_date(rows: DataFrame, time: str = "ts") -> DataFrame:
    """Add ``ts_date``, the date partition column for stored tables."""
    return rows.withColumn("ts_date", col(time).cast("date"))


def subtract_months(dt: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the last day of the resulting month."""
    year, month_index = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return dt.replace(year=year, month=month_index + 1, day=min(dt.day, last_day))


def years_covering(as_of: datetime, months: int) -> list[int]:
    """Return the archive years covering the last ``months`` months, including the year of ``as_of``."""
    return list(range(subtract_months(as_of, months).year, as_of.year + 1))
