"""Calendar, lag and rolling features shared by training and scoring."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    floor,
    hour,
    lead,
    lit,
    month,
    row_number,
    sin,
    when,
)

from airloom.domain import (
    MIN_TRAINING_ROWS,
    MODEL_INPUTS,
    SERIES_KEY,
    SERIES_HOUR_KEY,
    TARGET_CODE,
    TRAIN_FRACTION,
    WEATHER_COLUMNS,
)
from airloom.functions.predicates import all_non_negative, all_not_null
from airloom.functions.times import hours_interval
from airloom.operators.keys import deduplicate_by_load_order, get_snapshot_keys

# Lag offsets and rolling window sizes (in rows), and the pair of lags used by each difference feature.
LAGS = (1, 2, 3, 4, 6, 12, 24)
WINDOWS = (3, 6, 12, 24)
DIFFERENCES = {"valor_diff1": (1, 2), "valor_diff24": (1, 24)}
WIND_COLUMNS = ("vv", "dv")
WARM_UP_ROWS = max(*LAGS, *WINDOWS)

CALENDAR_COLUMNS = [
    "day_of_week",
    "weekend",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "dow_sin",
    "dow_cos",
]
LAG_COLUMNS = [*(f"valor_lag{lag}" for lag in LAGS), "vv_lag1", "dv_lag1", *DIFFERENCES]
ROLLING_COLUMNS = [
    f"valor_{stat}{size}" for stat in ("roll", "std") for size in WINDOWS
]
FEATURE_COLUMNS = [
    *SERIES_HOUR_KEY,
    "valor",
    *WEATHER_COLUMNS,
    *CALENDAR_COLUMNS,
    *LAG_COLUMNS,
    *ROLLING_COLUMNS,
]

# Only temperature can legitimately be negative; any other negative value indicates a faulty reading.
_NON_NEGATIVE_COLUMNS = ["valor", *(name for name in WEATHER_COLUMNS if name != "t")]
_STATION_METADATA_COLUMNS = [
    "nom_estacion",
    "altitud",
    "nom_estacion_meteo",
    "altitud_meteo",
]


def filter_series(
    rows: DataFrame, code: int = TARGET_CODE, stations: Sequence[int] | None = None
) -> DataFrame:
    """Filter to one measurement code and, optionally, to the given stations."""
    rows = rows.filter(col("magnitud") == code)
    return (
        rows if stations is None else rows.filter(col("estacion").isin(list(stations)))
    )


def get_valid_readings(dataset: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the first reading per series and hour, then drop readings with invalid values.

    The order matters: an hour whose first reading is invalid is dropped even if a later duplicate is valid.
    If the dataset has an ``is_first`` flag, deduplication uses it and avoids a shuffle. The ``described``
    column indicates whether both the air and weather stations have a name and an altitude.
    """
    keys = [*get_snapshot_keys(dataset), *SERIES_HOUR_KEY]
    columns = [*keys, "valor", *WEATHER_COLUMNS, *carry, "described"]
    df = dataset.withColumn("described", all_not_null(_STATION_METADATA_COLUMNS))
    if "is_first" in df.columns:
        df = df.filter("is_first")
    else:
        df = deduplicate_by_load_order(df.select("row_id", *columns), keys)
    return df.filter(all_non_negative(_NON_NEGATIVE_COLUMNS)).select(*columns)


def series_window(readings: DataFrame) -> WindowSpec:
    """Return a window partitioned by series and ordered by time. Assumes at most one row per series and hour."""
    return Window.partitionBy(*get_snapshot_keys(readings), *SERIES_KEY).orderBy("ts")


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the weekday (Monday is 0), a weekend flag, and cyclical encodings of the hour, month and weekday."""
    weekday = F.weekday("ts")
    columns = {"day_of_week": weekday, "weekend": (weekday >= 5).cast("int")}
    for name, value, period in (
        ("hour", hour("ts"), 24),
        ("month", month("ts"), 12),
        ("dow", weekday, 7),
    ):
        angle = 2 * math.pi * value / period
        columns |= {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
    return rows.withColumns(columns)


def with_earlier_values(
    readings: DataFrame, also_previous: Sequence[str] = ()
) -> DataFrame:
    """Add lag, difference and rolling features for ``valor``. Each is null until there are enough preceding rows.

    Offsets are row-based rather than time-based, so they skip gaps, and the current row is always excluded.
    Spark would re-aggregate a sliding frame for every row without codegen; arithmetic on lags is twice as
    fast. Each column in ``also_previous`` gets a one-row lag.
    """
    window = series_window(readings)
    # Use NaN as a temporary sentinel for missing rows to avoid a null check on every arithmetic term.
    value_or_nan = coalesce("valor", lit(math.nan))
    value_lags = {
        f"_back{lag}": F.lag(value_or_nan, lag, math.nan).over(window)
        for lag in range(1, WARM_UP_ROWS + 1)
    }
    extra_lags = {f"{name}_lag1": F.lag(name).over(window) for name in also_previous}
    feature_exprs = {
        **{f"valor_lag{lag}": f"_back{lag}" for lag in LAGS},
        **{name: f"_back{a} - _back{b}" for name, (a, b) in DIFFERENCES.items()},
        **{
            f"valor_roll{size}": f"{_lag_sum_sql(size, '{0}')} / {size}"
            for size in WINDOWS
        },
        **{f"valor_std{size}": _rolling_stddev_sql(size) for size in WINDOWS},
    }
    return readings.withColumns(value_lags | extra_lags).selectExpr(
        *readings.columns,
        *extra_lags,
        *(f"nanvl({expr}, NULL) AS {name}" for name, expr in feature_exprs.items()),
    )


def with_features(valid_df: DataFrame) -> DataFrame:
    """Add all features to the output of ``get_valid_readings``, and flag rows a model can use as ``complete``."""
    features = with_calendar(with_earlier_values(valid_df, WIND_COLUMNS))
    return features.withColumn(
        "complete", col("described") & all_not_null(["t", f"valor_lag{WARM_UP_ROWS}"])
    )


def build_features(dataset: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the complete feature rows for a dataset, passing through the columns in ``carry``.

    Incomplete rows, such as the first 24 of each series, are dropped last so they still contribute to the
    lag and rolling features.
    """
    features = with_features(get_valid_readings(dataset, carry)).filter("complete")
    return features.selectExpr(*get_snapshot_keys(dataset), *FEATURE_COLUMNS, *carry)


def deduplicate_by_earliest_snapshot(features: DataFrame) -> DataFrame:
    """Deduplicate overlapping snapshots, keeping the earliest snapshot's row for each series and hour."""
    rank = row_number().over(
        Window.partitionBy(*SERIES_HOUR_KEY).orderBy("snapshot_ts")
    )
    return features.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")


def input_vector(input_columns: Sequence[str] = MODEL_INPUTS) -> Column:
    """Assemble the model input columns into an array of doubles."""
    return F.expr(f"CAST(array({', '.join(input_columns)}) AS array<double>)")


def chronological_split(
    features: DataFrame,
    min_rows: int = MIN_TRAINING_ROWS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Split each series by time, assigning the earliest rows to ``train`` and the rest to ``test``.

    Adds ``row_no``, ``n_rows``, ``n_train`` and ``subset``. The last two are null for series with fewer than
    ``min_rows`` rows.
    """
    window = series_window(features)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_no = col("row_no")
    n_train = col("n_train")
    return (
        features.withColumns(
            {
                "row_no": row_number().over(window).cast("bigint"),
                "n_rows": count("*").over(unbounded_window),
            }
        )
        .withColumn("n_train", training_size(col("n_rows"), min_rows, train_fraction))
        .withColumn(
            "subset", when(row_no <= n_train, "train").when(row_no > n_train, "test")
        )
    )


def training_size(
    n_rows: Column,
    min_rows: int = MIN_TRAINING_ROWS,
    train_fraction: float = TRAIN_FRACTION,
) -> Column:
    """Return the number of training rows, or null if ``n_rows`` is below ``min_rows``."""
    return when(n_rows >= min_rows, floor(n_rows * train_fraction))


def with_following_gap(readings: DataFrame) -> DataFrame:
    """Add ``n_hours``, the number of missing hours before the next row in the series (null for the last row)."""
    time_to_next = lead("ts").over(series_window(readings)) - col("ts")
    return readings.withColumn(
        "n_hours", time_to_next.cast("interval hour").cast("bigint") - 1
    )


def series_gaps(valid_df: DataFrame) -> DataFrame:
    """Return the ranges of missing hours within each series, from ``gap_start`` to ``gap_end`` inclusive."""
    ts, n_hours = col("ts"), col("n_hours")
    return (
        with_following_gap(valid_df)
        .filter(n_hours > 0)
        .select(
            *SERIES_KEY,
            (ts + hours_interval(1)).alias("gap_start"),
            (ts + hours_interval(n_hours)).alias("gap_end"),
            n_hours,
        )
    )


def _lag_sum_sql(window_size: int, term_template: str) -> str:
    return (
        "("
        + " + ".join(
            term_template.format(f"_back{lag}") for lag in range(1, window_size + 1)
        )
        + ")"
    )


def _rolling_stddev_sql(window_size: int) -> str:
    """Build the SQL expression for the rolling sample standard deviation.

    Shifting by the most recent value avoids catastrophic cancellation and yields 0 for a constant window.
    """
    shifted_sum = _lag_sum_sql(window_size, "({0} - _back1)")
    sum_of_squares = _lag_sum_sql(window_size, "({0} - _back1) * ({0} - _back1)")
    return f"sqrt(({sum_of_squares} - {shifted_sum} * {shifted_sum} / {window_size}) / {window_size - 1})"
