"""Dashboard alerts and accuracy metrics computed from the prediction log.

All log rows are counted, including duplicates. Alerts are computed over the full log before any period
filter is applied, so changing the period never changes which rows are flagged.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from airloom.domain import MAX_REPORT_DAYS, REPORT_DAYS
from airloom.functions.metrics import map_colour, period_status, rmse, two_decimals
from airloom.functions.times import clock_label, timestamp_ntz_literal
from airloom.operators.keys import salted_lookup_join
from airloom.operators.ordering import number_rows
from airloom.sources.prediction_log import LOG_COLUMNS, with_missing_as_null

ALERT_FACTOR = 2
BANNER_ALERTS = 5


def with_errors(log: DataFrame) -> DataFrame:
    """Convert missing values to null and add ``abs_error``, which is null if either value is missing."""
    df = with_missing_as_null(log.select(*LOG_COLUMNS))
    return df.withColumn("abs_error", F.abs(col("y_real") - col("y_pred")))


def mean_errors(log: DataFrame) -> DataFrame:
    """Compute each station's mean absolute error over the full log as ``mean_error``."""
    return (
        with_errors(log).groupBy("estacion").agg(avg("abs_error").alias("mean_error"))
    )


def flag_alerts(log: DataFrame, station_means: DataFrame | None = None) -> DataFrame:
    """Add ``abs_error``, the station's ``mean_error``, and an ``alerta`` flag for errors above twice that mean.

    The means are aggregated and joined back because a window would send all rows of a high-volume station
    to one task. Pass precomputed ``mean_errors`` as ``station_means`` to avoid an extra scan of the log.
    """
    station_means = mean_errors(log) if station_means is None else station_means
    exceeds_threshold = col("abs_error") > ALERT_FACTOR * col("mean_error")
    joined_df = salted_lookup_join(
        with_errors(log), station_means, ["estacion"], spread_by="ts"
    )
    return joined_df.withColumn("alerta", coalesce(exceeds_threshold, lit(False)))


def in_period(as_of: datetime, days: int = REPORT_DAYS) -> Column:
    """Return a predicate for rows at or after ``as_of`` minus ``days`` days, with no upper bound."""
    if not 1 <= days <= MAX_REPORT_DAYS:
        raise ValueError(f"a period has 1 to {MAX_REPORT_DAYS} days, not {days}")
    return col("ts") >= timestamp_ntz_literal(as_of - timedelta(days=days))


def aggregate_station_metrics(flagged_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute all-time metrics per station, evaluating any ``extra_aggs`` in the same pass."""
    return flagged_df.groupBy("estacion").agg(
        two_decimals(rmse(col("abs_error"))).alias("rmse"),
        two_decimals(avg("abs_error")).alias("mae"),
        count_if("alerta").alias("alerts"),
        count("y_pred").alias("predictions"),
        count("*").alias("n_rows"),
        F.max("ts").alias("last_ts"),
        *extra_aggs,
    )


def with_display_attributes(
    station_metrics: DataFrame, display_df: DataFrame
) -> DataFrame:
    """Add each station's name, coordinates and map ``colour``. Unlisted stations get an empty name and null colour."""
    name = col("nombre")
    display_columns = {
        "station_name": coalesce(name, lit("")),
        "colour": when(name.isNotNull(), map_colour(col("alerts"))),
    }
    return (
        station_metrics.join(display_df, "estacion", "left")
        .withColumns(display_columns)
        .drop("nombre")
    )


def build_scorecard(stations: DataFrame) -> DataFrame:
    """Build the accuracy table from the output of ``with_display_attributes``."""
    return stations.select(
        "estacion", "station_name", "rmse", "mae", "alerts", "predictions"
    )


def build_map_markers(stations: DataFrame) -> DataFrame:
    """Build map markers for listed stations from the output of ``with_display_attributes``."""
    return stations.filter(col("latitud").isNotNull()).select(
        "estacion",
        "station_name",
        "latitud",
        "longitud",
        col("mae").alias("mean_error"),
        "alerts",
        "colour",
    )


def build_station_overview(
    flagged_df: DataFrame,
    display_df: DataFrame,
    period_filter: Column,
    period_df: DataFrame | None = None,
) -> DataFrame:
    """Combine each station's all-time metrics and display attributes with its period accuracy, status and alerts.

    Pass the period's flagged rows as ``period_df``, if available, to avoid an extra scan of the log.
    """
    period_df = flagged_df.filter(period_filter) if period_df is None else period_df
    period_error = when(period_filter, col("abs_error"))
    period_row_count = count_if(period_filter)
    station_metrics = aggregate_station_metrics(
        flagged_df,
        _zero_if_no_rows(rmse(period_error), period_row_count).alias("period_rmse"),
        _zero_if_no_rows(avg(period_error), period_row_count).alias("period_mae"),
        count_if(period_filter & col("alerta")).alias("period_alerts"),
    )
    return (
        with_display_attributes(station_metrics, display_df)
        .withColumn("status", period_status(col("period_alerts"), col("period_rmse")))
        .join(
            _format_latest_alert_times(period_df.filter("alerta")), "estacion", "left"
        )
    )


def compute_period_metrics(
    flagged_df: DataFrame, as_of: datetime, max_days: int = MAX_REPORT_DAYS
) -> DataFrame:
    """Compute each station's row count, accuracy, alerts and status for every period of 1 to ``max_days`` days.

    Each row is bucketed into the shortest period that contains it; cumulative sums produce the longer periods.
    """
    time_of_day = as_of - datetime.combine(as_of.date(), time())
    age_days = date_diff(lit(as_of.date()), (col("ts") - lit(time_of_day)).cast("date"))
    age_bucket = least(greatest(age_days, lit(1)), lit(max_days + 1))
    error = col("abs_error")
    agg_exprs = {
        "n_rows": count("*"),
        "alerts": count_if("alerta"),
        "n_errors": count(error),
        "errors": F.sum(error),
        "squares": F.sum(error * error),
    }
    totals_by_age = (
        flagged_df.groupBy("estacion", age_bucket.alias("n_days"))
        .agg(
            struct(*[expr.alias(name) for name, expr in agg_exprs.items()]).alias(
                "sums"
            )
        )
        .groupBy("estacion")
        .agg(map_from_entries(collect_list(struct("n_days", "sums"))).alias("by_age"))
    )
    cumulative_window = Window.partitionBy("estacion").orderBy("n_days")
    n_rows = col("n_rows")
    return (
        totals_by_age.withColumn("n_days", explode(sequence(lit(1), lit(max_days))))
        .selectExpr("estacion", "n_days", "by_age[n_days] AS sums")
        .withColumns(
            {
                name: zeroifnull(F.sum(f"sums.{name}").over(cumulative_window))
                for name in agg_exprs
            }
        )
        .select(
            "estacion",
            "n_days",
            n_rows,
            _zero_if_no_rows(sqrt(try_divide("squares", "n_errors")), n_rows).alias(
                "rmse"
            ),
            _zero_if_no_rows(try_divide("errors", "n_errors"), n_rows).alias("mae"),
            "alerts",
        )
        .withColumn("status", period_status(col("alerts"), col("rmse")))
    )


def build_timeline(flagged_df: DataFrame, period_filter: Column) -> DataFrame:
    """Return the period's measured and predicted values, numbered chronologically per station in ``seq``."""
    return _add_sequence_number(flagged_df.filter(period_filter), "alerta")


def alert_details(flagged_df: DataFrame, period_filter: Column) -> DataFrame:
    """Return the period's alerts and their errors, numbered chronologically per station in ``seq``."""
    return _add_sequence_number(
        flagged_df.filter(period_filter & col("alerta")), "abs_error"
    )


def latest_alerts(flagged_df: DataFrame, period_filter: Column) -> DataFrame:
    """Return the alert count and the five latest alert times for each station with alerts in the period."""
    alerts = flagged_df.filter(period_filter & col("alerta"))
    return (
        alerts.groupBy("estacion")
        .agg(count("*").alias("alerts"))
        .join(_format_latest_alert_times(alerts), "estacion")
    )


def _format_latest_alert_times(alerts: DataFrame) -> DataFrame:
    # Spark also applies the rank limit before the shuffle, so no task receives all of a station's alerts.
    rank = row_number().over(Window.partitionBy("estacion").orderBy(desc("ts")))
    timestamps_desc = sort_array(collect_list("ts"), asc=False)
    return (
        alerts.select("estacion", "ts", rank.alias("rank"))
        .filter(col("rank") <= BANNER_ALERTS)
        .groupBy("estacion")
        .agg(
            array_join(transform(timestamps_desc, clock_label), ", ").alias(
                "alert_times"
            )
        )
    )


def _add_sequence_number(df: DataFrame, extra_column: str) -> DataFrame:
    order_by = [
        "ts",
        "created_at",
        "magnitud",
        asc_nulls_last("y_real"),
        asc_nulls_last("y_pred"),
    ]
    numbered_df = number_rows(
        df.select(*LOG_COLUMNS, extra_column), ["estacion"], order_by, "seq"
    )
    return numbered_df.select(
        "estacion", "seq", "magnitud", "ts", "y_real", "y_pred", extra_column
    )


def _zero_if_no_rows(metric: Column, n_rows: Column) -> Column:
    return when(n_rows == 0, 0.0).otherwise(metric)
