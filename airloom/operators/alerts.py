"""Diagnostic views of alerts: duration, extent across the network and weather conditions."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    some,
    struct,
    when,
)

from airloom.domain import SERIES_HOUR_KEY, WEATHER_COLUMNS
from airloom.functions.times import floor_hour, hours_interval, timestamp_ntz_literal
from airloom.sources.scratch import materialize


def alert_episodes(flagged: DataFrame) -> DataFrame:
    """Sessionize each station's alerts into episodes, starting a new one after a gap of more than an hour."""
    # Alerts in the same clock hour always share an episode, so pre-aggregate to one row per hour before the window.
    hourly_alerts = (
        flagged.filter("alerta")
        .groupBy("estacion", floor_hour(col("ts")))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count_distinct("ts").alias("n_hours"),
            F.max("abs_error").alias("peak_error"),
        )
    )
    window = Window.partitionBy("estacion").orderBy("start_ts")
    return (
        hourly_alerts.withColumn(
            "after_pause",
            col("start_ts") > lag("end_ts").over(window) + hours_interval(1),
        )
        .withColumn("episode", count_if("after_pause").over(window))
        .groupBy("estacion", "episode")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_hours").alias("n_hours"),
            F.max("peak_error").alias("peak_error"),
        )
        .drop("episode")
    )


def network_alert_hours(flagged: DataFrame) -> DataFrame:
    """Return, for each hour, the share of reporting stations with an alert and the station with the largest error."""
    error = col("error")
    sort_key = when(error.isNotNull(), struct(-error, "estacion"))
    return (
        flagged.groupBy("ts", "estacion")
        .agg(some("alerta").alias("alerting"), F.max("abs_error").alias("error"))
        .groupBy("ts")
        .agg(
            count("*").alias("n_stations"),
            count_if("alerting").alias("n_alerting"),
            (count_if("alerting") / count("*")).alias("alert_share"),
            F.min(sort_key)["estacion"].alias("worst_estacion"),
            F.max(error).alias("worst_error"),
        )
    )


def alerts_with_weather(flagged: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each alert hour to its reading and weather. ``readings`` must have at most one row per series and hour."""
    alerts = materialize(
        flagged.filter("alerta")
        .groupBy(*SERIES_HOUR_KEY)
        .agg(count("*").alias("n_alerts"), F.max("abs_error").alias("peak_error"))
    )
    # The alert log covers a much shorter period, so most of the history can be filtered out before the join.
    (min_ts,) = alerts.agg(F.min("ts")).first()
    recent_readings = readings.filter(
        col("ts") >= timestamp_ntz_literal(min_ts or datetime.max)
    ).withColumn("in_history", lit(True))
    return (
        alerts.join(recent_readings, SERIES_HOUR_KEY, "left")
        .select(
            *alerts.columns, "in_history", "valor", "estacion_meteo", *WEATHER_COLUMNS
        )
        .fillna({"in_history": False})
    )
