"""Queries over the prediction log: dashboard datasets and data quality checks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airloom.domain import MAX_REPORT_DAYS, REPORT_DAYS
from airloom.functions.times import clock_label, timestamp_ntz_literal
from airloom.models.selection import active_models
from airloom.operators import alerts, log_audit, monitoring, sketches
from airloom.operators.features import filter_series
from airloom.operators.monitoring import in_period
from airloom.operators.readings import valid_readings
from airloom.plans.report import refresh_report
from airloom.queries.inputs import AS_OF, Inputs, resolve_workspace
from airloom.sources.scratch import materialize
from airloom.sources.sql_table import PredictionSqlTable

_REPORT_COLUMNS = [
    "estacion",
    "station_name",
    "rmse",
    "mae",
    "alerts",
    "predictions",
    "n_rows",
    "last_ts",
    "colour",
    "period_rmse",
    "period_mae",
    "period_alerts",
    "status",
    "alert_times",
]


def monitoring_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = REPORT_DAYS,
    source: str = "input",
) -> DataFrame:
    """Refresh all dashboard tables and return each station's all-time and recent metrics.

    ``source`` selects the prediction log: ``input`` for the input table, ``jobs`` for the log that the hourly jobs
    write to ``out_dir``, or the JDBC URL of the database containing the dashboard's SQL table.
    """
    inputs = Inputs(spark, data_dir)
    workspace = resolve_workspace(spark, out_dir)
    if source == "input":
        log_df = inputs["prediction_log"]
    elif source == "jobs":
        log_df = workspace.log.read_by_day()
    elif source.startswith("jdbc:"):
        log_df = materialize(PredictionSqlTable(spark, source).read())
    else:
        raise ValueError("the source must be 'input', 'jobs' or a JDBC URL")
    report = refresh_report(log_df, inputs["station_display"], workspace, as_of, days)
    return report["stations"].select(*_REPORT_COLUMNS)


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged predictions, flagging those whose error exceeds twice the station's mean error."""
    return monitoring.flag_alerts(Inputs(spark, data_dir)["prediction_log"])


def station_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's all-time accuracy metrics and alert count."""
    return monitoring.build_scorecard(_load_totals_with_display(spark, data_dir))


def station_map_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed station's coordinates, mean error, alert count and marker colour."""
    return monitoring.build_map_markers(_load_totals_with_display(spark, data_dir))


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's log row count, alert count and latest predicted hour."""
    metrics_df = monitoring.aggregate_station_metrics(anomaly_flags(spark, data_dir))
    label = clock_label(col("last_ts")).alias("last_label")
    return metrics_df.select("estacion", "n_rows", "alerts", "last_ts", label)


def period_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each station's accuracy, alert count and status for every selectable period of 1 to 30 days."""
    return monitoring.compute_period_metrics(anomaly_flags(spark, data_dir), as_of)


def series_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = REPORT_DAYS
) -> DataFrame:
    """Return actual and predicted values in the reporting period for each station's chart, oldest first."""
    return monitoring.build_timeline(
        anomaly_flags(spark, data_dir), in_period(as_of, days)
    )


def latest_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = REPORT_DAYS
) -> DataFrame:
    """Return each station's five latest alert times in the reporting period, for its warning banner."""
    return monitoring.latest_alerts(
        anomaly_flags(spark, data_dir), in_period(as_of, days)
    )


def alert_details(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = REPORT_DAYS
) -> DataFrame:
    """Return every alert in the reporting period with its actual value, prediction and error."""
    return monitoring.alert_details(
        anomaly_flags(spark, data_dir), in_period(as_of, days)
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's consecutive alert hours into episodes."""
    return alerts.alert_episodes(anomaly_flags(spark, data_dir))


def network_alert_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of stations alerting per hour, to distinguish pollution events from local faults."""
    return alerts.network_alert_hours(anomaly_flags(spark, data_dir))


def alerts_with_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Enrich each alert hour with its archived reading and weather data."""
    history_df = Inputs(spark, data_dir).history(as_of).first_readings()
    return alerts.alerts_with_weather(anomaly_flags(spark, data_dir), history_df)


def compact_prediction_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the log, which has no primary key, into a table with one row per scored hour."""
    table = resolve_workspace(spark, out_dir).table("compacted_predictions")
    table.replace(log_audit.compact_log(Inputs(spark, data_dir)["prediction_log"]))
    return table.read()


def prediction_sql_table(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Append the log to the dashboard's SQL table at a JDBC ``url``, and read the table back.

    If no URL is given, use an embedded database visible only to this process.
    """
    table = (
        PredictionSqlTable(spark, url) if url else PredictionSqlTable.in_process(spark)
    )
    table.append(Inputs(spark, data_dir)["prediction_log"])
    return table.read()


def model_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = REPORT_DAYS
) -> DataFrame:
    """Compare each series' recent prediction error with the error stored for its active model."""
    inputs = Inputs(spark, data_dir)
    models_df = active_models(inputs["station_models"])
    return log_audit.model_drift(
        inputs["prediction_log"], models_df, in_period(as_of, days)
    )


def unscored_hours(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = MAX_REPORT_DAYS,
) -> DataFrame:
    """Count the hours with a reading but no prediction, per station and day in the reporting period."""
    inputs = Inputs(spark, data_dir)
    start_ts = timestamp_ntz_literal(as_of - timedelta(days=days))
    readings_df = valid_readings(filter_series(inputs.days("air_archive")), start_ts)
    return log_audit.unscored_hours(
        readings_df,
        filter_series(inputs["prediction_log"]).filter(col("ts") >= start_ts),
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's approximate median and tail error quantiles, along with its alert threshold."""
    return sketches.estimate_error_quantiles(Inputs(spark, data_dir)["prediction_log"])


def approx_log_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct predictions in the log, per day and overall."""
    return sketches.estimate_log_duplicates(Inputs(spark, data_dir)["prediction_log"])


def _load_totals_with_display(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics_df = monitoring.aggregate_station_metrics(anomaly_flags(spark, data_dir))
    return monitoring.with_display_attributes(
        metrics_df, Inputs(spark, data_dir)["station_display"]
    )
