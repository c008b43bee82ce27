"""Prediction log maintenance: deduplication and detection of model drift and unscored hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    some,
    struct,
    when,
    zeroifnull,
)

from airloom.domain import SERIES_KEY, SERIES_HOUR_KEY
from airloom.functions.metrics import rmse
from airloom.functions.parsing import finite_or_null
from airloom.sources.prediction_log import with_missing_as_null


def compact_log(log: DataFrame) -> DataFrame:
    """Deduplicate to the earliest logged row per series and hour, adding ``n_logged`` and ``last_created_at``.

    Ties on ``created_at`` are broken by the smallest prediction, then the smallest measurement, with missing
    values sorted last.
    """
    value_columns = ("y_pred", "y_real")
    tie_breakers = [
        coalesce(name, lit(float("inf"))).alias(name) for name in value_columns
    ]
    compacted_df = (
        with_missing_as_null(log)
        .groupBy(*SERIES_HOUR_KEY)
        .agg(
            F.min(struct("created_at", *tie_breakers)).alias("kept"),
            count("*").alias("n_logged"),
            F.max("created_at").alias("last_created_at"),
        )
        .select(
            *SERIES_HOUR_KEY,
            "kept.created_at",
            "kept.y_real",
            "kept.y_pred",
            "n_logged",
            "last_created_at",
        )
    )
    return with_missing_as_null(compacted_df)


def model_drift(log: DataFrame, models: DataFrame, period_filter: Column) -> DataFrame:
    """Compare each model's RMSE over a period of the log with its stored RMSE. Expects one model per series."""
    error = col("y_real") - col("y_pred")
    recent_metrics = (
        compact_log(log.filter(period_filter))
        .groupBy(*SERIES_KEY)
        .agg(count(error).alias("n_hours"), rmse(error).alias("recent_rmse"))
    )
    stored_rmse = col("rmse")
    return models.join(recent_metrics, SERIES_KEY, "left").select(
        *SERIES_KEY,
        "model_id",
        stored_rmse.alias("stored_rmse"),
        zeroifnull("n_hours").alias("n_hours"),
        "recent_rmse",
        when(finite_or_null(stored_rmse) > 0, col("recent_rmse") / stored_rmse).alias(
            "drift_ratio"
        ),
    )


def unscored_hours(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Count the hours with a non-negative measurement per station and day, and how many of them lack a prediction."""
    measured_df = readings.select(
        *SERIES_HOUR_KEY,
        (col("valor") >= 0).alias("measured"),
        lit(False).alias("scored"),
    )
    scored_df = log.select(
        *SERIES_HOUR_KEY, lit(False), finite_or_null(col("y_pred")).isNotNull()
    )
    unscored_ts = when(~col("scored"), col("ts"))
    # A single aggregation over the union deduplicates both inputs and matches them without a join.
    return (
        measured_df.union(scored_df)
        .groupBy(*SERIES_HOUR_KEY)
        .agg(some("measured").alias("measured"), some("scored").alias("scored"))
        .filter("measured")
        .groupBy("estacion", col("ts").cast("date").alias("ts_date"))
        .agg(
            count("*").alias("n_measured"),
            count(unscored_ts).alias("n_unscored"),
            F.min(unscored_ts).alias("first_unscored"),
        )
    )
