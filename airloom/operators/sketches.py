"""Approximate aggregations. Sketches are fixed-size and mergeable, so they scale to groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    month,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from airloom.domain import SERIES_HOUR_KEY
from airloom.functions.predicates import all_not_null
from airloom.operators.monitoring import ALERT_FACTOR, with_errors

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# Theta sketches are exact up to 2**14 distinct values and have a standard error of 0.8% beyond that. They
# retain the smallest hashes, so estimates are unaffected by row order or duplicates.
_HLL_PRECISION_BITS = 14


def estimate_error_quantiles(prediction_log: DataFrame) -> DataFrame:
    """Return the error count, alert threshold and approximate absolute error quantiles for each station."""
    abs_error = col("abs_error")
    return (
        with_errors(prediction_log)
        .groupBy("estacion")
        .agg(
            count(abs_error).alias("n"),
            (ALERT_FACTOR * avg(abs_error)).alias("threshold"),
            *_build_quantile_columns(abs_error)
        )
        .filter(col("n") > 0)
    )


def estimate_reading_quantiles(readings: DataFrame) -> DataFrame:
    """Return the network-wide count, maximum and approximate quantiles of non-negative values per code and month."""
    value = col("valor")
    return (
        readings.filter(value >= 0)
        .groupBy("magnitud", year("ts").alias("year"), month("ts").alias("month"))
        .agg(
            count("*").alias("n"),
            F.max(value).alias("max_valor"),
            *_build_quantile_columns(value)
        )
    )


def estimate_active_sensors(readings: DataFrame) -> DataFrame:
    """Estimate, per hour, how many distinct traffic sensors report and how many report a non-negative flow."""
    working_sensor_id = when(col("intensidad") >= 0, col("idelem"))
    return (
        readings.filter(all_not_null(["idelem", "fecha"]))
        .groupBy("fecha")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_estimate(_sketch(col("idelem"))).alias("n_reporting"),
            theta_sketch_estimate(_sketch(working_sensor_id)).alias("n_working"),
        )
    )


def estimate_log_duplicates(prediction_log: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct prediction and station counts, per day and overall (``all``)."""
    daily = prediction_log.groupBy(col("ts").cast("date").alias("period")).agg(
        count("*").alias("n_rows"),
        _sketch(xxhash64(*SERIES_HOUR_KEY)).alias("n_distinct"),
        _sketch(col("estacion")).alias("n_stations"),
    )
    sketch_columns = ("n_distinct", "n_stations")
    overall = daily.select(
        lit("all"),
        zeroifnull(F.sum("n_rows")),
        *[theta_union_agg(name, _HLL_PRECISION_BITS) for name in sketch_columns]
    )
    periods = daily.withColumn("period", col("period").cast("string")).union(overall)
    return periods.withColumns(
        {name: theta_sketch_estimate(name) for name in sketch_columns}
    )


def _build_quantile_columns(value: Column) -> list[Column]:
    estimates = percentile_approx(
        value, list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]


def _sketch(value: Column) -> Column:
    return theta_sketch_agg(value, _HLL_PRECISION_BITS)
