"""Queries that build model features from the history or from the latest snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airloom.domain import SERIES_HOUR_KEY
from airloom.functions.times import calendar_parts
from airloom.operators import features
from airloom.operators.datasets import hourly_dataset
from airloom.queries.cleaning import dedup_readings
from airloom.queries.inputs import AS_OF, Inputs, resolve_workspace
from airloom.sources.dataset_store import StationDatasets


def calendar_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return calendar fields and their cyclical encodings for every valid reading."""
    series_hours = dedup_readings(spark, data_dir, as_of).select(*SERIES_HOUR_KEY)
    return features.with_calendar(series_hours.withColumns(calendar_parts(col("ts"))))


def lag_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every valid reading with its series' lagged values, lagged wind and their differences."""
    features_df = features.with_earlier_values(
        dedup_readings(spark, data_dir, as_of), features.WIND_COLUMNS
    )
    return features_df.select(*SERIES_HOUR_KEY, "valor", *features.LAG_COLUMNS)


def rolling_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return valid readings with the mean and standard deviation of their series' previous 3, 6, 12 and 24 values."""
    features_df = features.with_earlier_values(dedup_readings(spark, data_dir, as_of))
    return features_df.select(*SERIES_HOUR_KEY, "valor", *features.ROLLING_COLUMNS)


def build_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the complete feature rows for every series in the six-month history."""
    return features.build_features(
        Inputs(spark, data_dir).history(as_of).first_readings()
    )


def live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the latest ready snapshot, using the same logic as for training."""
    inputs = Inputs(spark, data_dir)
    _, latest_feeds = inputs.feeds().newest_ready()
    return features.build_features(hourly_dataset(latest_feeds, inputs.sites()))


def feature_matrix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the label and a fixed-order vector of the 28 model features for every station's target series."""
    features_df = Inputs(spark, data_dir).target_features(as_of)
    return features_df.select(
        "estacion",
        "ts",
        col("valor").alias("label"),
        features.input_vector().alias("features"),
    )


def chronological_split(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a chronological 80/20 train/test split for the stations with enough history."""
    split_df = features.chronological_split(
        Inputs(spark, data_dir).target_features(as_of)
    )
    return split_df.filter(col("subset").isNotNull()).select(
        "estacion", "ts", "row_no", "n_rows", "subset"
    )


def series_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the gaps in each hourly series, which lags and rolling windows skip."""
    return features.series_gaps(dedup_readings(spark, data_dir, as_of))


def sink_by_station(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the target feature rows as one dataset per station, then read them back and return summary statistics."""
    datasets = StationDatasets(
        spark, resolve_workspace(spark, out_dir).path("station_features")
    )
    datasets.replace(Inputs(spark, data_dir).target_features(as_of))
    return (
        datasets.read()
        .groupBy("estacion")
        .agg(
            count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("valor").alias("sum_valor"),
        )
    )
