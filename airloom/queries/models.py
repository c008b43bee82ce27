"""Queries for model training, registration, scoring and evaluation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, trunc

from airloom.domain import SERIES_KEY, TARGET_CODE, WEIGHTED_TRAFFIC_COLUMNS
from airloom.functions.times import subtract_months
from airloom.models import evaluation, pooled
from airloom.models.gap_filling import fill_gaps
from airloom.models.scoring import predict
from airloom.models.selection import (
    LOCAL,
    MODEL_KEY,
    PUBLISHED,
    active_forests,
    active_models,
    get_forests,
    with_deployed_model,
)
from airloom.models.training import fit_forests, holdout_predictions
from airloom.models.trees import ForestSettings
from airloom.operators.datasets import hourly_dataset
from airloom.operators.features import (
    build_features,
    chronological_split,
    filter_series,
    get_valid_readings,
)
from airloom.queries.features import live_features
from airloom.queries.inputs import AS_OF, Inputs, resolve_workspace


def model_registry_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the local models into the registry in order of retraining month, and return its entries."""
    registry = resolve_workspace(spark, out_dir).registry
    local_models_df = Inputs(spark, data_dir)["station_models"].filter(
        col("origin") == LOCAL
    )
    retraining_month = trunc(col("saved_at").cast("date"), "month")
    for (month,) in sorted(
        local_models_df.select(retraining_month).distinct().collect()
    ):
        registry.save(local_models_df.filter(retraining_month == month))
    replaced_counts_df = (
        registry.versions()
        .groupBy(*SERIES_KEY)
        .agg(count_if(~col("active")).alias("n_replaced"))
    )
    entries_df = registry.entries().select(
        *MODEL_KEY, "saved_at", "rmse", "n_trees", "n_nodes"
    )
    return entries_df.join(replaced_counts_df, SERIES_KEY)


def fill_missing_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register models for series that have none, preferring local models and falling back to published ones."""
    registry = resolve_workspace(spark, out_dir).registry
    models_df = Inputs(spark, data_dir)["station_models"]
    for origin in (LOCAL, PUBLISHED):
        registry.add_missing(models_df.filter(col("origin") == origin))
    is_fetched = (col("origin") == PUBLISHED).alias("fetched")
    return registry.entries().select(
        *MODEL_KEY, "origin", "saved_at", "rmse", "n_trees", is_fetched
    )


def train_station_models(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    code: int = TARGET_CODE,
    stations: Sequence[int] | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train one forest per station and return its predictions on the holdout set."""
    split_df = chronological_split(
        Inputs(spark, data_dir).target_features(as_of, code, stations)
    )
    predictions_df = holdout_predictions(
        fit_forests(split_df, SERIES_KEY, settings, keep_trees=False), SERIES_KEY
    )
    return predictions_df.select("estacion", "ts", "y_real", "n_train", "y_pred")


def score_station_models(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill six months of predictions with each series' active model."""
    inputs = Inputs(spark, data_dir)
    models_df = inputs["station_models"]
    scorable_df = (
        inputs.history(as_of)
        .first_readings()
        .join(active_models(models_df), SERIES_KEY, "left_semi")
    )
    return predict(build_features(scorable_df), active_forests(models_df))


def score_as_deployed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recompute historical predictions with the model deployed for each station at that point in time."""
    inputs = Inputs(spark, data_dir)
    models_df = filter_series(inputs["station_models"])
    features_df = with_deployed_model(inputs.target_features(as_of), models_df)
    return predict(features_df, get_forests(models_df), ["model_id"]).drop("magnitud")


def score_single_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score every station with one shared model and compare it with the per-station models."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compare_with_shared_model(
        inputs.target_features(as_of), filter_series(inputs["station_models"])
    )


def holdout_rmse(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each stored model's RMSE on the last 20% of its station's history with a naive baseline."""
    inputs = Inputs(spark, data_dir)
    split_df = chronological_split(inputs.target_features(as_of))
    return evaluation.holdout_rmse(split_df, filter_series(inputs["station_models"]))


def input_importance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute feature importance for the 28 inputs of each station's active model."""
    inputs = Inputs(spark, data_dir)
    split_df = chronological_split(inputs.target_features(as_of))
    return evaluation.input_importance(
        split_df, active_forests(filter_series(inputs["station_models"]))
    )


def live_input_ranges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report how often the latest snapshot's values fall outside the training range, per station and feature."""
    split_df = chronological_split(Inputs(spark, data_dir).target_features(as_of))
    return evaluation.inputs_out_of_range(
        split_df, filter_series(live_features(spark, data_dir))
    ).drop("magnitud")


def monthly_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    months: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run a walk-forward backtest: retrain at each recent monthly cutoff and evaluate on the following month."""
    month_start = datetime(as_of.year, as_of.month, 1)
    cutoffs = [subtract_months(month_start, offset) for offset in range(months, 0, -1)]
    return evaluation.backtest(
        Inputs(spark, data_dir).target_features(as_of), cutoffs, settings
    ).drop("magnitud")


def network_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save one pooled forest for the whole network, and evaluate it per station."""
    store = pooled.PooledModelStore(
        spark, resolve_workspace(spark, out_dir).path("network_model")
    )
    return pooled.network_model(
        chronological_split(Inputs(spark, data_dir).target_features(as_of)),
        store,
        settings,
    )


def traffic_feature_trial(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Evaluate whether adding the weighted traffic sums as model features would improve predictions."""
    inputs = Inputs(spark, data_dir)
    # Incomplete snapshots have no rows with traffic sums, so no readiness filter is needed.
    hourly_df = filter_series(hourly_dataset(inputs.feeds(), inputs.sites()))
    return pooled.traffic_trial(
        build_features(hourly_df, carry=WEIGHTED_TRAFFIC_COLUMNS), settings
    )


def fill_series_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Impute missing readings in gaps of up to one day using the station's active model."""
    inputs = Inputs(spark, data_dir)
    valid_df = get_valid_readings(inputs.history(as_of).first_readings(TARGET_CODE))
    return fill_gaps(
        valid_df, active_forests(filter_series(inputs["station_models"]))
    ).drop("magnitud")
