"""Impute short gaps in hourly series using recursive forecasting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, sequence

from airloom.domain import MODEL_INPUTS, SERIES_KEY, SERIES_HOUR_KEY
from airloom.functions.times import hours_interval
from airloom.models.scoring import apply_forests, column_to_matrix
from airloom.models.trees import Forest
from airloom.operators.features import (
    DIFFERENCES,
    LAGS,
    WARM_UP_ROWS,
    WINDOWS,
    series_window,
    with_calendar,
    with_following_gap,
)

MAX_GAP_HOURS = 24


def fill_gaps(
    valid_df: DataFrame, forests_df: DataFrame, max_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Impute gaps of up to ``max_hours`` that are preceded by a full lookback window and a non-null temperature.

    Spark finds the gaps, explodes them into hourly rows and forward-fills the weather. Only the recursive
    prediction loop runs in Python tasks. Predictions from one gap are never used for another.
    """
    history = collect_list("valor").over(
        series_window(valid_df).rowsBetween(1 - WARM_UP_ROWS, 0)
    )
    missing_hours_df = (
        with_following_gap(valid_df)
        .withColumn("history", history)
        .filter(col("n_hours").between(1, max_hours) & col("t").isNotNull())
        .filter(F.size("history") == WARM_UP_ROWS)
        .withColumn("step", explode(sequence(lit(1), col("n_hours").cast("int"))))
        .withColumns(
            {
                "ts": col("ts") + hours_interval(col("step")),
                "vv_lag1": col("vv"),
                "dv_lag1": col("dv"),
            }
        )
        .transform(with_calendar)
    )
    feature_cols = [name for name in MODEL_INPUTS if name in missing_hours_df.columns]
    features_df = missing_hours_df.select(
        *SERIES_HOUR_KEY, "step", "history", *feature_cols
    )
    schema = "estacion bigint, magnitud int, ts timestamp_ntz, step int, y_pred double"
    return apply_forests(
        features_df, forests_df, SERIES_KEY, _predict_gap_values, schema
    ).select(*SERIES_HOUR_KEY, "step", "model_id", "y_pred")


def _predict_gap_values(rows: pa.Table, forest: Forest) -> dict:
    """Predict each step for all gaps in a series at once. Sorted by time, a gap's previous step is the previous row."""
    rows = rows.sort_by("ts")
    steps = rows["step"].to_numpy()
    histories = column_to_matrix(rows, "history").copy()
    y_pred = np.empty(len(rows))
    exogenous = {
        name: rows[name].to_numpy()
        for name in MODEL_INPUTS
        if name in rows.column_names
    }
    for step in range(1, steps.max() + 1):
        idx = np.flatnonzero(steps == step)
        if step > 1:
            histories[idx] = np.column_stack([histories[idx - 1, 1:], y_pred[idx - 1]])
        features = {
            name: values[idx] for name, values in exogenous.items()
        } | _compute_history_features(histories[idx])
        y_pred[idx] = forest.predict(
            np.column_stack([features[name] for name in MODEL_INPUTS])
        )
    return {name: rows[name] for name in [*SERIES_HOUR_KEY, "step"]} | {
        "y_pred": y_pred
    }


def _compute_history_features(histories: np.ndarray) -> dict[str, np.ndarray]:
    """Compute lag, difference and rolling features from one row of past values per gap, ordered oldest first."""
    return {
        **{f"valor_lag{lag}": histories[:, -lag] for lag in LAGS},
        **{
            name: histories[:, -a] - histories[:, -b]
            for name, (a, b) in DIFFERENCES.items()
        },
        **{f"valor_roll{size}": histories[:, -size:].mean(axis=1) for size in WINDOWS},
        **{
            f"valor_std{size}": histories[:, -size:].std(axis=1, ddof=1)
            for size in WINDOWS
        },
    }
