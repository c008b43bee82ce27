"""Evaluate forests on held-out data and check queries on stored models against brute-force results."""

import math
import statistics
import tracemalloc
from datetime import datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from airloom.domain import MODEL_INPUTS, SERIES_KEY, WEATHER_COLUMNS
from airloom.models.scoring import predict, predict_with_single_model
from airloom.models.selection import get_forests, with_deployed_model
from airloom.models.trees import (
    LEAF,
    Forest,
    ForestSettings,
    _SplitSearch,
    train_forest,
)
from airloom.operators.features import chronological_split, input_vector
from airloom.queries import models as queries
from airloom.sources.scratch import materialize
from tests import plain
from tests.builders import at, make_df, read_table, make_stump
from tests.compare import assert_same_rows, run_reference_sql

SMALL_FOREST_SETTINGS = ForestSettings(trees=8, max_depth=6)


def make_synthetic_features(spark, rows_by_station: dict[int, int]):
    """Generate hourly rows from 2025-10-01, with a target derived from the lag-1 value and temperature."""
    hours_df = make_df(
        spark, "estacion bigint, count int", list(rows_by_station.items())
    ).selectExpr(
        "estacion", "12 AS magnitud", "explode(sequence(0, count - 1)) AS hour"
    )
    feature_exprs = [
        f"pmod(xxhash64(estacion, hour, '{name}'), 1000) / 10 AS {name}"
        for name in MODEL_INPUTS
    ]
    df = hours_df.selectExpr(
        *SERIES_KEY,
        "timestamp_ntz'2025-10-01' + INTERVAL 1 HOUR * hour AS ts",
        *feature_exprs,
    )
    return df.withColumn("valor", expr("valor_lag1 + t / 2"))


def to_node_lists(forest: Forest) -> list[list[dict]]:
    """Convert a flattened forest to the model file format: one list of nodes per tree."""
    nodes = (
        (
            {"feature": None, "threshold": None, "leaf_value": value}
            if feature == LEAF
            else {
                "feature": MODEL_INPUTS[feature],
                "threshold": value,
                "leaf_value": None,
                "left_node": left,
                "right_node": right,
            }
        )
        for feature, value, left, right in zip(
            forest.feature, forest.value, forest.left, forest.right
        )
    )
    return [list(islice(nodes, size)) for size in forest.sizes]


def compute_pooled_rmse(rows, rmse_col: str) -> float:
    return math.sqrt(
        sum(row[rmse_col] ** 2 * row.n_test for row in rows)
        / sum(row.n_test for row in rows)
    )


def test_tree_fits_step_function_exactly():
    features = (
        np.random.default_rng(1).integers(0, 8, (400, len(MODEL_INPUTS))).astype(float)
    )
    labels = np.where(features[:, 2] <= 3, 10.0, 30.0)
    trees = to_node_lists(train_forest(features, labels, range(3), ForestSettings()))
    actual = [
        [(node["feature"], node["threshold"], node["leaf_value"]) for node in tree]
        for tree in trees
    ]
    assert actual == [[("t", 3.5, None), (None, None, 10), (None, None, 30)]] * 3


def test_trained_trees_are_well_formed_and_predictions_match_reference():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(3000, len(MODEL_INPUTS)))
    forest = train_forest(
        features, features[:, 0] * features[:, 1], range(20), ForestSettings()
    )
    trees = to_node_lists(forest)
    assert len({str(tree) for tree in trees}) == 20
    for tree in trees:
        children = [
            node[side]
            for node in tree
            for side in ("left_node", "right_node")
            if node["feature"]
        ]
        assert sorted(children) == list(range(1, len(tree)))
    expected = [
        plain.prediction(trees, dict(zip(MODEL_INPUTS, row))) for row in features
    ]
    np.testing.assert_allclose(
        Forest.from_arrow(forest.to_arrow()).predict(features), expected, atol=1e-12
    )


def test_root_split_is_optimal_across_features_and_thresholds():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(120, 5)).round(1)
    labels = rng.normal(size=120)
    for tree_id in range(10):
        bootstrap_indices = np.random.default_rng([42, tree_id]).integers(120, size=120)
        x, y = features[bootstrap_indices], labels[bootstrap_indices]
        errors = {
            (feature, threshold): sum(
                side.var() * len(side)
                for side in (
                    y[x[:, feature] <= threshold],
                    y[x[:, feature] > threshold],
                )
            )
            for feature in range(5)
            for threshold in np.unique(x[:, feature])[:-1]
        }
        feature, threshold = min(errors, key=errors.get)
        tree = train_forest(
            features, labels, range(tree_id, tree_id + 1), ForestSettings()
        )
        assert (
            tree.feature[0] == feature
            and ((x[:, feature] <= tree.value[0]) == (x[:, feature] <= threshold)).all()
        )
        assert (tree.predict(x) == y).all()


@pytest.mark.parametrize("min_leaf", [1, 4])
def test_splits_are_optimal_for_all_node_sizes(min_leaf):
    rng = np.random.default_rng(5)
    features = rng.normal(size=(300, 4)).round(1)
    labels = rng.normal(size=300)
    features[rng.random(features.shape) < 0.1] = np.nan
    tree = train_forest(features, labels, range(1), ForestSettings(min_leaf=min_leaf))

    def compute_sse(rows, left_mask):
        sides = labels[rows[left_mask]], labels[rows[~left_mask]]
        return (
            sum(side.var() * len(side) for side in sides)
            if min(map(len, sides)) >= min_leaf
            else math.inf
        )

    stack = [(0, np.random.default_rng([42, 0]).integers(300, size=300))]
    while stack:
        node, rows = stack.pop()
        min_sse = min(
            compute_sse(rows, column <= threshold)
            for column in features[rows].T
            for threshold in np.unique(column)
        )
        if tree.feature[node] == LEAF:
            assert min_sse == math.inf and tree.value[node] == pytest.approx(
                labels[rows].mean()
            )
        else:
            left_mask = features[rows, tree.feature[node]] <= tree.value[node]
            assert compute_sse(rows, left_mask) == pytest.approx(min_sse)
            stack += [
                (tree.left[node], rows[left_mask]),
                (tree.right[node], rows[~left_mask]),
            ]


def test_split_search_is_batched_and_skips_pure_nodes(monkeypatch):
    batch_sizes = []
    best_splits = _SplitSearch.best_splits

    def record_batch_size(search, nodes):
        batch_sizes.append(len(nodes.number))
        return best_splits(search, nodes)

    monkeypatch.setattr(_SplitSearch, "best_splits", record_batch_size)
    features = np.random.default_rng(6).normal(size=(500, 4))
    forest = train_forest(features, features.sum(axis=1), range(200), ForestSettings())
    assert sum(batch_sizes) == (forest.feature != LEAF).sum() and len(batch_sizes) < 40


def test_split_search_peak_memory_per_value_is_bounded(monkeypatch):
    peak_bytes_per_value = []
    best_splits = _SplitSearch.best_splits

    def record_peak_memory(search, nodes):
        tracemalloc.start()
        try:
            return best_splits(search, nodes)
        finally:
            peak_bytes_per_value.append(
                tracemalloc.get_traced_memory()[1]
                / (len(nodes.row) * len(MODEL_INPUTS))
            )
            tracemalloc.stop()

    monkeypatch.setattr(_SplitSearch, "best_splits", record_peak_memory)
    features = np.random.default_rng(7).normal(size=(6300, len(MODEL_INPUTS)))
    for tree_id in range(2):
        train_forest(
            features,
            features.sum(axis=1),
            range(tree_id, tree_id + 1),
            ForestSettings(max_depth=1),
        )
    assert peak_bytes_per_value[-1] < 23


@pytest.mark.parametrize("n_rows", [2**13, 2**13 + 1])
def test_tree_fits_training_rows_at_key_width_boundary(n_rows):
    features = np.random.default_rng(8).normal(size=(n_rows, 40))
    labels = (features[:, -1] > 2) * 5.0 + (features[:, 0] > -2)
    tree = train_forest(features, labels, range(1), ForestSettings())
    bootstrap_indices = np.random.default_rng([42, 0]).integers(n_rows, size=n_rows)
    assert tree.feature[tree.feature != LEAF].tolist() == [39, 0, 0]
    assert (
        tree.predict(features[bootstrap_indices]) == labels[bootstrap_indices]
    ).all()


def test_tree_handles_feature_cardinality_above_16_bit_range():
    features = np.arange(70_000.0)[:, None]
    tree = train_forest(
        features, (features[:, 0] > 68_000) * 1.0, range(1), ForestSettings()
    )
    assert tree.value.tolist() == [pytest.approx(68_000, abs=5), 0, 1]


def test_training_respects_depth_and_leaf_size_limits():
    features = np.random.default_rng(4).normal(size=(500, 4))

    def get_tree_sizes(**params):
        return train_forest(
            features, features.sum(axis=1), range(5), ForestSettings(**params)
        ).sizes

    assert (
        get_tree_sizes(max_depth=3).max() == 15
        and get_tree_sizes(min_leaf=50).max() < 20
        and get_tree_sizes(input_share=0.25).min() > 500
    )


def test_single_model_scores_rows_across_shards(spark):
    features_df = make_synthetic_features(spark, {1: 70_000, 2: 40_000})
    trees = [make_stump("t", 50, 1, 3), make_stump("t", 50, 1, 5)]
    model_df = make_df(
        spark, "station_models", [(5, 9, 12, "local", at(0), None, trees)]
    )
    counts_df = (
        predict_with_single_model(features_df, get_forests(model_df))
        .groupBy("y_pred")
        .count()
    )
    assert_same_rows(
        counts_df, features_df.groupBy(expr("if(t <= 50, 1D, 4D) AS y_pred")).count()
    )


def test_predict_rejects_model_with_unknown_feature(spark):
    model_df = make_df(
        spark,
        "station_models",
        [(5, 1, 12, "local", at(0), None, [make_stump("ozone", 50, 1, 3)])],
    )
    with pytest.raises(SparkRuntimeException, match="unknown input ozone"):
        predict(make_synthetic_features(spark, {1: 1}), get_forests(model_df)).collect()


def test_model_is_deployed_as_of_its_save_time(spark):
    versions = [
        (1, "published", 1),
        (2, "published", 2.5),
        (3, "local", 4),
        (4, "local", 4),
    ]
    versions += [(5, "published", 5), (6, "Local", 5)]
    models_df = make_df(
        spark,
        "station_models",
        [(model_id, 1, 12, origin, at(hour)) for model_id, origin, hour in versions],
    )
    df = make_df(
        spark,
        "estacion bigint, magnitud int, ts timestamp_ntz",
        [(1, 12, at(hour)) for hour in range(6)],
    )
    expected = [
        (at(hour), model_id) for hour, model_id in enumerate([1, 1, 2, 4, 4], 1)
    ]
    assert_same_rows(
        with_deployed_model(df, models_df).select("ts", "model_id"), expected
    )


def test_station_forests_beat_mean_baseline_on_test_set(spark, odd_dir):
    labels = run_reference_sql("feature_matrix", odd_dir).to_pandas()
    split = run_reference_sql("chronological_split", odd_dir).to_pandas().merge(labels)
    train_stats = (
        split.query("subset == 'train'")
        .groupby("estacion")
        .label.agg(["min", "max", "mean", "count"])
    )
    result = queries.train_station_models(spark, odd_dir).toArrow().to_pandas()
    scored = (
        split.query("subset == 'test'").merge(result).join(train_stats, on="estacion")
    )

    assert len(scored) == len(result) == (split.subset == "test").sum() > 0
    assert scored.y_real.equals(scored.label) and scored.n_train.equals(scored["count"])
    assert scored.y_pred.between(scored["min"], scored["max"]).all()
    assert plain.rmse(scored.y_real - scored.y_pred) < plain.rmse(
        scored.y_real - scored["mean"]
    )


def test_backtest_trains_before_cutoff_and_tests_on_cutoff_month(spark, medium_dir):
    expected = []
    for station, rows in (
        run_reference_sql("feature_matrix", medium_dir)
        .to_pandas()
        .sort_values("ts")
        .groupby("estacion")
    ):
        for cutoff in (datetime(2026, month, 1) for month in (1, 2, 3)):
            prior_labels = rows.label[rows.ts < cutoff]
            y_test = rows.label[
                (rows.ts >= cutoff) & (rows.ts < cutoff + pd.DateOffset(months=1))
            ]
            if len(prior_labels) >= 100 and len(y_test):
                y_train = prior_labels.iloc[: len(prior_labels) * 4 // 5]
                expected.append(
                    (
                        station,
                        cutoff,
                        len(y_train),
                        len(y_test),
                        plain.rmse(y_test - y_train.mean()),
                    )
                )
    result_df = materialize(queries.monthly_backtest(spark, medium_dir))
    assert_same_rows(result_df.drop("rmse"), expected)
    assert compute_pooled_rmse(result_df.collect(), "rmse") < 0.7 * compute_pooled_rmse(
        result_df.collect(), "baseline_rmse"
    )


def load_active_trees(data_dir: str) -> dict[int, tuple]:
    trees_by_model = {
        row["model_id"]: row["trees"]
        for row in read_table(data_dir, "station_models").to_pylist()
    }
    active_models = [
        row
        for row in run_reference_sql("active_models", data_dir).to_pylist()
        if row["magnitud"] == 12
    ]
    return {
        row["estacion"]: (row["model_id"], trees_by_model[row["model_id"]])
        for row in active_models
    }


def load_target_series(query_name: str, data_dir: str) -> dict[int, list[dict]]:
    series = {}
    for row in run_reference_sql(query_name, data_dir).sort_by("ts").to_pylist():
        if row["magnitud"] == 12:
            series.setdefault(row["estacion"], []).append(row)
    return series


def test_feature_importance(spark, odd_dir):
    def compute_rmse(trees, rows, overrides):
        return plain.rmse(
            row["valor"] - plain.prediction(trees, row | overrides) for row in rows
        )

    series = load_target_series("build_features", odd_dir)
    expected = []
    for station, (_, trees) in load_active_trees(odd_dir).items():
        rows = series.get(station, [])
        train, test = rows[: len(rows) * 4 // 5], rows[len(rows) * 4 // 5 :]
        for name in MODEL_INPUTS if len(rows) >= 100 else []:
            n_splits = sum(node["feature"] == name for tree in trees for node in tree)
            overrides = {name: statistics.fmean(row[name] for row in train)}
            expected.append(
                (
                    station,
                    name,
                    n_splits,
                    compute_rmse(trees, test, {}),
                    compute_rmse(trees, test, overrides),
                )
            )
    assert expected
    assert_same_rows(queries.input_importance(spark, odd_dir), expected)


def build_gap_features(ts: datetime, last_reading: dict, history: list[float]) -> dict:
    features = {name: last_reading[name] for name in WEATHER_COLUMNS}
    features |= {
        "vv_lag1": last_reading["vv"],
        "dv_lag1": last_reading["dv"],
        "weekend": ts.weekday() >= 5,
    }
    features |= {
        "valor_diff1": history[-1] - history[-2],
        "valor_diff24": history[-1] - history[-24],
    }
    for name, phase in {
        "hour": ts.hour / 24,
        "month": ts.month / 12,
        "dow": ts.weekday() / 7,
    }.items():
        features |= {
            f"{name}_sin": math.sin(math.tau * phase),
            f"{name}_cos": math.cos(math.tau * phase),
        }
    for n in (3, 6, 12, 24):
        features |= {
            f"valor_roll{n}": statistics.fmean(history[-n:]),
            f"valor_std{n}": statistics.stdev(history[-n:]),
        }
    return features | {f"valor_lag{n}": history[-n] for n in (1, 3, 12, 24)}


def test_gap_filling(spark, odd_dir):
    series = load_target_series("dedup_readings", odd_dir)
    expected = []
    hour = timedelta(hours=1)
    for station, (model_id, trees) in load_active_trees(odd_dir).items():
        rows = series.get(station, [])
        for index in range(24, len(rows)):
            last_reading = rows[index - 1]
            history = [row["valor"] for row in rows[index - 24 : index]]
            gap_hours = (rows[index]["ts"] - last_reading["ts"]) // hour - 1
            for step in (
                range(1, gap_hours + 1)
                if gap_hours <= 24 and last_reading["t"] is not None
                else []
            ):
                ts = last_reading["ts"] + step * hour
                history.append(
                    plain.prediction(
                        trees, build_gap_features(ts, last_reading, history)
                    )
                )
                expected.append((station, ts, step, model_id, history[-1]))
    assert max(row[2] for row in expected) > 3
    assert_same_rows(queries.fill_series_gaps(spark, odd_dir), expected)
