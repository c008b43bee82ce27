import random

import numpy as np
import pandas as pd
import pytest

from airloom.domain import WEATHER_COLUMNS
from airloom.operators import features
from tests.builders import at, make_df
from tests.compare import assert_same_rows

DATASET_SCHEMA = (
    "row_id bigint, estacion bigint, magnitud int, ts timestamp_ntz, valor double, nom_estacion string, "
    "altitud double, nom_estacion_meteo string, altitud_meteo double, intensidad_w double, "
    + ", ".join(f"{name} double" for name in WEATHER_COLUMNS)
)


def make_reading(
    hour: int, value: float | None = 1, station: int = 1, **overrides
) -> dict:
    station_metadata = {
        "nom_estacion": "a",
        "altitud": 1,
        "nom_estacion_meteo": "b",
        "altitud_meteo": 1,
    }
    reading = {
        "row_id": 0,
        "estacion": station,
        "magnitud": 12,
        "ts": at(hour),
        "valor": value,
    }
    return reading | station_metadata | dict.fromkeys(WEATHER_COLUMNS, 1) | overrides


def test_filters_series_by_pollutant_code_and_station(spark):
    df = make_df(
        spark,
        DATASET_SCHEMA,
        [
            make_reading(1, station=4),
            make_reading(1, station=8),
            make_reading(1, station=8, magnitud=7),
        ],
    )
    assert_same_rows(features.filter_series(df).select("estacion"), [(4,), (8,)])
    assert_same_rows(
        features.filter_series(df, 12, stations=[8, 9]).select("estacion", "magnitud"),
        [(8, 12)],
    )


def test_deduplicates_to_first_reading_before_dropping_invalid_rows(spark):
    rows = [
        make_reading(1, -1),
        make_reading(1, 5, row_id=1),
        make_reading(2, None),
        make_reading(2, 5, row_id=1),
    ]
    rows += [
        make_reading(3, t=-3),
        make_reading(4, t=None),
        make_reading(5, p=-1),
        make_reading(6, hr=None),
    ]
    assert_same_rows(
        features.get_valid_readings(make_df(spark, DATASET_SCHEMA, rows)).select("ts"),
        [(at(3),), (at(4),)],
    )


def test_lag_and_rolling_features_match_pandas_and_ignore_time_gaps(spark):
    rng = random.Random(1)
    values = pd.Series([rng.uniform(0, 90) for _ in range(60)])
    rows = [
        make_reading(hour, value)
        for hour, value in zip(sorted(rng.sample(range(200), 60)), values)
    ]
    rows += [make_reading(hour, 1e6, station=2) for hour in range(24)]
    actual = (
        features.build_features(make_df(spark, DATASET_SCHEMA, rows).repartition(5))
        .orderBy("ts")
        .toArrow()
    )

    expected = {f"valor_lag{lag}": values.shift(lag) for lag in features.LAGS}
    expected |= {
        f"valor_roll{size}": values.shift().rolling(size).mean()
        for size in features.WINDOWS
    }
    expected |= {
        f"valor_std{size}": values.shift().rolling(size).std()
        for size in features.WINDOWS
    }
    expected |= {"valor_diff24": values.shift(1) - values.shift(24)}
    for name, column in expected.items():
        np.testing.assert_allclose(
            actual[name].to_numpy(), column[24:], atol=1e-9, err_msg=name
        )


def test_rolling_stddev_is_exactly_zero_for_constant_values(spark):
    actual = features.build_features(
        make_df(
            spark, DATASET_SCHEMA, [make_reading(hour, 1e9 + 0.7) for hour in range(25)]
        )
    )
    assert actual.select(
        *[f"valor_std{size}" for size in features.WINDOWS]
    ).collect() == [(0, 0, 0, 0)]


def test_incomplete_rows_are_dropped_but_used_for_lags(spark):
    rows = [make_reading(hour) for hour in range(24)] + [
        make_reading(24, 7, t=None),
        make_reading(25, 8, altitud=None),
        make_reading(26),
    ]
    actual = features.build_features(make_df(spark, DATASET_SCHEMA, rows))
    assert_same_rows(actual.select("ts", "valor_lag1", "valor_lag2"), [(at(26), 8, 7)])


def test_features_do_not_leak_current_or_future_values(spark):
    def collect_features(changed_value):
        rows = [
            make_reading(hour, changed_value if hour == 30 else hour % 7)
            for hour in range(40)
        ]
        return (
            features.build_features(make_df(spark, DATASET_SCHEMA, rows))
            .drop("valor")
            .orderBy("ts")
            .collect()
        )

    before = collect_features(1)
    after = collect_features(500)
    assert [a == b for a, b in zip(before, after)] == [
        row.ts <= at(30) for row in before
    ]


def test_calendar_week_starts_on_monday(spark):
    calendar_df = features.with_calendar(
        make_df(spark, "ts timestamp_ntz", [(at(hour),) for hour in (-1, 6, 26, 48)])
    )
    rows = calendar_df.orderBy("ts").collect()
    assert [(row.day_of_week, row.weekend) for row in rows] == [
        (4, 0),
        (5, 1),
        (6, 1),
        (0, 0),
    ]
    assert (
        rows[1].hour_sin,
        rows[1].month_sin,
        rows[2].hour_sin,
        rows[3].dow_cos,
    ) == pytest.approx((1, 1, 0.5, 1))


def test_train_test_split_requires_100_rows_and_is_chronological(spark):
    rows = [
        make_reading(hour, station=count)
        for count in (99, 100, 101)
        for hour in range(count)
    ]
    split = features.chronological_split(make_df(spark, DATASET_SCHEMA, rows))
    assert_same_rows(
        split.groupBy("estacion", "subset").agg({"ts": "max"}),
        [(99, None, at(98)), (100, "train", at(79)), (100, "test", at(99))]
        + [(101, "train", at(79)), (101, "test", at(100))],
    )


def test_detects_gaps_within_each_series(spark):
    rows = [make_reading(hour) for hour in (1, 2, 4, 30)] + [
        make_reading(50, station=2)
    ]
    gaps = features.series_gaps(make_df(spark, DATASET_SCHEMA, rows))
    assert_same_rows(gaps, [(1, 12, at(3), at(3), 1), (1, 12, at(5), at(29), 25)])
