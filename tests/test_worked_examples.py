"""Report tests using small inputs and hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from airloom.domain import MODEL_INPUTS, WEATHER_COLUMNS
from airloom.operators import alerts, monitoring, quality, traffic
from airloom.operators.site_versions import build_site_versions
from airloom.queries import cleaning
from airloom.queries import monitoring as log_queries
from tests.builders import (
    START,
    at,
    make_day_row,
    make_df,
    make_catalog_row,
    make_stump,
    write_tables,
)
from tests.compare import assert_same_rows

DAY = START.date()
DATASET_SCHEMA = "row_id bigint, estacion bigint, magnitud int, ts timestamp_ntz, valor double, estacion_meteo bigint, "
DATASET_SCHEMA += ", ".join(f"{name} double" for name in WEATHER_COLUMNS)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_log_row(
    station: int, hour: float, y_pred: float | None, created_hour: float = 0
) -> tuple:
    return station, 12, at(hour), at(created_hour), 0.0, y_pred


def make_model(
    model_id: int, station: int, origin: str, low: float = 0, high: float = 0, rmse=None
) -> tuple:
    """Build a model row that predicts ``low`` when the temperature is at most 10 and ``high`` otherwise."""
    return model_id, station, 12, origin, START, rmse, [make_stump("t", 10, low, high)]


def make_features(spark, *rows: tuple):
    schema = "estacion bigint, ts timestamp_ntz, subset string, valor double, valor_lag1 double, t double"
    default_features = {
        name: lit(0.0) for name in MODEL_INPUTS if name not in ("valor_lag1", "t")
    }
    return make_df(spark, schema, list(rows)).withColumns(
        default_features | {"magnitud": lit(12)}
    )


def test_traffic_rings_are_cumulative_and_means_exclude_invalid_values(spark):
    location_schema = "longitud double, latitud double, st_x double, st_y double"
    stations = make_df(spark, f"estacion bigint, {location_schema}", [(1, 0, 0, 0, 0)])
    sensors = make_df(
        spark,
        f"id bigint, {location_schema}",
        [(7, 1, 1, 60, 80), (8, 2, 2, 300, 0), (9, 3, 3, 301, 0)],
    )
    rows = [(7, at(8), 10, -1, None), (7, at(32), 20, None, 4), (7, None, 9, 9, 9)]
    rows += [(8, at(8), 60, 3, 0), (9, at(8), 9, 9, 9)]
    schema = "idelem bigint, fecha timestamp_ntz, intensidad double, ocupacion double, carga double"
    readings = make_df(spark, schema, rows)
    expected = make_rows(
        "estacion ring_m hour n_sensors n_readings mean_intensidad mean_ocupacion mean_carga",
        (1, 100, 8, 1, 2, 15, None, 4),
        (1, 200, 8, 1, 2, 15, None, 4),
        (1, 300, 8, 2, 3, 30, 3, 2),
    )
    assert_same_rows(
        traffic.aggregate_traffic_by_ring(readings, stations, sensors), expected
    )


def test_weather_coverage_counts_distinct_hours(spark):
    rows = [
        (1, 1, 12, at(1), 0, 5, *[-1] * 6),
        (2, 1, 8, at(1), None, 5, *[-1] * 6),
        (3, 1, 12, at(2), 0, 5, 1),
    ]
    rows += [(4, 1, 12, at(3), 0, 5), (5, 1, 12, at(27), 0, 5), (6, 2, 12, at(96), 0)]
    expected = make_rows(
        "estacion year month estacion_meteo n_hours n_complete n_partial n_none coverage",
        (1, 2026, 3, 5, 4, 1, 1, 2, 0.25),
        (2, 2026, 4, None, 1, 0, 0, 1, 0),
    )
    assert_same_rows(
        quality.compute_weather_coverage(make_df(spark, DATASET_SCHEMA, rows)), expected
    )


def test_unlocated_source_check_uses_first_entry_in_own_network_catalog(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        air_stations=[
            make_catalog_row(1, 1, "?", 40),
            make_catalog_row(2, 1, -3, 40),
            make_catalog_row(3, 2, -3, 40),
            make_catalog_row(4, 3, "?", 40),
        ],
        air_feed=[
            make_day_row(n, code, 12, DAY, {}, snapshot_ts=at(n))
            for n, code in enumerate([1, 2, None, 1])
        ],
        traffic_feed=[(1, at(5), None, 2)],
    )
    expected = make_rows(
        "network site_id reason n_rows first_snapshot last_snapshot",
        ("air", 1, "no_position", 2, at(0), at(3)),
        ("traffic", 2, "unlisted", 1, at(5), at(5)),
    )
    assert_same_rows(cleaning.unplaced_sources(spark, data_dir), expected)


def test_revisions_compare_numerically_and_allow_exactly_two_days_delay(
    spark, tmp_path
):
    snapshots = [
        (49, {1: "5"}),
        (49, {1: "6"}),
        (50, {1: "5.0", 2: ("1", "N")}),
        (51, {1: "x", 2: "2"}),
    ]
    feed = [
        make_day_row(n, 1, 12, DAY, values, snapshot_ts=at(hour))
        for n, (hour, values) in enumerate(snapshots)
    ]
    expected = make_rows(
        "estacion magnitud ts first_seen last_seen n_snapshots first_valor last_valor n_values delay_seconds too_late",
        (1, 12, at(1), at(49), at(51), 3, 5, None, 1, 172_800, False),
        (1, 12, at(2), at(51), at(51), 1, 2, 2, 1, 176_400, True),
    )
    assert_same_rows(
        cleaning.reading_revisions(spark, write_tables(tmp_path, air_feed=feed)),
        expected,
    )


def test_series_inventory_counts_distinct_hours_across_all_years(spark, tmp_path):
    archive = [
        make_day_row(1, 1, 12, DAY, {1: "x", 24: "-1"}),
        make_day_row(2, 1, 12, DAY, {1: "3"}),
    ]
    archive += [make_day_row(3, 1, 8, date(2024, 1, 1), {5: "1"})]
    archive += [
        make_day_row(4, 2, 12, DAY, {}),
        make_day_row(5, None, 12, DAY, {1: "1"}),
    ]
    data_dir = write_tables(
        tmp_path, air_archive=archive, station_models=[make_model(1, 1, "published")]
    )
    expected = make_rows(
        "estacion magnitud first_ts last_ts n_hours has_model",
        (1, 12, at(1), at(24), 2, True),
        (1, 8, datetime(2024, 1, 1, 5), datetime(2024, 1, 1, 5), 1, False),
    )
    assert_same_rows(cleaning.series_inventory(spark, data_dir), expected)


def test_stuck_sensor_run_requires_twelve_consecutive_valid_hours(spark, tmp_path):
    archive = [
        make_day_row(1, 1, 12, DAY, dict.fromkeys(range(19, 25), "7")),
        make_day_row(2, 1, 12, at(24).date(), dict.fromkeys(range(1, 7), "7.0")),
        make_day_row(
            3, 2, 12, DAY, dict.fromkeys([*range(1, 12), *range(13, 24)], "7")
        ),
        make_day_row(4, 3, 12, DAY, dict.fromkeys(range(1, 25), "-1")),
    ]
    runs = cleaning.stuck_sensor_runs(
        spark, write_tables(tmp_path, air_archive=archive)
    )
    assert_same_rows(runs, [(1, 12, 7, at(19), at(30), 12)])


def test_hourly_alerts_count_distinct_stations_and_break_ties_by_lowest_code(spark):
    log = [
        make_log_row(2, 0, 9),
        make_log_row(2, 0, 9),
        *[make_log_row(2, 1, 0)] * 4,
        make_log_row(1, 0, 9),
    ]
    log += [make_log_row(3, 0, None), make_log_row(3, 2, None)]
    expected = make_rows(
        "ts n_stations n_alerting alert_share worst_estacion worst_error",
        (at(0), 3, 1, 1 / 3, 1, 9),
        (at(1), 1, 0, 0, 2, 0),
        (at(2), 1, 0, 0, None, None),
    )
    assert_same_rows(
        alerts.network_alert_hours(
            monitoring.flag_alerts(make_df(spark, "prediction_log", log))
        ),
        expected,
    )


def test_alerts_are_left_joined_to_first_archived_reading(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        prediction_log=[
            make_log_row(1, 1, 8),
            make_log_row(1, 1, -9),
            make_log_row(1, 2, 7),
            *[make_log_row(1, 3, 0)] * 9,
        ],
        air_archive=[
            make_day_row(1, 1, 12, DAY, {1: "-1"}),
            make_day_row(2, 1, 12, DAY, {1: "4"}),
        ],
        weather_archive=[make_day_row(1, 5, 83, DAY, {1: "-2", 2: "3"})],
        air_stations=[make_catalog_row(1, 1, -3, 40)],
        weather_stations=[make_catalog_row(1, 5, -3, 41)],
    )
    expected = make_rows(
        "estacion magnitud ts n_alerts peak_error in_history valor estacion_meteo t",
        (1, 12, at(1), 2, 9, True, -1, 5, -2),
        (1, 12, at(2), 1, 7, False, None, None, None),
    )
    assert_same_rows(log_queries.alerts_with_weather(spark, data_dir), expected)


def test_drift_counts_distinct_recent_hours_and_requires_nonzero_stored_rmse(
    spark, tmp_path
):
    log = [
        *[make_log_row(1, -72, 1)] * 3,
        make_log_row(1, 0, 7),
        make_log_row(1, -73, 99),
        make_log_row(2, 0, 1),
        make_log_row(4, 0, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        prediction_log=log,
        station_models=[
            make_model(10, 1, "local", rmse=2),
            make_model(20, 2, "local", rmse=0),
            make_model(30, 3, "local", rmse=1),
        ],
    )
    expected = make_rows(
        "estacion magnitud model_id stored_rmse n_hours recent_rmse drift_ratio",
        (1, 12, 10, 2, 2, 5, 2.5),
        (2, 12, 20, 0, 1, 1, None),
        (3, 12, 30, 1, 0, None, None),
    )
    assert_same_rows(log_queries.model_drift(spark, data_dir), expected)


def test_hour_without_valid_prediction_is_unscored(spark, tmp_path):
    values = {1: "0", 2: "-1", 3: "5", 4: "-1", 24: "5"}
    data_dir = write_tables(
        tmp_path,
        air_archive=[
            make_day_row(1, 1, 12, DAY, values),
            make_day_row(2, 1, 12, DAY, {2: "5"}),
        ],
        prediction_log=[
            make_log_row(1, 1, 1),
            make_log_row(1, 1, None),
            make_log_row(1, 2, math.nan),
            make_log_row(1, 24, 1),
        ],
    )
    expected = make_rows(
        "estacion ts_date n_measured n_unscored first_unscored",
        (1, DAY, 3, 2, at(2)),
        (1, at(24).date(), 1, 0, None),
    )
    assert_same_rows(log_queries.unscored_hours(spark, data_dir), expected)


def test_reverting_site_attributes_creates_new_version(spark):
    schema = "site_id bigint, snapshot_ts timestamp_ntz, row_id bigint, nombre string, "
    schema += "longitud double, latitud double, altitud double, capable boolean"
    rows = [
        (1, at(0), 1, "a"),
        (1, at(2), 2, "a"),
        (1, at(2), 3, "repeat"),
        (1, at(3), 4, "A"),
        (1, at(4), 5, "a"),
    ]
    catalog_df = make_df(spark, schema, [*rows, (None, at(1), 6), (1, None, 7)])
    versions = build_site_versions(catalog_df.withColumn("category", lit("air")))
    expected = [
        (1, at(0), at(3), at(2), "a"),
        (2, at(3), at(4), at(3), "A"),
        (3, at(4), None, at(4), "a"),
    ]
    assert_same_rows(
        versions.select("version_no", "valid_from", "valid_to", "last_seen", "nombre"),
        expected,
    )
