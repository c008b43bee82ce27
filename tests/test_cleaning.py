"""Test the air, weather and traffic cleaning rules on small cases that can be verified by hand."""

from datetime import date, datetime

from pyspark.sql.functions import col, lit

from airloom.domain import WEIGHTED_TRAFFIC_COLUMNS
from airloom.operators import quality, readings, traffic, weather
from airloom.queries import cleaning
from tests.builders import (
    START,
    at,
    make_day_row,
    make_df,
    make_catalog_row,
    count_shuffled_rows,
    write_tables,
)
from tests.compare import assert_same_rows

DAY = START.date()


def test_hour_24_rolls_over_to_next_day_and_invalid_dates_give_null_timestamps(spark):
    rows = [
        make_day_row(1, 1, 12, date(2025, 12, 31), {24: "5"}),
        make_day_row(2, 1, 12, DAY, {24: "6"}, mes=2, dia=30),
    ]
    hourly = readings.unpivot_hours(make_df(spark, "air_archive", rows))
    assert hourly.count() == 48
    assert_same_rows(
        hourly.filter("hora = 24").select("ts", "valor"),
        [(datetime(2026, 1, 1), 5), (None, 6)],
    )


def test_live_cutoff_includes_readings_exactly_48_hours_old(spark):
    hourly_values = {1: "1", 2: "2", 24: "24"}
    snapshots = {1: at(49), 2: at(49.01), 3: at(72), 4: at(72.01), 5: at(-500)}
    feed = make_df(
        spark,
        "air_feed",
        [
            make_day_row(n, 1, 12, DAY, hourly_values, snapshot_ts=ts)
            for n, ts in snapshots.items()
        ],
    )
    live_counts = (
        readings.valid_readings(feed, readings.get_live_cutoff())
        .groupBy("row_id")
        .count()
    )
    assert_same_rows(live_counts, [(1, 3), (2, 2), (3, 1), (5, 3)])


def test_rejected_readings_report_first_applicable_reason(spark):
    rows = [
        make_day_row(1, None, 12, DAY, {1: "1"}, dia=99),
        make_day_row(2, 1, 12, DAY, {1: "1"}, dia=99),
        make_day_row(3, 1, 12, DAY, {1: ("1", "V ")}),
        make_day_row(4, 1, 12, DAY, {1: "-1"}),
        make_day_row(5, 1, 12, DAY, {1: "x"}),
        make_day_row(6, 2, 12, DAY, {1: "x"}),
        make_day_row(7, 3, 12, DAY, {1: "0"}),
    ]
    rejected = quality.get_rejected_readings(
        make_df(spark, "air_archive", rows)
    ).filter("hora = 1")
    reasons = ["no_key", "bad_date", "not_valid", "negative", "repeated", "not_number"]
    assert_same_rows(rejected.select("row_id", "reason"), list(enumerate(reasons, 1)))


def test_weather_pivot_takes_first_non_null_value(spark):
    rows = [
        make_day_row(1, 1, 83, DAY, {1: "s/d", 2: "-3", 3: "s/d"}),
        make_day_row(2, 1, 83, DAY, {1: "2", 2: "9"}),
        make_day_row(3, 1, 88, DAY, {4: "700"}),
    ]
    hourly = weather.pivot_hourly_weather(make_df(spark, "weather_archive", rows))
    assert_same_rows(
        hourly.select("ts", "t", "vv"), [(at(1), 2, None), (at(2), -3, None)]
    )


def test_clean_traffic_casts_types_adds_coordinates_and_keeps_all_rows(spark, tmp_path):
    header_ts = "19/03/2026 8:02:11"
    data_dir = write_tables(
        tmp_path,
        traffic_feed=[
            (1, START, header_ts, 1, "100", "10", "-1"),
            (2, START, "", 2, "x", None, "5"),
        ],
        traffic_sensors=[
            make_catalog_row(1, 1, "-3,0", "0", cod_cent="007"),
            make_catalog_row(2, 1, 5, 5),
        ],
    )
    assert_same_rows(
        cleaning.clean_traffic(spark, data_dir).drop("snapshot_ts"),
        [
            (1, 1, "007", datetime(2026, 3, 19, 8), 100, 10, -1, -3, 0, 500000, 0),
            (2, None, None, None, None, None, 5, None, None, None, None),
        ],
    )


def make_collinear_sites(spark, id_column: str, offsets_m: dict[int, float]):
    df = make_df(spark, f"{id_column} bigint, st_x double", list(offsets_m.items()))
    return df.withColumns(
        {"st_y": lit(0.0), "longitud": col("st_x"), "latitud": lit(0.0)}
    )


def test_radius_flags_are_cumulative_and_inclusive(spark):
    sensors = make_collinear_sites(
        spark, "id", {dist_m: dist_m for dist_m in (100, 300, 350, 400, 401)}
    )
    pairs = traffic.find_station_sensor_pairs(
        make_collinear_sites(spark, "estacion", {1: 0}), sensors
    )
    assert_same_rows(
        pairs.drop("estacion", "dist_m"),
        [
            (100, True, True, True),
            (300, False, False, True),
            (350, False, False, False),
            (400, False, False, False),
        ],
    )


def test_weighted_traffic_sums_readings_and_is_zero_when_all_null(spark):
    stations = make_collinear_sites(spark, "estacion", {1: 0, 2: 0, 3: 5000, 4: 9000})
    sensors = make_collinear_sites(spark, "id", {10: 50, 11: 150, 12: 301, 13: 5000})
    traffic_df = make_df(
        spark,
        "idelem bigint, fecha timestamp_ntz, intensidad double, ocupacion double, carga double",
        [
            (10, START, 100, 10, 5),
            (11, START, 200, 20, 10),
            (11, None, 1, 1, 1),
            (12, START, 1, 1, 1),
            (13, START),
        ],
    )
    sums = (145.229019, 14.522902, 7.261451)
    assert_same_rows(
        traffic.compute_weighted_traffic(traffic_df, stations, sensors).select(
            "estacion", *WEIGHTED_TRAFFIC_COLUMNS, "n_readings"
        ),
        [(1, *sums, 2), (2, *sums, 2), (3, 0, 0, 0, 1)],
    )


def test_stuck_runs_span_days_and_resent_rows_without_shuffling_hourly_rows(spark):
    varying_values = {hour: str(hour) for hour in range(1, 25)}
    rows = [
        make_day_row(day, 1, 12, at(24 * day).date(), varying_values)
        for day in range(100)
    ]
    rows += [
        make_day_row(100, 2, 12, DAY, varying_values | {23: "0", 24: "-0"}),
        make_day_row(101, 2, 12, at(24).date(), dict.fromkeys(varying_values, "0")),
        make_day_row(102, 2, 12, at(48).date(), varying_values | {1: "0.0"}),
        make_day_row(
            103, 3, 12, DAY, dict.fromkeys(range(4, 16, 2), "7") | {16: "fault"}
        ),
        make_day_row(104, 3, 12, DAY, dict.fromkeys(range(3, 20), "7") | {4: "9"}),
        make_day_row(
            105, 4, 12, DAY, varying_values | dict.fromkeys(range(5, 17), "50")
        ),
    ]
    runs = quality.find_stuck_runs(make_df(spark, "air_archive", rows))
    assert max(count_shuffled_rows(runs)) < 3 * len(rows)
    expected = [
        (2, 12, 0, at(23), at(49), 27),
        (3, 12, 7, at(3), at(15), 13),
        (4, 12, 50, at(5), at(16), 12),
    ]
    assert_same_rows(runs, expected)
