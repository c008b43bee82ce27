"""Check that sketch estimates are within their stated error bounds of the exact results."""

import numpy as np
import pytest

from airloom.operators import sketches
from airloom.queries import cleaning, monitoring
from tests.compare import run_reference_sql


def assert_quantiles(row, values):
    values = np.asarray(values)
    assert row.n == len(values)
    for name, probability in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
        assert (values < row[name]).mean() <= probability + 0.01
        assert (values <= row[name]).mean() >= probability - 0.01


def test_error_quantiles(spark, odd_dir):
    errors_by_station = (
        run_reference_sql("anomaly_flags", odd_dir)
        .to_pandas()
        .dropna(subset="abs_error")
        .groupby("estacion")
        .abs_error
    )
    rows = monitoring.approx_error_quantiles(spark, odd_dir).collect()
    assert len(rows) == errors_by_station.ngroups
    for row in rows:
        assert_quantiles(row, errors_by_station.get_group(row.estacion))
        assert row.threshold == pytest.approx(
            2 * errors_by_station.get_group(row.estacion).mean()
        )


def test_reading_quantiles(spark, medium_dir):
    readings = run_reference_sql("all_readings", medium_dir).to_pandas()
    valid = readings.query("source == 'air_archive' and is_valid and valor >= 0")
    monthly_groups = valid.groupby(
        [valid.magnitud, valid.ts.dt.year, valid.ts.dt.month]
    ).valor
    rows = cleaning.approx_reading_quantiles(spark, medium_dir).collect()
    assert len(rows) == monthly_groups.ngroups
    for row in rows:
        values = monthly_groups.get_group((row.magnitud, row.year, row.month))
        assert_quantiles(row, values)
        assert row.max_valor == values.max()


def test_sensor_counts_are_exact_at_low_cardinality(spark, odd_dir):
    expected = {}
    for row in run_reference_sql("traffic_rows", odd_dir).to_pylist():
        if None not in (row["idelem"], row["fecha"]):
            is_valid = row["intensidad"] is not None and row["intensidad"] >= 0
            expected.setdefault(row["fecha"], []).append((row["idelem"], is_valid))
    assert sorted(cleaning.approx_active_sensors(spark, odd_dir).collect()) == sorted(
        (
            hour,
            len(rows),
            len({sensor for sensor, _ in rows}),
            len({sensor for sensor, is_valid in rows if is_valid}),
        )
        for hour, rows in expected.items()
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    log_df = spark.range(200_000).selectExpr(
        "id % 50000 AS estacion",
        "12 AS magnitud",
        "timestamp_ntz'2026-03-01' + INTERVAL 12 HOURS * (id DIV 50000) AS ts",
    )
    baseline_by_period = {
        row.period: row for row in sketches.estimate_log_duplicates(log_df).collect()
    }
    assert {period: row.n_rows for period, row in baseline_by_period.items()} == {
        "2026-03-01": 100_000,
        "2026-03-02": 100_000,
        "all": 200_000,
    }
    for row in sketches.estimate_log_duplicates(
        log_df.union(log_df).repartition(7)
    ).collect():
        baseline = baseline_by_period[row.period]
        assert (row.n_distinct, row.n_stations) == (
            baseline.n_distinct,
            baseline.n_stations,
        )
        assert (row.n_distinct, row.n_stations) == pytest.approx(
            (baseline.n_rows, 50_000), rel=0.03
        )
