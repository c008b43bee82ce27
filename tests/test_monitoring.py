import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from airloom.operators import alerts, log_audit, monitoring
from airloom.queries.inputs import AS_OF
from tests.builders import START, at, make_df
from tests.compare import assert_same_rows


def make_log_row(station: int, hour: float, error: float | None) -> tuple:
    return station, 12, at(hour), START, 0.0, error


def make_flagged_log(spark, rows):
    return monitoring.flag_alerts(make_df(spark, "prediction_log", rows))


def test_alert_requires_error_strictly_above_twice_station_mae(spark):
    errors = {1: [1, 1, 4], 2: [1, -1, 5], 3: [None, math.nan, math.inf], 4: [0, 0]}
    flagged_df = make_flagged_log(
        spark,
        [
            make_log_row(station, 0, error)
            for station in errors
            for error in errors[station]
        ],
    )
    assert_same_rows(
        flagged_df.filter("alerta").select("estacion", "abs_error"), [(2, 5)]
    )
    assert flagged_df.filter("NOT alerta").count() == 10


def test_periods_look_back_from_as_of_time_and_zero_fill_when_empty(spark):
    rows = [
        make_log_row(1, -48, 3),
        make_log_row(1, -48.01, 5),
        make_log_row(2, -9000, 1),
        make_log_row(3, 500, None),
    ]
    metrics_df = monitoring.compute_period_metrics(
        make_flagged_log(spark, rows).withColumn("ts", col("ts") + timedelta(hours=7)),
        at(7),
    )
    assert metrics_df.count() == 90
    assert_same_rows(
        metrics_df.filter("n_days <= 3 AND estacion = 1 OR n_days = 30").drop(
            "alerts", "status"
        ),
        [
            (1, 1, 0, 0, 0),
            (1, 2, 1, 3, 3),
            (1, 3, 2, 17**0.5, 4),
            (1, 30, 2, 17**0.5, 4),
            (2, 30, 0, 0, 0),
        ]
        + [(3, 30, 1, None, None)],
    )


def test_latest_alerts_lists_five_most_recent(spark):
    rows = [make_log_row(1, hour, 99) for hour in (1, 2, 3, 4, 26, 26, -900)] + [
        make_log_row(1, -800, 0)
    ] * 20
    assert_same_rows(
        monitoring.latest_alerts(
            make_flagged_log(spark, rows), monitoring.in_period(AS_OF)
        ),
        [(1, 6, "02:00 29/03, 02:00 29/03, 04:00 28/03, 03:00 28/03, 02:00 28/03")],
    )


def test_alert_episode_ends_after_gap_over_one_hour(spark):
    rows = [make_log_row(1, hour, 50 + hour) for hour in (1, 1, 1.5, 2.5, 3.75, 9)] + [
        make_log_row(1, 3, 0)
    ] * 20
    assert_same_rows(
        alerts.alert_episodes(make_flagged_log(spark, rows)).drop("estacion"),
        [
            (at(1), at(2.5), 3, 52.5),
            (at(3.75), at(3.75), 1, 53.75),
            (at(9), at(9), 1, 59),
        ],
    )


def test_compaction_keeps_one_intact_row_per_key_and_is_idempotent(spark):
    key = (1, 12, START)
    rows = [
        (*key, at(2), 0, 0),
        (*key, at(1), 1, -math.inf),
        (*key, at(1), None, 7),
        (*key, at(1), 9, 7),
    ]
    compacted_df = log_audit.compact_log(make_df(spark, "prediction_log", rows))
    assert_same_rows(compacted_df, [(*key, at(1), 9, 7, 4, at(2))])
    assert_same_rows(
        log_audit.compact_log(compacted_df), [(*key, at(1), 9, 7, 1, at(1))]
    )


@pytest.mark.parametrize("days", [0, 31])
def test_in_period_rejects_out_of_range_days(days):
    with pytest.raises(ValueError, match="1 to 30 days"):
        monitoring.in_period(AS_OF, days)
