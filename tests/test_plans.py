"""Tests for query plan scalability: scan pruning, minimal shuffles and skew handling."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from airloom.domain import HOUR_COLUMNS
from airloom.operators import monitoring, traffic
from airloom.operators.catalogs import LOCATION_COLUMNS, traffic_sites
from airloom.operators.datasets import Feeds, HistoryPipeline
from airloom.operators.spatial import radius_join
from airloom.queries import get_all_queries
from airloom.queries.inputs import AS_OF, Inputs
from airloom.sources.scratch import materialize
from tests.builders import make_arrow_table, at, make_df, make_catalog_row, settings
from tests.compare import assert_same_rows


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and lower AQE skew thresholds so small tables are planned like large ones."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, conf_overrides):
        yield


def get_executed_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.toArrow()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )


def make_skewed_df(spark, key_col: str) -> DataFrame:
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 300_000, 1, 12).withColumn(
        key_col, F.expr("if(id % 3 = 0, 0, id % 5000)")
    )


def test_history_does_not_shuffle_after_hourly_unpivot(spark, small_dir, as_if_large):
    plan = get_executed_plan(Inputs(spark, small_dir).history(AS_OF).dataset())
    downstream_plan, unpivot, _ = plan.partition("Generate posexplode")
    assert unpivot and "Exchange" not in downstream_plan


def test_target_features_push_down_filters_and_share_one_window(spark, small_dir):
    plan = get_executed_plan(Inputs(spark, small_dir).target_features(AS_OF))
    assert "In(file_year, [2025,2026])" in plan and "EqualTo(magnitud,12)" in plan
    assert "punto_muestreo" not in plan
    assert plan.count("Window [") == 1


def test_latest_alerts_applies_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(get_all_queries()["latest_alerts"](spark, small_dir)),
    )


def test_station_metrics_use_skew_join_for_hot_station_hour(spark, as_if_large):
    log_df = make_skewed_df(spark, "estacion").selectExpr(
        "estacion",
        "12 AS magnitud",
        "timestamp_ntz'2026-03-01' AS ts",
        "ts AS created_at",
        "sin(id) AS y_real",
        "0D AS y_pred",
    )
    assert "skew=true" in get_executed_plan(
        monitoring.aggregate_station_metrics(
            monitoring.flag_alerts(materialize(log_df))
        )
    )


def test_clean_traffic_uses_skew_join_for_hot_sensor(spark, as_if_large):
    readings_df = make_skewed_df(spark, "idelem").selectExpr(
        "id AS row_id",
        "idelem",
        "timestamp_ntz'2026-03-01' AS snapshot_ts",
        "snapshot_ts AS fecha",
        "sin(id) AS intensidad",
        "0D AS ocupacion",
        "0D AS carga",
    )
    sensors_df = traffic_sites(
        make_df(
            spark,
            "traffic_sensors",
            [make_catalog_row(code, code, -3, 40) for code in range(50)],
        )
    )
    assert "skew=true" in get_executed_plan(
        traffic.clean_traffic(readings_df, sensors_df)
    )


def test_all_history_joins_handle_skew_from_duplicated_day(
    spark, small_dir, as_if_large
):
    inputs = Inputs(spark, small_dir)
    hour_exprs = [
        f"string(hash(id, '{name}'))" if name.startswith("h") else "'V'"
        for name in HOUR_COLUMNS
    ]
    archive_df = make_skewed_df(spark, "key").selectExpr(
        "id AS row_id",
        "key + 101 AS estacion",
        "12 AS magnitud",
        "2026 AS file_year",
        "2026 AS ano",
        "int(key % 12 + 1) AS mes",
        "int(key % 25 + 1) AS dia",
        *[f"{expr} AS {name}" for expr, name in zip(hour_exprs, HOUR_COLUMNS)],
    )
    air_df = materialize(archive_df.where("row_id % 10 = 0"))
    history = HistoryPipeline(
        air_df,
        inputs["weather_archive"],
        inputs.air_sites(),
        inputs.weather_sites(),
        AS_OF,
    )
    totals_df = history.first_readings().agg(F.count("valor"), F.count("t"))
    assert get_executed_plan(totals_df).count("skew=true") == 3
    assert totals_df.first()[0] == 24 * air_df.select("estacion").distinct().count()


def test_colocated_sites_avoid_join_explosion(spark):
    def make_colocated_sites(id_col: str, count: int):
        return materialize(
            spark.range(count).selectExpr(
                f"id AS {id_col}", *[f"1D AS {name}" for name in LOCATION_COLUMNS]
            )
        )

    # A pairwise join would produce two billion rows.
    stations_df = make_colocated_sites("estacion", 20_000)
    sensors_df = make_colocated_sites("id", 100_000)
    readings_df = sensors_df.selectExpr(
        "id AS idelem",
        "timestamp_ntz'2026-03-01' AS fecha",
        "1D AS intensidad",
        "0D AS ocupacion",
        "0D AS carga",
    )
    weighted_df = traffic.compute_weighted_traffic(readings_df, stations_df, sensors_df)
    assert_same_rows(weighted_df.groupBy("intensidad_w").count(), [(100_000, 20_000)])
    groups_df = traffic.find_shared_sensor_groups(stations_df, sensors_df)
    assert_same_rows(groups_df.drop("estacion").distinct(), [(0, 20_000, 100_000)])


def test_radius_join_spreads_dense_cell_across_partitions(spark, as_if_large):
    def make_sites(id_col: str, count: int) -> DataFrame:
        coord_exprs = [
            f"rand({count + n}) * if(id % 3 = 0, 50, 500000) AS {axis}"
            for n, axis in enumerate(["st_x", "st_y"])
        ]
        return materialize(
            spark.range(count).selectExpr(f"id AS {id_col}", *coord_exprs)
        )

    stations_df = make_sites("estacion", 900)
    sensors_df = make_sites("sensor", 18_000)
    partition_sizes = dict(
        radius_join(stations_df, sensors_df, 400)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    station_coords, sensor_coords = (
        df.select("st_x", "st_y").toPandas().to_numpy() @ [1, 1j]
        for df in (stations_df, sensors_df)
    )
    assert (
        5 * max(partition_sizes.values())
        < sum(partition_sizes.values())
        == sum((abs(sensor_coords - point) <= 400).sum() for point in station_coords)
    )


@pytest.mark.parametrize("n_snapshots", [5, 200])
def test_scan_skips_row_groups_of_older_snapshots(spark, tmp_path, n_snapshots):
    rows = [(row_id, at(row_id // 50)) for row_id in range(50 * n_snapshots)]
    pq.write_table(
        make_arrow_table("traffic_feed", rows),
        tmp_path / "traffic_feed.parquet",
        row_group_size=50,
    )
    feed_df = Inputs(spark, str(tmp_path))["traffic_feed"]
    snapshots, latest_feeds = Feeds(feed_df, feed_df, feed_df).newest_ready()
    assert (
        snapshots == [at(n_snapshots - 1)]
        and latest_feeds.traffic.toArrow().num_rows == 50
    )
    scan = (
        latest_feeds.traffic._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert scan.metrics().apply("numOutputRows").value() == 50
