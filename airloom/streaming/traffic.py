"""Streaming job for traffic readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airloom.domain import WEIGHTED_TRAFFIC_COLUMNS
from airloom.functions.times import with_date
from airloom.operators.readings import get_live_cutoff
from airloom.operators.traffic import traffic_readings, compute_weighted_traffic
from airloom.plans.workspace import Workspace
from airloom.sources.scratch import materialize
from airloom.streaming.first_arrivals import FirstArrivals


class TrafficHistory(FirstArrivals):
    """Aggregates weighted traffic per station and hour, using the first row for each sensor and hour."""

    name = "traffic_history"

    def __init__(
        self,
        traffic_feed: DataFrame,
        stations: DataFrame,
        sensors: DataFrame,
        workspace: Workspace,
    ):
        live_df = traffic_readings(traffic_feed).filter(
            col("idelem").isNotNull() & (col("fecha") >= get_live_cutoff())
        )
        super().__init__(traffic_feed, live_df, ["idelem"], "fecha", workspace)
        self._stations, self._sensors = stations, sensors
        value_schema = ", ".join(f"{name} double" for name in WEIGHTED_TRAFFIC_COLUMNS)
        schema = f"estacion bigint, fecha timestamp_ntz, n_sensors bigint, {value_schema}, ts_date date"
        self._features = self.table("features", schema, partition_by="ts_date")

    def on_arrival(
        self, changes_df: DataFrame, current_df: DataFrame, batch_id: int
    ) -> None:
        affected_df = current_df.join(
            changes_df.select("fecha").distinct(), "fecha", "left_semi"
        )
        weighted_df = compute_weighted_traffic(
            affected_df.drop("snapshot_ts"), self._stations, self._sensors
        )
        weighted_df = materialize(
            with_date(weighted_df.withColumnRenamed("n_readings", "n_sensors"), "fecha")
        )
        self._features.upsert(weighted_df, ["estacion", "fecha"])

    def result(self) -> DataFrame:
        return self._features.read().drop("ts_date")
