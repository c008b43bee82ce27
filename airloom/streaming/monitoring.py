"""Streaming jobs that monitor the prediction log incrementally, without rescanning it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, try_divide

from airloom.functions.times import with_date
from airloom.operators.keys import lookup_join
from airloom.operators.monitoring import ALERT_FACTOR, with_errors
from airloom.operators.ordering import running_sums
from airloom.plans.workspace import Workspace
from airloom.sources.scratch import materialize
from airloom.streaming.job import StreamJob, lacks_batch


class DailyScorecard(StreamJob):
    """Maintains daily accuracy metrics per station, accepting arbitrarily late data.

    The table stores the underlying sums with the metrics, so each batch updates only the affected dates.
    """

    name = "daily_scorecard"

    def __init__(self, log_df: DataFrame, workspace: Workspace):
        error = col("abs_error")
        metric_inputs = with_date(with_errors(log_df)).select(
            "estacion",
            "ts_date",
            lit(1).alias("n_rows"),
            col("y_pred").isNotNull().cast("int").alias("predictions"),
            error.isNotNull().cast("int").alias("n_errors"),
            error.alias("errors"),
            (error * error).alias("squares"),
            error.alias("max_error"),
        )
        super().__init__(metric_inputs, workspace)
        schema = (
            "estacion bigint, ts_date date, n_rows bigint, predictions bigint, rmse double, mae double, "
            "max_error double, n_errors bigint, errors double, squares double"
        )
        self._metrics = self.table("metrics", schema, partition_by="ts_date")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if lacks_batch(self._metrics, batch_id):
            batch_metrics = materialize(_aggregate_daily_metrics(batch_df))
            self._metrics.merge(
                batch_metrics,
                lambda existing, new: _aggregate_daily_metrics(
                    existing.unionByName(new)
                ),
                batch=batch_id,
            )

    def result(self) -> DataFrame:
        return self._metrics.read().drop("n_errors", "errors", "squares")


def _aggregate_daily_metrics(metric_inputs: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("n_rows", "predictions", "n_errors", "errors", "squares")
    ]
    return (
        metric_inputs.groupBy("estacion", "ts_date")
        .agg(*sums, F.max("max_error").alias("max_error"))
        .withColumns(
            {
                "rmse": sqrt(try_divide("squares", "n_errors")),
                "mae": try_divide("errors", "n_errors"),
            }
        )
    )


class LiveAlerts(StreamJob):
    """Emits an alert for each error above twice its station's running mean at the time it was logged.

    Assumes rows arrive in ``created_at`` order, with equal timestamps in the same batch. The state is a
    running sum and count per station.
    """

    name = "live_alerts"
    _COLUMNS = ["estacion", "magnitud", "ts", "created_at", "abs_error"]

    def __init__(self, log_df: DataFrame, workspace: Workspace):
        super().__init__(
            with_errors(log_df)
            .select(*self._COLUMNS)
            .filter(col("abs_error").isNotNull()),
            workspace,
        )
        self._alerts = self.table(
            "alerts", f"{self._stream.schema.toDDL()}, mean_so_far double"
        )
        self._totals = self.table(
            "totals", "estacion bigint, errors double, n_errors bigint"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not lacks_batch(self._totals, batch_id):
            return
        keys = ["estacion", "created_at"]
        increments = batch_df.groupBy(*keys).agg(
            F.sum("abs_error").alias("errors"), count("*").alias("n_errors")
        )
        # Totals from previous batches have a null created_at, so they sort before this batch's increments.
        increments = materialize(increments).unionByName(
            self._totals.read(), allowMissingColumns=True
        )
        if lacks_batch(self._alerts, batch_id):
            sum_columns = {"total": col("errors"), "count": col("n_errors")}
            running_means = running_sums(
                increments, ["estacion"], ["created_at"], sum_columns
            ).select(*keys, (col("total") / col("count")).alias("mean_so_far"))
            alerts = lookup_join(batch_df, running_means, keys).filter(
                col("abs_error") > ALERT_FACTOR * col("mean_so_far")
            )
            self._alerts.append(alerts, batch=batch_id)
        totals = increments.groupBy("estacion").agg(
            F.sum("errors").alias("errors"), F.sum("n_errors").alias("n_errors")
        )
        self._totals.replace(totals, batch=batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()
