"""Prediction log storage: Parquet for the jobs and a SQL table for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from airloom.domain import SERIES_HOUR_KEY
from airloom.functions.parsing import finite_or_null
from airloom.functions.times import with_date
from airloom.sources.published import PublishedTable
from airloom.sources.scratch import materialize
from airloom.sources.tables import SCHEMAS

LOG_COLUMNS = [*SERIES_HOUR_KEY, "created_at", "y_real", "y_pred"]
_IMPORTED_PER_TASK = 500_000


def with_missing_as_null(log_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite measurements and predictions with null."""
    return log_df.withColumns(
        {name: finite_or_null(col(name)) for name in ("y_real", "y_pred")}
    )


class PredictionLog:
    """An append-only log, partitioned by ``ts_date`` so that a run only reads the dates it scores."""

    def __init__(self, spark: SparkSession, location: str):
        schema = SCHEMAS["prediction_log"] + ", model_id bigint, ts_date date"
        self._table = PublishedTable(spark, location, schema, partition_by="ts_date")
        self._bulk_writer = PublishedTable(
            spark, location, schema, partition_by="ts_date", gather=False
        )

    def read(self) -> DataFrame:
        """Read the full log."""
        return self.read_by_day().drop("ts_date")

    def read_by_day(self) -> DataFrame:
        """Read the full log, including ``ts_date`` so that filters on it can prune partitions."""
        return self._table.read()

    def start_from(self, historical_log: DataFrame) -> None:
        """Import a historical log, unless one has already been imported.

        Each task sorts its entire output, so range partitioning bounds the rows per task even when dates are skewed.
        """
        if self._table.notes().get("imported"):
            return
        parallelism = historical_log.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            parallelism, historical_log.count() // _IMPORTED_PER_TASK + 1
        )
        import_df = (
            with_date(historical_log)
            .withColumn("place", monotonically_increasing_id())
            .repartitionByRange(n_partitions, "ts_date", "place")
            .select(*LOG_COLUMNS, lit(None).cast("bigint").alias("model_id"), "ts_date")
        )
        self._bulk_writer.append(import_df, imported=True)

    def append_new(self, predictions: DataFrame) -> DataFrame:
        """Append only predictions whose series and hour are not yet logged, making retries idempotent.

        ``predictions`` must have one row per series and hour. It is returned with an added ``is_new`` column.
        """
        predictions = materialize(with_date(predictions))
        logged_keys = self._hours_on_days_of(predictions).distinct()
        flagged_df = (
            predictions.join(
                logged_keys.withColumn("logged", lit(True)), SERIES_HOUR_KEY, "left"
            )
            .withColumn("is_new", col("logged").isNull())
            .drop("logged")
            .transform(materialize)
        )
        self._append(flagged_df.filter("is_new"))
        return flagged_df.drop("ts_date")

    def unlogged(self, df: DataFrame) -> DataFrame:
        """Return the rows whose series and hour have no logged prediction."""
        return df.join(
            self._hours_on_days_of(with_date(df)), SERIES_HOUR_KEY, "left_anti"
        )

    def compact(self) -> None:
        """Compact the small folders created by hourly appends without changing the data."""
        self._table.compact()

    def _hours_on_days_of(self, dated_df: DataFrame) -> DataFrame:
        return self._table.read(self._table.partitions_of(dated_df)).select(
            *SERIES_HOUR_KEY
        )

    def _append(self, df: DataFrame, **metadata) -> None:
        self._table.append(df.select(*LOG_COLUMNS, "model_id", "ts_date"), **metadata)
