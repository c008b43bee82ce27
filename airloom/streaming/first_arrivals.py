"""Deduplicate readings from overlapping snapshots that arrive in order and may span multiple micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airloom.domain import LIVE_HOURS
from airloom.functions.times import to_utc_instant, with_date
from airloom.operators.keys import first_row_per_key
from airloom.plans.workspace import Workspace
from airloom.sources.scratch import materialize
from airloom.streaming.job import StreamJob


class FirstArrivals(StreamJob):
    """Maintains a table with the first row per key and hour, taken from the earliest snapshot containing it.

    ``readings`` are the live rows derived from the ``feed`` stream, and ``hour`` names their hour column. A
    streaming aggregation selects the first row, since ``dropDuplicates`` would keep an arbitrary row from a
    micro-batch. The watermark evicts hours that are too old for later snapshots, so the state spans two days.

    A snapshot may span several micro-batches. If a later batch contains an earlier row for a key, that
    row replaces the stored one, so the result does not depend on how the files are batched.
    """

    output_mode = "update"

    def __init__(
        self,
        feed: DataFrame,
        readings: DataFrame,
        keys: Sequence[str],
        hour: str,
        workspace: Workspace,
    ):
        # Spark uses the minimum of multiple watermarks. Adding one on snapshot time prevents a future-dated
        # reading from causing other rows to be dropped as late.
        snapshot_times = _with_watermark(feed.select("snapshot_ts"), "snapshot_ts")
        watermarked_df = _with_watermark(readings, hour).unionByName(
            snapshot_times, allowMissingColumns=True
        )
        deduplicated_df = first_row_per_key(
            watermarked_df, [*keys, "event_time"], "snapshot_ts", "row_id"
        )
        deduplicated_df = with_date(
            deduplicated_df.filter(col(hour).isNotNull()).select(*readings.columns),
            hour,
        )
        super().__init__(deduplicated_df, workspace)
        self._key = [*keys, hour]
        self.firsts = self.table(
            "firsts",
            deduplicated_df.schema.toNullable().toDDL(),
            partition_by="ts_date",
        )

    def on_arrival(self, changes: DataFrame, current: DataFrame, batch_id: int) -> None:
        """Handle a micro-batch's new or updated rows.

        ``current`` holds all deduplicated rows for the affected dates, including ``changes``.
        This hook may be called again for the same batch after a restart.
        """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Use the workspace session: a stateful stream's session has AQE disabled and would not split skewed joins.
        changes = materialize(batch_df, self.workspace.spark)
        affected_dates = self.firsts.partitions_of(changes)
        existing = self.firsts.read(affected_dates)
        if self.firsts.locations(affected_dates):
            # Drop unchanged rows, since the aggregation also emits keys that only received duplicates.
            changes = materialize(
                changes.join(existing, [*self._key, "row_id"], "left_anti")
            )
        if changes.isEmpty():
            return
        self.on_arrival(
            changes,
            existing.join(changes, self._key, "left_anti").unionByName(changes),
            batch_id,
        )
        if existing.join(changes, self._key, "left_semi").isEmpty():
            self.firsts.append(changes)
        else:
            self.firsts.upsert(changes, self._key)


def _with_watermark(df: DataFrame, time_column: str) -> DataFrame:
    # Add a second: a row exactly at the watermark is late, but the rest of a snapshot may still contain its
    # oldest live hour.
    delay = f"{LIVE_HOURS} hours 1 second"
    return df.withColumn("event_time", to_utc_instant(col(time_column))).withWatermark(
        "event_time", delay
    )
