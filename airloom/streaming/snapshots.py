"""Streaming jobs that wait for a snapshot's three feeds, which may arrive out of order and across micro-batches."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from airloom.domain import TARGET_CODE
from airloom.functions.times import time_key, format_time_partition_key
from airloom.operators.catalogs import Sites
from airloom.operators.datasets import FEED_NAMES, Feeds, hourly_dataset
from airloom.operators.features import filter_series
from airloom.operators.readings import pack_hours
from airloom.plans.hourly import score_snapshots
from airloom.plans.workspace import Workspace
from airloom.sources.scratch import materialize, scratch_scope
from airloom.sources.tables import repartition_if_small
from airloom.streaming.job import StreamJob, lacks_batch


class SnapshotStatus(StreamJob):
    """Counts rows per snapshot and feed, and emits one ready signal when a snapshot has rows in all three feeds.

    The counts are a streaming aggregation with no watermark, since late rows must be counted too. The state is
    one row per snapshot.
    """

    name = "snapshot_status"
    output_mode = "update"

    def __init__(self, feeds: Feeds, workspace: Workspace):
        status_df = feeds.status()
        super().__init__(status_df, workspace)
        self._status = self.table("status", status_df.schema.toNullable().toDDL())
        self._signals = self.table("signals", "snapshot_ts timestamp_ntz")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        self._status.upsert(updates_df, ["snapshot_ts"])
        ready_df = updates_df.filter("ready").select("snapshot_ts")
        self._signals.append(ready_df.join(self.signals(), "snapshot_ts", "left_anti"))

    def result(self) -> DataFrame:
        return self._status.read()

    def signals(self) -> DataFrame:
        """Return one row for each snapshot that has become ready."""
        return self._signals.read()


class _SnapshotBuffer(StreamJob):
    """Buffers rows in one partition per feed and snapshot, and builds the datasets of ready snapshots from them."""

    def __init__(self, feeds: Feeds, sites: Sites, workspace: Workspace):
        feeds = Feeds(pack_hours(feeds.air), pack_hours(feeds.weather), feeds.traffic)
        tagged_feeds = [
            feed.withColumn("feed", lit(name)) for name, feed in feeds.by_name().items()
        ]
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_feeds
        )
        union_df = union_df.withColumn(
            "tray", concat_ws("-", "feed", time_key(col("snapshot_ts")))
        )
        super().__init__(union_df, workspace)
        self._sites = sites
        self._columns = {name: feed.columns for name, feed in feeds.by_name().items()}
        self._inbox = self.table(
            "inbox",
            union_df.schema.toNullable().toDDL(),
            partition_by="tray",
            gather=False,
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> list[datetime]:
        """Buffer a micro-batch idempotently and return the timestamps of the ready snapshots it has rows for."""
        if lacks_batch(self._inbox, batch_id):
            self._inbox.append(batch_df, batch=batch_id)
        batch_snapshots = [
            ts
            for (ts,) in self._inbox.last_written()
            .select("snapshot_ts")
            .distinct()
            .collect()
        ]
        partitions = set(self._inbox.partitions())
        return sorted(
            ts
            for ts in batch_snapshots
            if all(_get_buffer_key(name, ts) in partitions for name in FEED_NAMES)
        )

    def _dataset(self, snapshots: list[datetime]) -> DataFrame:
        air, weather, traffic = (self._held(name, snapshots) for name in FEED_NAMES)
        return hourly_dataset(
            Feeds(repartition_if_small(air), repartition_if_small(weather), traffic),
            self._sites,
        )

    def _held(self, feed_name: str, snapshots: list[datetime]) -> DataFrame:
        return self._inbox.read(
            _get_buffer_key(feed_name, ts) for ts in snapshots
        ).selectExpr(*self._columns[feed_name])


def _get_buffer_key(feed_name: str, snapshot_ts: datetime) -> str:
    return f"{feed_name}-{format_time_partition_key(snapshot_ts)}"


class Enrich(_SnapshotBuffer):
    """Publishes a snapshot's dataset when it becomes ready, and republishes it whenever more of its rows arrive."""

    name = "enrich"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ready_snapshots = self._take_in(batch_df, batch_id)
        self.workspace.datasets.publish(self._dataset(ready_snapshots), ready_snapshots)

    def result(self) -> DataFrame:
        """Return the datasets of the snapshots processed by this stream. Other jobs may have published more."""
        seen_snapshots = [
            ts
            for (ts,) in self._inbox.read().select("snapshot_ts").distinct().collect()
        ]
        return self.workspace.datasets.read(seen_snapshots).withColumn(
            "row_id", col("row_id").try_cast("bigint")
        )


class Score(_SnapshotBuffer):
    """Scores each ready snapshot with the registry's current models, logging each hour's predictions once.

    Snapshots land complete and in order, but a backlog may split them across micro-batches, and a logged prediction
    is immutable. ``catch_up`` therefore defers the latest ready snapshot until a later one is ready or the input is
    exhausted. A long-running stream scores immediately, so it must not limit the number of files per micro-batch.
    """

    name = "score"

    def __init__(
        self,
        feeds: Feeds,
        sites: Sites,
        workspace: Workspace,
        code: int = TARGET_CODE,
        stations: Sequence[int] | None = None,
    ):
        super().__init__(feeds, sites, workspace)
        self._code, self._stations = code, stations
        self._catching_up = False

    def catch_up(self) -> DataFrame:
        self._catching_up = True
        try:
            self.start().awaitTermination()
        finally:
            self._catching_up = False
        with scratch_scope():
            self._score([])
        return self.result()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._score(self._take_in(batch_df, batch_id))

    def result(self) -> DataFrame:
        return self.workspace.log.read()

    def _score(self, ready_snapshots: list[datetime]) -> None:
        previously_deferred = self._inbox.notes().get("waiting", [])
        to_score = sorted(
            {*ready_snapshots, *map(datetime.fromisoformat, previously_deferred)}
        )
        deferred = (
            [to_score.pop().isoformat()] if to_score and self._catching_up else []
        )
        if to_score:
            scoring_df = filter_series(
                self._dataset(to_score), self._code, self._stations
            )
            self.workspace.log.append_new(
                score_snapshots(scoring_df, self.workspace.registry.forests())
            )
        if deferred != previously_deferred:
            self._inbox.record(waiting=deferred)
