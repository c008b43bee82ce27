"""Streaming tests: output matches the batch result across micro-batches and after a mid-batch failure."""

import os
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from airloom.operators.datasets import Feeds
from airloom.queries import streams
from airloom.queries.inputs import Inputs
from airloom.sources.tables import SCHEMAS
from airloom.streaming import snapshots
from airloom.streaming.readings import FirstReadings, SeriesFeatures
from airloom.streaming.traffic import TrafficHistory
from tests.builders import (
    make_arrow_table,
    at,
    make_day_row,
    make_catalog_row,
    read_table,
    stopped_before_commit,
    write_tables,
)
from tests.compare import assert_same_rows, run_reference_sql

FEEDS = ["air_feed", "weather_feed", "traffic_feed"]


class IncrementalDataFolder:
    """A data folder whose streaming tables start empty and receive one file at a time."""

    def __init__(self, folder: Path, source_dir: str, streaming_tables: list[str]):
        self.data_dir = str(folder)
        self._files = 0
        for name in streaming_tables:
            (folder / f"{name}.parquet").mkdir(parents=True)
        for name in SCHEMAS.keys() - set(streaming_tables):
            pq.write_table(read_table(source_dir, name), folder / f"{name}.parquet")

    def deliver(self, name: str, rows: pa.Table) -> None:
        self._files += 1
        path = Path(self.data_dir, f"{name}.parquet", f"{self._files}.parquet")
        pq.write_table(rows, path)
        os.utime(path, (time.time() + self._files,) * 2)


def make_time_splitter(column: str):
    """Return a splitter into three chronological batches, with seed-dependent boundaries between timestamps."""

    def assign_batch_ids(table: pa.Table, seed: int) -> np.ndarray:
        timestamps, ranks = np.unique(table[column].to_numpy(), return_inverse=True)
        return np.minimum((ranks + seed % 2) * 3 // len(timestamps), 2)

    return assign_batch_ids


def through_snapshots(table: pa.Table, seed: int) -> np.ndarray:
    """Assign rows to three batches in snapshot order, splitting mid-snapshot and ignoring load order."""
    order = np.lexsort(
        [
            np.random.default_rng(seed).random(table.num_rows),
            table["snapshot_ts"].to_numpy(),
        ]
    )
    return np.searchsorted([0.03, 0.55], np.argsort(order) / table.num_rows)


def in_any_order(table: pa.Table, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(3, size=table.num_rows)


@pytest.mark.parametrize(
    "name, tables, arrival, last_commit",
    [
        ("stream_dedup_late", ["air_feed"], through_snapshots, 1),
        ("stream_series_features", ["air_feed"], make_time_splitter("snapshot_ts"), 2),
        ("stream_series_features", ["air_feed"], through_snapshots, 3),
        ("stream_weather_upsert", ["weather_feed"], in_any_order, 1),
        ("stream_traffic_features", ["traffic_feed"], through_snapshots, 2),
        ("stream_snapshot_ready", FEEDS, in_any_order, 2),
        ("stream_enrich", FEEDS, in_any_order, 2),
        ("stream_score", FEEDS, make_time_splitter("snapshot_ts"), 2),
        ("stream_scorecard", ["prediction_log"], in_any_order, 1),
        ("stream_alerts", ["prediction_log"], make_time_splitter("created_at"), 2),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, odd_dir, tmp_path, name, tables, arrival, last_commit
):
    source = IncrementalDataFolder(tmp_path / "in", odd_dir, tables)

    def deliver_and_run(batch_id: int):
        for seed, table_name in enumerate(tables):
            table = read_table(odd_dir, table_name)
            source.deliver(table_name, table.filter(arrival(table, seed) == batch_id))
        return getattr(streams, name)(spark, source.data_dir, str(tmp_path / "out"))

    deliver_and_run(0)
    with stopped_before_commit(last_commit):
        deliver_and_run(1)
    assert_same_rows(deliver_and_run(2), run_reference_sql(name, odd_dir))


@pytest.mark.parametrize(
    "name",
    [
        "stream_ingest",
        "stream_dedup_late",
        "stream_traffic_features",
        "stream_scorecard",
        "stream_alerts",
    ],
)
def test_batch_replay_is_idempotent(spark, small_dir, tmp_path, name):
    expected = getattr(streams, name)(spark, small_dir, str(tmp_path)).toArrow()
    # Deleting the checkpoint's commit files simulates a failure just before Spark commits the batch.
    commit_files = list(tmp_path.glob("*/checkpoint/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    assert_same_rows(getattr(streams, name)(spark, small_dir, str(tmp_path)), expected)


def test_snapshot_is_signalled_once_after_all_feeds_arrive(
    spark, small_dir, tmp_path, workspace
):
    source = IncrementalDataFolder(tmp_path / "in", small_dir, FEEDS)
    for feed_names, expected_signals in [
        (FEEDS[:2], []),
        (FEEDS[2:], [(at(1),)]),
        (FEEDS, [(at(1),)]),
    ]:
        for name in feed_names:
            source.deliver(name, make_arrow_table(name, [(1, at(1))]))
        streams.stream_snapshot_ready(spark, source.data_dir, workspace.root)
        assert_same_rows(
            workspace.table("snapshot_status/signals").read(), expected_signals
        )


def test_handles_late_and_future_readings_with_bounded_state(
    spark, small_dir, tmp_path, workspace
):
    def make_snapshot(hour: int, days: dict[int, dict]) -> pa.Table:
        rows = [
            make_day_row(
                hour + n, 1, 12, at(24 * n).date(), days[n], snapshot_ts=at(hour)
            )
            for n in days
        ]
        return make_arrow_table("air_feed", rows)

    def make_day(base_value: int, exclude=()) -> dict:
        return {
            hour: str(base_value + hour * hour % 7)
            for hour in range(1, 25)
            if hour not in exclude
        }

    source = IncrementalDataFolder(tmp_path / "in", small_dir, ["air_feed"])
    source.deliver(
        "air_feed",
        make_snapshot(
            48, {0: make_day(10, exclude=(1, 5)), 1: make_day(20), 400: {1: "9"}}
        ),
    )
    source.deliver("air_feed", make_snapshot(50, {0: make_day(90)}))
    source.deliver("air_feed", make_snapshot(240, {9: {1: "1"}, 400: {1: "8"}}))
    source.deliver("air_feed", make_snapshot(480, {19: {1: "2"}, 400: {1: "7"}}))
    feed = Inputs(spark, source.data_dir).stream("air_feed", files_per_batch=1)

    job = FirstReadings(feed, workspace)
    query = job.start()
    query.awaitTermination()
    emitted = job.result()
    assert_same_rows(emitted, run_reference_sql("stream_dedup_late", source.data_dir))
    assert_same_rows(emitted.filter("valor >= 90").select("ts"), [(at(5),)])
    # The state store retains only the last snapshot's timestamp, its reading and the future-dated reading.
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3

    features = SeriesFeatures(feed, workspace).catch_up()
    assert_same_rows(
        features, run_reference_sql("stream_series_features", source.data_dir)
    )
    assert workspace.table("series_features/tails").read().count() == 24 + 2


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_deduplication_keeps_lowest_row_id_regardless_of_batching(
    spark, tmp_path, workspace, files_per_batch
):
    sites = {
        "air_stations": [make_catalog_row(1, 1, -3, 40)],
        "traffic_sensors": [make_catalog_row(n, n, -3, 40) for n in (7, 8)],
    }
    source = IncrementalDataFolder(
        tmp_path / "in",
        write_tables(tmp_path / "sites", **sites),
        ["air_feed", "traffic_feed"],
    )
    # Files arrive in descending row_id order. Hour 24 of the previous day is the oldest reading not dropped as late.
    days = [
        (3, 0, {hour: str(hour) for hour in range(1, 25)}),
        (2, 0, {5: "-1", 6: "60"}),
        (1, -24, {24: "9"}),
    ]
    for (row_id, day, values), sensor in zip(days, (7, 8, 7)):
        air_row = make_day_row(
            row_id, 1, 12, at(day).date(), values, snapshot_ts=at(48)
        )
        source.deliver("air_feed", make_arrow_table("air_feed", [air_row]))
        traffic_row = row_id, at(48), "29/03/2026 23:00:00", sensor, str(10**row_id)
        source.deliver("traffic_feed", make_arrow_table("traffic_feed", [traffic_row]))

    inputs = Inputs(spark, source.data_dir)
    air_feed, traffic_feed = (
        inputs.stream(name, files_per_batch) for name in ("air_feed", "traffic_feed")
    )
    features = SeriesFeatures(air_feed, workspace)
    assert_same_rows(
        features.catch_up(),
        run_reference_sql("stream_series_features", source.data_dir),
    )
    first_readings = features.firsts.read().drop("row_id", "ts_date")
    assert_same_rows(
        first_readings, run_reference_sql("stream_dedup_late", source.data_dir)
    )
    traffic_totals = TrafficHistory(
        traffic_feed, inputs.air_sites(), inputs.traffic_sites(), workspace
    ).catch_up()
    assert_same_rows(traffic_totals, [(1, at(47), 2, 110, 0, 0)])


def test_snapshot_split_across_batches_is_scored_in_full(
    spark, small_dir, tmp_path, workspace
):
    expected = run_reference_sql("stream_score", small_dir)
    first_snapshot_ts = pc.min(expected["created_at"])
    source = IncrementalDataFolder(tmp_path / "in", small_dir, FEEDS)
    for name in FEEDS:
        rows = read_table(small_dir, name).filter(
            pc.field("snapshot_ts") == first_snapshot_ts
        )
        if name == "air_feed":
            # The first file duplicates the second with different values, but its higher row IDs lose in deduplication.
            duplicates = [
                row | {"row_id": row["row_id"] + 2**40, "h23": "777", "h24": "777"}
                for row in rows.to_pylist()
            ]
            source.deliver(name, make_arrow_table(name, duplicates))
        source.deliver(name, rows)

    inputs = Inputs(spark, source.data_dir)
    workspace.registry.save_active(inputs["station_models"])
    feeds = Feeds(*[inputs.stream(name, files_per_batch=1) for name in FEEDS])
    predictions = snapshots.Score(feeds, inputs.sites(), workspace).catch_up()
    assert_same_rows(
        predictions, expected.filter(pc.field("created_at") == first_snapshot_ts)
    )
