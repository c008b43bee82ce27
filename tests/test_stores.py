"""Storage tests: data round-trips unchanged and interrupted writes never expose partial results."""

import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from airloom.models.selection import get_forests
from airloom.session import run_concurrently
from airloom.sources import prediction_log
from airloom.sources.dataset_store import StationDatasets
from airloom.sources.folder import Folder
from airloom.sources.published import PublishedTable, JournaledStore
from airloom.sources.raw_archive import RawArchive
from airloom.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from tests.builders import (
    START,
    at,
    counted_calls,
    make_df,
    make_landed_file,
    stopped_before_commit,
    make_stump,
)
from tests.compare import assert_same_rows

ROW_SCHEMA = "key int, value string, day string"


def test_journal_update_preserves_other_keys(spark, tmp_path):
    store = JournaledStore(spark, str(tmp_path))
    assert store.notes() == {}
    store.record(fixed="yes")
    for number in range(10):
        store.record(number=number)
        assert store.notes() == {"fixed": "yes", "number": number}


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = PublishedTable(
        spark, str(tmp_path / "a [folder]" / "x=1"), ROW_SCHEMA, partition_by="day"
    )
    assert table.read().isEmpty()
    table.append(
        make_df(
            spark, ROW_SCHEMA, [(1, "old", "01"), (2, "old", "02"), (3, "old", "02")]
        )
    )
    unaffected_paths = table.locations(["01"])
    table.upsert(
        make_df(spark, ROW_SCHEMA, [(2, "new", "02"), (4, None, "03")]), ["key"]
    )
    assert_same_rows(
        table.read(),
        [(1, "old", "01"), (2, "new", "02"), (3, "old", "02"), (4, None, "03")],
    )
    assert table.locations(["01"]) == unaffected_paths


def test_schema_change_requires_full_table_overwrite(spark, workspace):
    table = workspace.table("rows", partition_by="day")
    table.append(make_df(spark, ROW_SCHEMA, [(1, "a", "01")]))
    bigint_df = make_df(spark, ROW_SCHEMA.replace("int", "bigint"), [(2, "b", "02")])
    with pytest.raises(ValueError, match="'key'"):
        table.replace(bigint_df, ["02"])
    table.replace(bigint_df)
    assert_same_rows(table.read(), bigint_df)


def test_storage_calls_per_new_snapshot_do_not_grow_with_archive_size(spark, tmp_path):
    def count_storage_calls(n_stored: int) -> Counter:
        ids = [f"{at(hour):%Y%m%d_%H%M%S}" for hour in range(n_stored + 1)]
        files = [
            make_landed_file(n, "air", "measure", "x", snapshot_id=name)
            for n, name in enumerate(ids)
        ]
        archive = RawArchive(spark, str(tmp_path / str(n_stored)))
        archive.store(make_df(spark, "landed_files", files[:-1]))
        with counted_calls(
            Folder, "exists", "glob", "read_text", "read_parquet"
        ) as calls:
            archive.store(make_df(spark, "landed_files", files))
        assert archive.newest_snapshot() == ids[-1]
        return calls

    assert count_storage_calls(5) == count_storage_calls(200)


def test_compaction_merges_folders_and_preserves_rows_and_metadata(spark, workspace):
    table = workspace.table("rows", ROW_SCHEMA, partition_by="day")
    rows = [(1, "a", "01"), (2, "b", "02"), (2, "b", "02")]
    for batch, row in enumerate(rows):
        table.append(make_df(spark, ROW_SCHEMA, [row]), batch=batch)
    unaffected_paths = table.locations(["01"])
    table.compact()
    assert_same_rows(table.read(), rows)
    assert_same_rows(table.last_written(), rows[2:])
    assert (
        table.locations(["01"]),
        len(table.locations()),
        table.notes()["batch"],
    ) == (unaffected_paths, 2, 2)


def test_interrupted_overwrite_preserves_previous_version_and_existing_readers(
    spark, workspace
):
    table = workspace.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    previous_df = table.read()
    with stopped_before_commit(1):
        table.replace(spark.range(2))
    assert table.read().count() == 1
    table.replace(spark.range(3))
    assert (previous_df.count(), table.read().count()) == (1, 3)
    assert sorted(
        spark.read.parquet(folder).count() for folder in table.unused_folders()
    ) == [1, 2]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()
    assert outer_df.count() == 3


def test_concurrent_steps_share_scratch_scope_and_propagate_errors(spark):
    with scratch_scope():
        tables = run_concurrently(
            spark,
            lambda: materialize(spark.range(1)),
            lambda: materialize(spark.range(2)),
        )
        assert [table.count() for table in tables] == [1, 2]
    assert not any(
        Path(urlparse(file).path).exists()
        for table in tables
        for file in table.inputFiles()
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_rerun_overwrites_only_its_own_snapshot(spark, workspace):
    def publish(hours: list[int], rows: list[tuple], run_id: str | None = None):
        dataset = make_df(
            spark,
            "snapshot_ts timestamp_ntz, value int",
            [(at(hour), value) for hour, value in rows],
        )
        workspace.datasets.publish(dataset, map(at, hours), run_id)

    publish([1, 2, 3], [(1, 10), (2, 20), (3, 30)])
    publish([3], [(3, 31)], run_id="manual__2026-03-28T03:00:00.5+00:00")
    publish([1], [])
    assert_same_rows(workspace.datasets.read(), [(at(2), 20), (at(3), 31)])
    assert_same_rows(workspace.datasets.read_latest(), [(at(3), 31)])
    assert workspace.datasets.latest_location().endswith(
        "=manual__2026-03-28T03_00_00_5_00_00"
    )


def test_station_read_scans_only_its_partition(spark, tmp_path):
    datasets = StationDatasets(spark, str(tmp_path))
    schema = "estacion bigint, ts timestamp_ntz, valor double"
    rows = [(2**62, at(26), 0.1), (-1, START, None)]
    datasets.replace(make_df(spark, schema, [(7, START, 1.0)]))
    datasets.replace(make_df(spark, schema, rows))
    assert_same_rows(datasets.read(), make_df(spark, schema, rows))
    assert_same_rows(datasets.read(-1), rows[1:])
    assert len(datasets.read(-1).inputFiles()) == 1
    assert datasets.read(7).isEmpty()


def test_prediction_log_appends_only_new_hours(spark, workspace):
    existing_rows = [(1, 12, at(1), START, 1, None)] * 2
    scored_df = make_df(
        spark,
        "prediction_log",
        [(1, 12, at(1), at(9), 5, 5), (1, 12, at(2), at(9), 6, 6)],
    )
    for new_hours in ([(at(2),)], []):
        workspace.log.start_from(make_df(spark, "prediction_log", existing_rows))
        flagged_df = workspace.log.append_new(
            scored_df.withColumn("model_id", lit(2**40))
        )
        assert_same_rows(flagged_df.filter("is_new").select("ts"), new_hours)
        workspace.log.compact()
        assert_same_rows(
            workspace.log.read().drop("model_id"),
            [*existing_rows, (1, 12, at(2), at(9), 6, 6)],
        )


def test_registry_prefers_newer_models_but_never_replaces_local_with_published(
    spark, workspace
):
    def make_models(*specs):
        rows = [
            (
                model_id,
                station,
                12,
                origin,
                at(hour),
                None,
                [make_stump("t", model_id, 0, 1)],
            )
            for model_id, station, origin, hour in specs
        ]
        return make_df(spark, "station_models", rows)

    registry = workspace.registry
    first = make_models((1, 1, "local", 5), (2, 2, "local", 5))
    second = make_models((3, 1, "local", 6), (4, 2, "local", 4), (5, 2, "published", 9))
    third = make_models((6, 1, "local", 99), (7, 3, "published", 1), (8, 4, "other", 1))
    registry.save(first)
    with stopped_before_commit(1):
        registry.save(second)
    assert sorted(registry.forests().collect()) == sorted(get_forests(first).collect())

    for _ in range(2):
        registry.save(second)
        registry.add_missing(third)
        expected_forests = get_forests(first.union(second).union(third)).filter(
            "model_id IN (2, 3, 7)"
        )
        assert sorted(registry.forests().collect()) == sorted(
            expected_forests.collect()
        )
        entries = registry.entries().select("estacion", "model_id", "n_nodes")
        assert_same_rows(entries, [(1, 3, 3), (2, 2, 3), (3, 7, 3)])
        assert registry.versions().count() == 6


def test_single_snapshot_publish_skips_partition_by_to_avoid_sort(
    spark, workspace, monkeypatch
):
    original_parquet = DataFrameWriter.parquet

    def assert_unpartitioned_write(writer, path, **options):
        assert not options.get("partitionBy")
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", assert_unpartitioned_write)
    dataset = make_df(
        spark, "snapshot_ts timestamp_ntz, valor double", [(at(1), 10), (at(1), 11)]
    )
    workspace.datasets.publish(dataset, [at(1)])
    assert_same_rows(workspace.datasets.read_latest(), dataset)
    assert workspace.datasets.latest_location().endswith("/run_id=2026-03-28T01_00_00")
    workspace.datasets.publish(dataset.filter("valor < 0"), [at(1)])
    assert (
        workspace.datasets.latest_location() is None
        and workspace.datasets.read().isEmpty()
    )


def test_log_import_bounds_rows_per_file_even_with_identical_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(prediction_log, "_IMPORTED_PER_TASK", 100)
    existing_df = materialize(
        make_df(spark, "prediction_log", [(1, 12, at(1), at(2), 3, 4)] * 2000)
    )
    log = prediction_log.PredictionLog(spark, str(tmp_path))
    for _ in range(2):
        log.start_from(existing_df)
    assert_same_rows(log.read().drop("model_id"), existing_df)
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 150
    )
