"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss. Unlike a cached one, it also gives the optimizer accurate
size statistics, which determine whether it can be broadcast.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airloom.sources.folder import Folder, TemporaryFolder, escape_glob

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that lasts until the enclosing ``scratch_scope`` or, if none, the application ends."""
    folder = Folder(spark, get_checkpoint_folder(spark)).make_temporary(
        f"scratch-{uuid.uuid4().hex}"
    )
    if (temp_folders := _scoped_temp_folders.get()) is not None:
        temp_folders.append(folder)
    return folder.uri


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Truncate lineage by writing ``rows`` to scratch storage and reading them back, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created in the block, so that they do not accumulate in long-running jobs.

    Any data needed afterwards must be written to a store before the block exits.
    """
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.discard()
