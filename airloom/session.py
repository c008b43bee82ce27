"""Create a Spark session tuned for these jobs and share it across threads. Any other session also works."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An hourly run exceeds the default codegen cache size of 100 classes, forcing the next run to recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use RocksDB because the streaming state for two days of network-wide readings is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = SparkSession.builder.appName("airloom").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_partition_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return an explicit partition count for compute-heavy work that Spark would otherwise coalesce by data size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        per_core * spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently so that small jobs do not leave cores idle, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
