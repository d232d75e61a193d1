"""SparkSession creation, configuration and utilities."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance tuning only; none of these settings affect results.
SQL_DEFAULTS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# In local mode, query planning and code compilation dominate job runtime.
LOCAL_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Without its native library, Hadoop starts a process for every local file that it creates.
LINUX_JVM_OPTIONS = "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC"
SMALL_SPLIT_BYTES = 16 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned SparkSession. ``settings`` and the cluster config override the SQL defaults.

    If ``master`` is omitted, it is left to spark-submit.
    """
    builder = SparkSession.builder.appName("salesmart")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_DEFAULTS)
        if sys.platform == "linux":
            builder = builder.config("spark.driver.extraJavaOptions", LINUX_JVM_OPTIONS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fast_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism for reads of many paths, to avoid one listing task per path."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_settings(spark, {config_key: spark.sparkContext.defaultParallelism})


def small_input_splits(
    spark: SparkSession, split_bytes: int = SMALL_SPLIT_BYTES
) -> AbstractContextManager[None]:
    """Cap the input split size for tasks that sort their input.

    Sales lines take twenty times their on-disk size in memory.
    """
    max_partition_bytes = min(spark._jconf.filesMaxPartitionBytes(), split_bytes)
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and scans need no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
    return [future.result() for future in futures]
