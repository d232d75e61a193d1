"""Scratch space for intermediate results.

Everything is stored under ``spark.checkpoint.dir``, which all executors share, so intermediate
results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from salesmart import filesystem
from salesmart.session import is_single_process

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only single-process sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is deleted when the enclosing scope, or else the application, exits."""
    folder = _generate_scratch_path(spark, prefix)
    filesystem.make_directory(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames backed by it must not be used later."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, path = filesystem.resolve_path(spark, folder)
        fs.delete(path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table to truncate its lineage and provide size statistics.

    The table is read back using ``spark``, which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    location = _generate_scratch_path(spark, "stage")
    df.write.options(**filesystem.NO_CHECKSUM_FILES).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and ordering."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def _generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    return filesystem.join(
        _scope_folder.get() or _get_application_folder(spark),
        f"{prefix}-{uuid.uuid4().hex}",
    )


def _get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. The subfolder is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        folder = filesystem.join(shared_folder, f"salesmart-{uuid.uuid4().hex}")
        filesystem.make_directory(spark, folder)
        fs, path = filesystem.resolve_path(spark, folder)
        fs.deleteOnExit(path)
        _application_folders[shared_folder] = folder
    return _application_folders[shared_folder]
