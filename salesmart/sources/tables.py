"""Parquet tables with writes that are safe to interrupt and retry.

Existing data is removed only by Spark's overwrite modes. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import secrets
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart import filesystem
from salesmart.filesystem import NO_CHECKSUM_FILES
from salesmart.operators.ordering import nulls_last
from salesmart.operators.screens import join_with_bloom_filter
from salesmart.session import (
    create_local_dataframe,
    fast_file_listing,
    run_concurrently,
    session_settings,
    small_input_splits,
)
from salesmart.workspace import checkpoint, materialize, scratch_scope

# The values of a table's partition columns, in column order.
PartitionValues = tuple

ROWS_PER_FILE = 4_000_000
# Opening a file costs as much as writing many rows, so keep AQE from coalescing small write tasks.
WRITE_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# A rewrite is split into at least this many chunks, subject to the minimum chunk size below.
REWRITE_PIECES = 16
LEAST_ROWS_PER_PIECE = 50_000
MAX_CONCURRENT_EMPTY_WRITES = 16
CODEC_SETTING = "spark.sql.parquet.compression.codec"

# Readers skip directories whose names begin with an underscore.
JOURNAL_NAME = "_journal"
PENDING = "PENDING"
APPLIED = "APPLIED"
# Hadoop's marker for a committed write, and its staging directory for a write in progress.
SUCCESS = "_SUCCESS"
IN_PROGRESS_DIR = "_temporary"


class UnfinishedWriteError(RuntimeError):
    """The table is incomplete because a write was interrupted or is still in progress."""


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files, each sorted by ``sort_by``.

    ``schema`` includes the ``partition_by`` columns. Rows are written without a shuffle by default;
    set ``gather`` to rebalance them first when many partitions would lead to small files. With
    ``keeps_order``, replacing the table preserves the input row order across files. Files are
    compressed with ``codec`` unless the session configures its own.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    rows_per_file: int = ROWS_PER_FILE
    gather: bool = False
    keeps_order: bool = False
    codec: str | None = None

    def create_if_absent(self) -> ParquetTable:
        if not filesystem.list_directory(self.spark, self.root):
            filesystem.write_marker(self.spark, filesystem.join(self.root, SUCCESS))
        return self

    def check_whole(self) -> None:
        """Raise if the table is partially written, so it is not mistaken for a complete one."""
        names = filesystem.list_directory(self.spark, self.root)
        if SUCCESS not in names and (not names or IN_PROGRESS_DIR in names):
            raise UnfinishedWriteError(
                f"no load into {self.root} has finished; run it again"
            )
        if JOURNAL_NAME in names and self._pending_entries():
            raise UnfinishedWriteError(
                f"a rewrite of {self.root} has not finished; run it again"
            )

    def read(self) -> DataFrame:
        # An explicit schema keeps a partition value such as "007" from being inferred as a number.
        return self.spark.read.schema(self.schema).parquet(self.root)

    def read_partitions(self, partitions: Iterable[PartitionValues]) -> DataFrame:
        """Read the given partitions without opening the files of any other."""
        partitions = list(partitions)
        top_level_values = {values[0] for values in partitions}
        return self.read_where(self.partition_by[0], top_level_values).filter(
            self.within(partitions)
        )

    def read_where(self, column: str, values: Iterable) -> DataFrame:
        """Read the partitions where ``column`` is in ``values``, without listing other files."""
        dir_names = (
            re.sub(r"[,}]", r"\\\g<0>", self._folder_name(column, value))
            for value in values
        )
        parent_globs = [
            f"{name}=*" for name in self.partition_by[: self.partition_by.index(column)]
        ]
        pattern = filesystem.join(
            self.root, *parent_globs, "{" + ",".join([f"{column}=", *dir_names]) + "}"
        )
        fs, path = filesystem.resolve_path(self.spark, pattern)
        if not fs.globStatus(path):
            return create_local_dataframe(self.spark, [], self.schema)
        return self._read_paths([pattern])

    def within(self, partitions: Iterable[PartitionValues]) -> Column:
        partition_keys = ["/".join(map(str, values)) for values in partitions]
        return F.concat_ws("/", *self.partition_by).isin(partition_keys)

    def partitions_of(self, df: DataFrame) -> list[PartitionValues]:
        """Collect the distinct partition values in ``df``, at most one tuple per directory."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def partition_folder(self, values: PartitionValues) -> str:
        return filesystem.join(
            self.root, *map(self._folder_name, self.partition_by, values)
        )

    def replace(self, df: DataFrame, observation: Observation | None = None) -> None:
        """Overwrite the whole table, clearing partitions absent from ``df`` and uncommitted files.

        The existing table stays readable until ``df`` is fully written, so it survives a failed
        write. ``observation`` receives the row count, taken in the final stage so that it is exact.
        """
        names = self._own_names()
        if SUCCESS not in names or IN_PROGRESS_DIR in names or self._pending_entries():
            self._write(df, "overwrite", observation, partitionOverwriteMode="static")
        elif not self.partition_by:
            with scratch_scope(self.spark):
                staged_df = checkpoint(df) if self.keeps_order else materialize(df)
                self._write(staged_df, "overwrite", observation)
        else:
            # A dynamic overwrite stages its output and publishes it on commit.
            previous_files = set(self._data_files())
            self._write(df, "overwrite", observation, partitionOverwriteMode="dynamic")
            if stale_files := previous_files.intersection(self._data_files()):
                stale_partitions = self.partitions_of(
                    self._read_paths(list(stale_files))
                )
                self.rewrite_partitions(
                    stale_partitions,
                    create_local_dataframe(self.spark, [], self.schema),
                )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files. ``df`` is evaluated more than once."""
        if df.isEmpty():
            return
        # Hadoop commits everything under the job's attempt ID, which is 0 by default. A random
        # ID keeps this append from committing files left behind by a killed one.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
        }
        self._write(df, "append", **attempt_options)

    def overwrite_partition(self, values: PartitionValues, df: DataFrame) -> None:
        """Overwrite one partition. ``df`` must be recomputable in case the write is interrupted."""
        data_columns = [
            name for name in self.schema.names if name not in self.partition_by
        ]
        df = df.select(*data_columns)
        if self.sort_by:
            df = df.sortWithinPartitions(*nulls_last(*self.sort_by))
        df.write.mode("overwrite").parquet(self.partition_folder(values))

    def exchange(
        self, deletes_df: DataFrame, incoming: DataFrame, key: Sequence[str]
    ) -> None:
        """Delete rows whose key is in ``deletes_df`` and insert ``incoming``, in a single rewrite.

        Both inputs must include the partition columns. Only the affected partitions are rewritten.
        """
        partition_dfs = [df.select(*self.partition_by) for df in (deletes_df, incoming)]
        affected_partitions = self.partitions_of(
            partition_dfs[0].union(partition_dfs[1])
        )
        existing_df = self.read_partitions(affected_partitions)
        retained_df = join_with_bloom_filter(
            existing_df, deletes_df.select(*key), key, "left_anti"
        )
        self.rewrite_partitions(
            affected_partitions,
            retained_df.unionByName(incoming.select(*self.schema.names)),
        )

    def rewrite_partitions(
        self,
        partitions: Sequence[PartitionValues],
        df: DataFrame,
        fewest_files: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from them.

        The new rows are first staged in a journal entry. A run interrupted before the entry is
        complete leaves the table unchanged; one interrupted later is completed by :meth:`recover`.

        Unless ``fewest_files`` is set, skewed partitions are split across tasks, and chunks of
        co-located rows large enough for their own file are written without a shuffle.
        """
        if not partitions:
            return
        entry_dir = filesystem.join(
            self.root, JOURNAL_NAME, f"{time.time_ns()}-{uuid.uuid4().hex}"
        )
        journal_writer = df.select(*self.schema.names).write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
        with small_input_splits(self.spark):
            journal_writer.parquet(filesystem.join(entry_dir, "rows"))
        filesystem.write_marker(
            self.spark, filesystem.join(entry_dir, PENDING), json.dumps(partitions)
        )
        self._apply(entry_dir, fewest_files)
        fs, path = filesystem.resolve_path(self.spark, entry_dir)
        fs.delete(path, True)

    def recover(self) -> None:
        """Complete any interrupted rewrites. Call this before reading rows to modify them."""
        for entry_dir in self._pending_entries():
            self._apply(entry_dir)

    def _pending_entries(self) -> list[str]:
        journal_dir = filesystem.join(self.root, JOURNAL_NAME)
        return [
            filesystem.join(journal_dir, name)
            for name in filesystem.list_directory(self.spark, journal_dir)
            if filesystem.exists(
                self.spark, filesystem.join(journal_dir, name, PENDING)
            )
        ]

    def _apply(self, entry_dir: str, fewest_files: bool = False) -> None:
        pending_marker = filesystem.join(entry_dir, PENDING)
        staged_df = self.spark.read.schema(self.schema).parquet(
            filesystem.join(entry_dir, "rows")
        )
        staged_df = staged_df.withColumn("_file", F.col("_metadata.file_name"))
        can_skip_shuffle = F.lit(not fewest_files) & (
            F.col("count") >= LEAST_ROWS_PER_PIECE
        )
        stats_df = (
            staged_df.groupBy(*self.partition_by, "_file")
            .count()
            .groupBy(*self.partition_by)
            .agg(
                F.sum(F.when(can_skip_shuffle, 0).otherwise(F.col("count"))).alias(
                    "_rows"
                ),
                F.collect_list(F.when(can_skip_shuffle, F.col("_file"))).alias(
                    "_pieces"
                ),
            )
        )
        partition_stats = stats_df.collect()
        shuffle_row_count = sum(stats["_rows"] for stats in partition_stats)
        target_file_rows = self.rows_per_file
        if not fewest_files:
            target_file_rows = min(
                target_file_rows,
                max(shuffle_row_count // REWRITE_PIECES, LEAST_ROWS_PER_PIECE),
            )

        broadcast_stats_df = F.broadcast(
            create_local_dataframe(self.spark, partition_stats, stats_df.schema)
        )
        joined_df = staged_df.join(broadcast_stats_df, list(self.partition_by))
        file_bucket = F.pmod(
            F.xxhash64(*self.schema.names), F.ceil(F.col("_rows") / target_file_rows)
        )
        num_tasks = self.spark.sparkContext.defaultParallelism + 2 * (
            shuffle_row_count // self.rows_per_file
        )
        in_large_chunk = F.array_contains("_pieces", F.col("_file"))
        output_df = joined_df.filter(~in_large_chunk).repartition(
            num_tasks, *self.partition_by, file_bucket
        )
        # Shuffled output is already sized; a hard row limit would split off small remainder files.
        max_records = 0
        if any(stats["_pieces"] for stats in partition_stats):
            output_df = joined_df.filter(in_large_chunk).union(output_df)
            max_records = self.rows_per_file
        writer = self._writer(
            output_df, partitionOverwriteMode="dynamic", maxRecordsPerFile=max_records
        )
        with small_input_splits(self.spark):
            writer.parquet(self.root, "overwrite")

        # A dynamic overwrite skips partitions with no output rows, so clear them explicitly.
        written_partitions = {
            tuple(stats)[: len(self.partition_by)] for stats in partition_stats
        }
        target_partitions = set(
            map(tuple, json.loads(filesystem.read_marker(self.spark, pending_marker)))
        )
        self._write_empty(
            map(self.partition_folder, target_partitions - written_partitions)
        )
        filesystem.rename(
            self.spark, pending_marker, filesystem.join(entry_dir, APPLIED)
        )

    def _write_empty(self, partition_paths: Iterable[str]) -> None:
        empty_df = create_local_dataframe(self.spark, [], self.schema)

        def truncate_partition(path: str) -> None:
            self._writer(empty_df, partitionOverwriteMode="static").parquet(
                path, "overwrite"
            )

        for batch in batched(partition_paths, MAX_CONCURRENT_EMPTY_WRITES):
            run_concurrently(
                self.spark, [partial(truncate_partition, path) for path in batch]
            )

    def _own_names(self) -> list[str]:
        """List the table root, raising on unrelated entries so a mistyped path is not wiped."""
        allowed_prefixes = (
            "_",
            ".",
            f"{self.partition_by[0]}=" if self.partition_by else "part-",
        )
        names = filesystem.list_directory(self.spark, self.root)
        for name in names:
            if not name.startswith(allowed_prefixes):
                raise FileExistsError(
                    f"will not replace {self.root}: {name} is not part of this table"
                )
        return names

    def _read_paths(self, paths: list[str]) -> DataFrame:
        with fast_file_listing(self.spark):
            return self.spark.read.load(
                paths, "parquet", self.schema, basePath=self.root
            )

    def _data_files(self) -> Iterable[str]:
        return map(unquote, self.read().inputFiles())

    def _folder_name(self, column: str, value: object) -> str:
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        return catalog_utils.getPartitionPathString(column, str(value))

    def _write(
        self,
        df: DataFrame,
        mode: str,
        observation: Observation | None = None,
        **options: object,
    ) -> None:
        """Write ``df``. With ``gather``, small partitions get one file, skewed ones many tasks."""
        if self.gather:
            df = df.hint("rebalance", *self.partition_by)
        if observation is not None:
            df = df.observe(observation, F.count("*").alias("rows"))
        with session_settings(
            self.spark, WRITE_PARALLELISM_SETTINGS if self.gather else {}
        ):
            self._writer(df, **options).parquet(self.root, mode)

    def _writer(self, df: DataFrame, **options: object) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *nulls_last(*self.sort_by))
        options = {
            "maxRecordsPerFile": self.rows_per_file,
            **NO_CHECKSUM_FILES,
            **options,
        }
        if self.codec:
            options["compression"] = self.spark.conf.get(CODEC_SETTING, self.codec)
        return df.write.options(**options).partitionBy(*self.partition_by)
