"""Shared streaming job infrastructure: the file source, storage layout and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from salesmart import filesystem
from salesmart.schema import LONG, RECEIVED_LINE_SCHEMA, TEXT, build_schema
from salesmart.session import session_settings
from salesmart.sources.tables import ParquetTable
from salesmart.streaming.memory import RunningTotals, StorePartitionedLog
from salesmart.workspace import materialize, scratch_scope

MAX_FILES_PER_BATCH = 10_000


def read_line_stream(
    spark: SparkSession, folder: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read received lines as a stream from a folder of Parquet files."""
    reader = spark.readStream.schema(RECEIVED_LINE_SCHEMA).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(str(folder))


class StreamingJob(ABC):
    """Base class for jobs that keep their checkpoint and tables in ``home`` and resume on restart."""

    def __init__(self, spark: SparkSession, home: str) -> None:
        self.spark = spark
        self.home = str(home)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's streaming plan and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, running a micro-batch every ``trigger_interval``, e.g. ``"1 minute"``.

        Without an interval, the query processes the available data and stops. The first start
        permanently fixes the number of state partitions at ``partitions``, which defaults to the
        session's shuffle partitions.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint = filesystem.join(self.home, "checkpoint")
        writer = (
            self.writer(stream)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": partitions} if partitions else {}
        )
        with session_settings(self.spark, shuffle_conf):
            return writer.start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        self.start(stream, partitions=partitions).awaitTermination()

    def in_batches(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` writer that calls ``handler``, which must be idempotent.

        Each batch is materialized first, so it is computed once and joins have size statistics.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(materialize(batch, self.spark), batch_id)

        return stream.writeStream.foreachBatch(process_batch)

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> ParquetTable:
        folder = filesystem.join(self.home, name)
        return ParquetTable(
            self.spark, folder, schema, partition_by, sort_by
        ).create_if_absent()

    def batch_log(
        self, name: str, schema: StructType, sort_by: Sequence[str] = ()
    ) -> ParquetTable:
        """Return a table partitioned by ``batch``, so a retried batch overwrites its own output."""
        return self.table(name, build_schema(schema, batch=LONG), ["batch"], sort_by)

    def store_log(
        self, name: str, schema: StructType, sort_by: Sequence[str]
    ) -> StorePartitionedLog:
        table_schema = build_schema(schema, batch=LONG, store=TEXT, generation=LONG)
        table = self.table(name, table_schema, ["store", "generation"], sort_by)
        return StorePartitionedLog(replace(table, gather=True), schema.names)

    def running_totals(
        self, name: str, key_schema: StructType, measure_schema: StructType
    ) -> RunningTotals:
        """Return running totals backed by a table partitioned by the first key column."""
        partition_column, *sort_columns = key_schema.names
        table = self.table(
            name,
            build_schema(key_schema, measure_schema, batch=LONG),
            [partition_column],
            sort_columns,
        )
        return RunningTotals(table, key_schema.names, measure_schema.names)
