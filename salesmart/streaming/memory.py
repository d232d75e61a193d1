"""Streaming state tables, partitioned so that each micro-batch reads only the state it needs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import zero_if_null
from salesmart.operators.joins import join_on
from salesmart.schema import LONG
from salesmart.sources.tables import ParquetTable
from salesmart.workspace import materialize

BATCHES_PER_GENERATION = 32


@dataclass(frozen=True)
class StorePartitionedLog:
    """An append-only log of sorted files, partitioned by store.

    Each generation of batches is compacted when it ends, so each row is rewritten only once.
    A batch retried after a crash may append its rows twice, so readers must tolerate duplicates.
    """

    table: ParquetTable
    columns: Sequence[str]

    def add(self, df: DataFrame, batch_id: int) -> None:
        self.table.recover()
        generation, batch_offset = divmod(batch_id, BATCHES_PER_GENERATION)
        metadata_columns = {
            "batch": F.lit(batch_id).cast(LONG),
            "generation": F.lit(generation),
        }
        self.table.append(
            df.withColumns({"store": F.col("store_id"), **metadata_columns})
        )
        if batch_offset == BATCHES_PER_GENERATION - 1:
            generation_rows = self.table.read_where("generation", [generation])
            self.table.rewrite_partitions(
                self.table.partitions_of(generation_rows),
                generation_rows,
                fewest_files=True,
            )

    def before(self, batch_id: int, store_ids: Sequence[str]) -> DataFrame:
        """Read the given stores' rows from batches before ``batch_id``.

        Filtering the result on the sort columns enables data skipping.
        """
        self.table.recover()
        store_rows = self.table.read_where("store", store_ids)
        return store_rows.filter(F.col("batch") < batch_id).select(*self.columns)


@dataclass(frozen=True)
class RunningTotals:
    """Running totals per key. Each key records its last batch ID, making updates idempotent."""

    table: ParquetTable
    key: Sequence[str]
    measures: Sequence[str]

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Apply a batch's deltas, reading and rewriting only the affected partitions."""
        self.table.recover()
        delta_exprs = [F.sum(name).alias(name) for name in self.measures]
        deltas = materialize(deltas.groupBy(*self.key).agg(*delta_exprs))
        affected_partitions = self.table.partitions_of(deltas)
        existing_totals = self.table.read_partitions(affected_partitions)
        applied_keys = existing_totals.filter(F.col("batch") >= batch_id).select(
            *self.key
        )
        pending_deltas = join_on(
            deltas, applied_keys, self.key, "left_anti", nulls_equal=True
        )
        total_exprs = [
            zero_if_null(F.sum(name)).cast(self.table.schema[name].dataType).alias(name)
            for name in self.measures
        ]
        combined = existing_totals.unionByName(
            pending_deltas.withColumn("batch", F.lit(batch_id))
        )
        updated_totals = combined.groupBy(*self.key).agg(
            *total_exprs, F.max("batch").alias("batch")
        )
        self.table.rewrite_partitions(affected_partitions, updated_totals)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.key, *self.measures)
