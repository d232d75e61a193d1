"""Jobs that update the lake. Each is idempotent and safe to rerun after an interruption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.maintenance.changes import get_changed_rows, is_new, late_lines
from salesmart.operators.dedup import keep_first
from salesmart.schema import LINE_KEY, UNITS
from salesmart.sources.lake import PARTITION_KEY, Lake, Partition
from salesmart.workspace import materialize, scratch_scope

INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"


def reload_lake(lake: Lake, incoming: DataFrame) -> None:
    """Overwrite the lake with the deduplicated ``incoming`` rows, materializing them first."""
    with scratch_scope(lake.spark):
        lake.replace(materialize(keep_first(incoming)))


def merge_late_lines(lake: Lake, incoming: DataFrame) -> DataFrame:
    """Append lines with keys missing from the lake as new files, ignoring resent lines.

    Returns the lines inserted by this call.
    """
    lake.recover()
    new_lines = materialize(late_lines(lake.lines_near(incoming), incoming))
    lake.append(new_lines)
    return new_lines


def upsert_corrected_lines(lake: Lake, incoming: DataFrame) -> DataFrame:
    """Upsert the latest version of each incoming line, rewriting only changed partitions.

    Returns the line keys changed by this call, with an ``action`` of inserted or updated.
    """
    lake.recover()
    changes = apply_changes(lake, get_changed_rows(lake.lines_near(incoming), incoming))
    return changes.select(
        *LINE_KEY, F.when(is_new(), INSERTED).otherwise(UPDATED).alias("action")
    )


def apply_changes(lake: Lake, changes: DataFrame) -> DataFrame:
    """Upsert each line, replacing its ``loaded`` row if any. Return the materialized changes."""
    changes = materialize(changes)
    updates = changes.filter(~is_new())
    lake.upsert(updates.select("loaded.*"), updates, changes.filter(is_new()))
    return changes


def compact_lake(lake: Lake) -> list[Partition]:
    """Compact and return the partitions with more files than their row count requires."""
    lake.recover()
    target_file_count = F.ceil(F.col("row_count") / lake.table.rows_per_file)
    stats = lake.file_counts().join(lake.row_counts(), list(PARTITION_KEY))
    fragmented = stats.filter(F.col("data_files") > target_file_count).select(
        *PARTITION_KEY
    )
    partitions = [Partition(*row) for row in fragmented.collect()]
    lake.rewrite(partitions)
    return partitions


def compact_and_report(lake: Lake, *measures: Column) -> DataFrame:
    """Compact the lake and return per-partition control totals and before/after file counts.

    ``measures`` are additional aggregates to compute for each partition.
    """

    def get_file_counts(alias: str) -> DataFrame:
        return lake.file_counts().select(
            *PARTITION_KEY, F.col("data_files").alias(alias)
        )

    lake.recover()
    files_before = materialize(get_file_counts("files_before"))
    compact_lake(lake)
    key_cols = list(PARTITION_KEY)
    totals = [
        F.count("*").alias("row_count"),
        F.sum("qty").cast(UNITS).alias("qty_total"),
    ]
    stats = lake.read().groupBy(*key_cols).agg(*totals, *measures)
    return stats.join(files_before, key_cols).join(
        get_file_counts("files_after"), key_cols
    )
