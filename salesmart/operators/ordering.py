"""Global row numbers and running totals, without moving all rows into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import create_local_dataframe
from salesmart.workspace import checkpoint

MAX_DECIMAL_DIGITS = 38


def nulls_last(*columns: str) -> list[Column]:
    """Return the sort order used in reports: ascending, with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_by``, as ``output_col``.

    ``running_totals`` maps additional output columns to the columns they sum. Without any, the
    result stays range-partitioned and sorted by ``order_by``, ready to be written.

    Rows are range-partitioned and sorted, then each partition is offset by the totals of the
    preceding ones. Only these totals, one row per shuffle partition, are collected to the driver.
    """
    total_cols = dict(running_totals or {})
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}
        )
    )
    partition_totals = partitioned.groupBy("_range").agg(
        F.min("_seq").alias("_first_seq"),
        F.count("*").alias("_rows_before"),
        *(
            F.sum(source).alias(f"_before_{name}")
            for name, source in total_cols.items()
        ),
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy("_seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(
        F.broadcast(_compute_range_offsets(partition_totals)), "_range"
    ).select(
        *df.columns,
        (F.col("_rows_before") + F.col("_seq") - F.col("_first_seq") + 1).alias(
            output_col
        ),
        *(
            (F.col(f"_before_{name}") + F.sum(source).over(cumulative_window)).alias(
                name
            )
            for name, source in total_cols.items()
        ),
    )


def _compute_range_offsets(partition_totals: DataFrame) -> DataFrame:
    """Replace each partition's totals with the sums over all preceding partitions."""
    offset_rows = []
    offsets = [0] * (len(partition_totals.columns) - 2)
    with localcontext(prec=MAX_DECIMAL_DIGITS):
        for partition_id, first_seq, *totals in sorted(partition_totals.collect()):
            offset_rows.append((partition_id, first_seq, *offsets))
            offsets = [offset + (total or 0) for offset, total in zip(offsets, totals)]
    return create_local_dataframe(
        partition_totals.sparkSession, offset_rows, partition_totals.schema
    )
