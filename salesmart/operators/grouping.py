"""High-cardinality aggregation that limits the number of groups each task holds in memory."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from salesmart.operators.joins import find_hot_keys, split_by_hot_keys
from salesmart.session import small_input_splits

ROWS_PER_TASK_SETTING = "spark.salesmart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
STORED_BYTES_PER_LINE = 16


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def task_sized_splits(
    spark: SparkSession, bytes_per_row: int = STORED_BYTES_PER_LINE
) -> AbstractContextManager[None]:
    """Limit the input split size for shuffle map tasks, which buffer a split's entire output."""
    return small_input_splits(spark, get_rows_per_task(spark) * bytes_per_row)


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)``, scaling the task count to the row count.

    By default, Spark runs a map-side partial aggregation with an entry for every group a task sees.
    This function repartitions by key first, except for hot keys, which are still combined map-side.

    ``sized_by`` has roughly the same keys as ``df``. Pass it if it is cheaper to count.
    """
    spark = df.sparkSession
    sized_by = df if sized_by is None else sized_by
    num_tasks = math.ceil(sized_by.count() / get_rows_per_task(spark))

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*keys).agg(*aggregates)

    def repartition_and_aggregate(subset: DataFrame) -> DataFrame:
        return aggregate(
            subset.repartition(
                max(num_tasks, spark.sparkContext.defaultParallelism), *keys
            )
        )

    if num_tasks <= 1:
        return aggregate(df)
    hot_keys = find_hot_keys(sized_by, keys)
    if hot_keys is None:
        return repartition_and_aggregate(df)
    hot_rows, regular_rows = split_by_hot_keys(df, keys, hot_keys)
    return repartition_and_aggregate(regular_rows).union(aggregate(hot_rows))
