"""Deduplicate original and resent lines to one row per line key.

Deduplication uses an aggregation rather than a window, so duplicates are combined map-side. Each
task shuffles one row per key, however many times that line was resent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.file_names import name_order
from salesmart.schema import LINE_KEY


def file_order(prefix: str = "") -> list[Column]:
    """Return sort keys for file name, then row position. ``prefix`` qualifies struct fields."""
    return [*name_order(f"{prefix}source_file"), F.col(f"{prefix}source_row")]


def arrival_order(prefix: str = "") -> list[Column]:
    """Return sort keys for file arrival time, then file order."""
    return [F.col(f"{prefix}received_at"), *file_order(prefix)]


def keep_first(
    lines: DataFrame, key: Sequence[str] = LINE_KEY, copies: str | None = None
) -> DataFrame:
    """Keep the first row per key in file order, so originals take precedence over resends.

    Values are not compared. If given, ``copies`` names an added column with the key's row count.
    """
    return _deduplicate_by_key(lines, key, F.min_by, file_order(), copies)


def keep_latest(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Keep the last row per key in arrival order, so corrections supersede originals."""
    return _deduplicate_by_key(lines, key, F.max_by, arrival_order())


def count_duplicates(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return one row of deduplication counts: ``rows_before``, ``duplicates``, ``rows_after``."""
    rows_before = F.coalesce(F.sum("count"), F.lit(0))
    return (
        lines.groupBy(*key)
        .count()
        .agg(
            rows_before.alias("rows_before"),
            (rows_before - F.count("*")).alias("duplicates"),
            F.count("*").alias("rows_after"),
        )
    )


def build_key_pruning_filters(batch: DataFrame) -> tuple[list[str], Column]:
    """Return the store IDs in ``batch`` and a predicate covering all of its bill numbers.

    The key has no date, so all months must be scanned. These filters let the scan prune other
    stores and, where bill numbers are sequential, skip the files and row groups of other bills.
    """
    store_ids, min_bill_no, max_bill_no, has_null_bill_no = batch.agg(
        F.collect_set("store_id"),
        F.min("bill_no"),
        F.max("bill_no"),
        F.max(F.isnull("bill_no")),
    ).first()
    in_range = F.col("bill_no").between(min_bill_no, max_bill_no)
    return store_ids, in_range | F.isnull("bill_no") if has_null_bill_no else in_range


def build_duplicate_candidate_filter(batch: DataFrame) -> Column:
    """Return a predicate matching a superset of the stored lines whose key is in ``batch``."""
    store_ids, bill_filter = build_key_pruning_filters(batch)
    return F.col("store_id").isin(store_ids) & bill_filter


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_cols: Sequence[Column],
    copies: str | None = None,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    deduplicated = df.groupBy(*key).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_cols)).alias("_kept"),
        F.count("*").alias("_copies"),
    )
    output_cols = [name if name in key else f"_kept.{name}" for name in df.columns]
    return deduplicated.select(
        *output_cols, *([F.col("_copies").alias(copies)] if copies else [])
    )
