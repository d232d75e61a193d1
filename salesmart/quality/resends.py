"""Checks on data that stores resend and on how deduplication handles it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import sum_where
from salesmart.functions.file_names import name_order
from salesmart.maintenance.changes import (
    join_loaded_rows,
    differs_from_loaded,
    is_new,
    deduplicate_and_join_loaded,
)
from salesmart.operators.dedup import keep_first
from salesmart.operators.joins import join_lookup, materialize_if_large
from salesmart.operators.screens import split_by_bloom_filter
from salesmart.schema import BILL_KEY, LINE_KEY, LINE_VALUE_COLUMNS
from salesmart.workspace import materialize


def delivery_report(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Report each received file's delay and its counts of already loaded, new and duplicate lines."""
    min_date_aggs = [
        F.min(name).alias(name) for name in ("business_date", "received_at")
    ]
    file_key_counts = (
        incoming.select(
            *LINE_KEY, "source_file", "source_row", "business_date", "received_at"
        )
        .distinct()
        .groupBy(*LINE_KEY, "source_file")
        .agg(F.count("*").alias("lines"), *min_date_aggs)
    )
    first_files = incoming.groupBy(*LINE_KEY).agg(
        F.min_by("source_file", F.struct(*name_order())).alias("first_file")
    )
    key_statuses = join_loaded_rows(first_files, loaded.select(*LINE_KEY)).select(
        *LINE_KEY, "first_file", is_new().alias("is_new")
    )
    is_new_key = F.col("is_new")
    days_late = F.datediff(F.min("received_at").cast("date"), F.min("business_date"))
    return (
        join_lookup(
            file_key_counts,
            materialize_if_large(key_statuses),
            LINE_KEY,
            nulls_equal=True,
        )
        .groupBy("source_file")
        .agg(
            F.min("store_id").alias("store_id"),
            *min_date_aggs,
            days_late.alias("days_late"),
            F.sum("lines").alias("lines"),
            sum_where(~is_new_key, F.col("lines")).alias("already_loaded"),
            F.count_if(
                is_new_key & (F.col("first_file") == F.col("source_file"))
            ).alias("new_lines"),
        )
        .withColumn(
            "repeated_lines",
            F.col("lines") - F.col("already_loaded") - F.col("new_lines"),
        )
    )


def resend_conflicts(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find incoming rows that are dropped as duplicates but differ from the retained row."""
    payload_columns = [*LINE_VALUE_COLUMNS, "source_file"]
    retained_payload = F.when(is_new(), F.struct(*payload_columns)).otherwise(
        F.struct(*(f"loaded.{name}" for name in payload_columns))
    )
    deduplicated = deduplicate_and_join_loaded(
        partial(keep_first, copies="copies"),
        incoming.select(*LINE_KEY, *payload_columns, "source_row"),
        loaded,
    )
    # A line received once can only conflict with a loaded row, so most keys are filtered out early.
    may_conflict = (F.col("copies") > 1) | (~is_new() & differs_from_loaded())
    retained_rows = materialize(
        deduplicated.filter(may_conflict).select(
            *LINE_KEY, retained_payload.alias("kept")
        )
    )
    candidate_rows, _ = split_by_bloom_filter(incoming, retained_rows, LINE_KEY)
    changed_columns = [
        F.when(~F.equal_null(name, f"kept.{name}"), name) for name in LINE_VALUE_COLUMNS
    ]
    return (
        join_lookup(candidate_rows, retained_rows, LINE_KEY, nulls_equal=True)
        .select(
            "source_file",
            "source_row",
            *LINE_KEY,
            F.col("kept.source_file").alias("kept_file"),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .filter(F.col("changed_columns") != "")
        .distinct()
    )


def reused_bill_numbers(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find bill numbers that a store used on multiple days.

    ``lines_lost`` counts the lines that deduplication drops because the line key has no date.
    """
    lines = loaded.select(*LINE_KEY, "business_date").union(
        incoming.select(*LINE_KEY, "business_date")
    )
    reused_bills = (
        lines.dropna(subset="bill_no")
        .groupBy(*BILL_KEY)
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
        .filter(F.col("first_date") < F.col("last_date"))
    )
    # Distinct counts are expensive, so compute them only for the few reused bills.
    dated_line_count = F.count_distinct(F.struct("business_date", "line_no"))
    return (
        join_lookup(lines, materialize_if_large(reused_bills), BILL_KEY)
        .groupBy(*BILL_KEY, "first_date", "last_date")
        .agg(
            F.count_distinct("business_date").alias("days"),
            (dated_line_count - F.count_distinct(F.struct("line_no"))).alias(
                "lines_lost"
            ),
        )
        .select(*BILL_KEY, "days", "first_date", "last_date", "lines_lost")
    )
