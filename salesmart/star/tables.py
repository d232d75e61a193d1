"""Build, refresh and read the star schema."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import Period, date_key, month_key
from salesmart.maintenance.changes import late_lines
from salesmart.operators.intervals import join_point_in_time
from salesmart.pricing.lookups import build_version_spans
from salesmart.quality.masters import find_overlaps_in_spans
from salesmart.schema import LINE_COLUMNS, select_line_schema
from salesmart.session import (
    create_local_dataframe,
    run_concurrently,
    small_input_splits,
)
from salesmart.sources.masters import MasterDataSource
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import materialize

log = logging.getLogger(__name__)

FACT_SALES = "fact_sales"
DIM_DATE = "dim_date"
DIM_PRODUCT = "dim_product"

# Dimensions copied directly from a master table, mapped to their source table.
DIMENSION_SOURCES = {
    "dim_store": "stores",
    DIM_PRODUCT: "products",
    "dim_category": "product_categories",
}
DIMENSION_KEYS = {
    "dim_store": "store_id",
    DIM_PRODUCT: "product_sk",
    "dim_category": "category_id",
    DIM_DATE: "date_key",
}
STAR_TABLES = (*DIMENSION_KEYS, FACT_SALES)


class StarSchemaError(RuntimeError):
    """Raised when the star schema tables fail an integrity check."""


@dataclass(frozen=True)
class StarSchemaBuildResult:
    """Per-table ``row_counts`` and the version ``overlaps`` that left facts with no product key."""

    row_counts: DataFrame
    overlaps: DataFrame


def fact_rows(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one fact row per line, with its date and product keys.

    ``product_sk`` is null unless exactly one product version matches the line.
    """
    return _add_dimension_keys(lines, build_version_spans(products, ["product_sk"]))


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per day from the earliest business date to the latest."""
    date_range = facts.agg(
        F.sequence(F.min("business_date"), F.max("business_date")).alias("days")
    )
    calendar_date = F.col("calendar_date")
    return date_range.select(F.explode("days").alias("calendar_date")).select(
        date_key(calendar_date).alias("date_key"),
        calendar_date,
        F.year(calendar_date).alias("year"),
        F.quarter(calendar_date).alias("quarter"),
        F.month(calendar_date).alias("month"),
        F.dayofmonth(calendar_date).alias("day"),
    )


def save_fact_table(
    warehouse: Warehouse, lines: DataFrame, products: DataFrame
) -> None:
    """Overwrite the fact table, partitioned by month."""
    _write_fact_table(warehouse, fact_rows(lines, products))


def save_calendar(warehouse: Warehouse, lines: DataFrame) -> int:
    """Overwrite the date dimension and return the count of ``lines``, computed in the same scan."""
    business_date = F.col("business_date")
    *date_bounds, line_count = lines.agg(
        F.min(business_date), F.max(business_date), F.count("*")
    ).first()
    boundary_dates = create_local_dataframe(
        warehouse.spark, zip(date_bounds), select_line_schema("business_date")
    )
    warehouse.save(DIM_DATE, build_date_dimension(boundary_dates))
    return line_count


def save_facts(warehouse: Warehouse, lines: DataFrame, products: DataFrame) -> None:
    """Overwrite the fact table and the date dimension."""
    save_table = partial(save_fact_table, warehouse, lines, products)
    run_concurrently(
        warehouse.spark, [partial(save_calendar, warehouse, lines), save_table]
    )


def build_star_schema(
    warehouse: Warehouse, lines: DataFrame, masters: MasterDataSource
) -> StarSchemaBuildResult:
    """Overwrite and validate all five tables. Each master table is read once."""
    copy_tasks = {
        name: partial(warehouse.save, name, masters.table(source))
        for name, source in DIMENSION_SOURCES.items()
    }
    copy_products = copy_tasks.pop(DIM_PRODUCT)

    def build_product_spans() -> DataFrame:
        return materialize(build_version_spans(copy_products(), ["product_sk"]))

    product_spans, *_ = run_concurrently(
        warehouse.spark, [build_product_spans, *copy_tasks.values()]
    )
    overlaps = find_overlaps_in_spans(product_spans)
    line_count, overlap_count, _ = run_concurrently(
        warehouse.spark,
        [
            partial(save_calendar, warehouse, lines),
            overlaps.count,
            lambda: _write_fact_table(
                warehouse, _add_dimension_keys(lines, product_spans)
            ),
        ],
    )
    checks = [
        partial(_check_dimension_keys, warehouse),
        partial(_check_fact_grain, warehouse, line_count),
    ]
    run_concurrently(warehouse.spark, checks)
    if overlap_count:
        log.warning(
            "product versions overlap in %d spans; facts there have no product_sk",
            overlap_count,
        )
    return StarSchemaBuildResult(warehouse.row_counts(STAR_TABLES), overlaps)


def refresh_facts(
    warehouse: Warehouse, incoming: DataFrame, products: DataFrame
) -> DataFrame:
    """Append incoming lines whose keys are not in the fact table, and return the new facts.

    The date dimension is extended first, so no fact ever references a missing date. It depends
    only on the facts and the batch, so an interrupted refresh is safe to rerun.
    """
    existing_facts = warehouse.files(FACT_SALES).read()
    new_lines = materialize(late_lines(existing_facts, incoming).select(*LINE_COLUMNS))
    new_facts = materialize(fact_rows(new_lines, products))
    dates = existing_facts.select("business_date").union(
        new_facts.select("business_date")
    )
    warehouse.save(DIM_DATE, build_date_dimension(dates))
    warehouse.append(FACT_SALES, new_facts)
    return new_facts


def read_facts_for_periods(
    warehouse: Warehouse, periods: Iterable[Period]
) -> DataFrame:
    """Read the facts for the given periods, pruning the partitions of other months."""
    predicates = [
        period.touches(F.col("month_key")) & period.contains() for period in periods
    ]
    return warehouse.table(FACT_SALES).filter(reduce(operator.or_, predicates))


def read_facts_with_calendar(warehouse: Warehouse) -> DataFrame:
    """Read the facts with their keys and the date dimension's year, quarter, month and day."""
    return (
        warehouse.table(FACT_SALES)
        .join(warehouse.table(DIM_DATE), "date_key")
        .select(
            *LINE_COLUMNS, "date_key", "product_sk", "year", "quarter", "month", "day"
        )
    )


def _add_dimension_keys(lines: DataFrame, product_spans: DataFrame) -> DataFrame:
    unambiguous_spans = product_spans.filter("depth = 1").drop("depth")
    return join_point_in_time(
        lines.select(*LINE_COLUMNS), unambiguous_spans, "product_code", how="left"
    ).select(
        *LINE_COLUMNS,
        date_key().alias("date_key"),
        "product_sk",
        month_key().alias("month_key"),
    )


def _write_fact_table(warehouse: Warehouse, facts: DataFrame) -> None:
    with small_input_splits(warehouse.spark):
        warehouse.save(FACT_SALES, facts, ["month_key"], ["date_key"])


def _check_dimension_keys(warehouse: Warehouse) -> None:
    keys = [
        warehouse.table(name).select(
            F.lit(name).alias("table"), F.col(key).cast("string").alias("key")
        )
        for name, key in DIMENSION_KEYS.items()
    ]
    duplicate = (
        reduce(DataFrame.union, keys)
        .groupBy("table", "key")
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate:
        raise StarSchemaError(
            f"{duplicate.table} has the key {duplicate.key} more than once"
        )


def _check_fact_grain(warehouse: Warehouse, expected: int) -> None:
    fact_count = warehouse.table(FACT_SALES).count()
    if fact_count != expected:
        raise StarSchemaError(
            f"{FACT_SALES} has {fact_count} rows for {expected} lines"
        )
