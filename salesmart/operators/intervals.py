"""Effective-dated tables.

An interval covers a day if ``start <= day < end``. An interval with a null bound covers no days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.calendar import Period
from salesmart.operators.joins import join_lookup
from salesmart.operators.large_lookups import join_stored_lookup
from salesmart.workspace import materialize

# Keys with more intervals than this are bucketed by date, so rows are only compared with nearby intervals.
LONG_HISTORY_THRESHOLD = 256
DAYS_PER_BUCKET = 16


class IntervalBounds(NamedTuple):
    """The names of the start and end date columns of an effective-dated table."""

    start: str
    end: str

    def cover(self, day: Column | date) -> Column:
        return (F.col(self.start) <= day) & (F.col(self.end) > day)

    def overlap(self, period: Period) -> Column:
        return (F.col(self.start) < period.end) & (F.col(self.end) > period.start)

    def are_valid(self) -> Column:
        """Return whether the interval is non-empty, or null if either bound is null."""
        return F.col(self.start) < F.col(self.end)


VERSION_BOUNDS = IntervalBounds("valid_from", "valid_to")
REVISION_BOUNDS = IntervalBounds("effective_from", "effective_to")
SPAN_BOUNDS = IntervalBounds("from_date", "to_date")


def join_point_in_time(
    df: DataFrame,
    history: DataFrame,
    key: str,
    bounds: IntervalBounds = SPAN_BOUNDS,
    how: str = "inner",
    day: str = "business_date",
) -> DataFrame:
    """Join each row to every ``history`` row with the same key whose interval covers ``day``.

    This is an equi-join on the key with the date range as a residual condition. Gaps produce no
    match and overlaps produce multiple matches. The bound columns are dropped from the result.
    """
    history, join_keys = materialize(history), [key]
    long_history_keys = (
        history.groupBy(key)
        .count()
        .filter(F.col("count") > LONG_HISTORY_THRESHOLD)
        .select(key)
    )
    if not long_history_keys.isEmpty():
        df, history = _assign_date_buckets(
            df, history, materialize(long_history_keys), bounds, day
        )
        join_keys.append("_slot")
    joined = join_stored_lookup(
        df, history, join_keys, how, where=bounds.cover(F.col(day))
    )
    return joined.drop(*bounds, "_slot")


def _assign_date_buckets(
    df: DataFrame,
    history: DataFrame,
    long_history_keys: DataFrame,
    bounds: IntervalBounds,
    day: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_slot`` to both sides: a date bucket for ``long_history_keys``, otherwise a constant."""

    def to_bucket(date_col: Column) -> Column:
        return F.floor(F.unix_date(date_col) / DAYS_PER_BUCKET)

    def add_bucket(side: DataFrame, bucket: Column) -> DataFrame:
        flagged = join_lookup(
            side,
            long_history_keys.withColumn("_long", F.lit(True)),
            long_history_keys.columns,
            "left",
        )
        return flagged.select(*side.columns, bucket.alias("_slot"))

    # Clip intervals to the input's date range; open-ended ones would create thousands of buckets.
    min_bucket, max_bucket = df.agg(
        F.min(to_bucket(F.col(day))), F.max(to_bucket(F.col(day)))
    ).first()
    first_bucket = F.greatest(to_bucket(F.col(bounds.start)), F.lit(min_bucket or 0))
    last_bucket = F.least(to_bucket(F.date_sub(bounds.end, 1)), F.lit(max_bucket or 0))
    interval_buckets = F.when(F.isnull("_long"), F.array(F.lit(0))).when(
        first_bucket <= last_bucket, F.sequence(first_bucket, last_bucket)
    )
    row_bucket = F.when(F.isnull("_long"), 0).otherwise(to_bucket(F.col(day)))
    return add_bucket(df, row_bucket), materialize(
        add_bucket(history, F.explode(interval_buckets))
    )


def compute_coverage(
    history: DataFrame,
    keys: Sequence[str],
    bounds: IntervalBounds,
    value_cols: Sequence[str] = (),
    count: Sequence[str] = (),
) -> DataFrame:
    """Split each key's timeline into spans over which the set of active intervals is constant.

    Returns the keys, ``from_date``, ``to_date`` and ``depth``, the number of active intervals.
    Each numeric column in ``value_cols`` holds the interval's value where ``depth`` is 1, else null.
    Each column in ``count`` holds the number of active intervals in which it is not null.

    No self-join is needed. Interval starts and ends are aggregated per day first, so a key's window
    partition has one row per distinct date regardless of how many intervals the key has.
    """
    boundary_events = F.array(
        F.struct(F.col(bounds.start).alias("_day"), F.lit(1).alias("_step")),
        F.struct(F.col(bounds.end).alias("_day"), F.lit(-1).alias("_step")),
    )
    step = F.col("_step")
    deltas = {"depth": step}
    for name in value_cols:
        decimal_type = DecimalType(
            24, getattr(history.schema[name].dataType, "scale", 0)
        )
        deltas[f"_sum_{name}"] = step * F.col(name).cast(decimal_type)
        deltas[f"_known_{name}"] = F.when(F.col(name).isNotNull(), step)
    for name in count:
        deltas[name] = F.when(F.col(name).isNotNull(), step).otherwise(0)

    key_window = Window.partitionBy(*keys).orderBy("_day")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = (
        history.filter(bounds.are_valid())
        .select(*keys, *value_cols, *count, F.inline(boundary_events))
        .groupBy(*keys, "_day")
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
        .select(
            *keys,
            F.col("_day").alias(SPAN_BOUNDS.start),
            F.lead("_day").over(key_window).alias(SPAN_BOUNDS.end),
            *(F.sum(name).over(cumulative_window).alias(name) for name in deltas),
        )
        .filter(F.col(SPAN_BOUNDS.end).isNotNull())
    )
    # When exactly one interval is active, a column's running sum equals that interval's value.
    unambiguous_values = [
        F.when(
            (F.col("depth") == 1) & (F.col(f"_known_{name}") == 1),
            F.col(f"_sum_{name}"),
        )
        .cast(history.schema[name].dataType)
        .alias(name)
        for name in value_cols
    ]
    return spans.select(*keys, *SPAN_BOUNDS, "depth", *unambiguous_values, *count)


def merge_spans(spans: DataFrame, keys: Sequence[str], state: Column) -> DataFrame:
    """Merge consecutive spans from :func:`compute_coverage` that have the same ``state``."""
    key_window = Window.partitionBy(*keys).orderBy(SPAN_BOUNDS.start)
    is_run_start = ~F.col("state").eqNullSafe(F.lag("state").over(key_window))
    return (
        spans.withColumn("state", state)
        .withColumns(
            {
                "_opens_run": is_run_start,
                "_last_end": F.max(SPAN_BOUNDS.end).over(Window.partitionBy(*keys)),
            }
        )
        .filter("_opens_run")
        .select(
            *keys,
            "state",
            SPAN_BOUNDS.start,
            F.coalesce(F.lead(SPAN_BOUNDS.start).over(key_window), "_last_end").alias(
                SPAN_BOUNDS.end
            ),
        )
    )
