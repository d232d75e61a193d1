"""An as-of join that handles skew from keys with very large event histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import (
    find_hot_keys,
    join_lookup,
    prefilter_by_batch_keys,
    split_by_hot_keys,
)
from salesmart.workspace import materialize


def join_latest_before(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match_col: str,
) -> DataFrame:
    """Join each probe row to the latest strictly earlier event with the same key.

    ``match_col`` is added as a struct of the event's timestamp and value columns, or null if no
    event matches. Ties are broken by the value columns in order, descending. Null keys and
    timestamps never match.

    For regular keys, probes and events are sorted together and scanned in a single window pass.
    Hot keys are partitioned by day instead.
    """
    join_cols = [*keys, time_col]
    value_cols = [name for name in events.columns if name not in join_cols]
    events = prefilter_by_batch_keys(events.dropna(subset=join_cols), probes, keys)
    events = events.select(*join_cols, F.struct(time_col, *value_cols).alias(match_col))

    hot_keys = find_hot_keys(events.select(*keys).union(probes.select(*keys)), keys)
    if hot_keys is None:
        return _asof_join_by_key(probes, events, keys, time_col, match_col)
    hot_probes, probes = split_by_hot_keys(probes, keys, hot_keys)
    hot_events, events = split_by_hot_keys(events, keys, hot_keys)
    hot_matches = _asof_join_by_day(hot_probes, hot_events, keys, time_col, match_col)
    return _asof_join_by_key(probes, events, keys, time_col, match_col).union(
        hot_matches
    )


def _last_preceding_match(
    match_col: str, partition_cols: Sequence[str], *order_cols: Column | str
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(match_col, ignorenulls=True).over(preceding_window)


def _asof_join_by_key(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match_col: str,
) -> DataFrame:
    # Probe rows have a null match column, so they sort before events with the same timestamp.
    return (
        probes.unionByName(events, allowMissingColumns=True)
        .withColumn(
            "_found",
            _last_preceding_match(
                match_col, keys, time_col, F.asc_nulls_first(match_col)
            ),
        )
        .filter(F.col(match_col).isNull())
        .select(*probes.columns, F.col("_found").alias(match_col))
    )


def _asof_join_by_day(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match_col: str,
) -> DataFrame:
    """Join using one window over each day's distinct timestamps and one over daily last events."""
    join_cols = [*keys, time_col]
    day_keys = [*keys, "_day"]
    aggregates = [F.max(match_col).alias(match_col), F.max("_asked").alias("_asked")]
    probe_times = probes.select(*join_cols, F.lit(True).alias("_asked")).dropna()
    timeline = materialize(
        events.unionByName(probe_times, allowMissingColumns=True)
        .groupBy(*join_cols)
        .agg(*aggregates)
    )
    timeline = timeline.withColumn("_day", F.col(time_col).cast("date"))
    probe_days = (
        timeline.groupBy(*day_keys)
        .agg(*aggregates)
        .withColumn("_overnight", _last_preceding_match(match_col, keys, "_day"))
        .filter("_asked")
        .select(*day_keys, "_overnight")
    )
    matches = (
        timeline.join(probe_days, day_keys)
        .withColumn(
            match_col,
            F.coalesce(
                _last_preceding_match(match_col, day_keys, time_col), "_overnight"
            ),
        )
        .filter("_asked")
        .select(*join_cols, match_col)
    )
    return join_lookup(probes, materialize(matches), join_cols, "left")
