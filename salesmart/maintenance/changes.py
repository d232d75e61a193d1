"""Change detection between incoming lines and the lines already loaded.

The loaded history is scanned, but Bloom filters limit the shuffle to roughly the batch's bills.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import sum_where
from salesmart.operators.dedup import keep_first, keep_latest
from salesmart.operators.fingerprint import (
    DIGEST_SUMS,
    checksum_from_sums,
    compute_digest_sums,
)
from salesmart.operators.joins import join_on
from salesmart.operators.screens import join_with_bloom_filter, split_by_bloom_filter
from salesmart.schema import BILL_KEY, LINE_COLUMNS, LINE_KEY, LINE_VALUE_COLUMNS
from salesmart.sources.lake import PARTITION_KEY, partition_columns


def late_lines(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the first row, in file order, for each incoming line key that is not yet loaded."""
    candidate_keys, _ = split_by_bloom_filter(
        loaded.select(*LINE_KEY), incoming, BILL_KEY
    )
    return join_on(
        keep_first(incoming), candidate_keys, LINE_KEY, "left_anti", nulls_equal=True
    )


def join_loaded_rows(incoming: DataFrame, loaded: DataFrame) -> DataFrame:
    """Add the matching loaded row, or null, as struct ``loaded``. Incoming keys must be unique."""
    candidates, _ = split_by_bloom_filter(loaded, incoming, BILL_KEY)
    existing = candidates.select(*LINE_KEY, F.struct(*loaded.columns).alias("loaded"))
    return join_on(incoming, existing, LINE_KEY, "left", nulls_equal=True)


def deduplicate_and_join_loaded(
    deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame],
    incoming: DataFrame,
    loaded: DataFrame,
) -> DataFrame:
    """Deduplicate incoming rows and join as in :func:`join_loaded_rows`, reusing one shuffle.

    A null-safe join would make Spark shuffle and sort the rows again. To avoid that, both steps
    use a join key whose nulls are replaced with defaults and tracked in flag columns.
    """
    null_flags = {f"_no_{name}": F.isnull(name) for name in LINE_KEY}
    restored_columns = {
        name: F.when(~F.col(f"_no_{name}"), F.col(name)) for name in LINE_KEY
    }
    join_key = [*LINE_KEY, *null_flags]

    def fill_null_keys(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(null_flags)
            .fillna("", list(LINE_KEY))
            .fillna(0, list(LINE_KEY))
        )

    candidates, _ = split_by_bloom_filter(loaded, incoming, BILL_KEY)
    existing = fill_null_keys(
        candidates.select(*LINE_KEY, F.struct(*loaded.columns).alias("loaded"))
    )
    joined = join_on(
        deduplicate(fill_null_keys(incoming), join_key), existing, join_key, "left"
    )
    return joined.withColumns(restored_columns).drop(*null_flags)


def join_line_flags(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Left join ``lines`` to ``flags``, which has one row each for a subset of the line keys."""
    return join_with_bloom_filter(lines, flags, LINE_KEY, "left", BILL_KEY)


def is_new() -> Column:
    return F.col("loaded").isNull()


def differs_from_loaded() -> Column:
    """Check whether any value differs from the loaded row, using null-safe comparison."""
    return F.struct(*LINE_VALUE_COLUMNS) != F.struct(
        *(f"loaded.{name}" for name in LINE_VALUE_COLUMNS)
    )


def get_changed_rows(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each key's latest incoming row, joined to its loaded row, if it is new or changed."""
    latest = deduplicate_and_join_loaded(keep_latest, incoming, loaded)
    return latest.filter(is_new() | differs_from_loaded())


def partition_changes(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Preview how the rows from :func:`get_changed_rows` would change each partition.

    New checksums are computed incrementally from the old digest sums, so loaded lines are hashed
    only once. A line that changes month counts as removed from one partition and added to another.
    """
    same_month = F.trunc("business_date", "month") == F.trunc(
        "loaded.business_date", "month"
    )
    postimage = F.struct(
        F.when(same_month, "changed_to").otherwise("added").alias("part"), *LINE_COLUMNS
    )
    preimage = F.struct(
        F.when(same_month, "changed_from").when(~is_new(), "removed").alias("part"),
        *(f"loaded.{name}" for name in LINE_COLUMNS),
    )
    change_rows = get_changed_rows(loaded, incoming).select(
        F.inline(F.array(postimage, preimage))
    )
    tagged_rows = loaded.select(F.lit("old").alias("part"), *LINE_COLUMNS).union(
        change_rows.dropna(subset="part")
    )
    digest_sums = compute_digest_sums(
        tagged_rows.withColumns(partition_columns()), [*PARTITION_KEY, "part"]
    )

    def sum_measure(measure: str, *change_types: str) -> Column:
        return sum_where(F.col("part").isin(*change_types), F.col(measure))

    def sum_after_changes(measure: str) -> Column:
        preimage_total = sum_measure(measure, "removed", "changed_from")
        return sum_measure(measure, "old", "added", "changed_to") - preimage_total

    rows_old = sum_measure("row_count", "old")
    rows_new = sum_after_changes("row_count")
    checksum_old = checksum_from_sums(
        rows_old, [sum_measure(name, "old") for name in DIGEST_SUMS]
    )
    checksum_new = checksum_from_sums(
        rows_new, [sum_after_changes(name) for name in DIGEST_SUMS]
    )
    return digest_sums.groupBy(*PARTITION_KEY).agg(
        rows_old.alias("rows_old"),
        rows_new.alias("rows_new"),
        sum_measure("row_count", "added").alias("added"),
        sum_measure("row_count", "removed").alias("removed"),
        sum_measure("row_count", "changed_to").alias("changed"),
        F.when(rows_old > 0, checksum_old).alias("checksum_old"),
        F.when(rows_new > 0, checksum_new).alias("checksum_new"),
    )
