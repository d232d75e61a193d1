"""Joins against stored lookup tables that may be too large to broadcast in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import (
    estimate_size_bytes,
    fits_broadcast,
    find_hot_keys,
    join_on,
    join_salted,
    split_by_hot_keys,
)
from salesmart.session import get_shuffle_partitions
from salesmart.workspace import materialize

# Fraction of rows sampled to estimate key frequencies.
SAMPLED_SHARE = 0.05
# Lower bound on a row's estimated broadcast size, however well the files compress.
MIN_BYTES_PER_ROW = 16
# Keys at the same frequency level are hashed into this many buckets, since they may not all fit.
BUCKETS_PER_LEVEL = 64


def join_stored_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner", **options
) -> DataFrame:
    """Join like ``join_lookup``, for a ``lookup`` table that is read directly from files.

    If the table is too large to broadcast, as many of the most frequently used keys as fit are
    broadcast and only the rest are shuffled. Keys are chosen by sampling, which never affects results.
    """
    if fits_broadcast(lookup):
        return join_on(df, F.broadcast(lookup), keys, how, **options)
    spark = df.sparkSession
    broadcast_threshold = spark._jconf.autoBroadcastJoinThreshold()
    lookup_bytes = estimate_size_bytes(lookup)

    def shuffle_join(left: DataFrame, right: DataFrame) -> DataFrame:
        # Use a shuffle hash join to avoid sorting if each lookup partition is within the threshold.
        use_shuffle_hash = lookup_bytes <= broadcast_threshold * get_shuffle_partitions(
            spark
        )
        return join_salted(
            left,
            right,
            keys,
            find_hot_keys(left, keys),
            how,
            use_shuffle_hash,
            **options,
        )

    row_budget = broadcast_threshold // max(
        lookup_bytes // max(lookup.count(), 1), MIN_BYTES_PER_ROW
    )
    broadcast_keys = (
        _select_broadcast_keys(df, lookup, keys, row_budget) if row_budget > 0 else None
    )
    if broadcast_keys is None:
        return shuffle_join(df, lookup)
    hot_df, cold_df = split_by_hot_keys(df, keys, broadcast_keys)
    hot_lookup, cold_lookup = split_by_hot_keys(lookup, keys, broadcast_keys)
    broadcast_joined = join_on(hot_df, F.broadcast(hot_lookup), keys, how, **options)
    return broadcast_joined.union(shuffle_join(cold_df, cold_lookup))


def _select_broadcast_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], row_budget: int
) -> DataFrame | None:
    """Return the key hashes with the most ``df`` rows per lookup row, up to ``row_budget`` lookup rows."""
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    sample_counts = (
        df.select(*keys).sample(SAMPLED_SHARE, seed=0).groupBy(key_hash).count()
    )
    lookup_counts = lookup.groupBy(key_hash).agg(F.count("*").alias("entries"))
    frequency_level = F.round(10 * F.log(F.col("count") / F.col("entries")))
    bucket = F.pmod("_key_hash", F.lit(BUCKETS_PER_LEVEL))
    key_scores = materialize(
        sample_counts.join(lookup_counts, "_key_hash", "left")
        .fillna({"entries": 1})
        .withColumn("demand", frequency_level * BUCKETS_PER_LEVEL + bucket)
    )
    min_score = None
    counts_by_score = key_scores.groupBy("demand").agg(F.sum("entries")).collect()
    for score, row_count in sorted(counts_by_score, reverse=True):
        if row_count > row_budget:
            break
        min_score = score
        row_budget = row_budget - row_count
    return (
        None
        if min_score is None
        else key_scores.filter(F.col("demand") >= min_score).select("_key_hash")
    )
