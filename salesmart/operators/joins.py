"""Join helpers that check size before broadcasting and salt hot keys in shuffle joins."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schema import LONG, build_schema
from salesmart.session import create_local_dataframe, get_shuffle_partitions
from salesmart.workspace import materialize

# Keys with fewer rows than this are not worth salting.
HOT_KEY_ROWS_SETTING = "spark.salesmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Expected number of sampled rows for a key at the hot key threshold.
SAMPLED_ROWS_PER_HOT_KEY = 200
SALT_BUCKETS_PER_PARTITION = 4
BYTES_PER_KEY_HASH = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size, scaled to the selected columns."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes ``table`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it looks too large to broadcast, as Spark overestimates after joins."""
    return df if fits_broadcast(df) else materialize(df)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the left key columns. ``where`` is an extra join condition."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    equals = F.equal_null if nulls_equal else operator.eq
    conditions = [
        equals(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt bucket count of each hot key, or None if there are no hot keys.

    A hot key has more than a quarter of the rows of an average partition, so there are at most four
    per shuffle partition. Sampling affects only partitioning, never the results.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample = df.select(*keys).sample(fraction, seed=0)
    key_counts = sample.groupBy(F.xxhash64(*keys).alias("_key_hash")).count()
    rows_per_bucket = key_counts.agg(F.sum("count")).scalar() / (
        get_shuffle_partitions(spark) * SALT_BUCKETS_PER_PARTITION
    )
    num_buckets = F.ceil(
        F.col("count") / F.greatest(rows_per_bucket, F.lit(min_rows * fraction))
    )
    hot_keys = (
        key_counts.select("_key_hash", num_buckets.alias("_slices"))
        .filter("_slices > 1")
        .collect()
    )
    return (
        create_local_dataframe(
            spark, hot_keys, build_schema(_key_hash=LONG, _slices=LONG)
        )
        if hot_keys
        else None
    )


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``hot_keys`` (see :func:`find_hot_keys`) and the rest."""
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    hot_keys = F.broadcast(hot_keys)
    return df.join(hot_keys, is_hot, "left_semi"), df.join(
        hot_keys, is_hot, "left_anti"
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
    use_shuffle_hash: bool = False,
    **options,
) -> DataFrame:
    """Join like :func:`join_on`, distributing each hot key's rows across its salt buckets.

    With ``use_shuffle_hash``, each task holds its partition of ``lookup`` in memory to avoid a sort.
    """

    def join_with_hint(
        left: DataFrame, right: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        return join_on(
            left,
            right.hint("shuffle_hash") if use_shuffle_hash else right,
            on,
            how,
            **options,
        )

    if hot_keys is None:
        return join_with_hint(df, lookup, keys)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        flagged = side.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_key_hash"), "left"
        )
        return flagged.select(*side.columns, salt.alias("_salt"))

    num_buckets = F.coalesce("_slices", F.lit(1))
    # The salt is stable across task retries, and duplicate rows get one salt per input partition.
    salted_df = add_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_buckets)
    )
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_with_hint(salted_df, replicated_lookup, [*keys, "_salt"]).drop("_salt")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner", **options
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table that has few rows per key.

    The lookup is broadcast if it fits; otherwise both sides are shuffled and hot keys are salted.
    The keys must have the same types on both sides. ``how`` is inner or one of the left joins.
    """
    if fits_broadcast(lookup):
        return join_on(df, F.broadcast(lookup), keys, how, **options)
    return join_salted(df, lookup, keys, find_hot_keys(df, keys), how, **options)


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``history``, keeping at least every row whose key is in ``batch`` (null-safe).

    Use this before joining the two; their keys must have the same types. For a small batch, its
    distinct key hashes filter the history during the scan, so few non-matching rows are shuffled.
    For a large batch, the history is returned unchanged.
    """
    batch_keys = batch.select(*keys)
    if not fits_broadcast(batch_keys):
        return history
    # Repetitive keys compress well, so file size can be misleading. Check the key count too.
    max_hashes = (
        batch.sparkSession._jconf.autoBroadcastJoinThreshold() // BYTES_PER_KEY_HASH
    )
    key_hashes = batch_keys.select(F.xxhash64(*keys).alias("_key_hash")).distinct()
    if key_hashes.count() > max_hashes:
        return history
    return history.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_key_hash"), "left_semi"
    )


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history`` (null-safe)."""
    existing_keys = prefilter_by_batch_keys(history.select(*keys), batch, keys)
    return join_on(batch, existing_keys, keys, "left_anti", nulls_equal=True)
