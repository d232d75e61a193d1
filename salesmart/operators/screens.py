"""Bloom filter joins of a large history to a batch of any size, shuffling only candidate rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_on
from salesmart.schema import INT, LONG

WORD_BYTES = 8
WORD_BITS = 64
BITS_SET_PER_KEY = 4


def split_by_bloom_filter(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``history`` into rows that may match ``batch`` on ``keys`` and rows that cannot.

    Matching is null-safe. The Bloom filter is sized to the broadcast threshold and applied during
    the scan. A larger batch causes more false positives, but there are never false negatives.
    """
    num_words = history.sparkSession._jconf.autoBroadcastJoinThreshold() // WORD_BYTES
    if num_words <= 0:
        return history, history.limit(0)
    key_cols = [F.col(name).cast(history.schema[name].dataType) for name in keys]
    word_index = F.pmod(F.xxhash64(*key_cols), F.lit(num_words))
    mask = _bits(F.xxhash64(F.lit("bits"), *key_cols))
    bloom_filter = F.broadcast(
        batch.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return history.join(bloom_filter, might_match, "left_semi"), history.join(
        bloom_filter, might_match, "left_anti"
    )


def join_with_bloom_filter(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    how: str,
    filter_keys: Sequence[str] = (),
) -> DataFrame:
    """Run a null-safe ``left`` or ``left_anti`` join, prefiltered by :func:`split_by_bloom_filter`.

    Rows that cannot match bypass the join. ``filter_keys`` may name a subset of ``keys`` whose rows
    arrive together, which reduces filter saturation.
    """
    candidates, unmatched = split_by_bloom_filter(history, batch, filter_keys or keys)
    joined = join_on(candidates, batch, keys, how, nulls_equal=True)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _bits(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftright(key_hash, 8 * index).bitwiseAND(WORD_BITS - 1).cast(INT)
        for index in range(BITS_SET_PER_KEY)
    )
    one = F.lit(1).cast(LONG)
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
