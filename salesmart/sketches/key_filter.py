"""A Bloom filter of the lake's line keys, stored as a table so that it scales to any size.

This is a split-block Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to one row of
eight words and sets one bit per word. It is built with an aggregation and probed with a join, so it
never has to fit in one process. At 12 bits per key, the false positive rate is about 0.5%.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schema import LINE_KEY

BITS_PER_KEY = 12
WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
WORD_BITS = 64


def build_key_filter(lines: DataFrame, bits_per_key: int = BITS_PER_KEY) -> DataFrame:
    """Build the Bloom filter table: ``block`` (index), ``blocks`` (count) and the word columns."""
    num_blocks = max(
        1, math.ceil(lines.count() * bits_per_key / (len(WORD_COLUMNS) * WORD_BITS))
    )
    return (
        _hash_line_keys(lines, num_blocks)
        .groupBy("block")
        .agg(
            *(
                F.bit_or(_bit_mask(index)).alias(word)
                for index, word in enumerate(WORD_COLUMNS)
            )
        )
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_key_filter(lines: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Return each distinct line key with a ``maybe_loaded`` flag, which has no false negatives."""
    first_row = key_filter.select("blocks").first()
    bit_checks = [
        F.col(word).bitwiseAND(_bit_mask(index)) != 0
        for index, word in enumerate(WORD_COLUMNS)
    ]
    return (
        _hash_line_keys(
            lines.select(*LINE_KEY).distinct(), first_row.blocks if first_row else 1
        )
        .join(key_filter, "block", "left")
        .select(*LINE_KEY, F.least(*bit_checks).eqNullSafe(True).alias("maybe_loaded"))
    )


def _hash_line_keys(lines: DataFrame, num_blocks: int) -> DataFrame:
    return lines.select(
        *LINE_KEY,
        F.pmod(F.xxhash64(*LINE_KEY), F.lit(num_blocks)).alias("block"),
        F.xxhash64(F.lit("bits"), *LINE_KEY).alias("bits"),
    )


def _bit_mask(word_index: int) -> Column:
    bit_position = F.shiftrightunsigned("bits", 8 * word_index).bitwiseAND(
        WORD_BITS - 1
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position.cast("int"))
