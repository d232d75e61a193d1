"""Checksums of sets of lines, independent of row order and file layout.

Each line is hashed with SHA-256, and the digest is rehashed into four integers that are summed over
all lines. Addition is commutative, so each task computes partial sums and no line is sorted or
shuffled. Unlike XOR, it also distinguishes one occurrence of a line from three. The checksum is the
SHA-256 of the row count and the sums. It detects accidental changes and is not designed to resist
crafted collisions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schema import LINE_COLUMNS
from salesmart.workspace import materialize

# Exclude source_file so that the same sales have the same checksum under any file name.
CHECKSUM_COLUMNS = tuple(name for name in LINE_COLUMNS if name != "source_file")

# Each digest is hashed into four 64-bit integers, which are summed as decimals to avoid overflow.
DIGEST_SUMS = ("_digest_0", "_digest_1", "_digest_2", "_digest_3")


def row_to_json(columns: Sequence[str] = CHECKSUM_COLUMNS) -> Column:
    """Serialize a row as unambiguous JSON, with nulls omitted and strings escaped."""
    return F.to_json(
        F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )


def compute_digest_sums(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    columns: Sequence[str] = CHECKSUM_COLUMNS,
) -> DataFrame:
    """Compute ``row_count`` and the ``DIGEST_SUMS`` for each group.

    These are additive, so they can be updated incrementally as rows are added or removed.
    """
    digests = df.select(*group_cols, F.sha2(row_to_json(columns), 256).alias("_digest"))
    sums = [
        F.sum(F.xxhash64(F.lit(seed), "_digest").cast("decimal(28,0)")).alias(name)
        for seed, name in enumerate(DIGEST_SUMS)
    ]
    return digests.groupBy(*group_cols).agg(F.count("*").alias("row_count"), *sums)


def checksum_from_sums(row_count: Column, sums: Sequence[Column]) -> Column:
    """Return the SHA-256 hex digest of a row count and its digest sums."""
    parts = [F.coalesce(part, F.lit(0)).cast("string") for part in (row_count, *sums)]
    return F.sha2(F.concat_ws(":", *parts), 256)


def fingerprint(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    columns: Sequence[str] = CHECKSUM_COLUMNS,
) -> DataFrame:
    """Compute ``row_count`` and ``checksum`` per group, or overall if ``group_cols`` is empty."""
    checksum = checksum_from_sums(
        F.col("row_count"), [F.col(name) for name in DIGEST_SUMS]
    )
    return compute_digest_sums(df, group_cols, columns).select(
        *group_cols, "row_count", checksum.alias("checksum")
    )


def compute_transfer_checksums(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute a ``checksum`` per group, for comparing copies with identical column types.

    This is much cheaper than :func:`fingerprint` because rows are not serialized to text. The
    stored values are hashed to 128 bits, and each of the four 32-bit words is summed.
    """
    # Spark's hash skips nulls, so also hash a bitmask of the null positions.
    null_mask = sum(
        F.isnull(name).cast("long") * (1 << position)
        for position, name in enumerate(columns)
    )
    hash_cols = {
        f"_hash_{seed}": F.xxhash64(F.lit(seed), null_mask, *columns)
        for seed in range(2)
    }
    sums = [
        F.sum(F.shiftright(F.shiftleft(name, shift), 32))
        for name in hash_cols
        for shift in (0, 32)
    ]
    checksum = checksum_from_sums(F.count("*"), sums)
    return (
        df.withColumns(hash_cols).groupBy(*group_cols).agg(checksum.alias("checksum"))
    )


def compare_fingerprints(variants: Mapping[str, DataFrame], baseline: str) -> DataFrame:
    """Fingerprint each named set of lines and flag whether it matches ``baseline``."""
    labelled = [
        fingerprint(df).select(F.lit(name).alias("variant"), "*")
        for name, df in variants.items()
    ]
    fingerprints = materialize(reduce(DataFrame.union, labelled))
    expected = (
        fingerprints.filter(F.col("variant") == baseline).select("checksum").scalar()
    )
    return fingerprints.withColumn(f"same_as_{baseline}", F.col("checksum") == expected)
