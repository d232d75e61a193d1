"""Row counts, storage statistics and checksum comparisons for lake partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import zero_if_null, sum_where
from salesmart.operators.fingerprint import fingerprint
from salesmart.sources.lake import PARTITION_KEY, Lake, Partition


def check_row_counts(lake: Lake, target: Partition) -> DataFrame:
    """Count the partitions and rows in the whole lake and in a separate read of ``target``."""

    def count_partitions_and_rows(scope: str, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*PARTITION_KEY)
            .count()
            .select(
                F.lit(scope).alias("scope"),
                F.count("*").alias("partitions"),
                zero_if_null(F.sum("count")).alias("row_count"),
            )
        )

    return count_partitions_and_rows("lake", lake.read()).union(
        count_partitions_and_rows(str(target), lake.read_partition(target))
    )


def compute_pruning_savings(lake: Lake, target: Partition) -> DataFrame:
    """Return one row comparing the files and bytes scanned for ``target`` with a full scan."""
    is_target = target.matches()
    num_files = F.col("data_files")
    num_bytes = F.col("data_bytes")
    return lake.file_counts().agg(
        F.count("*").alias("total_partitions"),
        F.count_if(is_target).alias("relevant_partitions"),
        zero_if_null(F.sum(num_files)).alias("total_files"),
        zero_if_null(F.sum(num_bytes)).alias("total_bytes"),
        sum_where(is_target, num_files).alias("relevant_files"),
        sum_where(is_target, num_bytes).alias("relevant_bytes"),
        sum_where(~is_target, num_bytes).alias("bytes_avoided"),
    )


def compute_partition_stats(lake: Lake) -> DataFrame:
    """Summarize rows, dates, sources, files and bytes by partition to spot skew and small files."""
    row_stats = (
        lake.read()
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            F.count_distinct("source_file").alias("source_files"),
        )
    )
    return row_stats.join(lake.file_counts(), list(PARTITION_KEY))


def find_mismatched_partitions(old_lake: Lake, new_lake: Lake) -> DataFrame:
    """Return the partitions that differ between two lakes, with both row counts and checksums."""

    def compute_fingerprints(lake: Lake, suffix: str) -> DataFrame:
        return fingerprint(lake.read(), PARTITION_KEY).toDF(
            *PARTITION_KEY, f"rows_{suffix}", f"checksum_{suffix}"
        )

    joined = compute_fingerprints(old_lake, "old").join(
        compute_fingerprints(new_lake, "new"), list(PARTITION_KEY), "full"
    )
    return joined.filter(~F.equal_null("checksum_old", "checksum_new")).fillna(0)
