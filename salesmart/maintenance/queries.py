"""Maintenance jobs that run against a lake restored from a snapshot directory."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import Period
from salesmart.maintenance import changes, footprint, updates, versions
from salesmart.maintenance.export import export_period
from salesmart.maintenance.releases import PublishedLake
from salesmart.maintenance.withdrawals import withdraw_files
from salesmart.operators.dedup import count_duplicates, keep_first
from salesmart.schema import LINE_KEY, NUMBERED_LINE_SCHEMA, UNITS
from salesmart.sources.lake import PARTITION_KEY, Partition
from salesmart.sources.object_store import ObjectStore
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import materialize, create_scratch_folder

DEFAULT_PARTITION = Partition(2024, 10, "S01")
DEFAULT_PERIOD = Period.month(2024, 10)
DEFAULT_WITHDRAWN = Period(date(2025, 1, 8), date(2025, 1, 15))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming lines, keeping the first in file order and counting those removed."""
    incoming = Snapshot(spark, data_dir).table("incoming_lines")
    deduplicated = keep_first(
        incoming.select(*NUMBERED_LINE_SCHEMA.names), copies="copies"
    )
    return deduplicated.withColumn("duplicates_removed", F.col("copies") - 1).drop(
        "copies"
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming rows with a duplicate line key and the rows left after deduplication."""
    return count_duplicates(Snapshot(spark, data_dir).table("incoming_lines"))


def reload_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the whole lake with the incoming lines and report each partition's status."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore_lake()
    counts_before = materialize(lake.row_counts("rows_before"))
    updates.reload_lake(lake, snapshot.table("incoming_lines"))
    status = (
        F.when(F.col("rows_after") == 0, "REMOVED")
        .when(F.col("rows_before") == 0, "ADDED")
        .otherwise("REPLACED")
    )
    counts = counts_before.join(
        lake.row_counts("rows_after"), list(PARTITION_KEY), "full"
    )
    return counts.fillna(0, ["rows_before", "rows_after"]).withColumn("status", status)


def merge_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming lines into the lake and return all lines with an ``inserted`` flag.

    The batch is applied twice to simulate a retry. The merge is idempotent.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore_lake()
    incoming = snapshot.table("incoming_lines")
    inserted = updates.merge_late_lines(lake, incoming)
    updates.merge_late_lines(lake, incoming)
    flags = inserted.select(*LINE_KEY, F.lit(True).alias("inserted"))
    return changes.join_line_flags(lake.lines(), flags).fillna({"inserted": False})


def upsert_corrected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming corrections into the lake and return all lines with their ``action``."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore_lake()
    incoming = snapshot.table("incoming_lines")
    actions = updates.upsert_corrected_lines(lake, incoming)
    return changes.join_line_flags(lake.lines(), actions).fillna(
        {"action": updates.UNCHANGED}
    )


def withdraw_source_files(
    spark: SparkSession, data_dir: str, received_period: Period = DEFAULT_WITHDRAWN
) -> DataFrame:
    """Merge incoming lines, withdraw files received in the period, and flag ``restored`` lines."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore_lake()
    incoming = snapshot.table("incoming_lines")
    updates.merge_late_lines(lake, incoming)
    source_files = incoming.filter(received_period.contains("received_at")).select(
        "source_file"
    )
    restored = withdraw_files(
        lake, source_files, incoming, create_scratch_folder(spark, "audit")
    )
    flags = restored.select(*LINE_KEY, F.lit(True).alias("restored"))
    return changes.join_line_flags(lake.lines(), flags).fillna({"restored": False})


def line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the version history of every line, with each version's system-time range."""
    loaded, incoming = Snapshot(spark, data_dir).tables("lake_lines", "incoming_lines")
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return warehouse.save(versions.TABLE, versions.line_versions(loaded, incoming))


def publish_lake(
    spark: SparkSession,
    data_dir: str,
    target_uri: str | None = None,
    object_store: ObjectStore | None = None,
) -> DataFrame:
    """Return the totals readers see after a first, a failed and a second release and a rollback."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.restore_lake()
    target = PublishedLake(
        spark, target_uri or create_scratch_folder(spark, "published"), object_store
    )

    def capture_published_totals(stage: str) -> DataFrame:
        partitions = target.read().groupBy(*PARTITION_KEY)
        totals = [
            F.count("*").alias("row_count"),
            F.sum("qty").cast(UNITS).alias("qty_total"),
        ]
        summary = partitions.agg(*totals, F.max("sent_in").alias("sent_in"))
        return materialize(summary.select(F.lit(stage).alias("stage"), "*"))

    first_release = target.publish(lake)
    stages = [capture_published_totals("first")]
    updates.merge_late_lines(lake, snapshot.table("incoming_lines"))
    next(target.prepare(lake).send(), None)
    stages.append(capture_published_totals("failed"))
    target.publish(lake)
    stages.append(capture_published_totals("second"))
    target.roll_back(first_release)
    return reduce(DataFrame.union, [*stages, capture_published_totals("rolled_back")])


def changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the incoming corrections would change each partition's row count and checksum."""
    loaded, incoming = Snapshot(spark, data_dir).tables("lake_lines", "incoming_lines")
    return changes.partition_changes(loaded, incoming)


def lake_count_check(
    spark: SparkSession, data_dir: str, target: Partition = DEFAULT_PARTITION
) -> DataFrame:
    """Count the partitions and rows in the whole lake and in one store-month partition."""
    return footprint.check_row_counts(Snapshot(spark, data_dir).restore_lake(), target)


def scan_one_partition(
    spark: SparkSession, data_dir: str, target: Partition = DEFAULT_PARTITION
) -> DataFrame:
    """Read one store-month partition from the lake without scanning the others."""
    return Snapshot(spark, data_dir).restore_lake().read_partition(target)


def partition_pruning_savings(
    spark: SparkSession, data_dir: str, target: Partition = DEFAULT_PARTITION
) -> DataFrame:
    """Report the files and bytes that partition pruning skips when querying one store-month."""
    return footprint.compute_pruning_savings(
        Snapshot(spark, data_dir).restore_lake(), target
    )


def partition_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range, file count and size in bytes of each lake partition."""
    return footprint.compute_partition_stats(Snapshot(spark, data_dir).restore_lake())


def export_period_lines(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Export one period's lines with row numbers, in a deterministic total order."""
    lake = Snapshot(spark, data_dir).restore_lake()
    return export_period(lake, period, create_scratch_folder(spark, "export"))
