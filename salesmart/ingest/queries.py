"""Ingestion jobs that run on the landing files archived in a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.amounts import zero_if_null
from salesmart.ingest import file_reports, load, quarantine
from salesmart.ingest.normalize import read_landing_batch
from salesmart.ingest.profile import profile_csv_files
from salesmart.schema import INT, LONG, TEXT, build_schema
from salesmart.session import create_local_dataframe, run_concurrently
from salesmart.sources.lake import PARTITION_KEY, Lake
from salesmart.sources.snapshot import CSV_ARCHIVES, PARQUET_ARCHIVES, Snapshot
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import materialize, create_scratch_folder


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files into a new lake and return its rows, including partition columns."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    audit = load.LoadAudit(spark, create_scratch_folder(spark, "audit"))
    load.load_landing(Snapshot(spark, data_dir).restore_landing(), lake, audit=audit)
    return lake.read()


def ingest_abort_on_bad_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load over the existing lake; return one row with the outcome and row counts."""
    snapshot = Snapshot(spark, data_dir)
    lake, folder = run_concurrently(
        spark, [snapshot.restore_lake, snapshot.restore_landing]
    )
    rows_before = lake.read().count()
    try:
        load.load_landing(folder, lake, strict=True)
        outcome = ("LOADED", None, None)
    except load.BadFileError as error:
        outcome = ("ABORTED", error.source_file, error.reason)
    except load.NoSourceFilesError:
        outcome = ("NO_FILES", None, None)
    schema = build_schema(
        status=TEXT,
        failed_file=TEXT,
        reason=TEXT,
        lake_rows_before=LONG,
        lake_rows_after=LONG,
    )
    return create_local_dataframe(
        spark, [(*outcome, rows_before, lake.read().count())], schema
    )


def backfill_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 10
) -> DataFrame:
    """Backfill one month of the lake and return each partition's row count before and after."""
    snapshot = Snapshot(spark, data_dir)
    lake, folder = run_concurrently(
        spark, [snapshot.restore_lake, snapshot.restore_landing]
    )
    counts_before_df = materialize(lake.row_counts("rows_before"))
    partitions, _ = load.backfill_month(folder, lake, year, month)
    replaced_df = create_local_dataframe(
        spark, partitions, build_schema(year=INT, month=INT, store=TEXT)
    )
    join_keys = list(PARTITION_KEY)
    return (
        lake.row_counts("rows_after")
        .join(counts_before_df, join_keys, "left")
        .join(replaced_df.withColumn("replaced", F.lit(True)), join_keys, "left")
        .select(
            *join_keys,
            zero_if_null("rows_before").alias("rows_before"),
            "rows_after",
            F.col("replaced").isNotNull().alias("replaced"),
        )
    )


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source file with its load order, store, business date, dialect and size."""
    return file_reports.source_manifest(Snapshot(spark, data_dir).restore_landing())


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV schema drift per store, which shows when its POS software changed."""
    return file_reports.header_drift(
        Snapshot(spark, data_dir).restore_landing(CSV_ARCHIVES)
    )


def normalize_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised lines of all valid CSV files, before deduplication."""
    return read_landing_batch(
        Snapshot(spark, data_dir).restore_landing(CSV_ARCHIVES)
    ).lines()


def normalize_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised lines of all valid Parquet files, before deduplication."""
    return read_landing_batch(
        Snapshot(spark, data_dir).restore_landing(PARQUET_ARCHIVES)
    ).lines()


def normalization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report each file's layout, status, row count and line types."""
    return file_reports.normalization_report(
        Snapshot(spark, data_dir).restore_landing()
    )


def file_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid file's row count and net revenue before and after deduplication."""
    return file_reports.load_reconciliation_report(
        read_landing_batch(Snapshot(spark, data_dir).restore_landing())
    )


def file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three lines of each valid file for manual inspection."""
    return file_reports.file_preview(Snapshot(spark, data_dir).restore_landing())


def profile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw CSV files, total rows, files with errors, and rows per line type."""
    return profile_csv_files(
        Snapshot(spark, data_dir).restore_landing(CSV_ARCHIVES)
    ).metrics()


def line_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per line type in the readable CSV files, resolving column aliases."""
    folder = Snapshot(spark, data_dir).restore_landing(CSV_ARCHIVES)
    return (
        profile_csv_files(folder, resolve_aliases=True)
        .line_type_counts()
        .orderBy("line_type")
    )


def file_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw CSV files that are unreadable or have no ``line_type`` column."""
    profile = profile_csv_files(Snapshot(spark, data_dir).restore_landing(CSV_ARCHIVES))
    profile.log_first_errors()
    return profile.errors()


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a permissive load of the CSV files and return the quarantined rows."""
    batch = read_landing_batch(Snapshot(spark, data_dir).restore_landing(CSV_ARCHIVES))
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    quarantine.quarantine_bad_rows(batch, warehouse)
    return warehouse.table(quarantine.QUARANTINED_ROWS)
