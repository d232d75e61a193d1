"""Reports on the contents of a landing folder. None of them writes to the lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import round_money, net_amount
from salesmart.functions.file_names import CSV, name_order
from salesmart.ingest.normalize import LandingBatch, dry_run, read_first_lines
from salesmart.operators.dedup import keep_first
from salesmart.operators.ordering import number_rows
from salesmart.schema import LINE_KEY
from salesmart.sources.landing import REQUIRED_COLUMNS, LandingFolder, missing_columns

PREVIEW_ROWS = 3


def source_manifest(folder: LandingFolder) -> DataFrame:
    """List every source file, valid or not, with its position in the load order."""
    metadata_cols = ["format", "store_id", "business_date", "dialect", "size_bytes"]
    numbered_df = number_rows(folder.source_files(), name_order(), "file_no")
    # Sorting leaves a small listing in few partitions, so repartition to open files in parallel.
    repartitioned_df = numbered_df.repartition(
        folder.spark.sparkContext.defaultParallelism, "file_no"
    )
    return folder.inspect(repartitioned_df).select(
        "source_file", "file_no", *metadata_cols
    )


def header_drift(folder: LandingFolder) -> DataFrame:
    """Report each store's CSV headers with their date ranges and any missing or extra columns."""

    def format_column_list(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    csv_files_df = folder.source_files().filter(
        (F.col("format") == CSV) & F.col("store_id").isNotNull()
    )
    extra_cols = F.array_except("column_names", F.array(*map(F.lit, REQUIRED_COLUMNS)))
    return (
        folder.inspect(csv_files_df)
        .filter(F.col("header").isNotNull())
        .groupBy("store_id", "header", "dialect", "column_names")
        .agg(
            F.count("*").alias("files"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
        .withColumns(
            {
                "missing_columns": format_column_list(missing_columns()),
                "extra_columns": format_column_list(extra_cols),
            }
        )
        .drop("column_names")
    )


def normalization_report(folder: LandingFolder) -> DataFrame:
    """Report each file's status, row count and line type counts (e.g. ``RETURN=2|SALE=40``)."""
    sorted_counts = F.sort_array(F.collect_list(F.struct("line_type", "count")))
    entries = F.transform(
        sorted_counts, lambda entry: F.concat_ws("=", entry.line_type, entry["count"])
    )
    files_df, counts_df = dry_run(folder)
    line_types_df = (
        counts_df.dropna(subset="line_type")
        .groupBy("source_file")
        .agg(F.array_join(entries, "|").alias("line_types"))
    )
    is_valid = F.col("reason").isNull()
    return files_df.join(line_types_df, "source_file", "left").select(
        "source_file",
        "layout",
        F.when(is_valid, "SUCCESS").otherwise("FAILED").alias("status"),
        "reason",
        F.when(is_valid, F.col("data_rows")).alias("row_count"),
        F.when(is_valid, F.coalesce("line_types", F.lit(""))).alias("line_types"),
    )


def file_preview(folder: LandingFolder, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` normalised lines of each valid file."""
    return read_first_lines(folder, num_rows)


def load_reconciliation_report(batch: LandingBatch) -> DataFrame:
    """Compute control totals per valid file so stores can reconcile POS totals with the lake."""

    def compute_totals(lines_df: DataFrame, suffix: str) -> DataFrame:
        return lines_df.groupBy("source_file").agg(
            F.count("*").alias(f"rows_{suffix}"),
            round_money(F.sum("net")).alias(f"revenue_{suffix}"),
        )

    source_df = batch.lines().select(
        *LINE_KEY, "source_file", "source_row", net_amount().alias("net")
    )
    return (
        batch.files.filter(F.col("reason").isNull())
        .select("source_file")
        .join(compute_totals(source_df, "sent"), "source_file", "left")
        .join(compute_totals(keep_first(source_df), "kept"), "source_file", "left")
        .fillna(0)
    )
