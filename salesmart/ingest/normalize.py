"""Normalise landing files to the canonical line schema and validate each file.

A file is rejected with the first of these reasons that applies, and is otherwise valid:

``bad_name``
    The file name lacks a store ID or a valid date.
``empty_file``
    The file has no header.
``unreadable_file``
    The file has a Parquet extension but is not Parquet, has a corrupt footer or data, or has a
    required column of an unsupported type. Storage failures raise instead of rejecting the file.
``missing_column``
    A required column is missing.
``malformed_row``
    A row has more fields than the header, an unclosed quote, or invalid UTF-8.
``bad_value``
    A line number, quantity, price or timestamp is malformed or out of range for its type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import zero_if_null
from salesmart.functions.file_names import CSV, PARQUET
from salesmart.ingest import row_readers
from salesmart.ingest.row_readers import BAD_VALUE, MALFORMED_ROW
from salesmart.operators.joins import join_lookup
from salesmart.schema import LINE_COLUMNS, NUMBERED_LINE_SCHEMA
from salesmart.session import session_settings
from salesmart.sources.landing import LandingFolder, missing_columns
from salesmart.workspace import materialize

BAD_NAME = "bad_name"
EMPTY_FILE = "empty_file"
UNREADABLE_FILE = "unreadable_file"
MISSING_COLUMN = "missing_column"

# The JVM does not JIT-compile larger methods, and some file rules push the parser past this size.
CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": 8000}

_SPLIT_KEY = ("source_file", "split_start")
_ROW_ERRORS = (MALFORMED_ROW, BAD_VALUE)


@dataclass(frozen=True)
class LandingBatch:
    """A materialised batch of landing files. Using it never re-reads the source files.

    ``files`` has one row per file: ``source_file``, ``layout``, ``reason`` (null for a valid file)
    and ``data_rows`` (null if its rows could not be read).

    ``rows`` has every readable data row: the canonical columns, ``source_row``, row-level error
    details (``fault``, ``bad_column``, ``raw_text``) and ``file_fault``, the highest-priority
    error in its file.
    """

    files: DataFrame
    rows: DataFrame

    def lines(self) -> DataFrame:
        """Return the rows of valid files, including duplicates and resends."""
        return self.rows.filter(F.col("file_fault").isNull()).select(
            *NUMBERED_LINE_SCHEMA.names
        )

    def bad_files(self) -> DataFrame:
        return self.files.filter(F.col("reason").isNotNull()).select(
            "source_file", "reason"
        )


def read_landing_batch(
    folder: LandingFolder, files_df: DataFrame | None = None
) -> LandingBatch:
    """Read and validate all source files in a folder, or a subset of its ``source_files()``.

    Each file is parsed once into a scratch table. Row numbers and validation results are derived
    from a per-split summary, which avoids shuffling all of a file's rows to a single task.
    """
    inspected_df, parsed_df = _scan_files(
        folder, folder.source_files() if files_df is None else files_df
    )
    with session_settings(folder.spark, CODEGEN_LIMIT_CONF):
        parsed_df = materialize(parsed_df)
    splits_df = materialize(
        _summarize_splits(_aggregate_split_stats(parsed_df), inspected_df)
    )
    return LandingBatch(
        _validate_files(folder, inspected_df, splits_df),
        _number_rows(parsed_df, splits_df),
    )


def dry_run(folder: LandingFolder) -> tuple[DataFrame, DataFrame]:
    """Validate every row as :func:`read_landing_batch` does, but materialise only counts.

    Returns the batch's ``files`` and the ``count`` of each ``line_type`` per valid file.
    """
    inspected_df, parsed_df = _scan_files(folder, folder.source_files())
    stats_df = materialize(_aggregate_split_stats(parsed_df, "line_type"))
    splits_df = materialize(_summarize_splits(stats_df, inspected_df))
    has_header = (F.col("first_seq") + F.col("shift") == 0).cast("int")
    line_types_df = (
        join_lookup(stats_df, splits_df.filter(F.isnull("file_fault")), _SPLIT_KEY)
        .groupBy("source_file", "line_type")
        .agg(F.sum(F.col("rows") - has_header).alias("count"))
        .filter("count > 0")
    )
    return _validate_files(folder, inspected_df, splits_df), line_types_df


def read_first_lines(folder: LandingFolder, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` lines of each valid file.

    All rows are validated, but only a small subset is materialised.
    """
    inspected_df, parsed_df = _scan_files(folder, folder.source_files())
    # Only Parquet has a file-level row index. For CSV, the first rows per split and error suffice.
    is_csv = F.col("header_rows") == 1
    row_num = F.row_number().over(
        Window.partitionBy(*_SPLIT_KEY, "fault").orderBy("seq")
    )
    csv_head_df = (
        parsed_df.filter(is_csv)
        .withColumn("place", row_num)
        .filter(F.col("place") <= num_rows + 1)
    )
    line_struct = F.when(
        is_csv | (F.col("seq") < num_rows), F.struct(*LINE_COLUMNS, "seq")
    )
    rows_df = (
        csv_head_df.drop("place")
        .union(parsed_df.filter(~is_csv))
        .withColumn("line", line_struct)
    )
    stats_df = materialize(_aggregate_split_stats(rows_df, "line"))
    splits_df = materialize(_summarize_splits(stats_df, inspected_df))
    _validate_files(folder, inspected_df, splits_df)
    return (
        join_lookup(stats_df, splits_df.filter(F.isnull("file_fault")), _SPLIT_KEY)
        .select("line.*", (F.col("line.seq") + F.col("shift")).alias("source_row"))
        .filter(F.col("source_row").between(1, num_rows))
        .drop("seq")
    )


def _scan_files(
    folder: LandingFolder, files_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the inspected files and the parsed rows of those that pass the layout checks."""
    inspected_df = materialize(
        folder.inspect(files_df).withColumn("reason", _layout_error())
    )
    readable_df = inspected_df.filter(F.col("reason").isNull())

    parsed_df = row_readers.read_csv_rows(
        folder, readable_df.filter(F.col("format") == CSV)
    )
    parquet_df = row_readers.read_parquet_rows(
        folder, readable_df.filter(F.col("format") == PARQUET)
    )
    parsed_df = parsed_df.withColumn("header_rows", F.lit(1))
    if parquet_df is not None:
        parsed_df = parsed_df.union(parquet_df.withColumn("header_rows", F.lit(0)))
    row_error = F.col("problem")
    error_cols = {
        "fault": F.when(row_error != MALFORMED_ROW, BAD_VALUE).otherwise(row_error),
        "bad_column": F.when(row_error != MALFORMED_ROW, row_error),
    }
    return inspected_df, parsed_df.withColumns(error_cols).drop("problem")


def _number_rows(parsed_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    return (
        join_lookup(
            parsed_df,
            splits_df.filter(F.isnotnull("data_rows")).drop("data_rows"),
            _SPLIT_KEY,
        )
        .withColumn("source_row", F.col("seq") + F.col("shift"))
        .filter(F.col("source_row") > 0)
        .select(
            *NUMBERED_LINE_SCHEMA.names, "fault", "bad_column", "raw_text", "file_fault"
        )
    )


def _validate_files(
    folder: LandingFolder, inspected_df: DataFrame, splits_df: DataFrame
) -> DataFrame:
    validation_df = splits_df.filter("opens_file").select(
        "source_file", "file_fault", "data_rows"
    )
    files_df = inspected_df.join(validation_df, "source_file", "left")
    is_partial_read = (
        F.isnull("reason") & (F.col("stored_rows") > 0) & F.isnull("data_rows")
    )
    folder.confirm_damage(
        files_df.filter(is_partial_read).select("source_file")
    ).count()
    return files_df.select(
        "source_file",
        F.when(F.col("format") == PARQUET, PARQUET)
        .otherwise(F.col("dialect"))
        .alias("layout"),
        F.coalesce(
            "reason", F.when(is_partial_read, UNREADABLE_FILE), "file_fault"
        ).alias("reason"),
        F.when(F.isnull("reason") & (F.col("stored_rows") == 0), 0)
        .otherwise(F.col("data_rows"))
        .alias("data_rows"),
    )


def _layout_error() -> Column:
    """Return an inspected file's rejection reason based on metadata alone, or null if it passes."""
    is_parquet = F.col("format") == PARQUET
    has_no_columns = F.col("column_names").isNull()
    return (
        F.when(F.col("store_id").isNull(), BAD_NAME)
        .when(has_no_columns & (~is_parquet | (F.col("size_bytes") == 0)), EMPTY_FILE)
        .when(has_no_columns, UNREADABLE_FILE)
        .when(F.size(missing_columns()) > 0, MISSING_COLUMN)
        .when(is_parquet & ~row_readers.has_readable_types(), UNREADABLE_FILE)
    )


def _aggregate_split_stats(parsed_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each split's row count, first ``seq``, and last ``seq`` for each error type."""
    return parsed_df.groupBy(*_SPLIT_KEY, "header_rows", *group_cols).agg(
        F.count("*").alias("rows"),
        F.min("seq").alias("first_seq"),
        *(
            F.max(F.when(F.col("fault") == error, F.col("seq"))).alias(error)
            for error in _ROW_ERRORS
        ),
    )


def _summarize_splits(stats_df: DataFrame, inspected_df: DataFrame) -> DataFrame:
    """Compute each split's row number offset (``shift``) and its file's validation result.

    ``seq + shift`` is the row number within the file. A CSV header becomes row 0, which
    distinguishes it from a repeated header later in the file.
    ``data_rows`` is null for a Parquet file that yields fewer rows than its footer reports.
    """
    splits_df = stats_df.groupBy(*_SPLIT_KEY, "header_rows").agg(
        F.sum("rows").alias("rows"),
        F.min("first_seq").alias("first_seq"),
        *(F.max(error).alias(error) for error in _ROW_ERRORS),
    )
    splits_df = splits_df.join(
        inspected_df.select("source_file", "stored_rows"), "source_file"
    )
    file_window = Window.partitionBy("source_file")
    preceding_window = file_window.orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = F.sum("rows").over(preceding_window)
    offsets_df = splits_df.withColumns(
        {
            "shift": zero_if_null(preceding_rows)
            + 1
            - F.col("header_rows")
            - F.col("first_seq"),
            "opens_file": preceding_rows.isNull(),
        }
    )
    file_errors = [
        F.when(F.max(F.col(error) + F.col("shift")).over(file_window) > 0, error)
        for error in _ROW_ERRORS
    ]
    data_rows = F.sum("rows").over(file_window) - F.col("header_rows")
    is_partial_read = data_rows != F.col("stored_rows")
    return offsets_df.select(
        *_SPLIT_KEY,
        "shift",
        "opens_file",
        F.coalesce(F.when(is_partial_read, UNREADABLE_FILE), *file_errors).alias(
            "file_fault"
        ),
        F.when(is_partial_read, None).otherwise(data_rows).alias("data_rows"),
    )
