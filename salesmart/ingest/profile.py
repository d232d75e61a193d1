"""Profile raw CSV files without validating file names or values. File errors are non-fatal."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import csv_text
from salesmart.functions.amounts import zero_if_null
from salesmart.functions.file_names import CSV, name_order
from salesmart.ingest.normalize import EMPTY_FILE
from salesmart.ingest.row_readers import MALFORMED_ROW, read_csv_lines
from salesmart.operators.joins import join_lookup
from salesmart.operators.ordering import number_rows
from salesmart.sources.landing import LandingFolder, column_position
from salesmart.workspace import materialize

log = logging.getLogger(__name__)

MISSING_LINE_TYPE = "missing_line_type"
LOGGED_ERRORS = 20


@dataclass(frozen=True)
class RawProfile:
    """Profiling results for raw CSV files.

    ``files`` has each file's ``rows`` and ``error``; ``tallies`` has its counts per ``line_type``.
    """

    files: DataFrame
    tallies: DataFrame

    def line_type_counts(self) -> DataFrame:
        """Return the ``row_count`` per raw line type value across all error-free files."""
        valid_files_df = self.files.filter(F.col("error").isNull()).select(
            "source_file"
        )
        return (
            join_lookup(
                self.tallies.dropna(subset="line_type"),
                valid_files_df,
                ["source_file"],
                "left_semi",
            )
            .groupBy("line_type")
            .agg(F.sum("rows").alias("row_count"))
        )

    def metrics(self) -> DataFrame:
        """Return three totals and per-type counts as ``metric``, ``line_type`` and ``value``."""
        totals_df = self.files.agg(
            F.count("*").alias("csv_files"),
            zero_if_null(F.sum("rows")).alias("total_rows"),
            F.count("error").alias("files_with_errors"),
        ).unpivot([], None, "metric", "value")
        line_types_df = self.line_type_counts().select(
            F.lit("line_type").alias("metric"),
            "line_type",
            F.col("row_count").alias("value"),
        )
        return line_types_df.unionByName(totals_df, allowMissingColumns=True)

    def errors(self) -> DataFrame:
        """Return all files with errors, numbered in load order."""
        return number_rows(self._failed(), name_order(), "error_no")

    def log_first_errors(self, limit: int = LOGGED_ERRORS) -> None:
        for file_name, error in self._failed().orderBy(*name_order()).take(limit):
            log.warning("%s: %s", file_name, error)

    def _failed(self) -> DataFrame:
        return self.files.filter(F.col("error").isNotNull()).select(
            "source_file", "error"
        )


def profile_csv_files(
    folder: LandingFolder, resolve_aliases: bool = False
) -> RawProfile:
    """Count the rows and line types of every CSV file in one pass.

    A file with no header or with a malformed row is unreadable and contributes no rows. A file
    without a ``line_type`` column is also flagged, but its rows are still counted. Unless
    ``resolve_aliases`` is set, this includes semicolon-delimited files that name it ``type``.
    """
    names_col = "column_names" if resolve_aliases else "written_names"
    inspected_df = materialize(
        folder.inspect(folder.source_files().filter(F.col("format") == CSV)).select(
            "source_file",
            "scan_name",
            "header",
            "dialect",
            F.array_size(names_col).alias("width"),
            column_position("line_type", names_col).alias("line_type_at"),
        )
    )
    counts_df = materialize(
        _count_data_rows(folder, inspected_df.filter(F.col("header").isNotNull()))
    )
    file_stats_df = counts_df.groupBy("source_file").agg(
        F.sum("rows").alias("rows"), F.max("malformed").alias("malformed")
    )
    files_df = inspected_df.join(file_stats_df, "source_file", "left").select(
        "source_file",
        zero_if_null(F.when(~F.col("malformed"), F.col("rows"))).alias("rows"),
        F.when(F.col("header").isNull(), EMPTY_FILE)
        .when(F.col("malformed"), MALFORMED_ROW)
        .when(F.col("line_type_at") == 0, MISSING_LINE_TYPE)
        .alias("error"),
    )
    return RawProfile(materialize(files_df), counts_df)


def _count_data_rows(folder: LandingFolder, files_df: DataFrame) -> DataFrame:
    # A task cannot tell whether its split contains the header, so count all lines and then
    # cancel out each file's known header by adding it again with a weight of -1.
    lines_df = read_csv_lines(folder, files_df.drop("header")).withColumn(
        "weight", F.lit(1)
    )
    headers_df = (
        files_df.withColumn(
            "fields", csv_text.split_fields(F.col("header"), F.col("dialect"))
        )
        .withColumn("malformed", csv_text.is_malformed(F.col("fields"), F.col("width")))
        .withColumn("weight", F.lit(-1))
    )
    return (
        lines_df.unionByName(headers_df, allowMissingColumns=True)
        .withColumn(
            "line_type", csv_text.field_at(F.col("fields"), F.col("line_type_at"))
        )
        .withColumn(
            "line_type",
            csv_text.unless_null_token(F.col("line_type"), folder.rules.null_tokens),
        )
        .groupBy("source_file", "line_type", "malformed")
        .agg(F.sum("weight").alias("rows"))
        .filter(F.col("rows") > 0)
    )
