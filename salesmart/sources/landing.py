"""Landing folder for the CSV and Parquet files that stores send, one or more per trading day.

This module handles file metadata: names, headers and Parquet schemas. Rows are read by
:mod:`salesmart.ingest.normalize`. Only per-file metadata is collected, as in Spark's file listing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from salesmart import filesystem
from salesmart.functions.csv_text import (
    NULL_TOKENS,
    SEMICOLON,
    dialect_of,
    dialect_separator,
    split_fields,
    unquote,
)
from salesmart.functions.file_names import PARQUET, file_format, parse_file_name
from salesmart.schema import LONG, TEXT, build_schema
from salesmart.session import create_local_dataframe, fast_file_listing
from salesmart.sources import file_tasks
from salesmart.sources.object_store import resolve_task_folder
from salesmart.workspace import create_scratch_folder

# The columns that every file must have, in any order.
REQUIRED_COLUMNS = (
    "bill_no",
    "line_no",
    "product_code",
    "qty",
    "unit_price",
    "line_type",
    "ts",
)

# Aliases for the required columns, applied only to semicolon-delimited and Parquet files.
COLUMN_ALIASES = {
    "item_code": "product_code",
    "quantity": "qty",
    "rate": "unit_price",
    "type": "line_type",
    "txn_time": "ts",
}

# Spark skips names starting with a dot or an underscore, and parses some others as globs or URIs.
_SCANNABLE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]*\z"


@dataclass(frozen=True)
class FileRules:
    """Parsing options that may differ between retail chains' point-of-sale systems.

    ``time_formats`` are Spark datetime patterns without a time zone, tried in order on timestamp
    strings that do not match ``yyyy-MM-dd HH:mm:ss``. With ``zone_offsets``, a timestamp string may
    end in ``Z`` or an offset such as ``+05:30`` and is converted to UTC wall-clock time. With
    ``quoted_line_breaks``, quoted CSV fields may span lines; each file is then read by a single
    task regardless of its size.
    """

    aliases: Mapping[str, str] = field(default_factory=COLUMN_ALIASES.copy)
    null_tokens: Sequence[str] = NULL_TOKENS
    time_formats: Sequence[str] = ()
    zone_offsets: bool = False
    quoted_line_breaks: bool = False

    def canonical_name(self, raw_name: Column) -> Column:
        alias_cases = [
            F.when(raw_name == alias, name) for alias, name in self.aliases.items()
        ]
        return F.coalesce(*alias_cases, raw_name)


class LandingFolder:
    """A folder of source files. Subfolders are ignored."""

    def __init__(
        self, spark: SparkSession, location: str, rules: FileRules | None = None
    ) -> None:
        self.spark = spark
        self.rules = rules or FileRules()
        self.location = str(location)
        self._files = resolve_task_folder(spark, self.location)

    def source_files(self) -> DataFrame:
        """Return one row per CSV or Parquet file, using only the file listing.

        Columns: ``source_file``, ``size_bytes``, ``format``, ``store_id`` and ``business_date``.
        """
        listing = file_tasks.list_files(self._files)
        return (
            create_local_dataframe(
                self.spark, listing, build_schema(source_file=TEXT, size_bytes=LONG)
            )
            .withColumns(
                {"format": file_format("source_file"), **parse_file_name("source_file")}
            )
            .filter(F.col("format").isNotNull())
        )

    def inspect(self, files_df: DataFrame) -> DataFrame:
        """Add metadata from each file's CSV header or Parquet footer. Tasks read nothing else.

        ``header`` and ``dialect`` describe a CSV file, ``stored_columns`` and ``stored_rows`` a
        Parquet file. ``written_names`` holds the raw column names and ``column_names`` the names
        with aliases resolved. ``scan_name`` is the file's name in the output of :meth:`scan`.
        """
        metadata_df = files_df.mapInArrow(
            partial(file_tasks.peek_into_files, self._files),
            f"{files_df.schema.toDDL()}, {file_tasks.FILE_METADATA_SCHEMA}",
        )
        header_names = F.transform(
            split_fields(F.col("header"), F.col("dialect")), unquote
        )
        use_aliases = (F.col("format") == PARQUET) | (F.col("dialect") == SEMICOLON)
        file_name = F.col("source_file")
        raw_names = F.col("written_names")
        canonical_names = F.transform(raw_names, self.rules.canonical_name)
        scan_name = F.when(
            file_name.rlike(_SCANNABLE_NAME_PATTERN), file_name
        ).otherwise(F.sha2(file_name, 256))
        return (
            metadata_df.withColumn("dialect", dialect_of(F.col("header")))
            .withColumn(
                "written_names", F.coalesce(header_names, F.col("stored_columns.name"))
            )
            .withColumn(
                "column_names",
                F.when(use_aliases, canonical_names).otherwise(raw_names),
            )
            .withColumn("scan_name", scan_name)
        )

    def scan(
        self, reader: DataFrameReader, name_pairs: Sequence[tuple[str, str]]
    ) -> DataFrame:
        """Read files, given as ``(source_file, scan_name)`` pairs, in one splittable scan.

        In the rare case that Spark cannot open a file by name, a temporary copy is read instead.
        """
        paths = [
            filesystem.join(self.location, name)
            for name, scan_name in name_pairs
            if name == scan_name
        ]
        files_to_copy = [
            (name, scan_name) for name, scan_name in name_pairs if name != scan_name
        ]
        if files_to_copy:
            staging_dir = create_scratch_folder(self.spark, "copies")
            copy_files = partial(
                file_tasks.copy_files,
                self._files,
                resolve_task_folder(self.spark, staging_dir),
            )
            schema = build_schema(source_file=TEXT, scan_name=TEXT)
            create_local_dataframe(self.spark, files_to_copy, schema).mapInArrow(
                copy_files, schema
            ).count()
            paths += [
                filesystem.join(staging_dir, scan_name)
                for _, scan_name in files_to_copy
            ]

        with fast_file_listing(self.spark):
            return reader.load(paths)

    def records(self, files_df: DataFrame) -> DataFrame:
        """Read CSV records, including multiline ones, as ``text``, ``scan_name`` and ``seq``."""
        separator = dialect_separator(F.col("dialect")).alias("separator")
        repartitioned_df = files_df.select(
            "source_file", "scan_name", separator
        ).repartition(self.spark.sparkContext.defaultParallelism, "scan_name")
        read_records = partial(file_tasks.read_records, self._files)
        records_df = repartitioned_df.mapInArrow(read_records, file_tasks.RECORD_SCHEMA)
        return records_df.withColumn("text", F.col("text").cast(TEXT))

    def confirm_damage(self, files_df: DataFrame) -> DataFrame:
        """Pass ``files_df`` through, failing on evaluation unless each Parquet file is corrupt."""
        return files_df.mapInArrow(
            partial(file_tasks.confirm_damage, self._files), files_df.schema
        )


def missing_columns() -> Column:
    """Return the required columns missing from an inspected file."""
    return F.array_except(F.array(*map(F.lit, REQUIRED_COLUMNS)), "column_names")


def column_position(name: str, array_column: str = "column_names") -> Column:
    """Return a column's first 1-based position in an inspected file, or 0 if it is absent."""
    return F.array_position(array_column, name).cast("int")
