"""Read inspected landing files into typed rows, flagging any validation errors.

Each row has the canonical columns and a ``problem``: null, ``malformed_row``, or the name of the
first column with an invalid value. Invalid CSV rows retain their ``raw_text``.

Files are read with Spark's splittable sources, so large files are processed in parallel. A row's
position in its file is given by ``split_start`` and ``seq``, which increases within the split.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import csv_text, parsing
from salesmart.operators.joins import join_lookup
from salesmart.schema import INT, LINE_COLUMNS, LINE_SCHEMA, LONG, TEXT, TILL_TIME
from salesmart.sources.landing import (
    REQUIRED_COLUMNS,
    FileRules,
    LandingFolder,
    column_position,
)

MALFORMED_ROW = "malformed_row"
BAD_VALUE = "bad_value"

# Columns that must parse, in validation order. Only the first failure is reported.
TYPED_COLUMNS = ("line_no", "qty", "unit_price", "ts")

# Maps a Parquet column's Arrow type (without parameters) to the Spark type used to read it.
# Timestamps are read as raw integers to support nanoseconds and avoid time zone conversion.
READ_TYPES = {
    "null": "int",
    "int8": "int",
    "int16": "int",
    "int32": "int",
    "int64": "bigint",
    "int96": "timestamp",
    "uint8": "int",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
    "float": "float",
    "double": "double",
    "decimal128": "decimal",
    "string": "string",
    "large_string": "string",
    "date32": "date",
    "timestamp": "bigint",
}
# Splits an Arrow type such as "timestamp[ns]" or "decimal128(12, 3)" into name and parameters.
ARROW_TYPE_PATTERN = r"(\w+)(.*)"
CORRUPT_FILE_OPTIONS = {
    "ignoreCorruptFiles": "true",
    "parquet.page.verify-checksum.enabled": "true",
}


def read_csv_lines(folder: LandingFolder, files_df: DataFrame) -> DataFrame:
    """Read the non-empty lines of CSV files, including headers, as ``text`` and ``fields``.

    ``files_df`` must have ``source_file``, ``scan_name``, ``dialect`` and ``width``. All of its
    columns are joined onto each line, alongside ``malformed``, ``split_start`` and ``seq``.
    """
    if folder.rules.quoted_line_breaks:
        lines_df = folder.records(files_df).withColumn(
            "split_start", F.lit(0).cast(LONG)
        )
    else:
        reader = folder.spark.read.format("text").option("lineSep", "\n")
        raw_df = folder.scan(
            reader, files_df.select("source_file", "scan_name").collect()
        )
        value = F.col("value")
        text = F.when(
            value.endswith("\r"), F.left(value, F.length(value) - 1)
        ).otherwise(value)
        lines_df = raw_df.filter(~value.isin("", "\r")).select(
            text.alias("text"), *_file_position_columns(F.monotonically_increasing_id())
        )
    is_malformed = csv_text.is_malformed(
        F.col("fields"), F.col("width")
    ) | ~F.is_valid_utf8("text")
    return (
        join_lookup(lines_df, files_df, ["scan_name"])
        .withColumn("fields", csv_text.split_fields(F.col("text"), F.col("dialect")))
        .withColumn("malformed", is_malformed)
    )


def read_csv_rows(folder: LandingFolder, files_df: DataFrame) -> DataFrame:
    """Parse CSV files with any mix of dialects and column orders in a single scan.

    Each file's header is included as its first row.
    """
    layouts_df = files_df.select(
        "source_file",
        "scan_name",
        "store_id",
        "business_date",
        "dialect",
        F.size("column_names").alias("width"),
        *(column_position(name).alias(f"{name}_at") for name in REQUIRED_COLUMNS),
    )
    fields = F.col("fields")
    null_tokens = folder.rules.null_tokens
    raw_df = (
        read_csv_lines(folder, layouts_df)
        .withColumns(
            {
                name: csv_text.field_at(fields, F.col(f"{name}_at"))
                for name in REQUIRED_COLUMNS
            }
        )
        .withColumns(
            {
                name: csv_text.unless_null_token(F.col(name), null_tokens)
                for name in REQUIRED_COLUMNS
            }
        )
    )
    dialect = F.col("dialect")
    # Use a separate column to avoid re-parsing the text for each timestamp range check.
    epoch_seconds = F.when(
        dialect == csv_text.EPOCH, parsing.parse_integer(F.col("ts"), LONG)
    )
    raw_df = raw_df.withColumn("seconds", epoch_seconds)
    parsed_cols = {name: _parse_text(name, folder.rules) for name in TYPED_COLUMNS}
    day_first_ts = _parse_time(parsing.parse_day_first_time, folder.rules)
    parsed_cols["ts"] = (
        F.when(dialect == csv_text.SEMICOLON, day_first_ts)
        .when(dialect == csv_text.EPOCH, parsing.from_epoch_seconds(F.col("seconds")))
        .otherwise(parsed_cols["ts"])
    )
    return _validate_rows(raw_df, parsed_cols, F.col("malformed"), F.col("text"))


def parquet_layout() -> Column:
    """Return the source name and Arrow type of each required column in an inspected Parquet file."""
    return F.array(
        *(
            F.get("stored_columns", column_position(name) - 1)
            for name in REQUIRED_COLUMNS
        )
    )


def has_readable_types() -> Column:
    """Check whether :func:`read_parquet_rows` supports the types of a file's required columns."""
    base_types = F.transform(
        parquet_layout().kind,
        lambda arrow_type: F.regexp_extract(arrow_type, ARROW_TYPE_PATTERN, 1),
    )
    return F.forall(base_types, lambda base_type: base_type.isin(*READ_TYPES))


def read_parquet_rows(folder: LandingFolder, files_df: DataFrame) -> DataFrame | None:
    """Read Parquet files with one scan per layout. Return None if there are no files.

    Reading a file stops silently at corrupt data, so check row counts against ``stored_rows``.
    """
    files_by_layout = defaultdict(list)
    layouts_df = files_df.select("source_file", "scan_name", parquet_layout())
    for source_file, scan_name, layout in layouts_df.collect():
        files_by_layout[tuple(layout)].append((source_file, scan_name))
    metadata_df = files_df.select(
        "source_file", "scan_name", "store_id", "business_date"
    )
    scan_dfs = [
        _read_layout_rows(folder, metadata_df, *group)
        for group in files_by_layout.items()
    ]
    return reduce(DataFrame.union, scan_dfs) if scan_dfs else None


def _read_layout_rows(
    folder: LandingFolder, metadata_df: DataFrame, layout: tuple, file_names: list
) -> DataFrame:
    ddl_fields, source_cols, parsed_cols = [], [], {}
    for name, (source_name, arrow_type) in zip(REQUIRED_COLUMNS, layout):
        base_type, type_params = re.fullmatch(ARROW_TYPE_PATTERN, arrow_type).groups()
        read_type = READ_TYPES[base_type] + (
            type_params if base_type == "decimal128" else ""
        )
        ddl_fields.append(f"`{source_name}` {read_type}")
        value = F.col(source_name)
        if read_type in ("float", "double"):
            value = F.when(~F.isnan(value), value)
        if name in TYPED_COLUMNS:
            parsed_cols[name] = _convert_parquet_column(
                name, base_type, type_params, folder.rules
            )
        source_cols.append(
            (value if name in TYPED_COLUMNS else value.cast(TEXT)).alias(name)
        )

    reader = folder.spark.read.format("parquet").schema(", ".join(ddl_fields))
    raw_df = folder.scan(reader.options(**CORRUPT_FILE_OPTIONS), file_names)
    rows_df = raw_df.select(
        *source_cols, *_file_position_columns(F.col("_metadata.row_index"))
    )
    return _validate_rows(
        join_lookup(rows_df, metadata_df, ["scan_name"]),
        parsed_cols,
        F.lit(False),
        F.lit(None),
    )


def _parse_text(col_name: str, rules: FileRules) -> Column:
    text = F.col(col_name)
    data_type = LINE_SCHEMA[col_name].dataType
    if data_type == TILL_TIME:
        return _parse_time(
            lambda ts: parsing.parse_text_time(ts, rules.time_formats), rules
        )
    if data_type == INT:
        return parsing.parse_integer(text, data_type)
    return parsing.parse_decimal(text, data_type)


def _parse_time(parser: Callable[[Column], Column], rules: FileRules) -> Column:
    ts = F.col("ts")
    return parsing.parse_with_offset(ts, parser) if rules.zone_offsets else parser(ts)


def _convert_parquet_column(
    col_name: str, base_type: str, type_params: str, rules: FileRules
) -> Column:
    """Cast a Parquet column to its canonical type. Values that cannot be converted become null."""
    value = F.col(col_name)
    if READ_TYPES[base_type] == "string":
        return _parse_text(col_name, rules)
    if col_name == "ts":
        return _convert_time(value, base_type, type_params)
    if base_type in ("int96", "date32", "timestamp"):
        return F.lit(None).cast(LINE_SCHEMA[col_name].dataType)
    converted = value.try_cast(LINE_SCHEMA[col_name].dataType)
    return F.when(converted == value, converted) if col_name == "line_no" else converted


def _convert_time(value: Column, base_type: str, type_params: str) -> Column:
    if base_type == "date32":
        return value.cast(TILL_TIME)
    if base_type == "int96":
        return parsing.from_epoch_micros(F.unix_micros(value))
    if base_type != "timestamp":
        return parsing.from_epoch_seconds(value)
    if type_params.startswith("[ns"):
        value = F.call_function("div", value - F.pmod(value, 1000), F.lit(1000))
    elif type_params.startswith("[ms"):
        value = F.try_multiply(value, F.lit(1000))
    return parsing.from_epoch_micros(value)


def _file_position_columns(seq: Column) -> list[Column]:
    return [
        F.col("_metadata.file_name").alias("scan_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        seq.alias("seq"),
    ]


def _validate_rows(
    df: DataFrame,
    parsed_cols: Mapping[str, Column],
    is_malformed: Column,
    raw_text: Column,
) -> DataFrame:
    """Replace raw values with ``parsed_cols`` and record each row's first error in ``problem``."""
    row_error = F.when(is_malformed, MALFORMED_ROW)
    for name in parsed_cols:
        row_error = row_error.when(
            F.col(name).isNotNull() & F.col(f"parsed_{name}").isNull(), name
        )
    return (
        df.withColumns({f"parsed_{name}": value for name, value in parsed_cols.items()})
        .withColumn("problem", row_error)
        .select(
            *(
                F.col(f"parsed_{name}").alias(name) if name in parsed_cols else name
                for name in LINE_COLUMNS
            ),
            "split_start",
            "seq",
            "problem",
            F.when(F.col("problem").isNotNull(), raw_text).cast(TEXT).alias("raw_text"),
        )
    )
