"""Helpers for building small test inputs and inspecting results. All rows are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from salesmart.schema import DATE, LINE_SCHEMA, TILL_TIME
from salesmart.session import create_local_dataframe
from salesmart.sources.snapshot import TABLE_SCHEMAS

LINE_DEFAULTS = {
    "store_id": "S01",
    "business_date": "2024-10-01",
    "ts": "2024-10-01 10:00:00",
    "bill_no": "B1",
    "line_no": 1,
    "product_code": "P1",
    "qty": "1",
    "unit_price": "10",
    "line_type": "SALE",
    "source_file": "SALES_S01_20241001.csv",
    "received_at": "2025-01-01 00:00:00",
}

# Force small test inputs through the code paths for large, skewed data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.salesmart.hotKeyRows": 5,
}


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples. Decimals, dates and timestamps may be given as strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def convert_value(value, data_type):
        if value is None:
            return None
        if isinstance(data_type, DecimalType):
            return Decimal(value)
        if isinstance(value, str) and data_type in (DATE, TILL_TIME):
            return (date if data_type == DATE else datetime).fromisoformat(value)
        return value

    data_types = [field.dataType for field in schema]
    return create_local_dataframe(
        spark, [list(map(convert_value, row, data_types)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, *rows: tuple) -> DataFrame:
    return create_df(spark, TABLE_SCHEMAS[name], rows)


def lines(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one canonical line for each dict of overrides to ``LINE_DEFAULTS``."""
    return create_received_lines(spark, *overrides).select(
        *TABLE_SCHEMAS["lake_lines"].names
    )


def create_received_lines(spark: SparkSession, *overrides: dict) -> DataFrame:
    schema = TABLE_SCHEMAS["incoming_lines"]
    records = [
        {**LINE_DEFAULTS, "source_row": row_number, **override}
        for row_number, override in enumerate(overrides, 1)
    ]
    return create_df(
        spark, schema, [[record[name] for name in schema.names] for record in records]
    )


def generate_lines(spark, count: int, **expressions: str):
    """Generate ``count`` default lines, overriding columns with SQL expressions over ``id``."""
    values = {name: F.lit(value) for name, value in LINE_DEFAULTS.items()}
    values |= {name: F.expr(sql) for name, sql in expressions.items()}
    columns = [
        values[field.name].cast(field.dataType).alias(field.name)
        for field in LINE_SCHEMA
    ]
    return spark.range(count).select(*columns)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals, dates and timestamps to strings."""
    rows = (df.select(*columns) if columns else df).collect()
    normalized_rows = [
        tuple(str(v) if isinstance(v, (Decimal, date)) else v for v in row)
        for row in rows
    ]
    return sorted(
        normalized_rows, key=lambda row: [(value is None, value) for value in row]
    )


def read_snapshot_rows(data_dir: str, name: str) -> list[dict]:
    """Read a snapshot table as a list of dicts for brute-force checks."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def data_files(root) -> set[str]:
    """Return the table's Parquet files that are visible to readers, relative to ``root``."""
    relative_paths = (path.relative_to(root) for path in Path(root).rglob("*.parquet"))
    return {
        str(path)
        for path in relative_paths
        if not any(part[0] in "._" for part in path.parts)
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    total, nodes = 0, [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(index) for index in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
