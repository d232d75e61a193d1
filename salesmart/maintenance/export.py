"""Export a period's lines in a deterministic order."""

from pyspark.sql import DataFrame

from salesmart.functions.calendar import Period
from salesmart.operators.ordering import nulls_last, number_rows
from salesmart.schema import LINE_ORDER, LINE_SCHEMA, LONG, build_schema
from salesmart.sources.lake import Lake
from salesmart.sources.tables import ParquetTable


def export_period(lake: Lake, period: Period, output_dir: str) -> DataFrame:
    """Write the period's lines to Parquet, numbered by ``row_no``, and return the written table.

    Reading the files in filename order yields the rows in ``row_no`` order.
    """
    numbered_lines = number_rows(lake.lines(period), nulls_last(*LINE_ORDER), "row_no")
    schema = build_schema(build_schema(row_no=LONG), LINE_SCHEMA)
    export_table = ParquetTable(lake.spark, str(output_dir), schema, keeps_order=True)
    export_table.replace(numbered_lines)
    return export_table.read()
