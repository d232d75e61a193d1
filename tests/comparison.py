"""Compare a DataFrame with the result of a DuckDB query over the same snapshot."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from salesmart.sources.snapshot import TABLE_SCHEMAS

FLOAT_TOLERANCE = 1e-9


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, expected_sql: str, data_dir) -> None:
    """Assert that columns and rows match, including duplicate counts and ignoring row order."""
    with connect(data_dir) as connection:
        connection.register("actual", actual_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {expected_sql}")
        expected_schema = connection.execute("DESCRIBE expected").fetchall()
        assert actual_df.columns == [column[0] for column in expected_schema]

        float_columns = [
            f'"{name}"' for name, dtype in actual_df.dtypes if dtype == "double"
        ]
        exact_columns = [
            f'"{name}"' for name, dtype in actual_df.dtypes if dtype != "double"
        ]
        columns = ", ".join(exact_columns)
        for left, right in (("actual", "expected"), ("expected", "actual")):
            diff_sql = (
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            rows = connection.execute(f"{diff_sql} LIMIT 3").fetchall()
            assert not rows, f"only in {left}: {rows}"
        for name in float_columns:
            tolerance = f"{FLOAT_TOLERANCE} * (abs(expected.{name}) + 0.001)"
            rows = connection.execute(
                f"FROM actual JOIN expected USING ({columns})"
                f" WHERE (abs(actual.{name} - expected.{name}) <= {tolerance}) IS NOT TRUE LIMIT 3"
            ).fetchall()
            assert not rows, f"{name} differs: {rows}"
