"""Master tables (stores, products, categories and prices), read directly from a database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import MASTER_SCHEMAS

JDBC_FETCH_SIZE = 10_000
# Partition columns for parallel JDBC reads of the tables that grow with the product range.
JDBC_PARTITION_COLUMNS = {"products": "product_sk", "price_revisions": "product_sk"}
# Connection properties that make the database enforce read-only access, keyed by URL prefix.
READ_ONLY_PROPERTIES = {
    "jdbc:postgresql:": {"readOnly": "true", "readOnlyMode": "always"}
}


class MasterDataSource(Protocol):
    """Interface for reading master tables by name."""

    def table(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class MasterDatabase:
    """A read-only JDBC source with predicate pushdown and column pruning.

    ``properties`` holds the user and password. ``connections`` sets the number of parallel
    connections used to read large tables.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 1

    def options(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "fetchsize": str(JDBC_FETCH_SIZE),
            **self.properties,
        }
        for prefix, read_only_options in READ_ONLY_PROPERTIES.items():
            if self.url.startswith(prefix):
                options.update(read_only_options)
        return options

    def table(self, name: str) -> DataFrame:
        """Read the master table columns that the jobs use, cast to their canonical types."""
        columns = [
            F.col(column.name).cast(column.dataType) for column in MASTER_SCHEMAS[name]
        ]
        qualified_name = f"{self.schema}.{name}" if self.schema else name
        reader = self._reader().option("dbtable", qualified_name)
        if self.connections > 1 and name in JDBC_PARTITION_COLUMNS:
            reader = reader.options(
                **self._key_ranges(qualified_name, JDBC_PARTITION_COLUMNS[name])
            )
        return reader.load().select(*columns)

    def _key_ranges(self, table: str, column: str) -> dict[str, object]:
        bounds_query = (
            f'SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {table}'
        )
        lower_bound, upper_bound = (
            self._reader().option("query", bounds_query).load().first()
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options())
