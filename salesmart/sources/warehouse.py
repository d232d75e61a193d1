"""The warehouse: named Parquet tables under one folder, registered in Spark's catalog."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart import filesystem
from salesmart.schema import build_schema
from salesmart.sources.tables import ParquetTable

# Each save writes a new version of the table definition; the latest version is used.
TABLE_DEFINITION_PATTERN = re.compile(r"_table(\.\d+)?\.json")
# Zstandard compresses sales lines much better than Spark's default, Snappy.
COMPRESSION_CODEC = "zstd"


class Warehouse:
    """Parquet tables stored with their definitions, so sessions need no metastore to find them.

    ``database`` is the database name for SQL users; by default it is derived from the location.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root)
        location = filesystem.qualified_uri(spark, self.root)
        self.database = (
            database
            or f"salesmart_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        )

    def has(self, name: str) -> bool:
        """Return whether the table has been fully written."""
        return bool(self._definitions(name))

    def save(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Save ``df`` as table ``name`` and return it. A failure preserves any existing table."""
        schema = build_schema(**{field.name: field.dataType for field in df.schema})
        table_dir = filesystem.join(self.root, name)
        ParquetTable(
            self.spark,
            table_dir,
            schema,
            partition_by,
            sort_by,
            codec=COMPRESSION_CODEC,
        ).replace(df)
        definition = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "sort_by": sort_by,
        }
        versions = self._definitions(name)
        definition_path = filesystem.join(table_dir, f"_table.{len(versions):06d}.json")
        filesystem.write_marker(self.spark, definition_path, json.dumps(definition))
        self.register(name)
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> None:
        self.files(name).append(df)
        self.register(name)

    def table(self, name: str) -> DataFrame:
        """Read a table, registering it first if it is missing from the session's catalog."""
        if not self.spark.catalog.tableExists(self._qualified(name)):
            self.register(name)
        return self.spark.table(self._qualified(name))

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each of the given tables."""
        count_dfs = [
            self.table(name).select(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name in names
        ]
        return reduce(DataFrame.union, count_dfs)

    def files(self, name: str) -> ParquetTable:
        """Return the underlying Parquet table. Call :meth:`register` after changing its files."""
        if not (versions := self._definitions(name)):
            raise LookupError(f"the warehouse at {self.root} has no table {name}")
        table_dir = filesystem.join(self.root, name)
        definition = json.loads(filesystem.read_marker(self.spark, versions[-1]))
        schema = StructType.fromJson(definition["schema"])
        layout = definition["partition_by"], definition["sort_by"]
        return ParquetTable(
            self.spark, table_dir, schema, *layout, codec=COMPRESSION_CODEC
        )

    def register(self, name: str) -> None:
        """Register the current files as an external table in the catalog. No data is moved."""
        table = self.files(name)
        qualified_name = self._qualified(name)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {self._location(self.root)}"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({table.schema.toDDL()}) USING parquet {partition_clause}"
            f" LOCATION {self._location(table.root)}"
        )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(qualified_name)

    def _definitions(self, name: str) -> list[str]:
        table_dir = filesystem.join(self.root, name)
        file_names = filter(
            TABLE_DEFINITION_PATTERN.fullmatch,
            filesystem.list_directory(self.spark, table_dir),
        )
        return [
            filesystem.join(table_dir, file_name)
            for file_name in sorted(file_names, key=len)
        ]

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _location(self, directory: str) -> str:
        fs, path = filesystem.resolve_path(self.spark, directory)
        qualified_path = fs.makeQualified(path).toString()
        return "'" + qualified_path.replace("\\", "\\\\").replace("'", "\\'") + "'"
