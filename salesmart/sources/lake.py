"""Data lake of deduplicated sales lines, stored as Parquet in ``year=YYYY/month=MM/store=ID``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart import filesystem
from salesmart.functions.calendar import Period
from salesmart.operators.dedup import build_key_pruning_filters
from salesmart.schema import INT, LINE_KEY, LINE_ORDER, LINE_SCHEMA, TEXT, build_schema
from salesmart.session import create_local_dataframe
from salesmart.sources.object_store import ObjectStore
from salesmart.sources.tables import ROWS_PER_FILE, ParquetTable, PartitionValues

PARTITION_KEY = ("year", "month", "store")

# The month is written as a string to keep its leading zero, and read as an integer.
_PARTITION_WRITE_SCHEMA = build_schema(year=INT, month=TEXT, store=TEXT)
PARTITION_SCHEMA = build_schema(year=INT, month=INT, store=TEXT)
_PARTITION_PATH_PATTERN = r"/year=([^/]*)/month=([^/]*)/store=([^/]*)/[^/]*\z"


class Partition(NamedTuple):
    """A lake partition, identified by year, month and store."""

    year: int
    month: int
    store: str

    def __str__(self) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self._fields, self.as_written())
        )

    def as_written(self) -> PartitionValues:
        return self.year, f"{self.month:02d}", self.store

    def matches(self) -> Column:
        return (
            (F.col("year") == self.year)
            & (F.col("month") == self.month)
            & (F.col("store") == self.store)
        )


def partition_columns() -> dict[str, Column]:
    """Return expressions for a line's partition columns, typed as in the read schema."""
    return {
        "year": F.year("business_date"),
        "month": F.month("business_date"),
        "store": F.col("store_id"),
    }


class Lake:
    """A data lake at a path or URI. ``schema`` may add extra columns, such as lineage."""

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        object_store: ObjectStore | None = None,
        rows_per_file: int = ROWS_PER_FILE,
        schema: StructType = LINE_SCHEMA,
    ) -> None:
        self.spark = spark
        self.root = object_store.attach(spark, uri) if object_store else str(uri)
        self.columns = schema.names
        self._read_schema = build_schema(schema, PARTITION_SCHEMA)
        write_schema = build_schema(schema, _PARTITION_WRITE_SCHEMA)
        self.table = ParquetTable(
            spark,
            self.root,
            write_schema,
            PARTITION_KEY,
            LINE_ORDER,
            rows_per_file,
            gather=True,
        )

    def read(self) -> DataFrame:
        """Read all lines, including the ``year``, ``month`` and ``store`` partition columns."""
        self.table.check_whole()
        return self.spark.read.schema(self._read_schema).parquet(self.root)

    def lines(self, period: Period | None = None) -> DataFrame:
        """Read the canonical columns. A ``period`` filters the rows and prunes other months."""
        df = self.read()
        if period:
            df = df.filter(
                period.touches(F.col("year") * 100 + F.col("month")) & period.contains()
            )
        return df.select(*self.columns)

    def lines_near(self, batch_df: DataFrame) -> DataFrame:
        """Read a pruned subset of :meth:`lines` with every line whose key is in ``batch_df``."""
        self.table.check_whole()
        store_ids, bill_filter = build_key_pruning_filters(batch_df)
        return (
            self.table.read_where("store", store_ids)
            .filter(bill_filter)
            .select(*self.columns)
        )

    def read_partition(self, partition: Partition) -> DataFrame:
        """Read one partition without listing or reading the files of any other."""
        self.table.check_whole()
        path = self.table.partition_folder(partition.as_written())
        if not filesystem.exists(self.spark, path):
            return create_local_dataframe(self.spark, [], self._read_schema)
        return self.spark.read.load(
            path, "parquet", self._read_schema, basePath=self.root
        )

    def row_counts(self, count_column: str = "row_count") -> DataFrame:
        """Count the rows in each partition."""
        return self.read().groupBy(*PARTITION_KEY).agg(F.count("*").alias(count_column))

    def file_counts(self) -> DataFrame:
        """Return ``data_files`` and ``data_bytes`` per partition, using only the file listing."""
        files_df = self.spark.read.load(
            self.root,
            "binaryFile",
            pathGlobFilter="*.parquet",
            recursiveFileLookup=True,
        )
        year, month, store = (
            F.regexp_extract("path", _PARTITION_PATH_PATTERN, group)
            for group in (1, 2, 3)
        )
        # Partition values are URL-encoded in paths, except that a plus sign is literal.
        store = F.url_decode(F.replace(store, F.lit("+"), F.lit("%2B")))
        return files_df.groupBy(
            year.cast(INT).alias("year"),
            month.cast(INT).alias("month"),
            store.alias("store"),
        ).agg(F.count("*").alias("data_files"), F.sum("length").alias("data_bytes"))

    def replace(
        self, lines_df: DataFrame, observation: Observation | None = None
    ) -> None:
        """Overwrite the entire lake with ``lines_df``."""
        self.table.replace(self._placed(lines_df), observation)

    def append(self, lines_df: DataFrame) -> None:
        self.table.append(self._placed(lines_df))

    def replace_partitions(self, lines_df: DataFrame) -> list[Partition]:
        """Overwrite the partitions present in ``lines_df`` and return them."""
        partitioned_df = self._placed(lines_df)
        partition_values = self.table.partitions_of(partitioned_df)
        self.table.rewrite_partitions(partition_values, partitioned_df)
        return [
            Partition(year, int(month), store)
            for year, month, store in partition_values
        ]

    def rewrite(self, partitions: list[Partition]) -> None:
        """Compact the given partitions into as few sorted files as needed."""
        partition_values = [partition.as_written() for partition in partitions]
        df = self.table.read_partitions(partition_values)
        self.table.rewrite_partitions(partition_values, df, fewest_files=True)

    def upsert(
        self, superseded_df: DataFrame, updates_df: DataFrame, inserts_df: DataFrame
    ) -> None:
        """Replace the stored lines in ``superseded_df`` with ``updates_df`` and add ``inserts_df``.

        A line is replaced in a single rewrite, even if it moves to another partition. Inserts into
        the affected partitions are included in that rewrite; the rest are appended.
        """
        old_df, new_df, added_df = map(
            self._placed, (superseded_df, updates_df, inserts_df)
        )
        in_rewrite = self.table.within(self.table.partitions_of(old_df.union(new_df)))
        self.table.exchange(old_df, new_df.union(added_df.filter(in_rewrite)), LINE_KEY)
        self.table.append(added_df.filter(~in_rewrite))

    def exchange(self, deletes_df: DataFrame, inserts_df: DataFrame) -> None:
        """Delete and insert lines in a single rewrite of only the affected partitions."""
        self.table.exchange(
            self._placed(deletes_df), self._placed(inserts_df), LINE_KEY
        )

    def recover(self) -> None:
        """Complete any rewrite left pending by an interrupted run."""
        self.table.recover()

    def _placed(self, lines_df: DataFrame) -> DataFrame:
        partition_exprs = partition_columns()
        partition_exprs["month"] = F.lpad(partition_exprs["month"].cast(TEXT), 2, "0")
        return lines_df.select(*self.columns).withColumns(partition_exprs)
