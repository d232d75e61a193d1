"""Snapshots of the warehouse inputs, archived in one folder with one Parquet table per input.

Reports query the snapshot tables directly. Jobs that need files, a lake, a database or a feed
run against a scratch copy, which this module restores with every row exactly as archived.
"""

from __future__ import annotations

import logging
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import filesystem
from salesmart.schema import (
    AUDIT_SCHEMA,
    DOUBLE,
    FINANCE_SCHEMA,
    LINE_SCHEMA,
    LONG,
    MASTER_SCHEMAS,
    PRICE_CHANGE_SCHEMA,
    POSTING_SCHEMA,
    RECEIVED_LINE_SCHEMA,
    TEXT,
    TILL_TIME,
    build_schema,
)
from salesmart.session import is_single_process, run_concurrently
from salesmart.sources import file_tasks
from salesmart.sources.finance import write_finance_sheet
from salesmart.sources.lake import Lake
from salesmart.sources.landing import LandingFolder
from salesmart.sources.masters import MasterDatabase, MasterDataSource
from salesmart.sources.object_store import ObjectStore, resolve_task_folder
from salesmart.workspace import create_scratch_folder

log = logging.getLogger(__name__)

CSV_ARCHIVES = ("landing_csv",)
PARQUET_ARCHIVES = ("landing_parquet_plain", "landing_parquet_alias")

_ARCHIVED_ROW_SCHEMA = build_schema(
    file_name=TEXT, row_pos=LONG, bill_no=TEXT, line_no=LONG
)
TABLE_SCHEMAS = {
    "lake_lines": LINE_SCHEMA,
    "incoming_lines": RECEIVED_LINE_SCHEMA,
    "landing_csv": build_schema(file_name=TEXT, line_pos=LONG, line_text=TEXT),
    "landing_parquet_plain": build_schema(
        _ARCHIVED_ROW_SCHEMA,
        product_code=TEXT,
        qty=DOUBLE,
        unit_price=DOUBLE,
        line_type=TEXT,
        ts=TILL_TIME,
    ),
    "landing_parquet_alias": build_schema(
        _ARCHIVED_ROW_SCHEMA,
        item_code=TEXT,
        quantity=DOUBLE,
        rate=DOUBLE,
        type=TEXT,
        txn_time=LONG,
    ),
    "price_changes": PRICE_CHANGE_SCHEMA,
    "finance_monthly": FINANCE_SCHEMA,
    "finance_postings": POSTING_SCHEMA,
    "bill_audits": AUDIT_SCHEMA,
    **MASTER_SCHEMAS,
}

# Row positions are unique within a file, so a chunk has at most 2^14 rows.
PIECE_POSITION_BITS = 14
NUM_DELIVERY_BATCHES = 3


class Snapshot:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def table(self, name: str) -> DataFrame:
        path = filesystem.join(self.folder, f"{name}.parquet")
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def restore_lake(
        self, uri: str | None = None, object_store: ObjectStore | None = None
    ) -> Lake:
        """Restore the archived lake lines to ``uri``, or to a scratch folder by default."""
        lake = Lake(
            self.spark, uri or create_scratch_folder(self.spark, "lake"), object_store
        )
        lake.replace(self.table("lake_lines"))
        return lake

    def restore_landing(
        self, archives: Sequence[str] = (*CSV_ARCHIVES, *PARQUET_ARCHIVES)
    ) -> LandingFolder:
        """Restore the archived files by writing chunks of bounded size and concatenating them."""
        staging_dir, landing_dir = (
            create_scratch_folder(self.spark, label) for label in ("pieces", "landing")
        )
        source, target = (
            resolve_task_folder(self.spark, path) for path in (staging_dir, landing_dir)
        )
        sorted_chunks = F.sort_array(
            F.collect_list(F.struct("piece_no", "stored_as"))
        ).stored_as
        files_df = (
            reduce(
                DataFrame.union, [self._write_pieces(name, source) for name in archives]
            )
            .repartition(self.spark.sparkContext.defaultParallelism, "file_name")
            .groupBy("file_name", "as_text")
            .agg(sorted_chunks.alias("pieces"))
        )
        files_df.mapInArrow(
            partial(file_tasks.join_pieces, source, target), files_df.schema
        ).count()
        return LandingFolder(self.spark, landing_dir)

    def restore_finance_sheet(self) -> str:
        path = filesystem.join(
            create_scratch_folder(self.spark, "finance"), "finance_monthly.csv"
        )
        write_finance_sheet(self.table("finance_monthly"), path)
        return path

    def restore_masters(
        self, *names: str, live: MasterDataSource | None = None
    ) -> MasterDataSource:
        """Return ``live`` if given, or restore the named tables to an in-memory Derby database.

        That database is visible only to its own process, so a cluster reads the archived tables.
        """
        if live is not None:
            return live
        if not is_single_process(self.spark):
            log.warning(
                "no master database was given; reading the tables in %s", self.folder
            )
            return self
        log.info(
            "no master database was given; restoring %s in memory", ", ".join(names)
        )
        java_system = self.spark._jvm.System
        derby_log_path = filesystem.join(
            java_system.getProperty("java.io.tmpdir"), "derby.log"
        )
        java_system.getProperties().putIfAbsent(
            "derby.stream.error.file", derby_log_path
        )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        first_table, *other_tables = names
        self.table(first_table).write.jdbc(f"{url};create=true", first_table)
        run_concurrently(
            self.spark,
            [partial(self.table(name).write.jdbc, url, name) for name in other_tables],
        )
        return MasterDatabase(self.spark, url)

    def replay_landing(self) -> Iterator[LandingFolder]:
        """Populate a new landing folder in batches, yielding it after each batch."""
        for landing_dir in self._deliver(self.restore_landing().location):
            yield LandingFolder(self.spark, landing_dir)

    def replay_feed(self) -> Iterator[str]:
        """Replay the incoming lines into a new feed folder, yielding it after each batch."""
        staging_dir = filesystem.join(
            create_scratch_folder(self.spark, "outbox"), "lines"
        )
        num_files = max(
            self.spark.sparkContext.defaultParallelism, NUM_DELIVERY_BATCHES
        )
        arrival_order = ["received_at", "source_file", "source_row"]
        self.table("incoming_lines").repartitionByRange(
            num_files, *arrival_order
        ).write.parquet(staging_dir)
        return self._deliver(staging_dir, suffix=".parquet")

    def _write_pieces(self, archive: str, target: file_tasks.TaskFolder) -> DataFrame:
        archive_df = self.table(archive)
        _, position_column, *data_columns = archive_df.columns
        is_csv = archive in CSV_ARCHIVES
        chunk_id = F.concat_ws(
            "/", "file_name", F.shiftright(position_column, PIECE_POSITION_BITS)
        )
        return (
            archive_df.withColumn("piece", chunk_id)
            .repartition("piece")
            .sortWithinPartitions("piece", position_column)
            .select("piece", *data_columns)
            .mapInArrow(
                partial(file_tasks.write_pieces, target, is_csv),
                "piece string, stored_as string",
            )
            .select(
                F.substring_index("piece", "/", 1).alias("file_name"),
                F.substring_index("piece", "/", -1).cast(LONG).alias("piece_no"),
                F.lit(is_csv).alias("as_text"),
                "stored_as",
            )
        )

    def _deliver(self, source_dir: str, suffix: str = "") -> Iterator[str]:
        target_dir = create_scratch_folder(self.spark, "inbox")
        source = resolve_task_folder(self.spark, source_dir)
        fs, source_path = source.open()
        _, target_path = resolve_task_folder(self.spark, target_dir).open()
        names = [
            name for name, _ in file_tasks.list_files(source) if name.endswith(suffix)
        ]
        # Simulate out-of-order delivery: a store's resent file may arrive before the original.
        names.sort(key=lambda name: zlib.crc32(name.encode()))
        for batch_index in range(NUM_DELIVERY_BATCHES):
            for name in names[batch_index::NUM_DELIVERY_BATCHES]:
                fs.move(f"{source_path}/{name}", f"{target_path}/{name}")
            yield target_dir
