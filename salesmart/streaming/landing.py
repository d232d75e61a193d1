"""Streaming ingestion from the landing folder into the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.file_names import name_order
from salesmart.ingest.normalize import read_landing_batch
from salesmart.maintenance.changes import is_new, deduplicate_and_join_loaded
from salesmart.maintenance.updates import apply_changes
from salesmart.operators.dedup import keep_first
from salesmart.schema import LONG, TEXT, build_schema
from salesmart.sources.lake import Lake
from salesmart.sources.landing import LandingFolder
from salesmart.streaming.base import MAX_FILES_PER_BATCH, StreamingJob
from salesmart.workspace import materialize

FILE_VALIDATION_SCHEMA = build_schema(
    source_file=TEXT, layout=TEXT, reason=TEXT, data_rows=LONG
)


def watch_landing(
    folder: LandingFolder, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Return a stream of new file names. Files must be placed in the folder atomically.

    Spark's file source ignores empty and hidden files. Emitting a null name on every trigger
    forces a batch that checks for them even when no other files have arrived.
    """
    discovered_files = (
        folder.spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        # The default maxFileAge would skip files with a modification time over a week old.
        .options(maxFilesPerTrigger=max_files, maxFileAge="36500d")
        .load(folder.location)
        .select(F.substring_index("path", "/", -1).alias("source_file"))
    )
    heartbeats = (
        folder.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return discovered_files.union(heartbeats.select(F.lit(None).cast(TEXT)))


class LandingStream(StreamingJob):
    """Upserts new valid files into the lake and records the rejection reason for invalid ones.

    The result matches a full load of the folder regardless of arrival order: if an original file
    arrives after its resend, its lines replace those of the resend.
    """

    def __init__(self, folder: LandingFolder, lake: Lake, home: str) -> None:
        super().__init__(folder.spark, home)
        self.folder = folder
        self.lake = lake
        self.verdicts = self.batch_log("files", FILE_VALIDATION_SCHEMA)
        self.swept = self.table(
            "swept", build_schema(source_file=TEXT, batch=LONG), ["batch"]
        )
        lake.table.create_if_absent()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.in_batches(stream, self.merge)

    def merge(self, discovered_files: DataFrame, batch_id: int) -> None:
        self.lake.recover()
        files = materialize(self._new_files(discovered_files, batch_id))
        if files.isEmpty():
            return
        landing_batch = read_landing_batch(self.folder, files)
        precedes_loaded = F.struct(*name_order()) < F.struct(
            *name_order("loaded.source_file")
        )
        lines = landing_batch.lines()
        candidates = deduplicate_and_join_loaded(
            keep_first, lines, self.lake.lines_near(lines)
        )
        apply_changes(self.lake, candidates.filter(is_new() | precedes_loaded))
        self.verdicts.overwrite_partition((batch_id,), landing_batch.files)
        self.swept.append(
            files.filter(_is_empty_or_hidden_file()).withColumn(
                "batch", F.lit(batch_id)
            )
        )

    def result(self) -> DataFrame:
        return self.lake.lines()

    def quarantined(self) -> DataFrame:
        return (
            self.verdicts.read()
            .dropna(subset="reason")
            .select("source_file", "reason", "batch")
        )

    def _new_files(self, discovered_files: DataFrame, batch_id: int) -> DataFrame:
        files = self.folder.source_files()
        processed_files = self.swept.read().filter(F.col("batch") < batch_id)
        return files.join(discovered_files, "source_file", "left_semi").union(
            files.filter(_is_empty_or_hidden_file()).join(
                processed_files, "source_file", "left_anti"
            )
        )


def _is_empty_or_hidden_file() -> Column:
    return (F.col("size_bytes") == 0) | F.col("source_file").rlike("^[._]")
