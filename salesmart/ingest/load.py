"""Load a landing folder into the lake."""

from __future__ import annotations

import logging
from dataclasses import asdict, astuple, dataclass, fields

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart import filesystem
from salesmart.functions.amounts import zero_if_null, sum_where
from salesmart.functions.calendar import Period
from salesmart.functions.file_names import name_order
from salesmart.ingest.normalize import LandingBatch, read_landing_batch
from salesmart.operators.dedup import keep_first
from salesmart.operators.fingerprint import (
    DIGEST_SUMS,
    checksum_from_sums,
    compute_digest_sums,
)
from salesmart.schema import LONG, TEXT, build_schema
from salesmart.session import create_local_dataframe
from salesmart.sources.lake import PARTITION_KEY, Lake, Partition
from salesmart.sources.landing import LandingFolder
from salesmart.sources.tables import ParquetTable
from salesmart.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# Maximum number of rejected files to log. The persisted lists are never truncated.
LOGGED_FILES = 20


class LoadError(RuntimeError):
    """Raised when a load fails."""


class NoSourceFilesError(LoadError):
    """Raised when the landing folder has no CSV or Parquet files, to avoid emptying the lake."""


class BadFileError(LoadError):
    """Raised when a strict load encounters an invalid file."""

    def __init__(self, source_file: str, reason: str) -> None:
        super().__init__(f"cannot load {source_file}: {reason}")
        self.source_file = source_file
        self.reason = reason


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. The last three fields are computed from the lake after the write."""

    files_found: int
    files_set_aside: int
    rows_before: int
    duplicates_removed: int
    rows_after: int
    partitions_written: int
    lake_rows: int
    checksum: str

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(spark, [astuple(self)], REPORT_SCHEMA)


REPORT_SCHEMA = build_schema(
    **{
        field.name: TEXT if field.type == "str" else LONG
        for field in fields(LoadReport)
    }
)


class LoadAudit:
    """Audit log of completed loads, stored outside the lake. Re-recording a run overwrites it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._runs = ParquetTable(
            spark,
            filesystem.join(root, "runs"),
            build_schema(REPORT_SCHEMA, run=TEXT),
            ["run"],
        )
        self._set_aside = ParquetTable(
            spark,
            filesystem.join(root, "set_aside"),
            build_schema(source_file=TEXT, reason=TEXT, run=TEXT),
            ["run"],
        )

    def record(
        self, run: str, report: LoadReport, rejected_files_df: DataFrame
    ) -> None:
        self._set_aside.overwrite_partition((run,), rejected_files_df)
        self._runs.overwrite_partition((run,), report.to_frame(self.spark))

    def runs(self) -> DataFrame:
        return self._runs.read().select("run", *REPORT_SCHEMA.names)

    def set_aside(self) -> DataFrame:
        return self._set_aside.read().select("run", "source_file", "reason")


def load_landing(
    folder: LandingFolder,
    lake: Lake,
    *,
    strict: bool = False,
    audit: LoadAudit | None = None,
    run: str = "latest",
) -> LoadReport:
    """Overwrite the lake with the deduplicated lines from a landing folder.

    All files are read and validated before the lake is modified. Invalid files are rejected in
    full; with ``strict``, the first one in load order fails the load instead. The load is
    idempotent, even when rerun after an interrupted write.
    """
    with scratch_scope(folder.spark):
        batch = read_landing_batch(folder)
        files_found, files_rejected, rows_before = _count_files_and_rows(batch)
        if not files_found:
            raise NoSourceFilesError(f"no CSV or Parquet file in {folder.location}")
        if files_rejected:
            if strict:
                raise BadFileError(*batch.bad_files().orderBy(*name_order()).first())
            _log_bad_files(batch)

        write_metrics = Observation()
        lake.replace(keep_first(batch.lines()), write_metrics)
        rows_after = write_metrics.get["rows"] if rows_before else 0
        report = LoadReport(
            files_found,
            files_rejected,
            rows_before,
            rows_before - rows_after,
            rows_after,
            *_compute_lake_stats(lake),
        )
        if report.lake_rows != rows_after:
            raise LoadError(
                f"wrote {rows_after} lines, but {lake.root} holds {report.lake_rows}"
            )
        if audit:
            audit.record(run, report, batch.bad_files())
    log.info("loaded %s into %s: %s", folder.location, lake.root, asdict(report))
    return report


def backfill_month(
    folder: LandingFolder, lake: Lake, year: int, month: int
) -> tuple[list[Partition], DataFrame]:
    """Backfill one month, reading only the files whose names contain a date in that month.

    Only partitions that receive rows are overwritten. Returns them and the month's rejected files.
    """
    lake.recover()
    files_df = folder.source_files().filter(Period.month(year, month).contains())
    batch = read_landing_batch(folder, files_df)
    _log_bad_files(batch)
    return (
        lake.replace_partitions(materialize(keep_first(batch.lines()))),
        batch.bad_files(),
    )


def _count_files_and_rows(batch: LandingBatch) -> tuple[int, int, int]:
    is_valid = F.col("reason").isNull()
    return batch.files.agg(
        F.count("*"), F.count_if(~is_valid), sum_where(is_valid, F.col("data_rows"))
    ).first()


def _compute_lake_stats(lake: Lake) -> tuple[int, int, str]:
    """Compute the lake's partition count, row count and checksum in a single scan."""
    total_rows = zero_if_null(F.sum("row_count"))
    checksum = checksum_from_sums(total_rows, [F.sum(name) for name in DIGEST_SUMS])
    return (
        compute_digest_sums(lake.read(), PARTITION_KEY)
        .agg(F.count("*"), total_rows, checksum)
        .first()
    )


def _log_bad_files(batch: LandingBatch) -> None:
    for file_name, reason in (
        batch.bad_files().orderBy(*name_order()).take(LOGGED_FILES)
    ):
        log.warning("set aside %s: %s", file_name, reason)
