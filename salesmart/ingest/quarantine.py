"""Permissive load that quarantines invalid rows instead of rejecting the whole file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from salesmart.functions.amounts import zero_if_null
from salesmart.ingest.load import LoadError
from salesmart.ingest.normalize import LandingBatch
from salesmart.schema import NUMBERED_LINE_SCHEMA
from salesmart.session import run_concurrently
from salesmart.sources.warehouse import Warehouse

USABLE_LINES = "usable_lines"
QUARANTINED_ROWS = "quarantined_rows"
QUARANTINED_FILES = "quarantined_files"
TABLES = (USABLE_LINES, QUARANTINED_ROWS, QUARANTINED_FILES)


def quarantine_bad_rows(batch: LandingBatch, warehouse: Warehouse) -> None:
    """Write a batch to three tables: valid lines, invalid rows, and files that could not be read.

    Raises ``LoadError`` unless the first two account for all data rows of every readable file.
    """
    has_error = F.col("fault").isNotNull()
    tables = {
        USABLE_LINES: batch.rows.filter(~has_error).select(*NUMBERED_LINE_SCHEMA.names),
        QUARANTINED_ROWS: batch.rows.filter(has_error).select(
            "source_file",
            "source_row",
            F.col("fault").alias("reason"),
            "bad_column",
            "raw_text",
        ),
        QUARANTINED_FILES: batch.files.filter(F.col("data_rows").isNull()).select(
            "source_file", "reason"
        ),
    }
    valid_df, quarantined_df, _ = run_concurrently(
        warehouse.spark,
        [partial(warehouse.save, name, df) for name, df in tables.items()],
    )

    written_df = valid_df.select("source_file").union(
        quarantined_df.select("source_file")
    )
    count_mismatch = (
        batch.files.join(
            written_df.groupBy("source_file").count(), "source_file", "left"
        )
        .filter(zero_if_null("data_rows") != zero_if_null("count"))
        .first()
    )
    if count_mismatch:
        raise LoadError(
            f"the stored rows of {count_mismatch.source_file} do not add up to its data rows"
        )
