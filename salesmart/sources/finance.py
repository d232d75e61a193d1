"""Reader and writer for the finance team's manually maintained CSV of monthly revenue."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import FINANCE_SCHEMA

log = logging.getLogger(__name__)

MAX_LOGGED_AMOUNTS = 20

_SHEET_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_finance_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``month`` and ``revenue_inr`` by header name, logging and nulling unparseable amounts.

    Schema inference is disabled because it would parse a month such as ``2024-01`` as a timestamp.
    """
    raw_sheet = _read_raw_sheet(spark, path)
    for month, raw_amount in _filter_unparseable(raw_sheet).take(MAX_LOGGED_AMOUNTS):
        log.warning(
            "finance's figure for %s is not a plain number: %r", month, raw_amount
        )
    return raw_sheet.select(
        *(F.col(field.name).try_cast(field.dataType) for field in FINANCE_SCHEMA)
    )


def find_unparseable_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw ``month`` and ``revenue_inr`` of rows with a non-blank, unparseable amount."""
    return _filter_unparseable(_read_raw_sheet(spark, path))


def _read_raw_sheet(spark: SparkSession, path: str) -> DataFrame:
    # Use a nullValue that never occurs, so empty cells are null and a quoted "" stays a string.
    raw_sheet = spark.read.csv(
        str(path), multiLine=True, nullValue="\0", **_SHEET_CSV_OPTIONS
    )
    return raw_sheet.select(*FINANCE_SCHEMA.names)


def _filter_unparseable(raw_sheet: DataFrame) -> DataFrame:
    raw_amount = F.col("revenue_inr")
    parsed_amount = raw_amount.try_cast(FINANCE_SCHEMA["revenue_inr"].dataType)
    return raw_sheet.filter((F.trim(raw_amount) != "") & parsed_amount.isNull())


def write_finance_sheet(finance: DataFrame, output_dir: str) -> None:
    finance.select(*FINANCE_SCHEMA.names).write.csv(
        str(output_dir), **_SHEET_CSV_OPTIONS
    )
