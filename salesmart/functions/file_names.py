"""Parse landing file names of the form ``SALES_<store>_<yyyyMMdd>[_...].<csv|parquet>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.parsing import parse_compact_date

CSV = "csv"
PARQUET = "parquet"


def file_format(name: Column | str) -> Column:
    """Return ``csv`` or ``parquet`` based on the extension (case-insensitive), otherwise null."""
    return F.when(F.regexp_like(name, F.lit(r"(?i)\.csv\z")), CSV).when(
        F.regexp_like(name, F.lit(r"(?i)\.parquet\z")), PARQUET
    )


def parse_file_name(name: Column | str) -> dict[str, Column]:
    """Extract ``store_id`` and ``business_date``. Both are null if either is missing or invalid."""
    tokens = F.split(F.regexp_replace(name, r"\.[^.]*\z", ""), "_")
    store_id = F.get(tokens, 1)
    business_date = parse_compact_date(F.get(tokens, 2))
    is_valid = (store_id != "") & business_date.isNotNull()
    return {
        "store_id": F.when(is_valid, store_id),
        "business_date": F.when(is_valid, business_date),
    }


def name_order(name: str = "source_file") -> list[Column]:
    """Return the sort keys for file load order. ``X.csv`` sorts before its resend ``X_r1.csv``."""
    return [F.lower(name), F.col(name)]
