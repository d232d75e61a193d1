"""Strict parsers for numbers and timestamps in point-of-sale (POS) exports.

Each parser returns null for malformed or out-of-range values instead of raising. Results are
independent of the session time zone.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from salesmart.schema import DATE, LONG, TILL_TIME

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
# yyyyMMdd
COMPACT_DATE_PATTERN = r"(?!0000)(\d{4})(\d\d)(\d\d)"
# yyyy-MM-dd HH:mm:ss, with a space or T separator
ISO_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
# dd-MM-yyyy HH:mm:ss, leading zeros optional
DAY_FIRST_TIME_PATTERN = r"(\d\d?)-(\d\d?)-(?!0000)(\d{4}) (\d\d?:\d\d?:\d\d?)"
# Timestamp suffix: Z or +/-HH:mm (up to 18 hours, colon optional)
ZONE_OFFSET_PATTERN = r"(?<=\d) ?(?:Z|([+-])(0\d|1[0-8]):?([0-5]\d)) *\z"

MICROS_PER_SECOND = 1_000_000
# Supported range in epoch microseconds: 0001-01-01 00:00:00 to 9999-12-31 23:59:59.999999.
EARLIEST_MICROS = -62_135_596_800_000_000
LATEST_MICROS = 253_402_300_799_999_999


def _match_or_null(text: Column, pattern: str) -> Column:
    """Return the trimmed ``text`` if it fully matches ``pattern``, otherwise null."""
    return F.when(text.rlike(rf"\A *+{pattern} *+\z"), F.trim(text))


def parse_integer(text: Column, data_type: DataType) -> Column:
    return _match_or_null(text, INTEGER_PATTERN).try_cast(data_type)


def parse_decimal(text: Column, data_type: DataType) -> Column:
    """Parse a decimal (no exponent or grouping) as ``data_type``, rounding half away from zero."""
    return _match_or_null(text, DECIMAL_PATTERN).try_cast(data_type)


def parse_compact_date(text: Column) -> Column:
    iso_text = F.regexp_replace(text, COMPACT_DATE_PATTERN, "$1-$2-$3")
    return F.when(text.rlike(rf"\A{COMPACT_DATE_PATTERN}\z"), iso_text.try_cast(DATE))


def parse_text_time(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO timestamp, falling back to the given Spark datetime patterns in order."""
    # Parse as UTC so timestamps in the session time zone's DST gap are not shifted.
    utc_text = F.concat(F.trim(text), F.lit(" Z"))
    fallback_micros = [
        F.unix_micros(F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")))
        for pattern in other_formats
    ]
    return F.coalesce(
        _match_or_null(text, ISO_TIME_PATTERN).try_cast(TILL_TIME),
        *map(from_epoch_micros, fallback_micros),
    )


def parse_day_first_time(text: Column) -> Column:
    iso_text = F.regexp_replace(
        _match_or_null(text, DAY_FIRST_TIME_PATTERN),
        DAY_FIRST_TIME_PATTERN,
        "$3-$2-$1 $4",
    )
    return iso_text.try_cast(TILL_TIME)


def parse_with_offset(text: Column, parser: Callable[[Column], Column]) -> Column:
    """Strip any zone offset, parse the rest with ``parser``, and apply the offset to get UTC."""
    sign, hours, minutes = (
        F.regexp_extract(text, ZONE_OFFSET_PATTERN, group) for group in (1, 2, 3)
    )
    offset_minutes = F.concat(sign, hours).try_cast(LONG) * 60 + F.concat(
        sign, minutes
    ).try_cast(LONG)
    offset = F.expr("INTERVAL 1 MINUTE") * F.coalesce(offset_minutes, F.lit(0))
    return parser(F.regexp_replace(text, ZONE_OFFSET_PATTERN, "")) - offset


def parse_epoch_time(text: Column) -> Column:
    return from_epoch_seconds(parse_integer(text, LONG))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC wall-clock timestamp."""
    micros = F.try_multiply(seconds, F.lit(MICROS_PER_SECOND).cast(LONG))
    return from_epoch_micros(micros.try_cast(LONG))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast(TILL_TIME)
    elapsed = F.expr("INTERVAL '0.000001' SECOND") * micros
    return F.when(micros.between(EARLIEST_MICROS, LATEST_MICROS), epoch + elapsed)
