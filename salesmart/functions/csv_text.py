"""Column expressions for parsing raw CSV lines.

Spark's CSV reader applies one header to a whole scan and tolerates unclosed quotes. Landing files
have varying headers and need strict validation, so they are read as text and parsed here.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD = "standard"
SEMICOLON = "semicolon"
EPOCH = "epoch"

# Header prefix that identifies the epoch dialect.
EPOCH_HEADER_START = "ts,bill_no"
# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Matches the contents of a quoted field, including escaped (doubled) quotes.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
# Matches a separator and the field after it. An unclosed quote consumes the rest of the line.
_FIELD = '{0}("' + _QUOTED_TEXT + '(?:"[^{0}]*+)?|[^{0}]*+)'
# Matches an opening, closing or escape quote and captures the text up to the next such quote.
_SPECIAL_QUOTE = r'(?s)\G"((?<=\A")[^"]*|"[^"]*|.*)'


def dialect_of(header: Column) -> Column:
    """Detect a file's CSV dialect from its header alone; return null if there is no header."""
    return (
        F.when(header.contains(";"), SEMICOLON)
        .when(header.startswith(EPOCH_HEADER_START), EPOCH)
        .when(header.isNotNull(), STANDARD)
    )


def dialect_separator(dialect: Column) -> Column:
    return F.when(dialect == SEMICOLON, ";").otherwise(",")


def split_fields(line: Column, dialect: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a plain split."""
    separator = dialect_separator(dialect)
    field_pattern = F.when(dialect == SEMICOLON, _FIELD.format(";")).otherwise(
        _FIELD.format(",")
    )
    extracted_fields = F.regexp_extract_all(F.concat(separator, line), field_pattern, 1)
    return F.when(line.contains('"'), extracted_fields).otherwise(
        F.split(line, separator)
    )


def is_malformed(fields: Column, header_width: Column) -> Column:
    """Check whether a line has more fields than its header or an unclosed quote."""
    last_field = F.element_at(fields, -1)
    has_unclosed_quote = last_field.startswith('"') & last_field.rlike(
        rf'\A"{_QUOTED_TEXT}\z'
    )
    return (F.size(fields) > header_width) | has_unclosed_quote


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Fields that do not start with a quote are unchanged."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, _SPECIAL_QUOTE, "$1")
    ).otherwise(field)


def field_at(fields: Column, position: Column) -> Column:
    """Return the unquoted field at a 1-based position, or null if it is out of range."""
    return unquote(F.get(fields, position - 1))


def unless_null_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return ``text``, or null if it matches one of ``tokens``. Tokens must not contain commas."""
    return F.when(F.find_in_set(text, F.lit(",".join(tokens))) == 0, text)
