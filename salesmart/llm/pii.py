"""PII detection and redaction using only column expressions, with no shuffle.

For each PII type, a regex finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. The patterns neither recurse nor rescan a run of
characters, so they take linear time on any text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.spans import (
    slice_utf32,
    let,
    prefix_scan,
    replace_spans,
    encode_utf32,
)
from salesmart.llm.tasks import sanitized_text

# Confidence scores range from 0 to 100.
MIN_SCORE = 50
CONTEXT_BOOST = 30
CONTEXT_PENALTY = -20
CHARS_BEFORE, CHARS_AFTER = 40, 20

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: int>>"


def passes_luhn(number: Column) -> Column:
    """Return whether a string has 12 to 19 digits and a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def validate_digits(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(number), validate_digits)


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN (uppercase letters, digits and spaces) passes the ISO 7064 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda number: F.length(_extract_digits(number)).between(
        min_digits, max_digits
    )


def _has_valid_octets(address: Column) -> Column:
    octets = F.split(address, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_valid_ssn(social_security_number: Column) -> Column:
    return ~social_security_number.rlike("^(000|666|9)|-00-|-0000")


def _looks_random(secret: Column) -> Column:
    n_distinct_chars = F.size(F.array_distinct(F.split(secret, "")))
    return secret.rlike("[0-9]") & secret.rlike("[A-Za-z]") & (n_distinct_chars >= 10)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. Every ``pattern`` match must contain a digit or an ``@``."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    # Base score of a validated span with no context words nearby.
    score: int
    cues: Sequence[str]
    counter_cues: Sequence[str] = ()


PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "teléfono",
)

# The first five are reported regardless of context; the last three require a context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        90,
        ("email", "e-mail", "mailto", "contact"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        70,
        ("ip", "address", "host", "server", "client", "login"),
        ("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        passes_luhn,
        70,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        ("isbn", "order", "tracking", "serial"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_digit_count(9, 15),
        70,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        passes_mod_97,
        80,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_valid_ssn,
        35,
        ("ssn", "social security", "taxpayer"),
        ("part", "order", "serial"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(])(?<![0-9)][ .-])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{4}(?![ .-]?[0-9])",
        _has_digit_count(9, 12),
        35,
        PHONE_CONTEXT_WORDS,
        ("order", "invoice", "serial"),
    ),
    Recognizer(
        "credential",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        _looks_random,
        25,
        (
            "password",
            "passwd",
            "secret",
            "token",
            "api key",
            "api_key",
            "apikey",
            "bearer",
        ),
        ("commit", "checksum", "sha256", "md5"),
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return PII spans scoring at least ``min_score``, ordered by start and then by recognizer.

    Each span has a ``kind``, ``start`` and ``end`` (exclusive) offsets in code points, and a
    ``score``. Matches of the same type are leftmost and non-overlapping, and substrings of a
    rejected match are not retried. Spans of different types may overlap.
    """

    def find_spans(input_text: Column, utf32_text: Column) -> Column:
        spans = [
            _find_scored_spans(input_text, utf32_text, *entry)
            for entry in enumerate(recognizers)
        ]
        sorted_spans = F.sort_array(F.concat(*spans))["span"]
        return F.filter(sorted_spans, lambda span: span["score"] >= min_score)

    def prefilter_and_find_spans(input_text: Column) -> Column:
        spans = let(
            encode_utf32(input_text),
            lambda utf32_text: find_spans(input_text, utf32_text),
        )
        return F.when(input_text.rlike("[0-9@]"), spans).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    return let(text, prefilter_and_find_spans)


def find_pii(docs: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id`` and the :func:`pii_spans` of its full text as ``spans``.

    A null or empty text has no spans. Rows are processed independently, so duplicates and null ids
    are preserved. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", pii_spans(sanitized_text(), **options).alias("spans"))


def redact(docs: DataFrame, **options) -> DataFrame:
    """Replace each PII span with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. A null text stays null. All rows and columns
    are preserved, and ``n_chars`` is recomputed if present.
    """

    def build_placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    def redact_text(text: Column) -> Column:
        return let(
            pii_spans(text, **options),
            lambda spans: replace_spans(text, spans, build_placeholder),
        )

    redacted = docs.withColumn(
        "text", F.when(F.isnotnull("text"), let(sanitized_text(), redact_text))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def _find_scored_spans(
    text: Column, utf32_text: Column, recognizer_idx: int, recognizer: Recognizer
) -> Column:
    """Return one recognizer's validated matches as scored spans with their sort keys."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        left_context = slice_utf32(
            utf32_text, F.greatest(start - CHARS_BEFORE, F.lit(0)), start
        )
        context_window = F.concat_ws(
            " ", left_context, slice_utf32(utf32_text, end, end + CHARS_AFTER)
        )
        span = F.struct(
            F.lit(recognizer.kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            let(
                context_window, lambda context: _score_match(recognizer, context)
            ).alias("score"),
        )
        sortable_span = F.struct(
            start.alias("start"),
            F.lit(recognizer_idx).alias("order"),
            span.alias("span"),
        )
        return F.when(recognizer.confirms(match), sortable_span)

    def locate_matches(matches: Column) -> Column:
        # A match's end offset is the cumulative length of the gaps and matches, itself included.
        gaps = F.slice(F.split(text, recognizer.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, prefix_scan(lengths, operator.add), build_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = F.lit(recognizer.score)
    words_by_adjustment = {
        CONTEXT_BOOST: recognizer.cues,
        CONTEXT_PENALTY: recognizer.counter_cues,
    }
    for adjustment, words in words_by_adjustment.items():
        if words:
            words_pattern = "|".join(rf"\Q{word}\E" for word in words)
            has_context_word = context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{words_pattern})(?!\p{{L}})"
            )
            score += F.when(has_context_word, adjustment).otherwise(0)
    return F.least(score, F.lit(100))
