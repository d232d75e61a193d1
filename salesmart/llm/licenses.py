"""Detect licenses by matching digests of normalized text.

Normalization follows the SPDX matching guidelines: case, punctuation, whitespace, list numbering,
copyright lines and spelling variants are ignored. Any other difference prevents a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.known_licenses import CATEGORIES, known_licenses
from salesmart.llm.spans import let
from salesmart.llm.tasks import settle, sanitized_text
from salesmart.operators.joins import join_lookup

UNKNOWN = "unknown"

# Matches a copyright statement up to the end of the line or a license notice on the same line.
COPYRIGHT_PATTERN = (
    r"(?:copyright\h*+(?:\(c\)|©|\d{4})|\(c\)\h*+\d{4}|©)"
    r".*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|$)"
)
LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z])[.)]\h(?=\p{L})"
LINE_PREFIX_PATTERN = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n\r(©]*+(?:{COPYRIGHT_PATTERN}|\(?{LIST_NUMBER_PATTERN})"
)

# Equivalent spellings, with spaces removed. Results only need to compare equal, not be real words.
SPELLING_VARIANTS = {
    "z": "s",
    "ll": "l",
    "our": "or",
    "ence": "ense",
    "tre": "ter",
    "ogue": "og",
    "gement": "gment",
    "programme": "program",
    "whilst": "while",
    "https": "http",
    "copyrightowner": "copyrightholder",
}
# When it precedes a license, this phrase is treated as part of the copyright statement.
ALL_RIGHTS_RESERVED = "allrightsreserved"


def scan_licenses(docs: DataFrame, reference_df: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against known licenses.

    ``reference_df`` must have ``license_id``, ``category`` and ``text`` columns. Returns
    ``doc_id``, ``digest`` (SHA-256 of the normalized text), ``license_id`` (set only for a
    full-text match), ``licenses`` (the full-text match, otherwise all paragraph and line matches)
    and ``category`` (the most restrictive among them, or ``unknown``). If several licenses share
    the same normalized text, the smallest ID is reported.

    Null text is treated as empty and matches nothing; all other text is scanned in full. Rows are
    deduplicated by ID and normalized text, including rows with a null ID. Other columns are
    ignored. Either input may be empty.
    """
    reference_df = (
        known_licenses(docs.sparkSession) if reference_df is None else reference_df
    )
    license_digests = settle(
        reference_df.select(
            "license_id", "category", _join_lines(_normalize_lines()).alias("form")
        )
        .filter("form != '' AND license_id IS NOT NULL")
        .groupBy(_digest(F.col("form")).alias("part_digest"))
        .agg(F.min(F.struct("license_id", "category")).alias("license"))
    )
    parts = docs.select("doc_id", let(_normalize_lines(), _part_digests).alias("parts"))
    parts = parts.select(
        "doc_id",
        F.col("parts")[0].alias("digest"),
        F.explode_outer("parts").alias("part_digest"),
    )
    is_full_text = F.col("part_digest") == F.col("digest")
    strictness = F.array_position(F.lit(list(CATEGORIES)), F.col("license.category"))
    full_match = F.min(F.when(is_full_text, F.col("license")))
    strictest = F.max(F.struct(strictness, "license"))["license"]
    matches = F.when(full_match.isNotNull(), F.array(full_match)).otherwise(
        F.collect_set("license")
    )
    return (
        join_lookup(parts, license_digests, ["part_digest"], "left")
        .filter(is_full_text | F.isnotnull("license"))
        .groupBy("doc_id", "digest")
        .agg(
            full_match["license_id"].alias("license_id"),
            F.sort_array(F.array_distinct(matches["license_id"])).alias("licenses"),
            F.coalesce(
                F.coalesce(full_match, strictest)["category"], F.lit(UNKNOWN)
            ).alias("category"),
        )
        .withColumn("digest", F.lower(F.hex("digest")))
    )


def _normalize_lines() -> Column:
    """Normalize the text to lowercase letters, digits and newlines.

    Copyright statements and list numbering are stripped, and "&" is replaced with "and".
    """
    stripped = F.regexp_replace(F.lower(sanitized_text()), LINE_PREFIX_PATTERN, "")
    return F.regexp_replace(
        F.replace(stripped, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def _join_lines(lines: Column) -> Column:
    return F.regexp_replace(
        F.replace(lines, F.lit("\n")), f"{ALL_RIGHTS_RESERVED}(?=.)", ""
    )


def _part_digests(lines: Column) -> Column:
    """Return the distinct digests of the full text (always first), its paragraphs and its lines."""
    paragraphs = F.transform(
        F.split(lines, "\n\n+"), lambda part: F.replace(part, F.lit("\n"))
    )
    candidates = F.concat(F.array(_join_lines(lines)), paragraphs, F.split(lines, "\n"))
    return F.transform(F.array_distinct(candidates), _digest)


def _digest(form: Column) -> Column:
    for variant, canonical in SPELLING_VARIANTS.items():
        form = F.replace(form, F.lit(variant), F.lit(canonical))
    return F.unhex(F.sha2(form, 256))
