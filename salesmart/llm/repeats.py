"""Deduplicate paragraphs, lines and sentences across a corpus, keeping the first occurrence."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.spans import covered_length, let, outermost, replace_spans
from salesmart.llm.tasks import (
    map_texts,
    row_hash,
    row_key,
    settle,
    materialize_result,
    sanitized_text,
)
from salesmart.llm.words import (
    build_byte_class_table,
    byte_to_char_offsets,
    compute_span_digests,
    hash_vocabulary,
    flatten_to_bytes,
    compute_byte_mask,
    nested,
    normalised_words,
)
from salesmart.operators.joins import join_lookup

UNITS = ("paragraph", "line", "sentence")
# Sentence-level matching catches passages pasted into the middle of a line.
DEFAULT_UNITS = ("line", "sentence")
# An isolated duplicate shorter than this (counting word bytes only) may be coincidental.
MIN_UNIT_BYTES = 32
# A full line or paragraph found in at least this many documents is boilerplate at any length.
MIN_SHARING_DOCUMENTS = 5

LINE_FEED = build_byte_class_table("\n")
SPACE = build_byte_class_table(" ")
SENTENCE_END = build_byte_class_table(".!?")


def find_repeated_units(
    docs: DataFrame,
    units: Sequence[str] = DEFAULT_UNITS,
    min_bytes: int = MIN_UNIT_BYTES,
    rank: Column | None = None,
    min_documents: int = MIN_SHARING_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``start`` and ``end`` for each duplicate of an earlier unit.

    ``first_doc_id`` and ``first_start`` locate the first occurrence. Units are compared by their
    words, ignoring case and punctuation. Documents are ordered by ``rank`` and then by id, nulls
    last. Only 128-bit digests and offsets are shuffled, and skewed digests are salted.

    Units of all lengths are compared. A duplicate is reported if it totals at least ``min_bytes``
    together with adjacent duplicates, or if it is a full line or paragraph both here and in at
    least ``min_documents`` documents overall. Other matches are treated as coincidental. Rows with
    the same id and text count as one document.
    """
    if unknown := set(units) - set(UNITS):
        raise ValueError(f"unknown units: {sorted(unknown)}")
    rank_cols = (
        [] if rank is None else [F.isnull(rank).alias("unranked"), rank.alias("rank")]
    )
    hashed_df = map_texts(
        docs,
        partial(_hash_units, [unit for unit in UNITS if unit in units]),
        "units array<struct<"
        "digest: binary, start: int, end: int, bytes_before: int, n_bytes: int, whole: boolean>>",
        [*rank_cols, F.isnull("doc_id").alias("unnamed"), "doc_id", row_hash()],
    )
    order_cols = hashed_df.columns[:-1]
    occurrences_df = settle(hashed_df.select(*order_cols, F.inline("units")))

    position = F.struct(*order_cols, "start")
    first_occurrences_df = occurrences_df.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    doc_counts_df = (
        occurrences_df.filter(F.col("whole") & (F.col("n_bytes") < min_bytes))
        .groupBy("digest")
        .agg(F.count_distinct(row_key()).alias("n_documents"))
    )
    repeated_digests_df = settle(
        first_occurrences_df.filter("n > 1")
        .drop("n")
        .join(doc_counts_df, "digest", "left")
    )
    duplicates_df = (
        join_lookup(occurrences_df, repeated_digests_df, ["digest"])
        .filter(position != F.col("first"))
        .select(
            *("doc_id", "row_hash", "start", "end", "bytes_before", "n_bytes"),
            F.col("first.doc_id").alias("first_doc_id"),
            F.col("first.start").alias("first_start"),
            (F.col("whole") & (F.col("n_documents") >= min_documents)).alias(
                "boilerplate"
            ),
        )
        .distinct()
    )
    return (
        _with_run_bytes(duplicates_df)
        .filter(F.col("boilerplate") | (F.col("run_bytes") >= min_bytes))
        .select("doc_id", "row_hash", "start", "end", "first_doc_id", "first_start")
    )


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_units` from each row's text.

    Returns ``doc_id``, the deduplicated ``text``, ``n_removed_chars`` and ``removed``. ``removed``
    lists disjoint, end-exclusive spans of the original text in code points, each with the location
    of the retained occurrence. ``n_removed_chars`` is their total length.

    Null text is treated as empty, and a fully removed text is kept as an empty string. Texts are
    never truncated and are also checked for internal duplicates. Rows with the same id and text tie
    and get identical results. Other columns are ignored, and empty input returns no rows.
    """
    span = F.struct("start", "end", "first_doc_id", "first_start")
    widest_first = F.struct("start", (-F.col("end")).alias("back"), span.alias("span"))
    spans = F.sort_array(F.collect_list(widest_first))["span"]

    def find_spans_to_remove() -> DataFrame:
        by_row = find_repeated_units(docs, **options).groupBy("doc_id", "row_hash")
        return by_row.agg(let(spans, outermost).alias("removed")).select(
            row_key(), "removed"
        )

    removals_df = materialize_result(docs.sparkSession, find_spans_to_remove)
    keyed_df = docs.select(
        "doc_id", sanitized_text().alias("text"), row_key(row_hash())
    )
    removed = F.col("removed")
    return (
        keyed_df.join(removals_df, "row_key", "left")
        .withColumn("removed", F.coalesce(removed, F.array()))
        .select(
            "doc_id",
            replace_spans(F.col("text"), removed, lambda _: F.lit("")).alias("text"),
            covered_length(removed).alias("n_removed_chars"),
            removed,
        )
    )


def _with_run_bytes(duplicates_df: DataFrame) -> DataFrame:
    """Add ``run_bytes``, the size of the enclosing run of duplicates with no words between them."""
    start_byte = F.col("bytes_before")
    end_byte = F.col("bytes_before") + F.col("n_bytes")
    doc_window = Window.partitionBy("doc_id", "row_hash").orderBy(
        start_byte, "start", "end"
    )
    prev_max_end = F.max(end_byte).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_window = Window.partitionBy("doc_id", "row_hash", "run")
    return (
        duplicates_df.withColumn(
            "opens",
            F.when(start_byte > F.coalesce(prev_max_end, F.lit(-1)), start_byte),
        )
        .withColumn("run", F.max("opens").over(doc_window))
        .withColumn("run_bytes", F.max(end_byte).over(run_window) - F.col("run"))
    )


def _hash_units(units: Sequence[str], texts: pa.Array) -> list[pa.Array]:
    raw, offsets = flatten_to_bytes(texts)
    words = normalised_words(texts)
    unit_bounds = [
        np.union1d(offsets, _find_unit_boundaries(raw, unit, words.starts))
        for unit in units
    ]
    byte_spans = np.concatenate(
        [np.column_stack([bounds[:-1], bounds[1:]]) for bounds in unit_bounds]
    )
    start_word, end_word = np.searchsorted(words.starts, byte_spans).T
    is_whole = np.repeat(
        [unit != "sentence" for unit in units],
        [len(bounds) - 1 for bounds in unit_bounds],
    )

    word_bytes = np.diff(flatten_to_bytes(words.vocabulary)[1])[words.ids]
    cumulative_bytes = np.concatenate([[0], np.cumsum(word_bytes)])
    non_empty = np.flatnonzero(
        cumulative_bytes[end_word] > cumulative_bytes[start_word]
    )
    # A one-sentence line counts as a single unit. The coarser unit type comes first, so it is kept.
    selected = non_empty[
        np.unique(start_word[non_empty] << 32 | end_word[non_empty], return_index=True)[
            1
        ]
    ]

    doc_idx = np.searchsorted(words.bounds, start_word[selected], side="right") - 1
    char_offsets = byte_to_char_offsets(
        raw, np.column_stack([offsets[doc_idx], byte_spans[selected]])
    )
    digests = compute_span_digests(
        hash_vocabulary(words.vocabulary)[words.ids],
        start_word[selected],
        end_word[selected],
    )
    return [
        nested(
            doc_idx,
            len(texts),
            digest=pa.array(digests, pa.binary()),
            start=char_offsets[:, 1] - char_offsets[:, 0],
            end=char_offsets[:, 2] - char_offsets[:, 0],
            bytes_before=cumulative_bytes[start_word[selected]]
            - cumulative_bytes[words.bounds[doc_idx]],
            n_bytes=cumulative_bytes[end_word[selected]]
            - cumulative_bytes[start_word[selected]],
            whole=is_whole[selected],
        )
    ]


def _find_unit_boundaries(raw: bytes, unit: str, word_starts: np.ndarray) -> np.ndarray:
    """Return unit boundary offsets. Lines include their line feed, sentences the trailing space."""
    line_ends = np.flatnonzero(compute_byte_mask(raw, LINE_FEED)) + 1
    if unit == "line":
        return line_ends
    if unit == "paragraph":
        is_blank = np.diff(np.searchsorted(word_starts, line_ends), prepend=0) == 0
        return line_ends[is_blank]
    sentence_ends = (
        np.flatnonzero(
            compute_byte_mask(raw, SENTENCE_END)[:-1]
            & compute_byte_mask(raw, SPACE)[1:]
        )
        + 2
    )
    return np.concatenate([line_ends - 1, line_ends, sentence_ends])
