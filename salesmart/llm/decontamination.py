"""Detect and remove training documents that contain benchmark text.

A suffix array is built for each shard (a few megabytes of documents) and queried with every suffix
of every benchmark item. Matching compares exact words rather than hashes, and the corpus is never
shuffled. A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.spans import covered_length
from salesmart.llm.suffix_array import SuffixArray
from salesmart.llm.tasks import (
    filter_texts,
    map_texts,
    row_hash,
    row_key,
    settle,
    sanitized_text,
)
from salesmart.llm.words import (
    ALPHANUMERIC,
    lengths_to_offsets,
    nested,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
)

WINDOW_WORDS = 10
# Larger benchmarks are split into parts of about this size, broadcast and searched sequentially.
PART_BYTES = 8 << 20
MAX_OCCURRENCES_PER_BATCH = 1 << 20

_MATCH_SCHEMA = (
    "n_words long, hits array<struct<start: int, end: int>>,"
    " matches array<struct<item_id: string, length: int, start: int, item_start: int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find spans that match ``window`` consecutive words of an item, or all of a shorter item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Returns ``doc_id``, ``n_words``,
    ``hits`` (word ranges covering all matches), ``n_hit`` (the number of words in those ranges) and
    ``matches``. For each ``item_id``, cast to string, ``matches`` holds the ``length`` of the
    longest verbatim match and its word offsets in the document and the item. Ties resolve to the
    earliest match.

    Null and empty texts have no words and match nothing; all others are searched in full. A null
    item ID becomes an empty string. Every document row produces one output row, including
    duplicates and rows with a null ID. Other columns are ignored. Either input may be empty.
    """
    parts = _iter_benchmark_indexes(benchmark, window, part_bytes)

    def search(part: _BenchmarkIndex) -> DataFrame:
        return map_texts(
            docs, partial(_find_matches, part), _MATCH_SCHEMA, ["doc_id", row_hash()]
        )

    matches_df = search(next(parts))
    if extra_dfs := [
        settle(search(part).filter("size(hits) > 0").distinct()) for part in parts
    ]:
        matches_df = _merge_matches(matches_df, reduce(DataFrame.union, extra_dfs))
    n_hit = covered_length(F.col("hits")).alias("n_hit")
    return matches_df.select("doc_id", "n_words", "hits", n_hit, "matches")


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` match, preserving all columns."""
    for i, part in enumerate(_iter_benchmark_indexes(benchmark, window, part_bytes)):
        docs = filter_texts(settle(docs) if i else docs, partial(_is_clean, part))
    return docs


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Benchmark items concatenated into one word array, with the suffixes long enough to match."""

    names: pa.Array
    vocabulary: pa.Array
    # Indices into the vocabulary. Each item ends with the sentinel ``len(vocabulary)``.
    words: np.ndarray
    # Per suffix: its offset in ``words``, its offset within its item, the item's index in
    # ``names``, and the minimum match length in words.
    starts: np.ndarray
    item_starts: np.ndarray
    name: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkIndex:
        words = split_words(
            items["text"].combine_chunks(), ALPHANUMERIC, lower_ascii=True
        )
        item_ids = items["item_id"].unique().sort()
        id_indices = pc.index_in(items["item_id"], item_ids).to_numpy()
        lengths = np.diff(words.bounds)
        min_lengths = np.clip(lengths, 1, window)
        suffix_offsets = lengths_to_offsets(lengths - min_lengths + 1)
        item_idx = offsets_to_segment_ids(suffix_offsets)
        item_starts = np.arange(len(item_idx)) - suffix_offsets[item_idx]
        starts = words.bounds[item_idx] + item_idx + item_starts
        word_ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
        return cls(
            item_ids,
            words.vocabulary,
            word_ids,
            starts,
            item_starts,
            id_indices[item_idx],
            min_lengths[item_idx],
        )


def _iter_benchmark_indexes(
    benchmark: DataFrame, window: int, part_bytes: int
) -> Iterator[_BenchmarkIndex]:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    n_parts = (
        items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) // part_bytes + 1
    for part in range(n_parts):
        part_items = items.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(n_parts)) == part
        ).toArrow()
        yield _BenchmarkIndex.of(part_items, window)


def _merge_matches(matches_df: DataFrame, extra_df: DataFrame) -> DataFrame:
    """Merge matches from the remaining benchmark parts into the result for the first part."""
    array_cols = ("hits", "matches")
    grouped = extra_df.groupBy(row_key()).agg(
        *(F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in array_cols)
    )
    merged = {
        name: F.sort_array(F.concat(name, F.coalesce(f"more_{name}", F.array())))
        for name in array_cols
    }
    return (
        matches_df.select("*", row_key())
        .join(grouped, "row_key", "left")
        .withColumns(merged)
    )


def _is_clean(tests: _BenchmarkIndex, texts: pa.Array) -> np.ndarray:
    return _find_matches(tests, texts)[1].value_lengths().to_numpy() == 0


def _find_matches(tests: _BenchmarkIndex, texts: pa.Array) -> list:
    words = split_words(texts, ALPHANUMERIC, lower_ascii=True)
    sentinels = len(words.vocabulary) + np.arange(len(texts))
    index = SuffixArray(np.insert(words.ids, words.bounds[1:], sentinels))
    offsets = words.bounds + np.arange(len(words.bounds))

    shard_word_ids = (
        pc.index_in(tests.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    query = np.append(shard_word_ids, -1)[tests.words]
    match_ends = np.zeros(len(index.order), np.int64)
    longest = np.empty((0, 5), np.int64)
    matches = index.longest_matches(query, tests.starts, tests.least)
    for suffix, pos, length in _iter_occurrences(index, matches):
        np.maximum.at(match_ends, pos, pos + length)
        doc_idx = np.searchsorted(offsets, pos, side="right") - 1
        columns = [
            doc_idx,
            tests.name[suffix],
            -length,
            pos - offsets[doc_idx],
            tests.item_starts[suffix],
        ]
        longest = _deduplicate_pairs(
            np.concatenate([longest, np.column_stack(columns)])
        )

    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    hit_start, hit_end = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    hit_doc = np.searchsorted(offsets, hit_start, side="right") - 1
    doc_idx, id_indices, negated_length, start, item_start = longest.T
    return [
        np.diff(words.bounds),
        nested(
            hit_doc,
            len(texts),
            start=hit_start - offsets[hit_doc],
            end=hit_end - offsets[hit_doc],
        ),
        nested(
            doc_idx,
            len(texts),
            item_id=tests.names.take(id_indices),
            length=-negated_length,
            start=start,
            item_start=item_start,
        ),
    ]


def _iter_occurrences(
    index: SuffixArray, matches: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the benchmark suffix, shard position and length of each match, in bounded batches."""
    batch_ids = (
        lengths_to_offsets(matches[:, 2] - matches[:, 1])[:-1]
        // MAX_OCCURRENCES_PER_BATCH
    )
    for batch in np.split(matches, np.flatnonzero(np.diff(batch_ids)) + 1):
        suffix, start, end, length = batch.T
        counts = end - start
        yield np.repeat(suffix, counts), index.order[
            concat_ranges(start, counts)
        ], np.repeat(length, counts)


def _deduplicate_pairs(rows: np.ndarray) -> np.ndarray:
    """Sort rows lexicographically and deduplicate on the first two columns, keeping the first."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.diff(rows[:, :2], axis=0, prepend=-1).any(axis=1)]
