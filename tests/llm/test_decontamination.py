import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.llm import queries
from salesmart.llm.decontamination import find_contamination, remove_contaminated
from salesmart.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    read_ids_and_texts,
    sort_rows,
    read_table_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_brute_force(rows, items, window=10):
    """Yield each document's id, word count, matched word count and sorted matching item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


@given(st.lists(st.integers(0, 2), max_size=200))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 2**20]
    expected_order = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert SuffixArray(np.array(tokens)).order.tolist() == expected_order


def test_contamination_matches_sliding_window_reference(spark, medium_dir):
    reference_rows = find_contamination_brute_force(
        read_ids_and_texts(medium_dir), read_table_rows(medium_dir, "benchmark")
    )
    expected = [
        (
            *fields,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(item_ids),
        )
        for *fields, item_ids in reference_rows
    ]
    actual = queries.benchmark_contamination(spark, medium_dir).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    assert any(row.contaminated for row in actual)


@pytest.mark.parametrize("part_bytes", [10**6, 120])
def test_repetitive_texts_and_short_items_match_reference_across_part_sizes(
    spark, part_bytes
):
    rng = random.Random(0)

    def generate_repetitive_text(word_limit: int) -> str:
        return " ".join(
            rng.choices(["a", "A", "b", "é", "É,"], k=rng.randrange(word_limit))
        )

    rows = [*((i, generate_repetitive_text(60)) for i in range(150)), *EDGE_CASE_ROWS]
    items = [
        *((i, generate_repetitive_text(14)) for i in range(25)),
        (3, "a a a a a a a"),
        (99, None),
    ]
    actual = find_contamination(
        create_df(spark, rows), create_df(spark, items, ITEM_SCHEMA), 5, part_bytes
    )
    actual = actual.select("doc_id", "n_words", "n_hit", "matches.item_id").collect()
    assert sort_rows(actual) == sort_rows(
        find_contamination_brute_force(rows, items, 5)
    )


def test_locates_longest_match_without_crossing_text_boundaries(spark):
    items = [(7, "one two three four five six"), (None, "seven eight nine")]
    rows = [
        (1, "x one two three y TWO, three-four five z seven eight nine"),
        (2, "five six seven eight"),
        (3, "nine"),
    ]
    docs = create_df(spark, rows).coalesce(1)
    first, *others = sorted(
        find_contamination(docs, create_df(spark, items, ITEM_SCHEMA), 3).collect()
    )
    assert list(map(tuple, first.matches)) == [("", 3, 10, 0), ("7", 4, 5, 1)]
    assert list(map(tuple, first.hits)) == [(1, 4), (5, 9), (10, 13)]
    assert [row.n_hit for row in others] == [0, 0]


def test_removes_only_contaminated_document(spark):
    long_text = max((text or "" for _, text in EDGE_CASE_ROWS), key=len)
    items = create_df(
        spark, [(1, " ".join(long_text.split()[-10:])), (2, "unseen")], ITEM_SCHEMA
    )
    actual_df = remove_contaminated(
        add_conflicting_columns(create_df(spark, EDGE_CASE_ROWS)),
        add_conflicting_columns(items),
        part_bytes=40,
    )
    expected_df = add_conflicting_columns(
        create_df(spark, [row for row in EDGE_CASE_ROWS if row[1] != long_text])
    )
    assert actual_df.columns == expected_df.columns
    assert sort_rows(actual_df.collect()) == sort_rows(expected_df.collect())


def test_handles_empty_documents_or_benchmark(spark):
    docs = create_df(spark, [(1, "a b")])
    items = create_df(spark, [(1, "a")], ITEM_SCHEMA)
    assert find_contamination(docs.limit(0), items).isEmpty()
    assert find_contamination(docs, items.limit(0)).first() == (1, 2, [], 0, [])
