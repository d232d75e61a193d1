import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import blocks, queries
from salesmart.llm.suffix_tree import TreeSettings, score_documents
from salesmart.llm.words import hash_vocabulary, splitmix64_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    read_ids_and_texts,
    get_physical_plan,
)


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(self, texts, settings=TreeSettings()):
        self.settings = settings
        self.followers = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.positions(text):
                for context in contexts:
                    self.followers[context][token] += 1
        self.totals = Counter(
            {key: next_counts.total() for key, next_counts in self.followers.items()}
        )
        self.is_retained = cache(self.diverges)

    def positions(self, text):
        tokens = ["start", *(text or "").encode().lower().split(), "end"]
        for i in range(1, len(tokens)):
            depths = range(min(i, self.settings.max_depth) + 1)
            yield [tuple(tokens[i - depth : i]) for depth in depths], tokens[i]

    def diverges(self, context):
        counts = self.followers[context]
        parent_counts = self.followers[context[1:]]
        scale = self.totals[context[1:]] / self.totals[context]
        gain = sum(
            count * math.log(count / parent_counts[token] * scale)
            for token, count in counts.items()
        )
        return gain >= self.settings.nats_per_follower * len(counts)

    def probabilities(self, contexts, token):
        """Return the token's probability at the root and in the longest retained context."""
        root = self.followers[()]
        discount = self.settings.discount
        base_prob = context_prob = smoothed = (root[token] + 1) / (
            self.totals[()] + len(root) + 1
        )
        for context in contexts[1:]:
            if self.totals[context] >= self.settings.min_count:
                next_counts = self.followers[context]
                discounted = max(next_counts[token] - discount, 0)
                smoothed = (
                    discounted + discount * len(next_counts) * smoothed
                ) / self.totals[context]
                context_prob = smoothed if self.is_retained(context) else context_prob
        return base_prob, context_prob

    def score(self, text):
        positions = list(self.positions(text))
        n_known = sum(self.followers[()][token] > 0 for _, token in positions)
        probs_by_model = zip(*(self.probabilities(*position) for position in positions))
        return (
            len(positions),
            n_known,
            self.totals[()],
            *(sum(map(math.log10, probs)) for probs in probs_by_model),
        )


def assert_scores_match(tree, rows, scored_rows):
    expected = sorted((str(doc_id), *tree.score(text)) for doc_id, text in rows)
    actual = sorted((str(row.doc_id), *row[2:7]) for row in scored_rows)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[:4] == expected_row[:4] and actual_row[4:] == pytest.approx(
            expected_row[4:], rel=1e-9
        )


def test_scores_match_reference_tree_and_beat_baseline(spark, small_dir):
    rows = read_ids_and_texts(small_dir)
    held_out_ids = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    scores_df = queries.language_model_scores(spark, small_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    scored_rows = scores_df.collect()
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    tree = ReferenceSuffixTree(
        text for doc_id, text in rows if doc_id not in held_out_ids
    )
    assert_scores_match(tree, rows, scored_rows)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_retains_longer_contexts_only_when_informative(spark):
    rng = random.Random(0)
    phrases = ["a x x b", "c x x d", "e", "f"]
    rows = [(i, " ".join(rng.choices(phrases, k=30))) for i in range(200)]
    rows += [(200, "a x x b"), (201, "a x x d"), (202, "e f e f e f")]
    scored_rows = score_documents(
        create_df(spark, rows), F.col("doc_id") < 200, block_bytes=1500
    ).collect()
    tree = ReferenceSuffixTree(text for _, text in rows[:200])
    assert_scores_match(tree, rows, scored_rows)

    likely, unlikely, memoryless = sorted(scored_rows)[200:]
    assert (
        likely.score > unlikely.score + 2 and likely.mean_depth > memoryless.mean_depth
    )
    for contexts, _ in tree.positions("a x x b e"):
        tokens = [*tree.followers[()], b"unknown"]
        assert sum(
            tree.probabilities(contexts, token)[1] for token in tokens
        ) == pytest.approx(1)


def test_distinguishes_contexts_with_colliding_hash_prefixes(spark):
    # Synthetic words whose context keys share their four most significant bytes.
    word_a, word_b = "w234168", "w231589"
    assert (
        len(set(splitmix64_mix(hash_vocabulary(pa.array([word_a, word_b])) + 1) >> 32))
        == 1
    )
    rows = [(i, f"{word_a} same {word_b} next{i}") for i in range(40)]
    scored_rows = score_documents(create_df(spark, rows), F.lit(True)).collect()
    assert_scores_match(
        ReferenceSuffixTree(text for _, text in rows), rows, scored_rows
    )


def test_tree_with_many_frequent_contexts_is_shuffled_in_multiple_passes(
    spark, monkeypatch
):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(24)]
    rows = [(i, " ".join(rng.choices(words, k=100))) for i in range(40)]
    response_sizes = []
    original_pinned = blocks._pinned

    def record_response_size(df):
        materialized_df = original_pinned(df)
        if "documents" not in materialized_df.columns:
            response_sizes.append(
                sum(
                    len(blocks._decompress_integers(row[1]))
                    for row in materialized_df.collect()
                )
            )
        return materialized_df

    monkeypatch.setattr(blocks, "LEAST_NUMBERS_PER_PASS", 1, raising=False)
    monkeypatch.setattr(blocks, "_pinned", record_response_size)
    settings = TreeSettings(max_depth=1)
    scored_rows = score_documents(
        create_df(spark, rows), F.lit(True), settings, block_bytes=1500
    ).collect()
    assert max(response_sizes) < 40 * 100 / 3
    assert_scores_match(
        ReferenceSuffixTree((text for _, text in rows), settings), rows, scored_rows
    )


def test_keys_differing_only_in_low_bits_are_indexed_in_sorted_order():
    keys = np.array([2**64 - 1, 3, 1, 2**64 - 2, 3, 0], np.uint64)
    distinct, inverse_indices = blocks.distinct_keys(keys)
    assert distinct.tolist() == [0, 1, 3, 2**64 - 2, 2**64 - 1]
    assert inverse_indices.tolist() == [4, 2, 1, 3, 2, 0]


def test_scores_all_edge_case_rows(spark):
    scored_rows = score_documents(
        add_conflicting_columns(create_df(spark, EDGE_CASE_ROWS)),
        F.col("doc_id") != 1003,
    ).collect()
    tree = ReferenceSuffixTree(
        text for doc_id, text in EDGE_CASE_ROWS if doc_id not in (1003, None)
    )
    assert_scores_match(tree, EDGE_CASE_ROWS, scored_rows)


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_empty_training_set_returns_zero_scores(spark, rows):
    scored_rows = score_documents(create_df(spark, rows), F.lit(False)).collect()
    assert [(row.n_known, row.base_score, row.score) for row in scored_rows] == [
        (0, 0, 0)
    ] * len(rows)
