import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from salesmart.llm import queries
from salesmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from salesmart.llm.weighted_minhash import (
    FEATURE_DTYPE,
    compute_weighted_minhash,
    overlap,
)
from salesmart.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    read_ids_and_texts,
    sort_rows,
    generate_text,
)


def cluster_duplicates_brute_force(rows):
    """Map each document to its cluster's minimum id, comparing all pairs that share a shingle."""
    shingle_counts = {}
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+", text.casefold())
        starts = range(max(len(words) - 4, 1))
        shingle_counts[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in starts
        )
        for shingle in shingle_counts[doc_id]:
            doc_ids_by_shingle[shingle].append(doc_id)
    idf = {
        key: 1 + math.log(len(rows) / len(ids), len(rows))
        for key, ids in doc_ids_by_shingle.items()
    }

    def sum_weights(shingles):
        return sum(count * idf[shingle] for shingle, count in shingles.items())

    total_weights = {
        doc_id: sum_weights(shingles) for doc_id, shingles in shingle_counts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_counts}
    for left, right in {
        pair for ids in doc_ids_by_shingle.values() for pair in combinations(ids, 2)
    }:
        intersection = sum_weights(shingle_counts[left] & shingle_counts[right])
        if intersection >= 0.8 * (
            total_weights[left] + total_weights[right] - intersection
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def replace_words(text, positions, suffix):
    words = text.split()
    for position in positions:
        words[position] = f"edit{suffix}"
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    keys = np.sort(rng.integers(0, 2**64, size, np.uint64))
    left, right = np.zeros((2, size), FEATURE_DTYPE)
    left["key"] = right["key"] = keys
    left["weight"], right["weight"] = rng.uniform(1, 9, (2, size))
    right = right[1:]
    intersection = overlap(left, right)
    jaccard = intersection / (
        left["weight"].sum() + right["weight"].sum() - intersection
    )
    collisions = compute_weighted_minhash(left, 4000) == compute_weighted_minhash(
        right, 4000
    )
    assert collisions.mean() == pytest.approx(jaccard, abs=0.03)


def test_clusters_match_all_pairs_reference(spark, medium_dir):
    rows = queries.duplicate_classes(spark, medium_dir).collect()
    expected = cluster_duplicates_brute_force(read_ids_and_texts(medium_dir))
    assert {row.doc_id: row.class_id for row in rows} == expected
    sizes = Counter(expected.values())
    assert all(
        row[2:] == (sizes[row.class_id], row.doc_id == row.class_id) for row in rows
    )


def test_finds_all_duplicates_in_skewed_buckets(spark):
    # Build template variants below the similarity threshold, each with its own near duplicate,
    # plus a chain of texts that diverges from the template one edit at a time.
    rng = random.Random(0)
    template = generate_text(0, 200)
    texts = []
    for variant in range(60):
        text = replace_words(template, rng.sample(range(200), 5), variant)
        texts += [text, replace_words(text, [rng.randrange(200)], f"{variant}x")]
    for step in range(15):
        texts.append(template := replace_words(template, [12 * step], "chain"))
    rows = list(enumerate(texts))
    high_recall_config = SimilarityConfig(bands=12, samples_per_band=1)
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.salesmart.hotKeyRows": 20,
    }
    with session_settings(spark, no_broadcast_conf):
        actual = cluster_near_duplicates(
            create_df(spark, rows), high_recall_config, block_bytes=8000
        ).collect()
    assert {
        row.doc_id: row.class_id for row in actual
    } == cluster_duplicates_brute_force(rows)


def test_deduplicates_cluster_covering_a_third_of_the_corpus(spark):
    original = generate_text(0, 300)
    duplicates = [
        original.upper(),
        *(replace_words(original, [i], i) for i in range(299)),
    ]
    docs = create_df(
        spark,
        enumerate([*duplicates, *(generate_text(seed, 50) for seed in range(1, 601))]),
    )
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [0, *range(300, 900)]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    long_text = max((text or "" for _, text in EDGE_CASE_ROWS), key=len)
    duplicates = [(3000, long_text + " more"), (3001, "One!"), (None, "one")]
    expected_rows = {row for row in EDGE_CASE_ROWS if row[1] != ""}
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(create_df(spark, [*EDGE_CASE_ROWS, *duplicates]))
    )
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        add_conflicting_columns(create_df(spark, expected_rows)).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert cluster_near_duplicates(create_df(spark, rows)).count() == len(rows)
