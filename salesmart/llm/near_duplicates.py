"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

Two texts share an edge if the weighted Jaccard similarity of their shingles meets the threshold.
Clusters are the connected components of the resulting graph.

1. Compute the corpus-wide document frequency of every shingle.
2. Prune texts with too much weight in unique shingles to match any other text, and deduplicate
   texts with identical words.
3. Compute signatures by consistent weighted sampling and assign one LSH bucket per band. Compare
   each text with its bucket's centre, so a group of copies costs a few comparisons per member.
4. Resolve buckets that still contain multiple clusters exactly. Rebucket their texts by their
   rarest shingles (prefix filtering; Xiao, Wang, Lin and Yu, 2008), where weight bounds alone prune
   nearly all pairs. Each iteration compares a growing number of pivots with the other members and
   then removes those pivots, until no bucket contains more than one cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from salesmart.llm.blocks import Block, Corpus
from salesmart.llm.tasks import (
    SLICE_BYTES,
    row_hash,
    row_key,
    settle,
    materialize_result,
)
from salesmart.llm.weighted_minhash import (
    FEATURE_DTYPE,
    compute_band_keys,
    compute_weighted_minhash,
    overlap,
)
from salesmart.llm.words import (
    compute_span_digests,
    extend_ngram_hashes,
    normalised_words,
    offsets_to_segment_ids,
)
from salesmart.operators.graph import connected_components
from salesmart.operators.joins import (
    find_hot_keys,
    join_lookup,
    join_salted,
    prefilter_by_batch_keys,
)
from salesmart.schema import DOUBLE, LONG, build_schema

PIVOT_GROWTH = 256
# Weights are stored as float32, so allow for rounding error in pairs exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    In a corpus of N documents, a shingle's weight is ``tf * (idf_floor + log(N / df) / log(N))``.
    Without the floor, a text would lose weight with every copy until a single edit dominated it.
    The default bands give a false negative rate of about 1 in 14,000 for pairs at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    idf_floor: float = 1.0


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns ``doc_id``, ``class_id`` (the cluster's minimum id), ``class_size`` and ``kept``.

    Comparison ignores case and punctuation and never truncates a text. A text shorter than the
    shingle width forms one shingle. Null text is treated as empty, and texts without words match
    only identical texts. ``kept`` marks the minimum id in each cluster, with nulls ordered last.
    Rows with the same id and text get the same result. Other columns are ignored, and empty input
    returns no rows.
    """
    build_clusters = partial(_build_clusters, docs, similarity, block_bytes)
    return materialize_result(docs.sparkSession, build_clusters).drop("row_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per cluster, the one marked ``kept``, with all columns unchanged."""
    build_clusters = partial(_build_clusters, docs, similarity, SLICE_BYTES)
    canonical_keys = (
        materialize_result(docs.sparkSession, build_clusters)
        .filter("kept")
        .select(row_key())
    )
    return (
        docs.select(F.struct("*").alias("row"), row_key(row_hash()))
        .join(canonical_keys, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    doc_weights = _compute_document_weights(docs, similarity, block_bytes)
    candidates = doc_weights.filter(F.col("features").isNotNull()).drop(
        "doc_id", "row_hash"
    )
    texts = settle(
        candidates.dropDuplicates(["node"]).mapInArrow(
            partial(_compute_lsh_buckets, similarity),
            f"{candidates.schema.toDDL()}, buckets array<long>",
        )
    )
    labels = _label_connected_components(
        texts, similarity.threshold - ROUNDING_TOLERANCE
    )
    rows = join_lookup(
        doc_weights.select("doc_id", "row_hash", "node"), labels, ["node"], "left"
    )
    rows = settle(
        rows.select("doc_id", "row_hash", F.coalesce("label", "node").alias("label"))
    )

    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")
    clusters = rows.groupBy("label").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    min_sort_key = F.coalesce("first", sort_key)
    return join_lookup(rows, clusters.filter("size > 1"), ["label"], "left").select(
        "doc_id",
        "row_hash",
        min_sort_key["doc_id"].alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (min_sort_key == sort_key).alias("kept"),
    )


def _compute_document_weights(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Compute each row's ``node`` (a digest of its words) and total shingle weights.

    ``shared`` is the weight of shingles also found in other documents, and ``own`` is the weight of
    unique shingles. For texts that could have a match, ``features`` holds the shared shingles and
    is populated once per node in each block.
    """
    corpus = Corpus.of(docs, normalised_words, ["doc_id", row_hash()], block_bytes)
    corpus = corpus.with_totals(
        "frequency", partial(_count_document_frequencies, similarity.shingle_words)
    )
    schema = build_schema(
        docs.select("doc_id").schema,
        row_hash=LONG,
        node=BinaryType(),
        shared=DOUBLE,
        own=DOUBLE,
        features=BinaryType(),
    )
    return settle(
        corpus.map(
            partial(_compute_block_weights, similarity, corpus.n_documents), schema
        )
    )


def _label_connected_components(texts: DataFrame, threshold: float) -> DataFrame:
    """Assign each ``node`` a ``label`` shared by all nodes connected to it by verified edges."""
    initial_label = F.col("node").alias("label")
    labels = texts.select("node", initial_label)
    members = texts.select(
        "node", initial_label, "shared", "own", F.explode("buckets").alias("bucket")
    )
    for iteration in count():
        members = settle(_select_active_members(members, threshold, iteration))
        if members.isEmpty():
            return labels
        edges = settle(
            _verify_pairs(
                settle(_generate_candidate_pairs(members, threshold)), texts, threshold
            )
        )
        members = members.filter(~F.col("is_pivot")).drop("is_pivot")
        if not edges.isEmpty():
            components = settle(connected_components(edges).select("node", "component"))
            labels = settle(_relabel(labels, components))
            members = _relabel(members, components)
        if iteration == 0:
            members = settle(_rebucket_by_rare_shingles(members, texts, threshold))


def _rebucket_by_rare_shingles(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Reassign texts from buckets with multiple clusters to one bucket per rare shingle.

    A pair only needs to be compared in the bucket of its rarest shared shingle. In that bucket, all
    rarer shingles of either text count towards its ``own`` weight, which for a near duplicate
    covers all of its edits.
    """
    cluster_counts = (
        members.select("bucket", "label").distinct().groupBy("bucket").count()
    )
    unresolved = join_lookup(
        members, cluster_counts.filter("count > 1"), ["bucket"], "left_semi"
    )
    unresolved = settle(unresolved.select("node", "label").distinct())
    return (
        prefilter_by_batch_keys(texts.drop("buckets"), unresolved, ["node"])
        .join(unresolved, "node")
        .mapInArrow(
            partial(_list_rare_shingles, threshold),
            "node binary, label binary, shared double, own double, bucket long",
        )
    )


def _select_active_members(
    members: DataFrame, threshold: float, iteration: int
) -> DataFrame:
    """Select members that could still match another cluster in their bucket, and flag the pivots.

    The member with the lowest ``own`` weight, usually the original document, is always a pivot.
    After the first iteration, a growing sample of members outside the bucket's largest cluster
    become pivots too.
    """
    shared_weight = F.col("shared")
    unique_weight = F.col("own")
    cluster_stats = members.groupBy("bucket", "label").agg(
        F.count("*").alias("size"),
        F.min(F.struct("own", "node")).alias("centre"),
        F.min(shared_weight + unique_weight).alias("lightest"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.max(F.struct("size", "label"))["label"].alias("largest"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.min("centre").alias("centre"),
        F.min("lightest").alias("lightest"),
    )
    min_union_weight = unique_weight + F.greatest(
        shared_weight + F.col("centre.own"), "lightest"
    )
    is_sampled = F.pmod(F.xxhash64("node", F.lit(iteration)), "outsiders") < float(
        PIVOT_GROWTH**iteration - 1
    )
    is_outside_largest = F.col("label") != F.col("largest")
    is_pivot = (F.col("node") == F.col("centre.node")) | (
        is_sampled & is_outside_largest
    )
    return (
        join_lookup(members, bucket_stats.filter("outsiders > 0"), ["bucket"])
        .filter(shared_weight >= threshold * min_union_weight)
        .select(*members.columns, is_pivot.alias("is_pivot"))
    )


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each pivot with members of other clusters in its buckets, pruning by weight bounds."""
    pivots = members.filter("is_pivot").select("bucket", F.struct("*").alias("pivot"))
    total_weight = (
        F.col("own") + F.col("shared") + F.col("pivot.own") + F.col("pivot.shared")
    )
    is_candidate = (
        (F.col("label") != F.col("pivot.label"))
        & (~F.col("is_pivot") | (F.col("node") < F.col("pivot.node")))
        & _is_similar(F.least("shared", "pivot.shared"), total_weight, threshold)
    )
    return (
        join_lookup(members, pivots, ["bucket"], where=is_candidate)
        .groupBy("node", "pivot.node", "label", "pivot.label")
        .agg(F.max(total_weight))
        .toDF("node", "pivot", "src", "dst", "weights")
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    enriched_pairs = pairs
    for join_key in ("node", "pivot"):
        features = texts.select("node", "features").toDF(
            join_key, f"{join_key}_features"
        )
        features = prefilter_by_batch_keys(features, pairs, [join_key])
        enriched_pairs = join_salted(
            enriched_pairs, features, [join_key], find_hot_keys(pairs, [join_key])
        )
    overlaps = enriched_pairs.mapInArrow(
        _compute_overlaps, "src binary, dst binary, weights double, common double"
    )
    is_match = _is_similar(F.col("common"), F.col("weights"), threshold)
    return overlaps.filter(is_match).select("src", "dst")


def _is_similar(
    intersection_weight: Column, total_weight: Column, threshold: float
) -> Column:
    """Return whether the weighted Jaccard similarity of two sets meets the threshold."""
    return intersection_weight >= threshold * (total_weight - intersection_weight)


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(df, components.toDF("label", "component"), ["label"], "left")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _extract_shingles(block: Block, width: int) -> tuple[np.ndarray, ...]:
    """Return the block's distinct shingle keys and their sparse term frequencies.

    The frequencies are three parallel arrays: document index, key index and count.
    """
    ngram_hashes = word_hashes = block.vocabulary[block.ids]
    for _ in range(width - 1):
        ngram_hashes = extend_ngram_hashes(ngram_hashes, word_hashes, block.bounds)
    doc_idx = offsets_to_segment_ids(block.bounds)
    first_shingle_end = np.minimum(block.bounds[:-1] + width, block.bounds[1:]) - 1
    is_complete = np.arange(len(ngram_hashes)) >= first_shingle_end[doc_idx]
    keys, key_idx = np.unique(ngram_hashes[is_complete], return_inverse=True)
    doc_key_pairs, term_freq = np.unique(
        doc_idx[is_complete] << 32 | key_idx, return_counts=True
    )
    return keys, doc_key_pairs >> 32, doc_key_pairs & 0xFFFFFFFF, term_freq


def _count_document_frequencies(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    keys, _, key_idx, _ = _extract_shingles(block, width)
    return keys, np.bincount(key_idx)


def _compute_block_weights(
    similarity: SimilarityConfig, n_documents: int, block: Block
) -> list:
    keys, doc_idx, key_idx, term_freq = _extract_shingles(
        block, similarity.shingle_words
    )
    doc_freq = block.totals["frequency"][key_idx]
    idf = np.log(n_documents / doc_freq) / math.log(max(n_documents, 2))
    weight = (term_freq * (similarity.idf_floor + idf)).astype(np.float32)
    is_shared = (doc_freq > 1) & (weight > 0)
    n_rows = len(block.documents)
    shared_weight, unique_weight = (
        np.bincount(doc_idx, weight * mask, n_rows) for mask in (is_shared, ~is_shared)
    )

    row_hashes = block.documents.field("row_hash")
    nodes = compute_span_digests(
        block.vocabulary[block.ids], block.bounds[:-1], block.bounds[1:]
    )
    for row in np.flatnonzero(np.diff(block.bounds) == 0):
        nodes[row] = row_hashes[row].as_py().to_bytes(8, "big", signed=True)

    log_doc_freq = 4 * np.log2(doc_freq[is_shared])
    shared_features = np.rec.fromarrays(
        [keys[key_idx[is_shared]], weight[is_shared], log_doc_freq], FEATURE_DTYPE
    )
    offsets = np.searchsorted(doc_idx[is_shared], np.arange(n_rows + 1))
    is_candidate = (shared_weight > 0) & (
        shared_weight
        >= (similarity.threshold - ROUNDING_TOLERANCE) * (shared_weight + unique_weight)
    )
    features = [None] * n_rows
    for row in {nodes[row]: row for row in np.flatnonzero(is_candidate)}.values():
        features[row] = shared_features[offsets[row] : offsets[row + 1]].tobytes()
    return [
        block.documents.field("doc_id"),
        row_hashes,
        nodes,
        shared_weight,
        unique_weight,
        features,
    ]


def _compute_lsh_buckets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = []
        for node, unique_weight, serialized in zip(
            batch["node"], batch["own"].to_numpy(), batch["features"]
        ):
            features = np.frombuffer(serialized.as_buffer(), FEATURE_DTYPE)
            if unique_weight:
                # Unique shingles never match another text, so collapse them into a single feature.
                unique_feature = (
                    int.from_bytes(node.as_py()[:8], "big"),
                    unique_weight,
                    0,
                )
                features = np.append(
                    features, np.array([unique_feature], FEATURE_DTYPE)
                )
            signature = compute_weighted_minhash(
                features, similarity.bands * similarity.samples_per_band
            )
            buckets.append(compute_band_keys(signature, similarity.bands))
        yield batch.append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))


def _list_rare_shingles(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingles, rarest first, while the suffix weight can meet the threshold."""
    for batch in filter(len, batches):
        total_weights = batch["shared"].to_numpy() + batch["own"].to_numpy()
        keys, suffix_weights = [], []
        for total_weight, serialized in zip(total_weights, batch["features"]):
            features = np.frombuffer(serialized.as_buffer(), FEATURE_DTYPE)
            features = features[np.argsort(features["commonness"], kind="stable")]
            suffix_sums = np.cumsum(features["weight"][::-1], dtype=np.float64)[::-1]
            suffix_weights.append(suffix_sums[suffix_sums >= threshold * total_weight])
            keys.append(features["key"][: len(suffix_weights[-1])])
        row_idx = np.repeat(np.arange(len(keys)), list(map(len, keys)))
        shared_weight = np.concatenate(suffix_weights)
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_idx),
                "label": batch["label"].take(row_idx),
                "shared": shared_weight,
                "own": total_weights[row_idx] - shared_weight,
                "bucket": np.concatenate(keys).view(np.int64),
            }
        )


def _compute_overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        intersection_weights = [
            overlap(
                *(
                    np.frombuffer(serialized.as_buffer(), FEATURE_DTYPE)
                    for serialized in pair
                )
            )
            for pair in zip(batch["node_features"], batch["pivot_features"])
        ]
        pairs = batch.select(["src", "dst", "weights"])
        yield pairs.append_column(
            "common", pa.array(intersection_weights, pa.float64())
        )
