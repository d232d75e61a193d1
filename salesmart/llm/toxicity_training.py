"""Toxicity model training: learn insult terms and coefficients from labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tasks import map_texts, settle, slice_batches, sanitized_text
from salesmart.llm.toxicity import (
    ToxicityModel,
    build_clause_matcher,
    predict_probability,
    normalize_and_tokenize,
    extract_terms,
)
from salesmart.llm.words import (
    ALPHANUMERIC,
    hash_vocabulary,
    extend_ngram_hashes,
    offsets_to_segment_ids,
    split_words,
)
from salesmart.workspace import scratch_scope

MAX_EXAMPLES = 30_000
MAX_TOXIC_TERMS = 20_000

# Thresholds for treating a word or stem as an insult: number of toxic examples, frequency in toxic
# relative to clean examples, and significance (odds of one in millions of occurring by chance).
MIN_TOXIC_EXAMPLES = 3
MIN_ODDS_RATIO = 20
MIN_LOG_LIKELIHOOD_RATIO = 14

# Strength of the L2 regularization toward the default coefficients.
PRIOR_PRECISION = 0.1
MAX_NEWTON_ITERATIONS = 100

_COUNT_COLUMNS = ("toxic_examples", "toxic_uses", "clean_uses")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TOXIC_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model to the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labelled IDs are sampled by hash, which bounds both the broadcast join
    and the features collected to the driver. The model keeps the ``max_terms`` most significant
    terms. Exact duplicates and most near-duplicates count as one example; otherwise every word
    in a heavily duplicated toxic text would look like an insult.

    Null labels and IDs are ignored, and an ID with conflicting labels is treated as toxic. The
    default model is returned unless both classes have examples.
    """
    with scratch_scope(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_examples)
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        toxic_terms = _find_toxic_terms(examples, max_terms)
        extract_features = build_clause_matcher(ToxicityModel(toxic_terms)).read
        feature_table = map_texts(
            examples,
            lambda texts: [list(extract_features(texts)[0])],
            "features array<double>",
            ["toxic"],
        ).toArrow()
    features = np.stack(feature_table["features"].to_numpy())
    return ToxicityModel(
        toxic_terms,
        _fit_logistic_regression(features, feature_table["toxic"].to_numpy()),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = settle(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    # Sample the IDs with the smallest hashes. Prefilter to send fewer rows to the final top-k task.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = doc_labels.filter(sample_key * doc_labels.count() <= 2 * max_examples)
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    unique_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max(sanitized_text()).alias("text")
    )
    hashed_docs = map_texts(
        unique_docs, _compute_minhash_keys, "family long", unique_docs.columns
    )
    return settle(
        hashed_docs.groupBy("family", "toxic").agg(
            F.min_by("text", "doc_id").alias("text")
        )
    )


def _compute_minhash_keys(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's minimum word trigram hash, which most of its near-duplicates share."""
    tokens = split_words(texts, ALPHANUMERIC, lower_ascii=True)
    hashes = hash_vocabulary(tokens.vocabulary)[tokens.ids]
    trigram_hashes = extend_ngram_hashes(
        extend_ngram_hashes(hashes, hashes, tokens.bounds), hashes, tokens.bounds
    )
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes, offsets_to_segment_ids(tokens.bounds), trigram_hashes.view(np.int64)
    )
    return [min_hashes]


def _find_toxic_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return words and stems that predict toxicity, weighted by smoothed share of toxic uses."""
    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    term_counts = settle(
        examples.select("toxic", "text")
        .mapInArrow(_count_terms, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    total_toxic, total_clean = (
        total or 1 for total in term_counts.agg(*map(F.sum, _COUNT_COLUMNS[1:])).first()
    )
    toxic_uses = F.col("toxic_uses")
    clean_uses = F.col("clean_uses")

    def compute_llr_component(observed: Column, class_total: int) -> Column:
        expected = (toxic_uses + clean_uses) * (
            class_total / (total_toxic + total_clean)
        )
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    llr = compute_llr_component(toxic_uses, total_toxic) + compute_llr_component(
        clean_uses, total_clean
    )
    toxic_terms = term_counts.filter(
        (F.col("toxic_examples") >= MIN_TOXIC_EXAMPLES)
        & (
            toxic_uses / total_toxic
            >= MIN_ODDS_RATIO * (clean_uses + 0.5) / total_clean
        )
        & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
    )
    top_terms = toxic_terms.orderBy(llr.desc(), "term").limit(max_terms)
    return dict(
        top_terms.select("term", toxic_uses / (toxic_uses + clean_uses + 0.5)).collect()
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term uses. A word counts once per example, and a stem once per distinct form in it."""
    for batch in slice_batches(batches):
        tokens = normalize_and_tokenize(batch["text"])[2]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        doc_word_keys, _ = np.unique(
            offsets_to_segment_ids(tokens.bounds) << 32 | tokens.ids, return_counts=True
        )
        for terms in extract_terms(tokens.vocabulary):
            encoded = terms.dictionary_encode(null_encoding="encode")
            doc_term_keys = (
                doc_word_keys >> 32 << 32
                | encoded.indices.to_numpy()[doc_word_keys & 0xFFFFFFFF]
            )
            unique_keys, form_counts = np.unique(doc_term_keys, return_counts=True)
            term_ids, toxic_mask = unique_keys & 0xFFFFFFFF, is_toxic[unique_keys >> 32]
            count_weights = (
                toxic_mask,
                form_counts * toxic_mask,
                form_counts * ~toxic_mask,
            )
            counts = [
                np.bincount(term_ids, weights).astype(np.int64)
                for weights in count_weights
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["term", *_COUNT_COLUMNS]
            ).drop_null()


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression by damped Newton steps, with a Gaussian prior around the defaults."""
    coefficients = prior = np.array(ToxicityModel().coefficients)
    for _ in range(MAX_NEWTON_ITERATIONS):
        predicted = predict_probability(features, coefficients)
        gradient = features.T @ (labels - predicted) - PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = features.T * (predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + PRIOR_PRECISION * np.eye(len(prior)), gradient)
        coefficients = coefficients + step / (1 + np.linalg.norm(step))
    return tuple(coefficients.round(9).tolist())
