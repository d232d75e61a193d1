"""Weighted Jaccard similarity and MinHash signatures for sets of hashed features."""

from __future__ import annotations

import numpy as np

from salesmart.llm.words import splitmix64_mix

# ``commonness`` increases with a feature's document frequency and is the same in every set.
FEATURE_DTYPE = np.dtype([("key", "<u8"), ("weight", "<f4"), ("commonness", "u1")])
# Features per sampling batch, sized so that the arrays fit in the CPU cache.
FEATURE_BATCH_SIZE = 256
DRAWS_PER_SAMPLE = 5


def overlap(left: np.ndarray, right: np.ndarray) -> float:
    """Sum the minimum weights of shared features. Both sets must be non-empty and sorted by key."""
    aligned_right = right[
        np.minimum(np.searchsorted(right["key"], left["key"]), len(right) - 1)
    ]
    min_weights = np.minimum(left["weight"], aligned_right["weight"])
    return float(min_weights[left["key"] == aligned_right["key"]].sum(dtype=np.float64))


def compute_weighted_minhash(features: np.ndarray, num_samples: int) -> np.ndarray:
    """Compute a signature of 64-bit samples by improved consistent weighted sampling (Ioffe, 2010).

    The probability that two sets agree on a sample equals their weighted Jaccard similarity.
    """
    seeds = splitmix64_mix(
        np.arange(1, DRAWS_PER_SAMPLE * num_samples + 1, dtype=np.uint64)
    ) | np.uint64(1)
    seeds = seeds.reshape(DRAWS_PER_SAMPLE, num_samples, 1)
    min_log_rank = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    rows = np.arange(num_samples)
    for start in range(0, len(features), FEATURE_BATCH_SIZE):
        batch = features[start : start + FEATURE_BATCH_SIZE]
        keys = np.ascontiguousarray(batch["key"])
        draws = [_hash_to_uniform(keys, draw_seeds) for draw_seeds in seeds]
        # Both follow Gamma(2, 1).
        step = -np.log(draws[0] * draws[1])
        scale = -np.log(draws[2] * draws[3])
        weight_bucket = np.floor(np.log(batch["weight"]) / step + draws[4])
        log_rank = np.log(scale) - step * (weight_bucket - draws[4] + 1)

        min_indices = log_rank.argmin(axis=1)
        is_new_min = log_rank[rows, min_indices] < min_log_rank
        min_log_rank[is_new_min] = log_rank[rows, min_indices][is_new_min]
        batch_samples = keys[min_indices] + weight_bucket[rows, min_indices].astype(
            np.int64
        ).view(np.uint64)
        signature[is_new_min] = batch_samples[is_new_min]
    return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed key per LSH band. Two sets share a key only if the band's samples match."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in signature.reshape(-1, num_bands):
        keys = splitmix64_mix(splitmix64_mix(keys) + row)
    return keys.view(np.int64)


def _hash_to_uniform(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash each feature key and seed to a deterministic value in the open interval (0, 1)."""
    bits = (keys * seeds >> np.uint64(41)).astype(np.int32)
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2**-23)
