"""Partition-local graph path compression. This module is pickled by value for the executors."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_stars(
    edges_at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce edges ``(src, dst, src_hash, dst_hash)`` to star graphs with the same connectivity.

    Within each buffer of edges, every node is linked directly to the node with the smallest hash
    in its connected component.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_at_once:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    encoded = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
    endpoints = encoded.indices.to_numpy()
    hashes = np.empty(len(encoded.dictionary), np.int64)
    hashes[endpoints] = np.concatenate([edges["src_hash"], edges["dst_hash"]])
    hash_order = np.argsort(hashes)
    nodes = encoded.dictionary.take(hash_order)
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

    # Union-find: link each root to its smallest adjacent root and compress paths until no edge spans two trees.
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    # Keep the self-loops of isolated nodes so that they are not dropped from the graph.
    leaves = np.flatnonzero(np.bincount(parent, minlength=len(parent)) <= 1)
    return pa.record_batch(
        {"src": nodes.take(leaves), "dst": nodes.take(parent[leaves])}
    )
