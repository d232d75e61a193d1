"""Propagate scores along a block of directed edges within a task. This module is pickled by value.

Replica ``c`` of node ``n`` is assigned to block ``(n + c) % blocks``, with a subset of the node's
outgoing edges. A message holds one block's score contributions to the nodes replicated in another.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = (
    "block long, sources binary, targets binary, copies binary,"
    " source_at binary, target_at binary, shares binary"
)
MESSAGE_SCHEMA = "block long, nodes binary, amounts binary"
RECEIVED_SCHEMA = "block long, id long, sum double"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "nodes": pa.binary(), "amounts": pa.binary()}
)


def as_block(arcs: pa.Table) -> pa.Table:
    """Pack a block's edges into one row of arrays. ``copies`` is each target's replica count."""
    sources, source_indices = np.unique(arcs["source"].to_numpy(), return_inverse=True)
    targets, target_indices = np.unique(arcs["target"].to_numpy(), return_inverse=True)
    replica_counts = np.empty(len(targets), np.int32)
    replica_counts[target_indices] = arcs["copies"].to_numpy()
    arrays = {
        "sources": sources,
        "targets": targets,
        "copies": replica_counts,
        "source_at": source_indices.astype(np.int32),
        "target_at": target_indices.astype(np.int32),
        "shares": arcs["share"].cast(pa.float64()).fill_null(0).to_numpy(),
    }
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"block": arcs["block"][:1], **packed})


def passed_on(
    blocks: int, floor: float, block: pa.Table, parcels: pa.Table
) -> pa.Table:
    """Compute a block's outgoing messages from base score ``floor`` and incoming ``parcels``."""
    if not block.num_rows:
        return _MESSAGE_ARROW_SCHEMA.empty_table()
    sources = _decode_binary_column(block, "sources", np.int64)
    nodes = _decode_binary_column(parcels, "nodes", np.int64)
    source_indices = np.searchsorted(sources, nodes) % len(sources)
    # A replica may have been assigned none of its node's outgoing edges.
    incoming_contributions = _decode_binary_column(parcels, "amounts", np.float64) * (
        sources[source_indices] == nodes
    )
    scores = floor + np.bincount(source_indices, incoming_contributions, len(sources))
    edge_contributions = scores[
        _decode_binary_column(block, "source_at", np.int32)
    ] * _decode_binary_column(block, "shares", np.float64)
    sums = np.bincount(
        _decode_binary_column(block, "target_at", np.int32), edge_contributions
    )

    targets = _decode_binary_column(block, "targets", np.int64)
    replica_counts = _decode_binary_column(block, "copies", np.int32)
    target_indices = np.repeat(np.arange(len(targets)), replica_counts)
    replica_indices = (
        np.arange(len(target_indices))
        - (np.cumsum(replica_counts) - replica_counts)[target_indices]
    )
    replica_blocks = ((targets[target_indices] + replica_indices) % blocks).astype(
        np.min_scalar_type(blocks)
    )
    order = np.argsort(replica_blocks, kind="stable")
    destination_blocks, offsets = np.unique(replica_blocks[order], return_index=True)
    indices_by_block = np.split(target_indices[order], offsets[1:])
    packed = (
        [array[indices].tobytes() for indices in indices_by_block]
        for array in (targets, sums)
    )
    return pa.table(
        [destination_blocks.astype(np.int64), *packed], schema=_MESSAGE_ARROW_SCHEMA
    )


def received(parcels: pa.Table) -> pa.Table:
    """Sum a block's incoming messages (``parcels``) for each node with a replica in that block."""
    nodes, node_indices = np.unique(
        _decode_binary_column(parcels, "nodes", np.int64), return_inverse=True
    )
    sums = np.bincount(
        node_indices, _decode_binary_column(parcels, "amounts", np.float64)
    )
    return pa.table(
        {"block": pa.repeat(parcels["block"][0], len(nodes)), "id": nodes, "sum": sums}
    )


def _decode_binary_column(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)
