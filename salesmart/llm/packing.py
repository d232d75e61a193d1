"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.best_fit import PlacementRun, best_fit_decreasing
from salesmart.llm.tasks import map_texts, settle
from salesmart.llm.tokens import Encoder
from salesmart.llm.words import (
    lengths_to_offsets,
    to_binary_array,
    nested,
    offsets_to_segment_ids,
)
from salesmart.schema import LONG, build_schema
from salesmart.session import create_local_dataframe, get_shuffle_partitions

SEQUENCE_TOKENS = 2048
END_ID = 0
SHARDS_PER_PARTITION = 4


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``token_ids``. The last chunk may be shorter. A null or empty text
    produces only ``end_id``. Every row is chunked independently, including duplicates and rows with
    a null id. Other columns are ignored, and empty input returns no rows.
    """
    chunk_texts = partial(
        _pieces, Encoder(docs.sparkSession, vocabulary), capacity, end_id
    )
    output_schema = (
        "pieces array<struct<piece: int, start: long, length: long, token_ids: binary>>"
    )
    return map_texts(docs, chunk_texts, output_schema).select(
        "doc_id", F.inline("pieces")
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` using best-fit decreasing.

    Bin packing is global, not per partition. The plan is computed from the row count per
    ``length``, and each row is placed according to its rank among rows of the same length. Only the
    plan is broadcast, and its size is bounded by the capacity.

    Ties are broken by a hash of ``doc_id`` and ``piece`` and then by the other columns, so the
    result does not depend on partitioning. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all others are preserved. Raises ``ValueError`` if a length is null, below 1 or
    above the capacity.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    chunk_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "piece"), 32)
    # Shard by hash range so that ranking a skewed length is spread across many tasks.
    shard = F.shiftright(
        chunk_hash * (get_shuffle_partitions(spark) * SHARDS_PER_PARTITION), 32
    )
    sharded_chunks = settle(chunks).select(
        F.struct("*").alias("row"),
        "length",
        chunk_hash.alias("ticket"),
        shard.alias("shard"),
    )
    shard_counts = settle(sharded_chunks.groupBy("length", "shard").count())

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(
        shard_counts.groupBy(valid_length).agg(F.sum("count")).collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    run_schema = build_schema(**dict.fromkeys(PlacementRun._fields, LONG))
    placement_runs = create_local_dataframe(
        spark, best_fit_decreasing(length_counts, capacity), run_schema
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = shard_counts.select(
        "length", "shard", (running_count - F.col("count")).alias("before")
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("ticket", "row")
    )
    return (
        sharded_chunks.join(shard_offsets, ["length", "shard"])
        .withColumn("rank", F.col("before") + rank_in_shard - 1)
        .join(F.broadcast(placement_runs), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
            "filled + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``token_ids``, ``length`` and chunk offsets (``pieces``)."""
    return packed_chunks.groupBy("sequence_id").agg(
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )


def _pieces(
    encode: Encoder, capacity: int, end_id: int, texts: pa.Array
) -> list[pa.Array]:
    token_ids, token_offsets = encode(texts)
    token_ids = np.insert(token_ids, token_offsets[1:], end_id)
    token_offsets = token_offsets + np.arange(len(token_offsets))
    chunk_offsets = lengths_to_offsets(-(-np.diff(token_offsets) // capacity))
    doc_idx = offsets_to_segment_ids(chunk_offsets)
    chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
    split_points = np.append(
        token_offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
    )
    return [
        nested(
            doc_idx,
            len(texts),
            piece=chunk_idx,
            start=chunk_idx * capacity,
            length=np.diff(split_points),
            token_ids=to_binary_array(token_ids, split_points),
        )
    ]
