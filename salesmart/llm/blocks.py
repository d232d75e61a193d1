"""Aggregate n-gram counts across the corpus and join the totals back to the documents.

Joining one row per n-gram to a count table would shuffle many times the corpus size and cause skew
on common phrases. Instead, documents are tokenized once and stored in blocks of a few megabytes.
Each block pre-aggregates its keys and sends them as packed requests to the buckets that own them.
Each bucket sums the amounts and responds to every block in request order. A key is therefore
shuffled once per block regardless of its frequency, and the blocks are never reshuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from salesmart.llm.tasks import (
    SHUFFLE_CLEANUP_CONF,
    SLICE_BYTES,
    map_slices,
    to_record_batch,
    sanitized_text,
)
from salesmart.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    to_binary_array,
    hash_vocabulary,
    flatten_to_bytes,
)
from salesmart.schema import LONG, build_schema
from salesmart.session import session_settings, get_shuffle_partitions
from salesmart.workspace import checkpoint

WORDS_PER_BUCKET = 500_000
# A shuffle of up to this many keys and amounts is not worth splitting into multiple passes.
LEAST_NUMBERS_PER_PASS = 10_000_000
SAMPLED_BLOCKS = 4


@dataclass(frozen=True)
class Block:
    """A batch of tokenized documents.

    The word hashes of document ``i`` are ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``.
    """

    documents: pa.StructArray
    ids: np.ndarray
    vocabulary: np.ndarray
    bounds: np.ndarray
    # Maps each aggregation name to the results for this block's keys, in key order.
    totals: Mapping[str, np.ndarray]


# Returns a block's 64-bit keys in ascending order, then one or more arrays of integer amounts.
BlockCounter = Callable[[Block], Sequence[np.ndarray]]
# Computes the integer result for a key from its summed amounts and a flag that is true for
# exactly one of the blocks whose first amount for that key is nonzero.
BucketReducer = Callable[[Sequence[np.ndarray], np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Corpus:
    """Blocks of hashed words, checkpointed to shared storage, with any totals computed so far."""

    blocks: DataFrame
    n_documents: int
    n_words: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        tokenize: Callable[[pa.Array], TokenizedTexts],
        passthrough_cols: Sequence[Column | str],
        block_bytes: int = SLICE_BYTES,
    ) -> Corpus:
        """Tokenize documents into blocks, keeping ``passthrough_cols`` and ``n_words`` for each."""
        rows = docs.select(*passthrough_cols, sanitized_text().alias("_text"))
        docs_type = ArrayType(
            build_schema(docs.select(*passthrough_cols).schema, n_words=LONG)
        )
        schema = build_schema(
            documents=docs_type, ids=BinaryType(), vocabulary=BinaryType()
        )
        arrow_schema = to_arrow_schema(schema)

        def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
            return to_record_batch(
                _serialize_block(batch, tokenize(batch["_text"])), arrow_schema
            )

        # Sort so that a retried task produces the same blocks with the same IDs.
        packed = map_slices(
            rows.sortWithinPartitions(*rows.columns), pack, schema, block_bytes
        )
        with_ids = packed.select(F.monotonically_increasing_id().alias("block"), "*")
        blocks = _pinned(with_ids.repartition("block"))
        counts = (
            blocks.select(F.inline("documents"))
            .agg(F.count("*"), F.sum("n_words"))
            .first()
        )
        return cls(blocks, counts[0], counts[1] or 0)

    def map(self, func: Callable[[Block], Sequence], schema: StructType) -> DataFrame:
        """Apply ``func`` to each block. It must return one array per column of ``schema``."""
        arrow_schema = to_arrow_schema(schema)

        def map_block(row: pa.Table) -> pa.Table:
            return pa.table(
                to_record_batch(func(_deserialize_block(row)), arrow_schema)
            )

        return self.blocks.groupBy("block").applyInArrow(map_block, schema)

    def passes_for(self, counter: BlockCounter, values_per_word: float) -> int:
        """Estimate how many passes :meth:`with_totals` needs to stay within a shuffle budget.

        The budget for each pass is ``values_per_word`` keys and amounts per corpus word. The
        estimate runs ``counter`` on a few sample blocks and does not affect any totals.
        """
        if self.n_words <= LEAST_NUMBERS_PER_PASS * values_per_word:
            return 1

        def measure(block: Block) -> list:
            return [
                [sum(map(len, counter(block)))],
                [len(block.ids) + len(block.documents)],
            ]

        sample = self.map(measure, build_schema(numbers=LONG, words=LONG)).head(
            SAMPLED_BLOCKS
        )
        sampled_values, sampled_words = map(sum, zip(*sample))
        per_pass = max(self.n_words * values_per_word, LEAST_NUMBERS_PER_PASS)
        return max(
            math.ceil(self.n_words * sampled_values / sampled_words / per_pass), 1
        )

    def with_totals(
        self,
        name: str,
        counter: BlockCounter,
        reducer: BucketReducer = lambda sums, _: sums[0],
        amount_bytes: Sequence[int] = (1,),
        passes: int = 1,
    ) -> Corpus:
        """Sum ``counter`` output by key and store the ``reducer`` results in ``totals[name]``.

        ``amount_bytes`` is the typical byte width of each amount. Wider values are still supported
        but compress less well.

        Each pass shuffles one key range and then cleans up its shuffle files. More ``passes`` use
        less disk space, but each one reruns ``counter``.
        """
        spark = self.blocks.sparkSession
        n_buckets = max(get_shuffle_partitions(spark), self.n_words // WORDS_PER_BUCKET)
        key_codec = _PackedIntCodec("key", low_bytes=6)
        amount_codecs = [
            _PackedIntCodec(f"amount_{i}", width)
            for i, width in enumerate(amount_bytes)
        ]

        def build_requests(pass_id: int, row: pa.Table) -> pa.Table:
            counts = counter(_deserialize_block(row))
            bucket_ids = (counts[0] >> np.uint64(32)) * np.uint64(
                n_buckets
            ) >> np.uint64(32)
            bucket_ids = bucket_ids.astype(np.int64)
            start, end = np.searchsorted(
                bucket_ids, np.array([pass_id, pass_id + 1]) * n_buckets // passes
            )
            keys, *amounts = (values[start:end] for values in counts)
            buckets, sizes = np.unique(bucket_ids[start:end], return_counts=True)
            columns = {
                "block": pa.repeat(row["block"][0], len(buckets)),
                "bucket": buckets,
            }
            columns |= key_codec.columns(keys, lengths_to_offsets(sizes))
            for codec, values in zip(amount_codecs, amounts, strict=True):
                columns |= codec.columns(
                    _zigzag_encode(values.astype(np.int64)), lengths_to_offsets(sizes)
                )
            return pa.table(columns)

        def reduce_requests(requests: pa.Table) -> pa.Table:
            return _reduce_bucket(
                requests.sort_by("block"), key_codec, amount_codecs, reducer
            )

        merge_udf = F.arrow_udf(_merge_responses, "binary")

        def aggregate_pass(pass_id: int) -> DataFrame:
            def build_pass_requests(row: pa.Table) -> pa.Table:
                return build_requests(pass_id, row)

            return (
                self.blocks.groupBy("block")
                .applyInArrow(
                    build_pass_requests, _cell_schema(key_codec, *amount_codecs)
                )
                .groupBy("bucket")
                .applyInArrow(reduce_requests, _cell_schema(_RESPONSE_CODEC))
                .groupBy("block")
                .agg(
                    merge_udf("bucket", "answer_low", "answer_high").alias(
                        f"{name}_{pass_id}"
                    )
                )
            )

        joined = self.blocks
        for pass_id in range(passes):
            joined = joined.join(
                _pinned(aggregate_pass(pass_id)).hint("merge"), "block", "left"
            )
        return replace(self, blocks=joined)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the inverse indices, like ``np.unique``."""
    # sort is much faster than argsort, so pack each key's index into its low bits.
    # Only the few keys that differ solely in those bits can end up out of order.
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~mask | np.arange(len(keys), dtype=np.uint64)) & mask).view(
        np.int64
    )
    sorted_keys = keys[order]
    if np.any(sorted_keys[1:] < sorted_keys[:-1]):
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def _pinned(rows: DataFrame) -> DataFrame:
    """Checkpoint with AQE disabled, since adaptive plans lose track of the block partitioning."""
    settings = SHUFFLE_CLEANUP_CONF | {"spark.sql.adaptive.enabled": "false"}
    with session_settings(rows.sparkSession, settings):
        return checkpoint(rows.select("*"))


def _serialize_block(batch: pa.RecordBatch, words: TokenizedTexts) -> list:
    docs = batch.drop_columns("_text").append_column(
        "n_words", pa.array(np.diff(words.bounds))
    )
    return [
        pa.ListArray.from_arrays([0, batch.num_rows], docs.to_struct_array()),
        [_compress_integers(words.ids)],
        [hash_vocabulary(words.vocabulary).tobytes()],
    ]


def _deserialize_block(row: pa.Table) -> Block:
    docs = row["documents"][0].values
    totals_by_name = defaultdict(list)
    for column in row.drop_columns(
        ["block", "documents", "ids", "vocabulary"]
    ).column_names:
        totals_by_name[column.rpartition("_")[0]].append(
            _decompress_integers(row[column][0].as_py())
        )
    return Block(
        docs,
        _decompress_integers(row["ids"][0].as_py()),
        np.frombuffer(row["vocabulary"][0].as_py(), np.uint64),
        lengths_to_offsets(docs.field("n_words").to_numpy()),
        {name: np.concatenate(chunks) for name, chunks in totals_by_name.items()},
    )


def _compress_integers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, since the high bytes compress very well."""
    width = np.min_scalar_type(numbers.max(initial=0)).itemsize
    planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.ravel(), 1)


def _decompress_integers(payload: bytes | None) -> np.ndarray:
    if payload is None:
        return np.empty(0, np.int64)
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    return np.column_stack(planes).view(f"<u{payload[0]}").ravel().astype(np.int64)


@dataclass(frozen=True)
class _PackedIntCodec:
    """Packs arrays of unsigned integers into two binary columns of low and high bytes.

    The high bytes compress best when stored separately.
    """

    name: str
    low_bytes: int

    def columns(self, numbers: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        parts = numbers.astype("<u8").view(self._layout())
        return {
            name: to_binary_array(parts[name], offsets).cast(pa.binary())
            for name in parts.dtype.names
        }

    def read(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode all rows into a flat integer array and return it with the row offsets."""
        layout = self._layout()
        buffers = (
            flatten_to_bytes(table[name].combine_chunks()) for name in layout.names
        )
        (low, offsets), (high, _) = buffers
        parts = [np.frombuffer(low, layout[0]), np.frombuffer(high, layout[1])]
        return (
            np.rec.fromarrays(parts, layout).view("<u8", np.ndarray),
            offsets // self.low_bytes,
        )

    def _layout(self) -> np.dtype:
        widths = {"low": self.low_bytes, "high": 8 - self.low_bytes}
        return np.dtype(
            [(f"{self.name}_{part}", f"V{width}") for part, width in widths.items()]
        )


_RESPONSE_CODEC = _PackedIntCodec("answer", 1)


def _cell_schema(*codecs: _PackedIntCodec) -> str:
    """Build the DDL schema of a cell, the row shuffled between one block and one bucket.

    Each bucket owns an equal-width key range.
    """
    columns = (f"{codec.name}_low binary, {codec.name}_high binary" for codec in codecs)
    return ", ".join(["block long", "bucket long", *columns])


def _zigzag_encode(signed: np.ndarray) -> np.ndarray:
    """Map 0, -1, 1, -2, ... to 0, 1, 2, 3, ... so that small magnitudes have zero high bytes."""
    return (signed << 1) ^ (signed >> 63)


def _zigzag_decode(encoded: np.ndarray) -> np.ndarray:
    return (encoded >> 1).astype(np.int64) ^ -(encoded & 1).astype(np.int64)


def _reduce_bucket(
    requests: pa.Table,
    key: _PackedIntCodec,
    amounts: list[_PackedIntCodec],
    reducer: BucketReducer,
) -> pa.Table:
    keys, offsets = key.read(requests)
    unique_keys, inverse = distinct_keys(keys)
    decoded_amounts = [_zigzag_decode(codec.read(requests)[0]) for codec in amounts]
    sums = [np.bincount(inverse, values)[inverse] for values in decoded_amounts]

    nonzero = np.flatnonzero(decoded_amounts[0])
    last_nonzero = np.full(len(unique_keys), -1)
    np.maximum.at(last_nonzero, inverse[nonzero], nonzero)
    responses = _RESPONSE_CODEC.columns(
        reducer(sums, last_nonzero[inverse] == np.arange(len(inverse))), offsets
    )
    return pa.table(
        {"block": requests["block"], "bucket": requests["bucket"], **responses}
    )


def _merge_responses(bucket: pa.Array, low: pa.Array, high: pa.Array) -> bytes:
    """Aggregate a block's bucket responses, in key order, into one compressed value."""
    responses = pa.table({"bucket": bucket, "answer_low": low, "answer_high": high})
    return _compress_integers(_RESPONSE_CODEC.read(responses.sort_by("bucket"))[0])
