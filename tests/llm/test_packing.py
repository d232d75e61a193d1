import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm import packing, queries, tokens
from salesmart.llm.best_fit import best_fit_decreasing
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    read_ids_and_texts,
    sort_rows,
    generate_text,
)


def pack_best_fit_decreasing(lengths, capacity):
    """Return the sorted bin fill levels from a naive best-fit decreasing packing."""
    bin_fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, used in enumerate(bin_fills) if used + length <= capacity
        ]
        if candidate_bins:
            bin_fills[max(candidate_bins, key=bin_fills.__getitem__)] += length
        else:
            bin_fills.append(length)
    return sorted(bin_fills)


def validate_and_get_bin_fills(placements):
    """Assert that (bin, offset, length) placements are contiguous and return sorted fill levels."""
    bin_fills = defaultdict(int)
    for bin_no, offset, length in sorted(placements):
        assert offset == bin_fills[bin_no]
        bin_fills[bin_no] += length
    return sorted(bin_fills.values())


def expected_pieces(rows, capacity=2048):
    tokenizer = Tokenizer.from_file(tokens.default_vocabulary_path())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


@given(st.integers(1, 40), st.lists(st.integers(0, 1000), max_size=150))
def test_run_based_packing_matches_per_item_packing(capacity, raw_lengths):
    lengths = [raw_length % capacity + 1 for raw_length in raw_lengths]
    placements = [
        (
            run.first_bin + i // run.per_bin,
            run.filled + i % run.per_bin * run.length,
            run.length,
        )
        for run in best_fit_decreasing(Counter(lengths), capacity)
        for i in range(run.end_rank - run.first_rank)
    ]
    assert validate_and_get_bin_fills(placements) == pack_best_fit_decreasing(
        lengths, capacity
    )


def test_packing_plan_stays_small_for_trillions_of_chunks():
    counts = {length: 10**12 // length + length for length in range(1, 2049)}
    assert len(best_fit_decreasing(counts, 2048)) < 20_000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    path = str(Path(tokens.default_vocabulary_path()).with_name(name))
    encode = tokens.Encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)
    edge_case_fragments = [
        *"aZé.,!' \n\t1",
        "\u0301",
        " ",
        "\x1c",
        "'s",
        "Σ",
        "<|endoftext|>",
    ]
    text_strategy = (
        st.lists(st.sampled_from(edge_case_fragments)).map("".join) | st.text()
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(text_strategy, min_size=1))
    def assert_token_ids_match(texts):
        ids, bounds = encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


def test_distributed_packing_matches_single_node_reference(spark, medium_dir):
    rows = queries.packed_pieces(spark, medium_dir).collect()
    expected = [
        (*fields, zlib.crc32(ids))
        for *fields, ids in expected_pieces(read_ids_and_texts(medium_dir))
    ]
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    bin_fills = validate_and_get_bin_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert bin_fills == pack_best_fit_decreasing([row.length for row in rows], 2048)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 63), (2, "a " * 64)]
    packed = packing.pack(
        packing.tokenize_and_chunk(
            add_conflicting_columns(create_df(spark, rows)), capacity=64
        ),
        64,
    )
    sequences = dict(
        packing.assemble_sequences(packed)["sequence_id", "token_ids"].collect()
    )
    unpacked_chunks = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    ]
    assert sort_rows(unpacked_chunks) == sort_rows(expected_pieces(rows, 64))
    assert max(map(len, sequences.values())) == 4 * 64


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks = packing.tokenize_and_chunk(
        create_df(spark, [(i, generate_text(i % 3, 40)) for i in range(300)])
    )
    first, second = (
        packing.pack(chunks.repartition(num_partitions)).collect()
        for num_partitions in (1, 5)
    )
    assert sort_rows(first) == sort_rows(second)


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks = create_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(chunks, 8)


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack(packing.tokenize_and_chunk(create_df(spark, []))).isEmpty()
