"""The words of a slice of texts as flat arrays, for use inside tasks."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def build_byte_class_table(characters: str, *, others: bool = False) -> bytes:
    """A table for :func:`marked` that marks these ASCII characters, or all ``others``."""
    return bytes((chr(byte) in characters) != others for byte in range(256))


NOT_SPACE = build_byte_class_table(string.whitespace, others=True)
# ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = (
    build_byte_class_table(string.ascii_letters + string.digits)[:128] + b"\1" * 128
)

# The small letters that do not come back from their capitals.
CASE_FOLDS = {"ß": "ss", "ς": "σ"}

# Stands for the words before the start of a text.
START_TOKEN_HASH = np.uint64(0x5354415254)


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` has the words ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    # Where each word begins in the joined bytes of the texts.
    starts: np.ndarray

    def total(self, per_entry: pa.Array) -> np.ndarray:
        """For each text, the sum over its words of a whole number given per vocabulary entry."""
        return sum_segments(
            per_entry.to_numpy(zero_copy_only=False)[self.ids], self.bounds
        )


def flatten_to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """All strings or binaries of an array end to end, and the offsets between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    raw = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    return raw, offsets - offsets[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each run ``values[bounds[i]:bounds[i + 1]]`` as one binary value."""
    values = np.ascontiguousarray(values)
    offsets = bounds.astype(np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def compute_byte_mask(raw: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(raw.translate(table), np.bool_)


def tokenize_bytes(
    raw: bytes, offsets: np.ndarray, word_bytes: bytes, cuts: np.ndarray | None = None
) -> TokenizedTexts:
    """The longest runs of ``word_bytes`` in each text, also cut at the offsets ``cuts``."""
    inside = compute_byte_mask(raw, word_bytes)
    is_edge = np.zeros(len(raw) + 1, np.bool_)
    np.not_equal(inside[1:], inside[:-1], out=is_edge[1:-1])
    is_edge[offsets] = True
    if cuts is not None:
        is_edge[cuts] = True
    edges = np.flatnonzero(is_edge)
    is_word = inside[edges[:-1]]
    runs = to_binary_array(np.frombuffer(raw, np.uint8), edges)
    coded = runs.filter(pa.array(is_word)).dictionary_encode()
    starts = edges[:-1][is_word]
    vocabulary = coded.dictionary.view(pa.large_string())
    return TokenizedTexts(
        coded.indices.to_numpy(), vocabulary, np.searchsorted(starts, offsets), starts
    )


def split_words(
    texts: pa.Array, word_bytes: bytes, *, lower_ascii: bool = False
) -> TokenizedTexts:
    raw, offsets = flatten_to_bytes(texts)
    return tokenize_bytes(raw.lower() if lower_ascii else raw, offsets, word_bytes)


def normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Words without case, punctuation or compatibility forms, still placed in the original."""
    words = split_words(texts, ALPHANUMERIC, lower_ascii=True)
    foreign = pc.invert(pc.string_is_ascii(words.vocabulary))
    folded = pc.utf8_lower(pc.utf8_normalize(words.vocabulary.filter(foreign), "NFKD"))
    for letter, in_any_case in CASE_FOLDS.items():
        folded = pc.replace_substring(folded, letter, in_any_case)
    plain = pc.replace_substring_regex(folded, r"[\pP\pZ\p{Cf}]+", "")
    return replace(
        words, vocabulary=pc.replace_with_mask(words.vocabulary, foreign, plain)
    )


def hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    entries = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries))


def compute_span_digests(
    hashes: np.ndarray, firsts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """A 128-bit digest of each run ``hashes[first:end]``."""
    view = memoryview(hashes)
    runs = zip(firsts.tolist(), ends.tolist())
    return [xxhash.xxh3_128_digest(view[first:end]) for first, end in runs]


def splitmix64_mix(keys: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map under which every bit depends on all."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def lag_within_segments(values: np.ndarray, bounds: np.ndarray, at_start) -> np.ndarray:
    """For each position the value one earlier in its text, or ``at_start`` for the first."""
    shifted = np.roll(values, 1)
    shifted[bounds[bounds < len(values)]] = at_start
    return shifted


def extend_ngram_hashes(
    grams: np.ndarray, hashes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """From the keys of the n words that end at each position, those of the n + 1 words."""
    return splitmix64_mix(lag_within_segments(grams, bounds, START_TOKEN_HASH)) + hashes


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each position, the number of the segment that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def byte_to_char_offsets(raw: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """The number of code points before each offset into UTF-8 bytes."""
    continuations = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def nested(owner: np.ndarray, count: int, **fields) -> pa.Array:
    """Rows that are sorted by their ``owner`` as one list of structs for each of ``count``."""
    rows = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(count + 1)), rows)
