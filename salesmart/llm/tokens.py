"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import hashlib
import os
import string
from itertools import batched, chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from salesmart.llm.words import (
    NOT_SPACE,
    lengths_to_offsets,
    build_byte_class_table,
    flatten_to_bytes,
    compute_byte_mask,
    concat_ranges,
    tokenize_bytes,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_VOCABULARY_BYTES = 64 << 20
CACHED_WORDS = 750_000
WORDS_PER_CALL = 200
TEXTS_PER_CALL = 50

LETTERS = build_byte_class_table(string.ascii_letters)
TRAILING_PUNCTUATION = build_byte_class_table(".,;:!?")
# Word-by-word encoding is used only if it matches full-text encoding on this sample.
PROBE_TEXT = "It's  one,two... Three!?\n\n\tfour 12.5 (five).\r\nÉté; x:y  "


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """A tokenizer for use on executors. Its file is read on the driver and broadcast.

    Encoding is slow and most words repeat, so if the tokenizer encodes words independently, each
    task encodes a word once and caches its ids, for up to ``CACHED_WORDS`` words.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = Path(path or default_vocabulary_path())
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{file} is too large to broadcast")
        definition = file.read_bytes()
        self.version = f"{file.stem}@{hashlib.sha256(definition).hexdigest()[:12]}"
        self._definition = spark.sparkContext.broadcast(definition)
        self._encode = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, without adding special tokens."""
        if self._encode is None:
            # Disable tokenizer parallelism because each task has a single core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cache = _WordCache(Tokenizer.from_buffer(self._definition.value))
            probe = pa.array([PROBE_TEXT])
            can_cache_words = np.array_equal(
                cache.by_word(probe)[0], cache.whole(probe)[0]
            )
            self._encode = cache.by_word if can_cache_words else cache.whole
        return self._encode(texts)


class _WordCache:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, np.bool_)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            for token, token_id in vocabulary.items():
                self.ends_word[token_id] = token.endswith(suffix)
        self._forget()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._encode_each(batch)
            for batch in batched(texts.to_pylist(), TEXTS_PER_CALL)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded))
        return ids, lengths_to_offsets(lengths)

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = flatten_to_bytes(texts)
        split_offsets = (
            np.flatnonzero(
                compute_byte_mask(raw, LETTERS)[:-1]
                & compute_byte_mask(raw, TRAILING_PUNCTUATION)[1:]
            )
            + 1
        )
        words = tokenize_bytes(raw, offsets, NOT_SPACE, split_offsets)
        slots = self._slots(words.vocabulary.to_numpy(zero_copy_only=False))
        starts = self.bounds[slots]
        lengths = (self.bounds[slots + 1] - starts)[words.ids]
        return (
            self.ids[concat_ranges(starts[words.ids], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        self.slot_of: dict[str, int] = {}
        self.ids = np.zeros(0, "<u4")
        self.bounds = np.zeros(1, np.int64)

    def _slots(self, words: np.ndarray) -> np.ndarray:
        """Return the cache slot of each distinct word, encoding and caching any misses."""
        if len(self.slot_of) > CACHED_WORDS:
            self._forget()
        slots = np.fromiter(
            map(self.slot_of.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(slots < 0)
        is_alpha = np.fromiter(map(str.isalpha, words[misses]), np.bool_, len(misses))
        ids, lengths = [self.ids], [np.diff(self.bounds)]
        alpha_idx = misses[is_alpha]
        other_idx = misses[~is_alpha]
        for word_idx, encode in (
            (alpha_idx, self._encode_plain),
            (other_idx, self._encode_each),
        ):
            slots[word_idx] = len(self.slot_of) + np.arange(len(word_idx))
            self.slot_of.update(zip(words[word_idx], slots[word_idx].tolist()))
            for batch_ids, batch_lengths in map(
                encode, batched(words[word_idx], WORDS_PER_CALL)
            ):
                ids.append(batch_ids)
                lengths.append(batch_lengths)
        self.ids, self.bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return slots

    def _encode_plain(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one string if end-of-word tokens allow splitting it back."""
        ids, _ = self._encode_each((" ".join(words),))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._encode_each(words)
        return ids, np.diff(ends, prepend=0)

    def _encode_each(self, texts: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encoded]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )
