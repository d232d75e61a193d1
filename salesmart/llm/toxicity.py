"""Toxicity scores from the clauses that a weighted finite-state grammar matches.

A text is cut into clauses at ``. ! ? ;`` and line ends, and the grammar reads each from its start
state. A clause weighs the sum of its matches, and a logistic curve turns a document's clause
weights and length into its score. ``toxicity_training`` fits the curve and finds more insults.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.abuse_grammar import (
    ALPHABET,
    MATCH_FLAGS,
    GRAMMAR,
    LEXICON,
    MATCH,
    MITIGATING_ROLES,
    Role,
)
from salesmart.llm.tasks import filter_texts, map_texts
from salesmart.llm.transducers import build_transition_table
from salesmart.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    build_byte_class_table,
    byte_to_char_offsets,
    flatten_to_bytes,
    compute_byte_mask,
    nested,
    tokenize_bytes,
)

THRESHOLD = 0.5
STEM_LENGTHS = range(4, 8)

CLAUSE_ENDS = build_byte_class_table(".!?;\n")
QUOTE = build_byte_class_table('"')
WORD_BYTES = bytes(map(max, ALPHANUMERIC, build_byte_class_table("'\"")))
# Typographic marks, and the ASCII character that stands for each.
PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "[‘’]": "'",
    "[…。！？]": ".",
    r"[¿¡–—\x{A0}\x{202F}]": " ",
}


@dataclass(frozen=True)
class ToxicityModel:
    # Insults beyond the grammar's own, with weights up to 1. A stem ends in "*".
    insults: Mapping[str, float] = field(default_factory=dict)
    # The log-odds of toxicity: a constant, and the factors of the logarithms of the clause weight,
    # of what negated and reported matches would add to it, and of the number of words.
    coefficients: Sequence[float] = (-3.0, 6.0, 0.0, -0.2)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Per row: ``doc_id``, a ``score`` from 0 to 1, and the matched ``clauses``.

    A clause has a ``start`` and an ``end`` in code points, a ``weight``, and a ``pattern`` such as
    ``aimed insult negated``. The score depends on the whole text and nothing else. A null text is
    empty and scores as one without matches. Every row is scored, repeated ones and those with a
    null id too. Other columns are ignored, and an empty table gives no rows.
    """
    matcher = build_clause_matcher(model)

    def score(texts: pa.Array) -> list:
        features, clauses = matcher.read(texts)
        return [predict_probability(features, model.coefficients), clauses]

    clause = "struct<start: int, end: int, weight: double, pattern: string>"
    return map_texts(docs, score, f"score double, clauses array<{clause}>")


def remove_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The rows, with all their columns, that score below ``threshold``."""
    matcher = build_clause_matcher(model)
    return filter_texts(
        docs,
        lambda texts: predict_probability(matcher.read(texts)[0], model.coefficients)
        < threshold,
    )


def predict_probability(
    features: np.ndarray, coefficients: Sequence[float]
) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features * coefficients).sum(axis=1)))


def normalize_and_tokenize(texts: pa.Array) -> tuple[bytes, np.ndarray, TokenizedTexts]:
    """The texts in lower case with plain marks, their offsets, and their words and quotes."""
    plain = pc.utf8_lower(texts)
    for marks, replacement in PUNCTUATION_REPLACEMENTS.items():
        plain = pc.replace_substring_regex(plain, marks, replacement)
    raw, offsets = flatten_to_bytes(plain)
    quotes = np.flatnonzero(compute_byte_mask(raw, QUOTE))
    return (
        raw,
        offsets,
        tokenize_bytes(raw, offsets, WORD_BYTES, np.append(quotes, quotes + 1)),
    )


def extract_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """The words themselves, and their stem of each length, which is null if they are shorter."""
    words = pc.utf8_trim(vocabulary.cast(pa.string()), "'")
    letters = pc.utf8_length(words)
    terms = [words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        terms.append(pc.if_else(pc.greater_equal(letters, length), stems, None))
    return terms


@cache
def _build_transition_table() -> list[list[tuple[int, int, float]]]:
    """The grammar's table, in which an arc writes its findings if it ends a match and else 0."""
    match, findings = int(MATCH), int(MATCH_FLAGS)
    return [
        [
            (target, role & findings if role & match else 0, weight)
            for target, role, weight in arcs
        ]
        for arcs in build_transition_table(GRAMMAR, ALPHABET)
    ]


def build_clause_matcher(model: ToxicityModel) -> ClauseMatcher:
    learned = {
        term: weight for term, weight in model.insults.items() if term not in LEXICON
    }
    roles = [*LEXICON.values(), *[Role.SLUR] * len(learned), Role.OTHER]
    return ClauseMatcher(
        _build_transition_table(),
        pa.array([*LEXICON, *learned]),
        np.array([ALPHABET.index(role) for role in roles]),
        np.array([*[1.0] * len(LEXICON), *learned.values(), 0.0]),
        np.array([role in (Role.SLUR, Role.VIOLENCE) for role in roles]),
    )


@dataclass(frozen=True)
class ClauseMatcher:
    """The grammar and a model's lexicon as tables, for use inside tasks."""

    arcs: list[list[tuple[int, int, float]]]
    terms: pa.Array
    # For each term, and last for any other word: its place in the alphabet, its weight, and
    # whether it is one of the words without which no clause matches.
    symbols: np.ndarray
    weights: np.ndarray
    triggers: np.ndarray

    def read(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """The features of each text that the model's coefficients weigh, and its clauses."""
        raw, offsets, words = normalize_and_tokenize(texts)
        entries = self._look_up(words.vocabulary)[words.ids]
        cuts = np.union1d(
            offsets, np.flatnonzero(compute_byte_mask(raw, CLAUSE_ENDS)) + 1
        )
        triggers = words.starts[self.triggers[entries]]
        clause = np.unique(np.searchsorted(cuts, triggers, side="right") - 1)
        extents = np.column_stack([cuts[clause], cuts[clause + 1]])
        word_ranges = np.searchsorted(words.starts, extents)
        runs = [self._run(entries[first:end]) for first, end in word_ranges]
        weight, muted, findings = np.reshape(runs, (-1, 3)).T

        owner = np.searchsorted(offsets, extents[:, 0], side="right") - 1
        asserted, unmuted = (
            np.log1p(np.bincount(owner, amount, len(texts)))
            for amount in (weight, weight + muted)
        )
        size = np.log1p(np.diff(words.bounds))
        features = np.column_stack(
            [np.ones(len(texts)), asserted, unmuted - asserted, size]
        )

        matched = findings > 0
        places = byte_to_char_offsets(
            raw, np.column_stack([offsets[owner], extents])[matched]
        )
        patterns = [
            Role(int(found)).name.lower().replace("|", " ")
            for found in findings[matched]
        ]
        return features, nested(
            owner[matched],
            len(texts),
            start=places[:, 1] - places[:, 0],
            end=places[:, 2] - places[:, 0],
            weight=weight[matched],
            pattern=pa.array(patterns, pa.string()),
        )

    def _look_up(self, vocabulary: pa.Array) -> np.ndarray:
        """The term for each word: the word itself if known, or else its longest known stem."""
        whole, *stems = (
            pc.index_in(terms, self.terms) for terms in extract_terms(vocabulary)
        )
        return (
            pc.coalesce(whole, *reversed(stems)).fill_null(len(self.terms)).to_numpy()
        )

    def _run(self, entries: np.ndarray) -> tuple[float, float, int]:
        """A clause's weight, the weight of the words in its muted matches, and its findings."""
        state, total, muted, findings = 0, 0.0, 0.0, 0
        for symbol, own in zip(
            self.symbols[entries].tolist(), self.weights[entries].tolist()
        ):
            state, found, weight = self.arcs[state][symbol]
            if found:
                total += own * weight
                muted += own * bool(found & MITIGATING_ROLES)
                findings |= found
        return total, muted, findings
