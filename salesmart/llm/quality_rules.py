"""Rule-based quality filtering backed by a ledger of rule failures.

The texts are scanned once. The ledger stores each document's metrics and a bitmask of its failed
rules, so any policy version, and the effect of each of its rules, can be evaluated later from the
bitmask alone. Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tasks import map_texts, settle
from salesmart.llm.words import (
    NOT_SPACE,
    TokenizedTexts,
    build_byte_class_table,
    flatten_to_bytes,
    compute_byte_mask,
    offsets_to_segment_ids,
    sum_segments,
    tokenize_bytes,
)

SYMBOLS = build_byte_class_table("#*$%&|<>")

METRICS = (
    "n_words",
    # Total length of all words, in code points.
    "word_chars",
    "n_symbols",
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines",
    # Words covered by a trigram that occurs more than once in the text.
    "n_repeat_words",
    "n_letter_words",
    "n_capital_words",
    "n_top_word",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_broken_chars",
    "n_placeholders",
)

# Failure condition per rule. Append only: a rule's position determines its bit in stored ledgers.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "placeholder_text": "n_placeholders > 0",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass to be kept. Any change requires a new version."""

    version: str
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return reduce(operator.or_, (RULE_BITS[name] for name in self.rules), 0)

    def keeps(self) -> Column:
        """Return whether a ledger row passes every rule in this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", ("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "short_words",
        "long_words",
        "symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
        "one_word_dominates",
        "bullet_list",
        "cut_off_lines",
        "broken_encoding",
        "placeholder_text",
    ),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def build_quality_ledger(docs: DataFrame, output_path: str | None = None) -> DataFrame:
    """Persist each row's ``doc_id``, ``METRICS`` and ``failure_bits``, and return the ledger.

    ``output_path`` must not already exist. If it is omitted, the ledger lasts for the lifetime of
    the application. Null text is treated as empty: all its metrics are 0 and it fails
    ``too_short``. Texts are never truncated. Every row is recorded, including duplicates and rows
    with a null id. A metric exactly at its threshold passes. Other columns are ignored, and empty
    input returns an empty ledger.
    """
    metrics = map_texts(
        docs, _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    failure_bits = [
        F.expr(RULES[name]).cast("long") * bit for name, bit in RULE_BITS.items()
    ]
    ledger = metrics.withColumn("failure_bits", reduce(operator.add, failure_bits))
    if output_path is None:
        return settle(ledger)
    ledger.write.parquet(output_path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(output_path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``policy`` version, the ``kept`` flag and the ``failed_rules`` to the ledger."""
    failed_rules = [
        F.when(_fails_any_rule(F.lit(RULE_BITS[name])), name) for name in policy.rules
    ]
    return ledger.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of each ``rule`` in each ``policy`` from counts per failure bitmask.

    ``n_kept`` documents pass the policy and ``n_failed`` fail the rule. Removing the rule would
    keep ``n_regained`` more documents, containing ``words_regained`` words. ``implied_bits`` marks
    the policy's other rules that reject every document this rule rejects; any one of them makes
    this rule redundant.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(name).alias("rule"),
            F.lit(RULE_BITS[name]).cast("long").alias("bit"),
            F.lit(policy.mask & ~RULE_BITS[name]).cast("long").alias("others"),
        )
        for policy in policies
        for name in policy.rules
    ]
    fails_rule = _fails_any_rule(F.col("bit"))
    fails_other_rules = _fails_any_rule(F.col("others"))

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column_name)).otherwise(0))

    other_failure_bits = F.when(
        fails_rule, F.col("failure_bits").bitwiseAND(F.col("others"))
    )
    return (
        bitmask_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", ~fails_rule & ~fails_other_rules).alias("n_kept"),
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", fails_rule & ~fails_other_rules).alias("n_regained"),
            sum_if("words", fails_rule & ~fails_other_rules).alias("words_regained"),
            F.bit_and(other_failure_bits).alias("implied_bits"),
        )
    )


def _fails_any_rule(rule_mask: Column) -> Column:
    return F.col("failure_bits").bitwiseAND(rule_mask) != 0


def _compute_metrics(texts: pa.Array) -> list:
    text_bytes, offsets = flatten_to_bytes(texts)
    words = tokenize_bytes(text_bytes, offsets, NOT_SPACE)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(compute_byte_mask(text_bytes, SYMBOLS)), offsets
            )
        ),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_capital_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_broken_chars": pc.count_substring_regex(
            texts, r"[\x{FFFD}\x00-\x08\x0E-\x1F]"
        ),
        "n_placeholders": pc.count_substring(texts, "lorem ipsum", ignore_case=True),
        **_compute_repetition_metrics(words),
        **_compute_line_metrics(texts),
    }
    return [metrics[name] for name in METRICS]


def _compute_repetition_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    doc_idx = offsets_to_segment_ids(words.bounds)
    remaining_words = words.bounds[1:][doc_idx] - np.arange(len(doc_idx))
    top_word_counts = np.zeros(len(words.bounds) - 1, np.int64)
    # N-gram ids are scoped to a document. Extend one word at a time, keeping only repeated n-grams.
    starts = np.arange(len(doc_idx))
    ngram_ids = doc_idx
    for offset in range(3):
        in_bounds = remaining_words[starts] > offset
        starts, ngram_ids = (
            starts[in_bounds],
            ngram_ids[in_bounds] << 32 | words.ids[starts[in_bounds] + offset],
        )
        ngram_keys, ngram_ids, counts = np.unique(
            ngram_ids, return_inverse=True, return_counts=True
        )
        if not offset:
            np.maximum.at(top_word_counts, ngram_keys >> 32, counts)
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_trigram = np.zeros(len(doc_idx), np.bool_)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return {
        "n_repeat_words": sum_segments(in_repeated_trigram, words.bounds),
        "n_top_word": top_word_counts,
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines_by_doc.flatten(), r"[^\x20\x09-\x0D]")
    lines = lines_by_doc.flatten().filter(has_word)
    doc_idx = pc.list_parent_indices(lines_by_doc).filter(has_word).to_numpy()

    def count_per_doc(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    def count_matching_lines(pattern: str) -> np.ndarray:
        return count_per_doc(
            doc_idx[
                pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
            ]
        )

    distinct_line_doc_idx = (
        np.unique(doc_idx << 32 | lines.dictionary_encode().indices.to_numpy()) >> 32
    )
    return {
        "n_lines": count_per_doc(doc_idx),
        "n_dup_lines": count_per_doc(doc_idx) - count_per_doc(distinct_line_doc_idx),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣▪]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
    }
