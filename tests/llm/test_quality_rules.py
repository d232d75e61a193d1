import re
from collections import Counter

import pytest

from salesmart.llm import queries
from salesmart.llm.quality_rules import (
    POLICIES,
    RULE_BITS,
    RULES,
    Policy,
    compute_ablations,
    apply_policy,
    build_quality_ledger,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    read_ids_and_texts,
    sort_rows,
    generate_text,
    read_table_rows,
    write_tables,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * repeated_word_count > len(words)
    metrics = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
    )
    return doc_id, *metrics, repeated_word_count, failed


@pytest.mark.parametrize("table", ["given", "odd", "empty"])
def test_metrics_match_python_reference(spark, medium_dir, tmp_path, table):
    boundary_rows = [
        (1, generate_text(0, 49)),
        (2, generate_text(0, 50)),
        (3, generate_text(0, 30) + " x" * 30),
    ]
    rows = {
        "given": read_ids_and_texts(medium_dir),
        "odd": EDGE_CASE_ROWS + boundary_rows,
        "empty": [],
    }[table]
    data_dir = write_tables(
        tmp_path, documents=add_conflicting_columns(create_df(spark, rows))
    )
    actual = queries.quality_verdicts(spark, data_dir).collect()
    expected = [compute_expected_metrics(doc_id, text or "") for doc_id, text in rows]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert not any(row.base_failed and row.kept for row in actual)


def test_each_rule_rejects_its_low_quality_example(spark):
    words = generate_text(0, 100).split()
    # One synthetic low-quality text per rule.
    failing_text_by_rule = {
        "too_short": "Too few words.",
        "repeated_phrases": " ".join(words * 2),
        "short_words": " ".join(word[-2:] for word in words),
        "long_words": " ".join(word * 4 for word in words),
        "symbols": "# ".join(words),
        "repeated_lines": " ".join(words) + "\nagain" * 3,
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(words, 1000)),
        "shouting": " ".join(words).upper(),
        "one_word_dominates": " cheap ".join(words),
        "bullet_list": "\n• ".join(words),
        "cut_off_lines": "...\n".join(words),
        "broken_encoding": "\ufffd ".join(words),
        "placeholder_text": "Lorem Ipsum " + " ".join(words),
    }
    docs = create_df(
        spark,
        enumerate(
            [*(failing_text_by_rule[name] for name in RULES), generate_text(0, 100)]
        ),
    )
    *failing_rows, clean_row = (
        apply_policy(build_quality_ledger(docs)).orderBy("doc_id").collect()
    )
    for name, row in zip(RULES, failing_rows):
        assert (
            row.failure_bits & RULE_BITS[name]
            and name in row.failed_rules
            and not row.kept
        )
    assert clean_row.kept and clean_row.failure_bits == 0


def test_policy_agrees_with_quality_labels(spark, medium_dir):
    quality_labels = {
        doc_id: bool(quality)
        for doc_id, quality, _ in read_table_rows(medium_dir, "labels")
    }
    rows = queries.quality_verdicts(spark, medium_dir).filter("n_words >= 50").collect()
    label_matches = [
        row.kept == quality_labels[row.doc_id]
        for row in rows
        if row.doc_id in quality_labels
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_ablations_from_stored_ledger_match_leave_one_out_policies(
    spark, small_dir, tmp_path
):
    build_quality_ledger(queries.read_table(spark, small_dir), str(tmp_path / "ledger"))
    ledger = spark.read.parquet(str(tmp_path / "ledger"))
    failure_masks = [row.failure_bits for row in ledger.collect()]

    def count_passing(rules) -> int:
        return sum(
            not failure_mask & Policy("trial", rules).mask
            for failure_mask in failure_masks
        )

    expected = [
        (
            policy.version,
            rule,
            count_passing(policy.rules),
            len(failure_masks) - count_passing([rule]),
            count_passing(set(policy.rules) - {rule}) - count_passing(policy.rules),
        )
        for policy in POLICIES
        for rule in policy.rules
    ]
    assert sort_rows(
        row[:5] for row in compute_ablations(ledger).collect()
    ) == sort_rows(expected)
