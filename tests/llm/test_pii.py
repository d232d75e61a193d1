"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from salesmart.llm import pii, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    read_ids_and_texts,
    sort_rows,
    get_physical_plan,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, *texts):
    rows = pii.find_pii(create_df(spark, enumerate(texts))).collect()
    return [row.spans for row in sorted(rows)]


def test_document_spans_match_regex_reference(spark, medium_dir):
    rows = {
        row.doc_id: row for row in queries.personal_data(spark, medium_dir).collect()
    }
    for doc_id, text in read_ids_and_texts(medium_dir):
        spans = find_expected_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert rows[doc_id][1:6] == (*counts, digest)
        assert set(serialized_spans) <= set(rows[doc_id].spans.split(","))


def test_fuzzed_text_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"a@.-+ (_😀1",
        "255",
        "256",
        "007",
        "x@y.z",
        "4111111111111111",
        "1.2.3",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    for text, spans in zip(texts, collect_pii_spans(spark, *texts)):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == find_expected_spans(text), text


def test_validates_checksums_and_adjusts_score_for_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 today": [("iban", 80)],
        "pay DE88 3704 0044 0532 0130 00 today": [],
        "IBAN GB82WEST12345698765432": [("iban", 100)],
        "4111 1111 1111 1111": [("card", 70)],
        "Visa 4111 1111 1111 1111": [("card", 100)],
        "Visa 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 50)],
        "my SSN is 123-45-6789": [("ssn", 65)],
        "my SSN is 000-45-6789": [],
        "item 123-45-6789": [],
        "(212) 555-0134 is my phone": [("local_phone", 65)],
        "(212) 555-0134 is a saxophone": [],
        'token = "0123456789abcdef0123456789abcdef"': [("credential", 55)],
        "commit 0123456789abcdef0123456789abcdef": [],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, *cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_handles_long_runs_and_many_spans_without_truncation(spark):
    repeated_emails = "é a@b.cc " * 20_000
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        repeated_emails,
    ]
    assert [len(spans) for spans in collect_pii_spans(spark, *texts)] == [
        0,
        0,
        0,
        1,
        20_000,
    ]
    assert (
        pii.redact(create_df(spark, [(1, repeated_emails)])).first().text
        == "é [EMAIL] " * 20_000
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    pii_row = (1, "\ufeff😀 1.2.3.4@example.com,\ufeff +1 (555) 010-0000 end")
    redacted_row = (1, "\ufeff😀 [EMAIL],\ufeff [PHONE] end")
    input_df, expected_df = (
        add_conflicting_columns(create_df(spark, [*EDGE_CASE_ROWS, row])).withColumn(
            "n_chars", F.length("text")
        )
        for row in (pii_row, redacted_row)
    )
    assert sort_rows(pii.redact(input_df).collect()) == sort_rows(expected_df.collect())
    assert pii.find_pii(input_df).where("size(spans) = 0").count() == len(
        EDGE_CASE_ROWS
    )


def test_physical_plan_has_no_python_udfs_or_shuffles(spark, small_dir):
    docs = queries.read_table(spark, small_dir)
    for df in (queries.personal_data(spark, small_dir), pii.redact(docs)):
        assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(df))


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, [])
    assert pii.find_pii(docs).isEmpty() and pii.redact(docs).isEmpty()
