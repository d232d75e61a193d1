import textwrap
from importlib.resources import files

from salesmart.llm import queries
from salesmart.llm.known_licenses import TEXTS
from salesmart.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    read_ids_and_texts,
    generate_text,
)

KNOWN_LICENSE_SCHEMA = "license_id string, category string, text string"


def collect_license_matches(spark, *texts, known=None):
    rows = (
        scan_licenses(create_df(spark, enumerate(texts)), known)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.license_id, row.licenses, row.category) for row in rows]


def test_full_text_match_ignores_formatting_and_spelling_variants(spark):
    mit = TEXTS["MIT"]
    # The copyright holders are fictitious.
    variants = [
        mit.upper(),
        f"The MIT License (MIT)\n\nCopyright (c) 2024 Some One\n\n{mit}",
        f"© 1999-2001 Example Ltd. All rights reserved.\r\n{mit}",
        textwrap.indent(textwrap.fill(mit, 37), " * "),
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDER", "OWNER"),
    ]
    modified_texts = [mit.replace("free of charge", "for a fee"), mit + " Do no evil."]
    actual = collect_license_matches(spark, *variants, *modified_texts)
    assert actual == [("MIT", ["MIT"], "permissive")] * 5 + [(None, [], "unknown")] * 2


def test_distinguishes_all_known_licenses(spark):
    renumbered = TEXTS["BSD-2-Clause"].replace("1. ", "(a) ").replace("2. ", "- ")
    actual = [
        license_id
        for license_id, _, _ in collect_license_matches(
            spark, *TEXTS.values(), renumbered
        )
    ]
    assert actual == [*TEXTS, "BSD-2-Clause"]


def test_identifies_long_licenses_by_full_text(spark):
    names = "Apache-2.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-3.0 MPL-2.0 Unlicense".split()
    license_dir = files("salesmart.llm") / "license_texts"
    texts = [(license_dir / f"{name}.txt").read_text("utf-8") for name in names]
    apache = texts[0]
    # The copyright holder and the modified term are fictitious.
    with_copyright = apache.replace("[yyyy] [name of copyright owner]", "2024 Some One")
    modified_text = apache.replace("royalty-free", "for a fee")
    actual = collect_license_matches(
        spark, *texts, with_copyright, apache[: apache.index("APPENDIX")], modified_text
    )
    assert [license_id for license_id, _, _ in actual] == [
        *names,
        "Apache-2.0",
        "Apache-2.0",
        None,
    ]


def test_detects_notices_anywhere_and_uses_most_restrictive_category(spark):
    header = textwrap.indent(TEXTS["MPL-2.0"], "// ")
    text = f"{generate_text(0, 30_000)}\n\n{header}\n\ncode\n# SPDX-License-Identifier: MIT\nmore"
    assert collect_license_matches(
        spark, text, "It is not released under the MIT License."
    ) == [
        (None, ["MIT", "MPL-2.0"], "copyleft"),
        (None, [], "unknown"),
    ]


def test_detected_notices_match_exact_line_search(spark, medium_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: ",".join(
            name for line, name in notices.items() if line in text.split("\n")
        )
        for doc_id, text in read_ids_and_texts(medium_dir)
    }
    actual = queries.document_licenses(spark, medium_dir)[
        "doc_id", "licenses"
    ].collect()
    assert dict(actual) == expected and any(expected.values())


def test_custom_license_table_replaces_defaults(spark):
    custom_licenses = [
        ("B", "proprietary", "House rules"),
        ("A", None, "house-rules"),
        ("C", None, None),
    ]
    actual = collect_license_matches(
        spark,
        "HOUSE RULES",
        TEXTS["MIT"],
        None,
        known=create_df(spark, custom_licenses, KNOWN_LICENSE_SCHEMA),
    )
    assert [license_id for license_id, _, _ in actual] == ["A", None, None]


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = scan_licenses(
        add_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
    ).collect()
    assert len(rows) == len(set(EDGE_CASE_ROWS)) and {row.category for row in rows} == {
        "unknown"
    }
    assert scan_licenses(
        create_df(spark, []), create_df(spark, [], KNOWN_LICENSE_SCHEMA)
    ).isEmpty()
