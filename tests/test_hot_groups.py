"""Data skew tests using groups far too large for a naive pairwise self-join."""

from pyspark.sql import functions as F

from salesmart.marts.bills import match_returns
from salesmart.quality.file_families import file_families
from salesmart.quality.masters import find_overlapping_versions
from tests.builders import generate_lines, create_received_lines, collect_sorted_rows


def test_file_families_handles_line_duplicated_across_50k_files(spark):
    duplicates_df = generate_lines(spark, 50_000, source_file="concat('f', id)")
    incoming_df = create_received_lines(
        spark, *({"bill_no": "B2", "source_file": name} for name in ("f7", "G"))
    )

    families_df = file_families(duplicates_df, incoming_df)

    assert collect_sorted_rows(
        families_df.groupBy("family", "family_files", "linked_files").count()
    ) == [
        ("f0", 50_001, 1, 1),
        ("f0", 50_001, 49_999, 49_999),
        ("f0", 50_001, 50_000, 1),
    ]


def test_file_families_handles_large_overlapping_cliques_with_extra_links(spark):
    size = 30_000
    first_clique_df = generate_lines(
        spark, 2 * size, bill_no="'one'", source_file="concat('f', id)"
    )
    second_clique_df = generate_lines(
        spark, 2 * size, bill_no="'two'", source_file=f"concat('f', id + {size})"
    )
    extra_links_df = generate_lines(
        spark,
        2 * size,
        bill_no="id DIV 2",
        source_file=f"if(id % 2 = 0, concat('f', id DIV 2 + {size}), concat('own', id))",
    )

    families_df = file_families(
        first_clique_df.union(second_clique_df).union(extra_links_df),
        create_received_lines(spark),
    )

    assert collect_sorted_rows(families_df.groupBy("linked_files").count()) == [
        (1, size),
        (2 * size - 1, 2 * size),
        (3 * size, size),
    ]


def test_match_returns_handles_hot_product_with_return_after_every_sale(spark):
    lines_df = generate_lines(
        spark,
        300_000,
        line_no="id",
        line_type="if(id % 2 = 0, 'SALE', 'RETURN')",
        ts="TIMESTAMP_NTZ '2024-01-01 00:01:00' + id * INTERVAL 1 MINUTE",
    )
    match_counts_df = (
        match_returns(lines_df)
        .groupBy(F.col("line_no") - F.col("sale_line_no"))
        .count()
    )
    assert collect_sorted_rows(match_counts_df) == [(1, 150_000)]


def test_overlap_detection_handles_product_with_100k_versions(spark):
    versions_df = spark.range(100_000).selectExpr(
        "'P1' AS product_code",
        "date_add(DATE '2024-01-01', int(id % 100)) AS valid_from",
        "DATE '9999-12-31' AS valid_to",
    )
    assert collect_sorted_rows(find_overlapping_versions(versions_df)) == [
        ("P1", "2024-01-01", "9999-12-31")
    ]
