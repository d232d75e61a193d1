"""Scalability tests with broadcast and per-task limits lowered so synthetic inputs exceed them."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.baskets.affinity import build_baskets
from salesmart.ingest import normalize
from salesmart.maintenance import changes
from salesmart.maintenance.versions import line_versions
from salesmart.models import suspects
from salesmart.models.segments import build_bill_profiles
from salesmart.operators import cooccurrence, large_lookups
from salesmart.operators.fingerprint import compute_transfer_checksums
from salesmart.operators.graph import page_rank
from salesmart.operators.grouping import aggregate_groups
from salesmart.operators.screens import join_with_bloom_filter
from salesmart.quality.resends import resend_conflicts
from salesmart.schema import LINE_KEY
from salesmart.session import session_settings
from salesmart.sources import tables
from salesmart.sources.lake import Lake
from salesmart.sources.landing import LandingFolder
from salesmart.sources.warehouse import Warehouse
from salesmart.star.tables import fact_rows, save_fact_table
from salesmart.streaming import landing
from salesmart.workspace import materialize
from tests.builders import (
    create_df,
    generate_lines,
    collect_sorted_rows,
    count_shuffled_rows,
    table,
)

LINES, RESENT = 20_000, 1_000


@pytest.fixture(autouse=True)
def tight_limits(spark):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": 4096,
        "spark.salesmart.rowsPerTask": 1000,
    }
    with session_settings(spark, limits):
        yield


def sales(spark, count=LINES, **changes):
    """Generate ten-line bills, each with nine shared products (hot keys) and one unique product."""
    columns = {
        "bill_no": "id DIV 10",
        "line_no": "id % 10",
        "product_code": "if(id % 10 > 0, id % 10, 10 + id DIV 10)",
    }
    return generate_lines(spark, count, **(columns | changes))


def products(spark):
    return spark.range(2000).selectExpr(
        "id AS product_sk",
        "string(id) AS product_code",
        "id % 2 AS category_id",
        "DATE '2020-01-01' AS valid_from",
        "DATE '2030-01-01' AS valid_to",
    )


def test_bill_profile_parallelism_scales_with_input_size(spark):
    profiles = build_bill_profiles(sales(spark), products(spark), [0, 1, None])
    assert profiles.rdd.getNumPartitions() >= LINES // 1000
    assert collect_sorted_rows(profiles.groupBy("profile").count()) == [
        ([0.4, 0.5, 0.1], 10),
        ([0.4, 0.6, 0.0], 995),
        ([0.5, 0.5, 0.0], 995),
    ]


def test_hot_key_is_aggregated_before_shuffle(spark):
    skewed_df = spark.range(LINES).selectExpr("if(id < 100, id, NULL) AS key")
    with session_settings(spark, {"spark.salesmart.hotKeyRows": 500}):
        counts = aggregate_groups(skewed_df, ["key"], F.count("*").alias("rows"))
    assert collect_sorted_rows(counts) == [
        *((key, 1) for key in range(100)),
        (None, LINES - 100),
    ]
    assert count_shuffled_rows(counts) < 1000


def create_resent_lines(spark):
    """Return corrections to the last 500 lines of :func:`sales`, plus 500 new lines."""
    lines = sales(
        spark, RESENT, bill_no=f"(id + {LINES - RESENT // 2}) DIV 10", qty="2"
    )
    return lines.withColumns(
        {"source_row": F.xxhash64(*LINE_KEY), "received_at": F.col("ts")}
    )


def test_corrections_do_not_shuffle_unaffected_bills(spark):
    changed_rows = changes.get_changed_rows(sales(spark), create_resent_lines(spark))
    assert count_shuffled_rows(changed_rows) < LINES / 4
    assert collect_sorted_rows(changed_rows.groupBy(changes.is_new()).count()) == [
        (False, 500),
        (True, 500),
    ]


def test_saturated_bloom_filter_keeps_matches_for_null_and_widened_keys(spark):
    history = spark.range(LINES).selectExpr("int(nullif(id, 0)) AS key")
    batch = spark.range(0, 2 * LINES, 2).selectExpr("nullif(id, 0) AS key", "1 AS mark")
    joined = join_with_bloom_filter(history, batch, ["key"], "left")
    assert collect_sorted_rows(joined.groupBy(F.col("key") % 2, "mark").count()) == [
        (0, 1, LINES // 2 - 1),
        (1, None, LINES // 2),
        (None, 1, 1),
    ]


def test_rewrite_does_not_shuffle_unchanged_lines(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    shuffled_row_counts = []
    original_writer = tables.ParquetTable._writer
    lake.replace(sales(spark))

    def counting_writer(table, df, **options):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_writer(table, df, **options)

    monkeypatch.setattr(tables, "LEAST_ROWS_PER_PIECE", 1000)
    monkeypatch.setattr(tables.ParquetTable, "_writer", counting_writer)
    lake.exchange(sales(spark, 100), sales(spark, 100, qty="2"))

    assert sum(shuffled_row_counts) < LINES / 4
    assert collect_sorted_rows(lake.lines().groupBy("qty").count()) == [
        ("1.000", LINES - 100),
        ("2.000", 100),
    ]


def test_version_history_does_not_shuffle_lines_without_resends(spark):
    history = line_versions(sales(spark), create_resent_lines(spark))
    assert count_shuffled_rows(history) < LINES / 2
    assert collect_sorted_rows(history.groupBy("version_no").count()) == [
        (1, LINES + 500),
        (2, 500),
    ]


def test_audit_join_shuffles_only_audited_bills(spark):
    scored = sales(spark, bill_no="nullif(id, 0)").withColumn("score", F.lit(0.0))
    audits = sales(spark, RESENT, bill_no="nullif(id, 0)").withColumn(
        "finding", F.lit("FRAUD")
    )
    score_bands = suspects.summarize_audits_by_score(scored, audits)
    assert count_shuffled_rows(score_bands) < LINES / 2
    assert collect_sorted_rows(score_bands) == [(0.0, LINES, RESENT - 1, RESENT - 1)]


def test_late_lines_are_found_without_shuffling_all_stored_keys(spark):
    late_lines = changes.late_lines(sales(spark), create_resent_lines(spark))
    assert count_shuffled_rows(late_lines) < LINES / 4
    assert late_lines.count() == 500


def test_bill_scoring_parallelism_scales_with_input_size(spark):
    revisions = table(spark, "price_revisions", (1, "12", "2020-01-01", "2030-01-01"))
    scored = suspects.score_bills(
        sales(spark, store_id="id DIV 10 % 2"), products(spark), revisions
    )
    assert len(scored.inputFiles()) >= LINES // 1000
    assert collect_sorted_rows(scored.groupBy("lines", "undercharged").count()) == [
        (10, "2.00", 2000)
    ]


def test_join_line_flags_does_not_shuffle_unflagged_lines(spark):
    joined = changes.join_line_flags(
        sales(spark), create_resent_lines(spark).select(*LINE_KEY, "received_at")
    )
    assert count_shuffled_rows(joined) < LINES / 4
    assert collect_sorted_rows(joined.agg(F.count("*"), F.count("received_at"))) == [
        (LINES, 500)
    ]


def test_csv_scan_codegen_stays_within_jit_limit(spark, tmp_path, capsys):
    (tmp_path / "SALES_S01_20241001.csv").write_text(
        "bill_no,line_no,product_code,qty,unit_price,line_type,ts\n"
        "B1,1,P1,1,10,SALE,2024-10-01 10:00:00\n"
    )
    folder = LandingFolder(spark, str(tmp_path))
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "10m",
    }
    with session_settings(spark, no_aqe_conf):
        normalize._scan_files(folder, folder.source_files())[1].explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_transfer_checksums_ignore_row_order_and_detect_shifted_nulls_and_duplicates(
    spark,
):
    datasets = {
        "plain": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "moved null": [(None, "a"), ("b", "c")],
        "moved letter": [("a", None), ("bc", "")],
        "swapped": [("a", "c"), ("b", None)],
        "repeated": [("a", None)] * 3 + [("b", "c")],
    }
    rows = [(name, *row) for name, dataset in datasets.items() for row in dataset]
    df = create_df(spark, "name string, one string, other string", rows)
    checksums = dict(
        compute_transfer_checksums(df, ["name"], ["one", "other"]).collect()
    )
    assert (
        checksums["plain"] == checksums["reordered"]
        and len(set(checksums.values())) == 5
    )


def test_hot_key_lookup_avoids_shuffle_when_dimension_exceeds_broadcast_limit(spark):
    facts = fact_rows(sales(spark), products(spark))
    assert count_shuffled_rows(facts) < LINES / 4
    key_matches = F.col("product_sk").cast("string") == F.col("product_code")
    assert collect_sorted_rows(facts.groupBy(key_matches).count()) == [
        (True, LINES - 10),
        (None, 10),
    ]


def test_pair_counting_parallelism_scales_with_pair_count(spark):
    pairs = build_baskets(sales(spark, 4000))._count_pairs(2)
    assert pairs.rdd.getNumPartitions() >= 400 * 45 // 1000
    assert collect_sorted_rows(pairs.groupBy("count_both").count()) == [
        (1, 3600),
        (400, 36),
    ]


def track_max_partition_rows(monkeypatch, module):
    """Patch ``module.aggregate_groups``; return a list of each call's max rows per input partition."""
    max_partition_rows = []

    def counting_aggregate(df, *args, **options):
        max_partition_rows.append(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return aggregate_groups(df, *args, **options)

    monkeypatch.setattr(module, "aggregate_groups", counting_aggregate)
    return max_partition_rows


def test_bill_scoring_splits_large_file_across_map_tasks(spark, tmp_path, monkeypatch):
    lines = sales(spark, product_code="1", ts="timestamp_seconds(id)").coalesce(1)
    lines.write.option("parquet.block.size", 8192).parquet(str(tmp_path), "overwrite")
    revisions = table(spark, "price_revisions", (1, "12", "2020-01-01", "2030-01-01"))
    max_partition_rows = track_max_partition_rows(monkeypatch, suspects)
    scored = suspects.score_bills(
        spark.read.parquet(str(tmp_path)), products(spark), revisions
    )
    assert max(max_partition_rows) < LINES / 4
    assert collect_sorted_rows(scored.groupBy("lines", "undercharged").count()) == [
        (10, "20.00", 2000)
    ]


def test_page_rank_does_not_shuffle_every_hub_edge_per_iteration(spark):
    num_leaves = 5000
    edges = spark.range(1, num_leaves + 1).selectExpr(
        "0L AS src", "id AS dst", "2 AS weight"
    )
    ranks = page_rank(edges, iterations=3)
    assert count_shuffled_rows(ranks) < 3 * num_leaves

    hub_score = uniform_score = 1 / (num_leaves + 1)
    for _ in range(3):
        hub_score = 0.15 * uniform_score + 0.85 * (1 - hub_score)
    scores = [score for _, score in collect_sorted_rows(ranks, "node", "score")]
    assert scores == pytest.approx(
        [hub_score] + [(1 - hub_score) / num_leaves] * num_leaves, rel=1e-9
    )


def test_landing_merge_shuffles_batch_once(spark, tmp_path, monkeypatch):
    name = "SALES_S01_20241001.csv"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / name).write_text(
        "bill_no,line_no,product_code,qty,unit_price,line_type,ts\n"
        + "".join(f"{i // 10},{i % 10},P1,2,10,SALE,\n" for i in range(LINES))
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    shuffled_row_counts = []
    original_apply = landing.apply_changes
    lake.replace(sales(spark, RESENT, source_file="'SALES_S01_20241001_R1.csv'"))

    def counting_apply(lake, changes_df):
        shuffled_row_counts.append(count_shuffled_rows(changes_df))
        return original_apply(lake, changes_df)

    monkeypatch.setattr(landing, "apply_changes", counting_apply)
    stream = landing.LandingStream(
        LandingFolder(spark, str(inbox)), lake, tmp_path / "home"
    )
    stream.merge(create_df(spark, "source_file string", [(name,)]), 0)

    assert sum(shuffled_row_counts) < 1.5 * LINES
    assert collect_sorted_rows(lake.lines().groupBy("source_file", "qty").count()) == [
        (name, "2.000", LINES)
    ]


def test_partial_broadcast_is_used_for_uniformly_distributed_keys(spark, monkeypatch):
    monkeypatch.setattr(large_lookups, "SAMPLED_SHARE", 1.0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 12_000}):
        facts = fact_rows(sales(spark, product_code="id % 2000"), products(spark))
    assert count_shuffled_rows(facts) < 0.8 * LINES
    key_matches = F.col("product_sk").cast("string") == F.col("product_code")
    assert collect_sorted_rows(facts.groupBy(key_matches).count()) == [(True, LINES)]


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_fact_table_uses_zstd_unless_codec_is_configured(
    spark, tmp_path, settings, codec
):
    warehouse = Warehouse(spark, str(tmp_path))
    with session_settings(spark, settings):
        save_fact_table(warehouse, sales(spark, 100), products(spark))
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {codec}
    assert warehouse.table("fact_sales").count() == 100


def test_basket_pair_generation_is_distributed_across_tasks(spark, monkeypatch):
    max_partition_rows = track_max_partition_rows(monkeypatch, cooccurrence)
    pairs = build_baskets(
        sales(spark, 3 * LINES, product_code="id % 10")
    ).frequent_pairs(2)
    assert max(max_partition_rows) < 6000 * 45 / 4
    assert collect_sorted_rows(pairs.groupBy("count_both").count()) == [(6000, 45)]


def test_non_conflicting_lines_are_shuffled_only_once(spark):
    resent_lines = sales(spark, qty="3", source_file="'z.csv'").filter(
        "bill_no = '1999'"
    )
    incoming = sales(spark, qty="if(id < 20, NULL, 1)").union(resent_lines)
    incoming = incoming.withColumn("source_row", F.xxhash64(*LINE_KEY))
    conflicts = resend_conflicts(sales(spark, RESENT), incoming)
    assert count_shuffled_rows(conflicts) < LINES / 4
    assert collect_sorted_rows(
        conflicts.groupBy("bill_no", "changed_columns").count()
    ) == [(bill_no, "qty", 10) for bill_no in ("0", "1", "1999")]


def test_corrections_are_deduplicated_and_compared_in_one_shuffle(spark):
    key_exprs = {"bill_no": "nullif(id DIV 10, 0)", "line_no": "nullif(id % 10, 0)"}
    ingest_metadata = {"source_row": F.xxhash64(*LINE_KEY), "received_at": F.col("ts")}
    # Materialize so Spark cannot constant-fold the single store ID out of some of the keys.
    incoming = materialize(
        sales(spark, qty="1 + id % 2", **key_exprs).withColumns(ingest_metadata)
    )
    partition_diff = changes.partition_changes(
        materialize(sales(spark, RESENT, **key_exprs)), incoming
    )
    assert count_shuffled_rows(partition_diff) < 1.5 * LINES
    assert collect_sorted_rows(
        partition_diff, "rows_new", "added", "removed", "changed"
    ) == [(LINES, LINES - RESENT, 0, RESENT // 2)]
