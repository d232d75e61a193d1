"""Tests for the shared operators against brute-force results, on broadcast and shuffle paths."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators import dedup, graph, intervals, joins
from salesmart.operators.asof import join_latest_before
from salesmart.operators.cooccurrence import Baskets
from salesmart.operators.fingerprint import compare_fingerprints
from salesmart.operators.ordering import number_rows
from salesmart.session import session_settings
from salesmart.workspace import materialize
from tests.builders import (
    LARGE_SCALE_CONF,
    create_df,
    lines,
    get_physical_plan,
    create_received_lines,
    collect_sorted_rows,
)


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["broadcast", "shuffled"])
def either_way(spark, request):
    with session_settings(spark, request.param):
        yield


def test_dedup_keeps_whole_rows_and_treats_null_keys_as_equal(spark):
    incoming_df = create_received_lines(
        spark,
        {"source_file": "x_R2.csv", "qty": "1"},
        {"source_file": "X_r1.csv", "qty": "2", "received_at": "2025-01-03 00:00:00"},
        {"source_file": "x.parquet", "qty": "3"},
        {"source_file": "x.csv", "qty": None},
        {"source_file": "x.csv", "qty": "5"},
        {"bill_no": None, "qty": "6"},
        {"bill_no": None, "qty": "7", "business_date": "2024-12-01"},
    )
    assert collect_sorted_rows(
        dedup.keep_first(incoming_df, copies="copies"), "copies", "qty"
    ) == [(2, "6.000"), (5, None)]
    assert collect_sorted_rows(dedup.keep_latest(incoming_df), "qty") == [
        ("2.000",),
        ("7.000",),
    ]
    assert collect_sorted_rows(dedup.count_duplicates(incoming_df)) == [(7, 5, 2)]


def test_checksum_detects_changes_but_ignores_row_order_and_file_names(spark):
    base_rows = [{"product_code": None}, {"line_no": 2, "qty": "2"}]
    edits = {
        "null to empty": {"product_code": ""},
        "null to text": {"product_code": "null"},
        "case": {"line_type": "sale"},
        "space": {"bill_no": "B1 "},
        "microsecond": {"ts": "2024-10-01 10:00:00.000001"},
        "moved between columns": {"bill_no": None, "product_code": "B1"},
    }
    variants = {
        name: lines(spark, base_rows[0] | edit, base_rows[1])
        for name, edit in edits.items()
    } | {
        "original": lines(spark, *base_rows),
        "reordered": lines(spark, *reversed(base_rows)).repartition(3),
        "renamed": lines(spark, *(line | {"source_file": "x"} for line in base_rows)),
        "swapped between rows": lines(
            spark, base_rows[0] | {"qty": "2"}, base_rows[1] | {"qty": "1"}
        ),
        "first tripled": lines(spark, *base_rows, base_rows[0], base_rows[0]),
        "second tripled": lines(spark, *base_rows, base_rows[1], base_rows[1]),
        "empty": lines(spark),
    }

    fingerprints = compare_fingerprints(variants, "original").collect()

    assert {row.variant for row in fingerprints if row.same_as_original} == {
        "original",
        "reordered",
        "renamed",
    }
    assert len({row.checksum for row in fingerprints}) == len(variants) - 2
    assert all(len(bytes.fromhex(row.checksum)) == 32 for row in fingerprints)


def test_lookup_join_spreads_skewed_key_across_partitions_without_losing_rows(spark):
    skewed_df = spark.range(9000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-1).alias("key")
    )
    lookup_df = spark.range(-1, 4500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )

    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": False}
    ):
        joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], "left")
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        partition_counts = Counter(
            collect_sorted_rows(joined_df.select(F.spark_partition_id()))
        )

    assert max(partition_counts.values()) < 2500
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left"), *joined_df.columns
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 9000, 1, 30).select((F.col("id") * 0).alias("key"))
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": False}
    ):
        joined_df = joins.join_lookup(
            duplicates_df, spark.range(5).toDF("key"), ["key"]
        )
        partition_counts = Counter(
            collect_sorted_rows(joined_df.select(F.spark_partition_id()))
        )
    assert partition_counts.total() == 9000 and max(partition_counts.values()) < 4500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_point_in_time_join_handles_long_history(spark, either_way, how):
    rng = random.Random(5)

    def random_date(span_days):
        return date(1969, 11, 1) + timedelta(rng.randrange(span_days))

    start_dates = [
        random_date(400) for _ in range(intervals.LONG_HISTORY_THRESHOLD + 50)
    ]
    history = [
        ("long", version, start, start + timedelta(rng.choice([-1, 0, 1, 2, 40])))
        for version, start in enumerate(start_dates)
    ]
    history += [
        (key, -1, random_date(100), end)
        for key in ("long", "short")
        for end in (None, date(9999, 12, 31))
    ]
    fact_rows = [
        (rng.choice(["long", "short", "unknown", None]), random_date(150))
        for _ in range(200)
    ]

    joined_df = intervals.join_point_in_time(
        create_df(spark, "key string, business_date date", fact_rows),
        create_df(
            spark, "key string, version int, from_date date, to_date date", history
        ),
        "key",
        how=how,
    )

    expected = []
    for key, business_date in fact_rows:
        versions = [
            version
            for history_key, version, start, end in history
            if history_key == key and end and start <= business_date < end
        ]
        expected += [
            (key, business_date, version)
            for version in versions or ([None] if how == "left" else [])
        ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def test_row_numbers_and_running_totals_continue_across_range_partitions(spark):
    values = random.Random(1).sample(range(-500, 500), 700)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        values_df = create_df(spark, "value long", [(value,) for value in values])
        numbered_df = number_rows(
            values_df, [F.desc("value")], "place", {"total": "value"}
        )
    sorted_values = sorted(values, reverse=True)
    assert collect_sorted_rows(numbered_df, "place", "value", "total") == list(
        zip(range(1, 701), sorted_values, accumulate(sorted_values))
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_asof_join_matches_latest_strictly_earlier_event_across_days(spark, either_way):
    rng = random.Random(2)

    def generate_rows(count):
        timestamps = [
            None,
            *(datetime(2024, 3, 9) + timedelta(hours=6 * step) for step in range(40)),
        ]
        return [
            (rng.choice(["a", "b", None]), rng.choice(timestamps), row_id)
            for row_id in range(count)
        ]

    probes = generate_rows(150)
    events = generate_rows(60)
    schema = "key string, at timestamp_ntz, number int"

    joined_df = join_latest_before(
        create_df(spark, schema, probes),
        create_df(spark, schema, events),
        ["key"],
        "at",
        "match",
    )

    expected = {
        probe_id: max(
            (
                (event_ts, event_id)
                for event_key, event_ts, event_id in events
                if probe_key
                and probe_key == event_key
                and probe_ts
                and event_ts
                and event_ts < probe_ts
            ),
            default=None,
        )
        for probe_key, probe_ts, probe_id in probes
    }
    assert sorted((row.number, row.match) for row in joined_df.collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("min_count", [1, 3, 7])
def test_pair_counts_are_exact_when_many_baskets_are_oversized(
    spark, either_way, min_count
):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 4, 5, 9, 25])) for _ in range(40)
    ]
    basket_items_df = create_df(
        spark,
        "basket int, thing int",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )

    pairs_df = Baskets(basket_items_df, "thing", tile_items=4).frequent_pairs(min_count)

    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_count
    )


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    """Exploding the 100,000-item basket into five billion pairs would take hours."""
    items_df = spark.range(100_000).toDF("thing")
    two_item_baskets_df = items_df.withColumn("basket", F.floor(F.col("thing") / 2))
    basket_items_df = materialize(
        two_item_baskets_df.union(items_df.withColumn("basket", F.lit(-1)))
    )
    assert collect_sorted_rows(
        Baskets(basket_items_df, "thing")
        .frequent_pairs(2)
        .groupBy("count_both")
        .count()
    ) == [(2, 50_000)]


def test_prefilter_broadcasts_distinct_keys_only_when_count_is_within_limit(spark):
    history_df = spark.range(1000).selectExpr("id AS key")
    low_cardinality_df, high_cardinality_df = (
        materialize(
            spark.range(200_000, numPartitions=1).selectExpr(f"{key_expr} AS key")
        )
        for key_expr in ("id DIV 100000", "id DIV 20")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 79_000}):
        assert joins.fits_broadcast(high_cardinality_df)
        assert (
            joins.prefilter_by_batch_keys(history_df, high_cardinality_df, ["key"])
            is history_df
        )
        filtered_df = joins.prefilter_by_batch_keys(
            history_df, low_cardinality_df, ["key"]
        )
        plan = get_physical_plan(filtered_df)
        assert filtered_df.count() == 2
    assert plan.index("BroadcastExchange") < plan.index("HashAggregate")


@pytest.mark.parametrize("edges_per_task", [20, 1000])
def test_connected_components_handles_long_chain_star_and_cycles(
    spark, either_way, monkeypatch, edges_per_task
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", edges_per_task)
    chain_nodes = random.Random(4).sample(range(120), 120)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]

    components_df = graph.connected_components(
        create_df(spark, "src int, dst int", edges)
    )

    expected_components = [range(120), [*range(200, 260), 999], [500], [600, 601]]
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component), len(component))
        for component in expected_components
        for node in component
    )


def test_small_graph_is_not_coalesced_into_one_task(spark, monkeypatch):
    choose_leaders = graph._choose_leaders
    task_counts = []

    def spy_choose_leaders(stars, seed):
        task_counts.append(len(stars.inputFiles()))
        return choose_leaders(stars, seed)

    monkeypatch.setattr(graph, "_choose_leaders", spy_choose_leaders)
    chain_df = spark.range(0, 200, numPartitions=4).selectExpr(
        "id AS src", "id + 1 AS dst"
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 4}):
        components_df = graph.connected_components(chain_df)

    assert collect_sorted_rows(components_df) == [(node, 0, 201) for node in range(201)]
    assert task_counts[0] == 4


def test_page_rank_equals_power_iteration(spark, either_way):
    edges = [(0, leaf, leaf) for leaf in range(1, 30)] + [(1, 2, 7), (30, 31, 1)]
    weights = np.zeros((32, 32))
    for source, target, weight in edges:
        weights[source, target] = weights[target, source] = weight
    scores = np.full(32, 1 / 32)
    for _ in range(7):
        scores = 0.15 / 32 + 0.85 * weights @ (scores / weights.sum(axis=0))

    actual = collect_sorted_rows(
        graph.page_rank(
            create_df(spark, "src int, dst int, weight int", edges), iterations=7
        )
    )

    assert [degree for _, degree, _ in actual] == list((weights > 0).sum(axis=0))
    assert [score for _, _, score in actual] == pytest.approx(list(scores), rel=1e-12)
