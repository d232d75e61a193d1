"""Check that sketch estimates stay within their error bounds against exact, brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt
from statistics import mean

from salesmart.sketches import queries
from salesmart.sketches.key_filter import (
    WORD_COLUMNS,
    build_key_filter,
    probe_key_filter,
)
from salesmart.sketches.sampling import sample_bills
from salesmart.sources.snapshot import Snapshot
from tests import brute_force as exact
from tests.builders import read_snapshot_rows, lines, collect_sorted_rows


def test_distinct_counts_are_within_five_percent_at_every_level(spark, data_dir):
    loaded = read_snapshot_rows(data_dir, "lake_lines")
    groups = {(None, None): loaded}
    groups |= exact.group_rows(
        loaded, lambda line: (exact.month(line), line["store_id"])
    )
    groups |= exact.group_rows(loaded, lambda line: (exact.month(line), None))
    groups |= exact.group_rows(loaded, lambda line: (None, line["store_id"]))

    estimates = queries.approx_distinct_counts(spark, data_dir).collect()

    assert Counter((row.month, row.store_id) for row in estimates) == Counter(
        list(groups)
    )
    for row in estimates:
        group = groups[row.month, row.store_id]
        products = {line["product_code"] for line in group} - {None}
        assert row.lines == len(group)
        for estimate, exact_count in (
            (row.approx_bills, len(exact.bills(group))),
            (row.approx_products, len(products)),
        ):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_quantiles_are_observed_bill_values_within_rank_tolerance(spark, data_dir):
    bills = [
        (
            min(map(exact.month, bill)),
            store,
            exact.round_amount(sum(map(exact.net, bill))),
        )
        for (store, _), bill in exact.bills(
            read_snapshot_rows(data_dir, "lake_lines")
        ).items()
    ]
    groups = exact.group_rows(bills, lambda bill: bill[:2])
    groups |= exact.group_rows(bills, lambda bill: (bill[0], None))

    estimates = queries.approx_bill_value_quantiles(spark, data_dir).collect()

    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(bill[2] for bill in groups[row.month, row.store_id])
        assert row.bills == len(values)
        tolerance = 0.005 * len(values) + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    product_lines = [
        line
        for line in read_snapshot_rows(data_dir, "lake_lines")
        if line["product_code"] is not None
    ]
    totals = Counter(map(exact.month, product_lines))
    counts = Counter(
        (exact.month(line), line["product_code"]) for line in product_lines
    )

    estimates = {
        (row.month, row.product_code): row
        for row in queries.approx_heavy_products(spark, data_dir).collect()
    }

    assert {
        key for key, count in counts.items() if count * 100 >= totals[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.month_lines == totals[row.month]
        assert counts[key] * 200 >= row.month_lines
        assert abs(row.approx_lines - counts[key]) <= 0.0025 * row.month_lines


def test_resend_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    loaded_keys = set(map(exact.line_key, read_snapshot_rows(data_dir, "lake_lines")))
    incoming_keys = set(
        map(exact.line_key, read_snapshot_rows(data_dir, "incoming_lines"))
    )

    probe_results = queries.approx_resend_screen(spark, data_dir).collect()

    assert Counter(map(exact.line_key, probe_results)) == Counter(incoming_keys)
    positive_keys = {exact.line_key(row) for row in probe_results if row.maybe_loaded}
    assert incoming_keys & loaded_keys <= positive_keys
    assert (
        len(positive_keys - loaded_keys) <= 0.02 * len(incoming_keys - loaded_keys) + 5
    )


def test_key_filter_takes_under_two_bytes_per_key(spark, medium_dir):
    lines_df = Snapshot(spark, medium_dir).table("lake_lines")
    assert (
        build_key_filter(lines_df).count() * (len(WORD_COLUMNS) + 1) * 8
        < 2 * lines_df.count()
    )


def test_empty_key_filter_matches_no_keys(spark):
    probe_df = probe_key_filter(lines(spark, {}), build_key_filter(lines(spark)))
    assert collect_sorted_rows(probe_df) == [("S01", "B1", 1, False)]


def test_stratified_sample_is_unbiased_with_up_to_ten_bills_per_stratum(
    spark, data_dir
):
    bills = exact.bills(read_snapshot_rows(data_dir, "lake_lines"))
    strata = exact.group_rows(
        sorted(bills),
        lambda bill_key: (bill_key[0], min(map(exact.month, bills[bill_key]))),
    )

    sample = queries.audit_sample_bills(spark, data_dir).collect()

    assert len({(row.store_id, row.bill_no) for row in sample}) == len(sample)
    sample_sizes = Counter((row.store_id, row.month) for row in sample)
    assert sample_sizes == {
        key: min(10, len(stratum)) for key, stratum in strata.items()
    }
    positions = []
    for row in sample:
        stratum = strata[row.store_id, row.month]
        assert row.lines == len(bills[row.store_id, row.bill_no])
        assert (row.stratum_bills, row.weight) == (
            len(stratum),
            len(stratum) / min(10, len(stratum)),
        )
        positions.append(
            (stratum.index((row.store_id, row.bill_no)) + 0.5) / len(stratum)
        )
    assert abs(mean(positions) - 0.5) <= 2 / sqrt(len(sample))


def test_sample_depends_on_seed_but_not_on_row_order(spark, medium_dir):
    lines_df = Snapshot(spark, medium_dir).table("lake_lines")
    sample = collect_sorted_rows(sample_bills(lines_df))
    assert (
        collect_sorted_rows(sample_bills(lines_df.repartition(5, "product_code")))
        == sample
    )
    assert collect_sorted_rows(sample_bills(lines_df, seed=1)) != sample
