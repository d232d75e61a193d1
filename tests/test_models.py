"""Tests that the models beat simple baselines on held-out data without data leakage."""

from collections import Counter
from datetime import timedelta
from math import isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.models import forecasts, queries, segments
from salesmart.models.categories import infer_categories
from salesmart.models.suspects import score_bills
from salesmart.schema import QUANTITY
from salesmart.sources.snapshot import Snapshot
from tests import brute_force as exact
from tests.builders import (
    read_snapshot_rows,
    create_df,
    lines,
    generate_lines,
    collect_sorted_rows,
    table,
)

BACKTESTS = [forecasts.store_revenue_backtest, forecasts.product_demand_backtest]


def test_store_forecast_beats_trailing_mean_baseline(spark, data_dir):
    lake_rows = read_snapshot_rows(data_dir, "lake_lines")
    latest_date = max(line["business_date"] for line in lake_rows)
    lines_by_store_day = exact.group_rows(
        lake_rows,
        lambda line: (line["store_id"], (latest_date - line["business_date"]).days),
    )
    revenue = Counter(
        {
            key: exact.round_amount(sum(map(exact.net, day_lines)))
            for key, day_lines in lines_by_store_day.items()
        }
    )
    stores = {store for store, days_ago in revenue if days_ago >= 28}

    backtest = forecasts.store_revenue_backtest(
        Snapshot(spark, data_dir).table("lake_lines")
    )

    rows = backtest.forecasts.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (store, latest_date - timedelta(days_ago), revenue[store, days_ago])
        for store in stores
        for days_ago in range(28)
    )
    means = {
        store: sum(revenue[store, days_ago] for days_ago in range(28, 56)) / 28
        for store in stores
    }
    baseline_error = sum(
        abs(float(row.actual_revenue) - float(means[row.store_id])) for row in rows
    )
    model_error = sum(
        abs(float(row.actual_revenue) - row.forecast_revenue) for row in rows
    )
    assert (backtest.model_error, backtest.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )
    assert model_error <= 0.95 * baseline_error


@pytest.mark.parametrize("backtest", BACKTESTS)
def test_forecasts_beat_baseline_on_large_dataset(spark, large_dir, backtest):
    result = backtest(Snapshot(spark, large_dir).table("lake_lines"))
    assert result.model_error <= 0.95 * result.baseline_error


def test_demand_forecast_beats_last_week_baseline(spark, medium_dir):
    lake_rows = read_snapshot_rows(medium_dir, "lake_lines")
    latest_date = max(line["business_date"] for line in lake_rows)
    weekly_units = Counter()
    for line in filter(exact.is_sale, lake_rows):
        weekly_units[
            line["product_code"], (latest_date - line["business_date"]).days // 7
        ] += line["qty"]
    product_codes = {code for code, weeks_ago in weekly_units if weeks_ago >= 4}

    rows = queries.forecast_product_demand(spark, medium_dir).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (
            code,
            latest_date - timedelta(7 * weeks_ago + 6),
            weekly_units[code, weeks_ago],
        )
        for code in product_codes
        for weeks_ago in range(4)
    )
    assert all(isfinite(row.forecast_units) and row.forecast_units >= 0 for row in rows)
    baseline_error = sum(
        abs(row.actual_units - weekly_units[row.product_code, 4]) for row in rows
    )
    assert sum(
        abs(float(row.actual_units) - row.forecast_units) for row in rows
    ) <= 0.95 * float(baseline_error)


@pytest.mark.parametrize("backtest", BACKTESTS)
def test_holdout_values_do_not_leak_into_forecasts(spark, medium_dir, backtest):
    lines_df = Snapshot(spark, medium_dir).table("lake_lines")
    is_holdout = (
        F.datediff(lines_df.agg(F.max("business_date")).scalar(), "business_date") < 28
    )
    inflated_df = lines_df.withColumn(
        "qty",
        F.when(is_holdout, F.col("qty") * 9).otherwise(F.col("qty")).cast(QUANTITY),
    )

    def collect_forecasts(df):
        forecasts_df = backtest(df).forecasts
        return collect_sorted_rows(forecasts_df.drop(forecasts_df.columns[2]))

    assert collect_forecasts(inflated_df) == collect_forecasts(lines_df)


def test_segments_are_compact_and_assign_bills_to_nearest_centroid(spark, data_dir):
    product_versions = exact.group_rows(
        read_snapshot_rows(data_dir, "products"),
        lambda version: version["product_code"],
    )
    category_counts_by_bill = {
        bill_key: Counter(
            exact.get_category_as_of(
                product_versions.get(sale["product_code"], []), sale["business_date"]
            )
            for sale in sales
        )
        for bill_key, sales in exact.bills(
            list(filter(exact.is_sale, read_snapshot_rows(data_dir, "lake_lines")))
        ).items()
    }
    categories = list(
        {category for counts in category_counts_by_bill.values() for category in counts}
    )

    rows = queries.segment_bills(spark, data_dir).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (*bill_key, counts.total())
        for bill_key, counts in category_counts_by_bill.items()
    )
    profiles = np.array(
        [
            [
                category_counts_by_bill[row[:2]][category] / row.sale_lines
                for category in categories
            ]
            for row in rows
        ]
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(8))
    assert len(np.unique(profiles, axis=0)) == len(
        np.unique(np.c_[profiles, labels], axis=0)
    )
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(8)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert (
        assigned_sq_distances.sum()
        <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.95


def test_restored_segment_model_assigns_new_bills(spark):
    products_df = table(
        spark,
        "products",
        *((sk, f"P{sk}", sk, "2020-01-01", "9999-12-31") for sk in (1, 2, 3)),
    )
    model_df = segments.SegmentModel(
        [1, 2, None], [[1.0, 0.0, 0.0], [0.0, 0.4, 0.6]]
    ).to_frame(spark)
    new_lines_df = lines(
        spark,
        {"bill_no": "first", "product_code": "P1"},
        {"bill_no": "first", "product_code": "P3", "line_no": 2},
        {"bill_no": "unknown", "product_code": "P9"},
    )

    model = segments.SegmentModel.from_frame(model_df)

    assigned_df = model.assign(
        segments.build_bill_profiles(new_lines_df, products_df, model.categories)
    )
    assert collect_sorted_rows(assigned_df, "bill_no", "segment") == [
        ("first", 0),
        ("unknown", 1),
    ]


def test_empty_clusters_are_reseeded(spark):
    profiles = [[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]]
    profiles_df = create_df(
        spark,
        "profile array<double>, bills double",
        [(profile, 1.0) for profile in profiles],
    )
    assert sorted(
        segments.reseed_empty_clusters(
            profiles_df, [[1.0, 0.0], [9.0, 9.0], [8.0, 8.0]], 3
        )
    ) == sorted(profiles)


def test_inferred_categories_beat_majority_class_baseline(spark, medium_dir):
    lake_rows = read_snapshot_rows(medium_dir, "lake_lines")
    latest_date = max(line["business_date"] for line in lake_rows)
    product_versions = exact.group_rows(
        read_snapshot_rows(medium_dir, "products"),
        lambda version: version["product_code"],
    )
    sale_counts = Counter(
        line["product_code"] for line in lake_rows if exact.is_sale(line)
    )

    rows = queries.infer_product_category(spark, medium_dir).collect()

    assert Counter(row[:3] for row in rows) == Counter(
        (
            code,
            count,
            exact.get_category_as_of(product_versions.get(code, []), latest_date),
        )
        for code, count in sale_counts.items()
    )
    label_counts = Counter(
        row.known_category_id for row in rows if row.known_category_id is not None
    )
    assert {row.predicted_category_id for row in rows} <= set(label_counts)
    baseline_accuracy = max(label_counts.values()) / label_counts.total()
    accuracy = (
        sum(row.predicted_category_id == row.known_category_id for row in rows)
        / label_counts.total()
    )
    assert accuracy >= baseline_accuracy + (1 - baseline_accuracy) / 5


def test_own_master_data_does_not_leak_into_product_prediction(spark, awkward_dir):
    lines_df, products_df = Snapshot(spark, awkward_dir).tables(
        "lake_lines", "products"
    )
    original_predictions = infer_categories(lines_df, products_df).collect()
    assert all(row.predicted_category_id is not None for row in original_predictions)
    target = max(
        (row for row in original_predictions if row.known_category_id),
        key=lambda row: row.sale_lines,
    )
    is_target = F.col("product_code") == target.product_code

    relabeled_df = products_df.withColumn(
        "category_id", F.when(is_target, 999).otherwise(F.col("category_id"))
    )
    for master_df in (relabeled_df, products_df.filter(~is_target)):
        prediction = infer_categories(lines_df, master_df).filter(is_target).first()
        assert prediction.predicted_category_id == target.predicted_category_id


def test_category_inference_scales_to_thousands_of_categories(spark):
    product_sks = range(6000)
    products_df = table(
        spark,
        "products",
        *((sk, f"P{sk}", sk // 2, "2020-01-01", "9999-12-31") for sk in product_sks),
    )
    sales = (
        {"bill_no": f"B{sk // 2}", "line_no": sk, "product_code": f"P{sk}"}
        for sk in product_sks
    )
    paired_lines_df = lines(spark, *sales)
    predictions_df = infer_categories(paired_lines_df, products_df).select(
        "product_code", "predicted_category_id"
    )
    assert dict(predictions_df.collect()) == {f"P{sk}": sk // 2 for sk in product_sks}


def test_prediction_is_null_without_known_categories(spark):
    predictions_df = infer_categories(
        lines(spark, {}, {"line_no": 2}), table(spark, "products")
    )
    assert collect_sorted_rows(
        predictions_df, "sale_lines", "predicted_category_id"
    ) == [(2, None)]


def test_injected_fraudulent_bills_are_flagged_as_suspect(spark, medium_dir):
    lines_df, products_df, revisions_df = Snapshot(spark, medium_dir).tables(
        "lake_lines", "products", "price_revisions"
    )
    products_df = products_df.union(
        table(spark, "products", (-1, "TV", 1, "2020-01-01", "9999-12-31"))
    )
    revisions_df = revisions_df.union(
        table(spark, "price_revisions", (-1, "90000", "2020-01-01", "9999-12-31"))
    )
    # Synthetic fraud cases, plus one legitimate bill as a control.
    injected_df = lines(
        spark,
        {"bill_no": "sweetheart", "product_code": "TV", "unit_price": "900"},
        {
            "bill_no": "padded refund",
            "product_code": "TV",
            "unit_price": "190000",
            "qty": "-1",
            "line_type": "RETURN",
        },
        {
            "bill_no": "pocketed",
            "product_code": "TV",
            "unit_price": "90000",
            "line_type": "VOID",
        },
        {"bill_no": "honest", "product_code": "TV", "unit_price": "90000"},
    )

    scored_bills = score_bills(
        lines_df.union(injected_df), products_df, revisions_df
    ).collect()

    assert (
        len(scored_bills)
        == len(exact.bills(read_snapshot_rows(medium_dir, "lake_lines"))) + 4
    )
    results_by_bill = {row.bill_no: (row.suspect, row.reasons) for row in scored_bills}
    assert results_by_bill["sweetheart"] == (True, "undercharged")
    assert results_by_bill["padded refund"] == (True, "refunded,refunded_above_list")
    assert results_by_bill["pocketed"] == (True, "voided")
    assert results_by_bill["honest"] == (False, "")
    assert sum(row.suspect for row in scored_bills) < 0.02 * len(scored_bills)


@pytest.mark.parametrize("others", [50, 500, 50_000])
def test_flags_miskeyed_prices_but_not_one_paisa_differences_at_any_scale(
    spark, others
):
    products_df = table(spark, "products", (1, "P1", 1, "2020-01-01", "9999-12-31"))
    revisions_df = table(
        spark, "price_revisions", (1, "10", "2020-01-01", "9999-12-31")
    )
    injected_df = lines(
        spark,
        {"bill_no": "hundredfold", "unit_price": "1000"},
        {"bill_no": "paisa", "unit_price": "10.01"},
        {"bill_no": "buried", "unit_price": "1000"},
        {"bill_no": "buried", "qty": "100000"},
    )
    clean_df = generate_lines(spark, others, bill_no="id")

    suspects_df = score_bills(
        clean_df.union(injected_df), products_df, revisions_df
    ).filter("suspect")

    assert collect_sorted_rows(suspects_df, "bill_no", "reasons") == [
        ("buried", "miskeyed"),
        ("hundredfold", "overcharged"),
    ]


def test_high_scoring_bills_have_higher_audit_fault_rate(spark, medium_dir):
    bands = queries.suspect_score_yield(spark, medium_dir).collect()

    def compute_fault_rate(score_bands):
        return sum(band.faulty for band in score_bands) / sum(
            band.audited for band in score_bands
        )

    high_bands, low_bands = (
        [band for band in bands if (band.score_from >= 1) == is_high]
        for is_high in (1, 0)
    )
    assert compute_fault_rate(high_bands) > 3 * compute_fault_rate(low_bands)
