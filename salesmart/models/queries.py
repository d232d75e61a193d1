"""Fit the models to the tables in a snapshot folder and log their holdout metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from salesmart.models import categories, forecasts, segments
from salesmart.models.suspects import summarize_audits_by_score, score_bills
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def forecast_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily net revenue for the last four weeks from earlier data."""
    lines = Snapshot(spark, data_dir).table("lake_lines")
    return forecasts.store_revenue_backtest(lines).forecasts


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's weekly units for the last four weeks from earlier data."""
    lines = Snapshot(spark, data_dir).table("lake_lines")
    return forecasts.product_demand_backtest(lines).forecasts


def segment_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bills into eight shopping segments and save the centroids for future bills."""
    lines, products = Snapshot(spark, data_dir).tables("lake_lines", "products")
    category_ids = segments.collect_category_ids(products)
    profiles = materialize(segments.build_bill_profiles(lines, products, category_ids))
    model = segments.fit_segments(profiles, category_ids)
    Warehouse(spark, create_scratch_folder(spark, "warehouse")).save(
        "segment_centres", model.to_frame(spark)
    )
    return model.assign(profiles)


def infer_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each sold product without using its own master rows."""
    lines, products = Snapshot(spark, data_dir).tables("lake_lines", "products")
    predictions = materialize(categories.infer_categories(lines, products))
    log.info(
        "share of withheld categories predicted right: %s",
        categories.compute_accuracy(predictions),
    )
    return predictions


def flag_suspect_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bill by the value of its returns, voids, discounts and off-list prices."""
    tables = Snapshot(spark, data_dir).tables(
        "lake_lines", "products", "price_revisions"
    )
    return score_bills(*tables)


def suspect_score_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bill counts and audit findings by suspect score band."""
    audits = Snapshot(spark, data_dir).table("bill_audits")
    return summarize_audits_by_score(flag_suspect_bills(spark, data_dir), audits)
