"""Detect master data issues and the sales lines they cause reports to drop or duplicate."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import billed_amount, round_money, zero_if_null
from salesmart.operators.intervals import (
    REVISION_BOUNDS,
    SPAN_BOUNDS,
    VERSION_BOUNDS,
    IntervalBounds,
    compute_coverage,
    join_point_in_time,
    merge_spans,
)
from salesmart.operators.joins import join_lookup
from salesmart.pricing.lookups import join_versions_to_revisions, build_version_spans


def find_interval_issues(
    history: DataFrame, key: str, bounds: IntervalBounds
) -> DataFrame:
    """Return each ``INVALID`` history row and each maximal ``GAP`` or ``OVERLAP`` per key."""
    invalid_rows = history.filter(~bounds.are_valid().eqNullSafe(True)).select(
        key, F.lit("INVALID"), *bounds
    )
    issue = F.when(F.col("depth") == 0, "GAP").when(F.col("depth") > 1, "OVERLAP")
    issue_spans = merge_spans(
        compute_coverage(history, [key], bounds), [key], issue
    ).dropna(subset="state")
    return issue_spans.withColumnRenamed("state", "issue").union(invalid_rows)


def find_overlapping_versions(products: DataFrame) -> DataFrame:
    """Return the maximal spans in which a product code has more than one version."""
    return find_overlaps_in_spans(build_version_spans(products))


def find_overlaps_in_spans(spans: DataFrame) -> DataFrame:
    """Find the same overlaps as :func:`find_overlapping_versions` from precomputed version spans."""
    return (
        merge_spans(spans, ["product_code"], F.col("depth") > 1)
        .filter("state")
        .drop("state")
    )


def master_interval_audit(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Run :func:`find_interval_issues` on products per code and on price revisions per version."""
    product_issues = find_interval_issues(products, "product_code", VERSION_BOUNDS)
    price_issues = find_interval_issues(revisions, "product_sk", REVISION_BOUNDS)
    return (
        product_issues.withColumn("table_name", F.lit("products"))
        .unionByName(
            price_issues.withColumn("table_name", F.lit("price_revisions")),
            allowMissingColumns=True,
        )
        .select("table_name", "product_code", "product_sk", "issue", *SPAN_BOUNDS)
    )


def unmatched_sales(
    lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    revisions: DataFrame,
) -> DataFrame:
    """Summarize lines without exactly one master data match, by product code and first failed check."""
    known_stores = stores.select("store_id", F.lit(True).alias("known_store"))
    fault_timeline = _build_fault_timeline(products, categories, revisions)
    amount = billed_amount().alias("amount")
    facts = lines.select("store_id", "product_code", "business_date", amount)
    facts = join_lookup(facts, known_stores, ["store_id"], "left")
    facts = join_point_in_time(facts, fault_timeline, "product_code", how="left")
    facts = facts.filter(
        F.isnull("known_store") | F.isnull("versions") | F.isnotnull("fault")
    )
    facts = facts.groupBy("product_code", "known_store", "versions", "fault").agg(
        F.count("*").alias("lines"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
        F.sum("amount").alias("amount"),
    )
    known_codes = products.select(
        "product_code", F.lit(True).alias("known_code")
    ).distinct()
    reason = (
        F.when(F.col("known_store").isNull(), "unknown_store")
        .when(F.col("product_code").isNull(), "no_code")
        .when(F.col("known_code").isNull(), "unknown_product")
        .when(zero_if_null("versions") == 0, "no_version")
        .otherwise(F.col("fault"))
    )
    return (
        facts.join(known_codes, "product_code", "left")
        .withColumn("reason", reason)
        .groupBy("reason", "product_code")
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            round_money(zero_if_null(F.sum("amount"))).alias("billed_amount"),
        )
    )


def _build_fault_timeline(
    products: DataFrame, categories: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return each product code's spans with their ``versions`` count and any master data ``fault``."""
    versions = products.withColumnsRenamed(dict(zip(VERSION_BOUNDS, SPAN_BOUNDS)))
    span_sources = {
        "versions": versions,
        "categorized": versions.join(categories, "category_id", "left_semi"),
        "prices": join_versions_to_revisions(
            products, revisions.dropna(subset="selling_price")
        ),
    }
    tagged_spans = [
        df.select("product_code", *SPAN_BOUNDS, F.lit(1).alias(name))
        for name, df in span_sources.items()
    ]
    spans = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_spans
    )
    fault = (
        F.when(F.col("versions") > 1, "several_versions")
        .when(F.col("categorized") == 0, "unknown_category")
        .when(F.col("prices") == 0, "no_price")
        .when(F.col("prices") > 1, "several_prices")
    )
    coverage = compute_coverage(
        spans, ["product_code"], SPAN_BOUNDS, count=list(span_sources)
    )
    return coverage.select(
        "product_code", *SPAN_BOUNDS, "versions", fault.alias("fault")
    )
