"""Shopping mission segmentation: cluster bills by their share of sale lines in each category."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.amounts import is_sale
from salesmart.operators.grouping import aggregate_groups
from salesmart.pricing.lookups import with_product_version
from salesmart.schema import BILL_KEY, DOUBLE, INT, LONG, build_schema
from salesmart.session import create_local_dataframe
from salesmart.workspace import materialize

log = logging.getLogger(__name__)

CENTROID_SCHEMA = build_schema(segment=INT, category_id=LONG, share=DOUBLE)
MAX_ITERATIONS = 60


@dataclass(frozen=True)
class SegmentModel:
    """The centroid of each segment over ``categories``. Null counts as its own category."""

    categories: Sequence[int | None]
    centres: Sequence[Sequence[float]]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (segment, category, share)
            for segment, centroid in enumerate(self.centres)
            for category, share in zip(self.categories, centroid)
        ]
        return create_local_dataframe(spark, rows, CENTROID_SCHEMA)

    @classmethod
    def from_frame(cls, centroids_df: DataFrame) -> SegmentModel:
        shares = {
            (row.segment, row.category_id): row.share for row in centroids_df.collect()
        }
        categories = _sort_categories({category for _, category in shares})
        segments = sorted({segment for segment, _ in shares})
        return cls(
            categories,
            [
                [shares[segment, category] for category in categories]
                for segment in segments
            ],
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Assign each profile from :func:`build_bill_profiles` to its nearest ``segment``."""
        return _with_nearest_centroid(profiles, self.centres).select(
            *BILL_KEY, "sale_lines", "segment"
        )


def collect_category_ids(products: DataFrame) -> list[int | None]:
    """Collect the category IDs that index a profile. Their count is independent of sales volume."""
    return _sort_categories(
        {None, *(row[0] for row in products.select("category_id").distinct().collect())}
    )


def build_bill_profiles(
    lines: DataFrame, products: DataFrame, categories: Sequence[int | None]
) -> DataFrame:
    """Return the ``sale_lines`` count and category shares (``profile``) of each bill with sales."""
    sales = lines.filter(is_sale() & F.col("bill_no").isNotNull())
    shares = [
        F.count_if(F.col("category_id").eqNullSafe(category)) / F.count("*")
        for category in categories
    ]
    categorized_sales = with_product_version(
        sales.select(*BILL_KEY, "product_code", "business_date"),
        products,
        "category_id",
    )
    aggregates = [F.count("*").alias("sale_lines"), F.array(*shares).alias("profile")]
    return aggregate_groups(categorized_sales, BILL_KEY, *aggregates, sized_by=sales)


def fit_segments(
    profiles: DataFrame,
    categories: Sequence[int | None],
    num_segments: int = 8,
    seed: int = 0,
) -> SegmentModel:
    """Fit k-means on the distinct profiles, weighted by bill count."""
    weighted_profiles = materialize(
        profiles.groupBy("profile").agg(F.count("*").cast("double").alias("bills"))
    )
    first_rows = weighted_profiles.take(num_segments + 1)
    if len(first_rows) <= num_segments:
        return SegmentModel(categories, sorted(row.profile for row in first_rows))

    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="bills", maxIter=MAX_ITERATIONS
    )
    model = kmeans.fit(
        weighted_profiles.withColumn("features", array_to_vector("profile"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    if 0 in model.summary.clusterSizes:
        centroids = reseed_empty_clusters(weighted_profiles, centroids, num_segments)
    return SegmentModel(categories, sorted(centroids))


def reseed_empty_clusters(
    weighted_profiles: DataFrame, centroids: list, num_segments: int
) -> list:
    """Continue k-means, reseeding each empty cluster at the profile farthest from its centroid."""
    dimensions = range(len(centroids[0]))
    weighted_mean = F.array(
        *(
            F.sum(F.col("profile")[i] * F.col("bills")) / F.sum("bills")
            for i in dimensions
        )
    )
    previous_sizes = None
    for _ in range(MAX_ITERATIONS):
        clusters = sorted(
            _with_nearest_centroid(weighted_profiles, centroids)
            .groupBy("segment")
            .agg(F.sum("bills"), weighted_mean)
            .collect()
        )
        centroids = [centroid for _, _, centroid in clusters]
        if len(centroids) < num_segments:
            centroids.append(
                _with_nearest_centroid(weighted_profiles, centroids)
                .orderBy(F.desc("distance"), "profile")
                .first()
                .profile
            )
        elif previous_sizes == [bill_count for _, bill_count, _ in clusters]:
            break
        previous_sizes = [bill_count for _, bill_count, _ in clusters]
    else:
        log.warning(
            "bills were still changing segment after %d iterations", MAX_ITERATIONS
        )
    return centroids


def _with_nearest_centroid(
    profiles: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add each profile's nearest ``segment`` and the squared ``distance`` to its centroid."""

    @F.arrow_udf("struct<segment: int, distance: double>")
    def find_nearest(batch: pa.Array) -> pa.Array:
        shares = batch.flatten().to_numpy().reshape(len(batch), -1)
        distances = np.stack(
            [np.square(shares - centroid).sum(axis=1) for centroid in centroids]
        )
        field_arrays = [distances.argmin(axis=0).astype("int32"), distances.min(axis=0)]
        return pa.StructArray.from_arrays(field_arrays, ["segment", "distance"])

    return profiles.withColumn("nearest", find_nearest("profile")).select(
        *profiles.columns, "nearest.*"
    )


def _sort_categories(categories: set[int | None]) -> list[int | None]:
    return sorted(categories, key=lambda category: (category is None, category))
