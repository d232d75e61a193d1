"""Deterministic stratified sampling for audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.marts.bills import aggregate_monthly_bills
from salesmart.schema import BILL_KEY
from salesmart.workspace import materialize


def sample_bills(lines: DataFrame, per_stratum: int = 10, seed: int = 0) -> DataFrame:
    """Sample up to ``per_stratum`` bills per store and month, each with its sampling ``weight``.

    The bills with the lowest seeded hashes are selected, so the result is independent of input
    order and each task only shuffles its local top rows.
    """
    stratum_keys = ["store_id", "month"]
    bills = materialize(aggregate_monthly_bills(lines).drop("value"))
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), *BILL_KEY), "bill_no"
    )
    stratum_size = F.col("stratum_bills")
    return (
        bills.withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= per_stratum)
        .join(
            bills.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_bills")),
            stratum_keys,
        )
        .select(
            *BILL_KEY,
            "month",
            "lines",
            stratum_size,
            (stratum_size / F.least(stratum_size, F.lit(per_stratum))).alias("weight"),
        )
    )
