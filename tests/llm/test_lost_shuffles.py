"""Test that operators that shuffle blocks return the same results after shuffle output is lost."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import functions as F

from salesmart.llm.near_duplicates import cluster_near_duplicates
from salesmart.llm.queries import read_table
from salesmart.llm.suffix_tree import score_documents
from tests.llm.corpora import sort_rows

# Spark aborts a stage after four consecutive failures.
SHUFFLE_LOSS_COUNT = 3
SECONDS_BETWEEN_LOSSES = 1

JOBS = {
    "classes": lambda docs: cluster_near_duplicates(docs, block_bytes=20_000),
    "scores": lambda docs: score_documents(docs, F.lit(True), block_bytes=20_000),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_results_are_unchanged_after_losing_all_shuffle_output(spark, small_dir, job):
    docs = read_table(spark, small_dir).repartition(3)
    expected = job(docs).collect()
    spark_env = spark.sparkContext._jsc.sc().env()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: job(docs).collect())
        for _ in range(SHUFFLE_LOSS_COUNT):
            wait([future], SECONDS_BETWEEN_LOSSES)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert sort_rows(future.result()) == sort_rows(expected)
