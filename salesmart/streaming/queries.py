"""Run the streaming jobs by replaying a snapshot folder's files or lines in several batches.

A job processes the available data and stops each time, so every batch after the first is also a
restart.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.lake import Lake
from salesmart.sources.snapshot import Snapshot
from salesmart.streaming.base import StreamingJob, read_line_stream
from salesmart.streaming.landing import LandingStream, watch_landing
from salesmart.streaming.lines import NewLineStream, PriceAlertStream
from salesmart.streaming.revenue import DailyRevenueStream, ReconciliationStream
from salesmart.streaming.sessions import TradingSessionStream
from salesmart.workspace import create_scratch_folder


def stream_ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landing files in arbitrary order and return the resulting lake lines."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    home = create_scratch_folder(spark, "stream")
    for folder in Snapshot(spark, data_dir).replay_landing():
        LandingStream(folder, lake, home).catch_up(watch_landing(folder))
    return lake.lines()


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming lines that are not in the lake, deduplicated across resends."""
    snapshot = Snapshot(spark, data_dir)
    job = NewLineStream(
        spark, create_scratch_folder(spark, "stream"), snapshot.table("lake_lines")
    )
    return _replay(snapshot, job)


def stream_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per store and day after applying all late files and corrections."""
    return _replay(
        Snapshot(spark, data_dir),
        DailyRevenueStream(spark, create_scratch_folder(spark, "stream")),
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming sales whose unit price deviates from the list price by more than 20%."""
    snapshot = Snapshot(spark, data_dir)
    masters = snapshot.tables("products", "price_revisions")
    return _replay(
        snapshot,
        PriceAlertStream(spark, create_scratch_folder(spark, "stream"), *masters),
    )


def stream_reconcile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly finance reconciliation for the lake plus all late-arriving lines."""
    snapshot = Snapshot(spark, data_dir)
    inputs = snapshot.tables("lake_lines", "finance_monthly")
    return _replay(
        snapshot,
        ReconciliationStream(spark, create_scratch_folder(spark, "stream"), *inputs),
    )


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's trading sessions, split on inactivity gaps of more than 30 minutes."""
    return _replay(
        Snapshot(spark, data_dir),
        TradingSessionStream(spark, create_scratch_folder(spark, "stream")),
    )


def _replay(snapshot: Snapshot, job: StreamingJob) -> DataFrame:
    parallelism = snapshot.spark.sparkContext.defaultParallelism
    for folder in snapshot.replay_feed():
        job.catch_up(read_line_stream(snapshot.spark, folder), partitions=parallelism)
    return job.result()
