"""Run the end-to-end pipeline on the inputs archived in a snapshot folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.warehouse_run import WarehouseRun
from salesmart.revenue.queries import DEFAULT_PERIOD, DEFAULT_PRICE_PERIODS
from salesmart.schema import MASTER_SCHEMAS
from salesmart.session import run_concurrently
from salesmart.sources.lake import Lake
from salesmart.sources.masters import MasterDataSource
from salesmart.sources.object_store import ObjectStore
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import create_scratch_folder


def run_warehouse_end_to_end(
    spark: SparkSession,
    data_dir: str,
    masters: MasterDataSource | None = None,
    lake_uri: str | None = None,
    object_store: ObjectStore | None = None,
) -> DataFrame:
    """Run all stages, stopping and resuming after the star schema, and summarize the outputs."""
    snapshot = Snapshot(spark, data_dir)
    restore_masters = partial(snapshot.restore_masters, *MASTER_SCHEMAS, live=masters)
    landing, masters, finance_sheet = run_concurrently(
        spark,
        [snapshot.restore_landing, restore_masters, snapshot.restore_finance_sheet],
    )
    pipeline = WarehouseRun(
        name="rehearsal",
        landing=landing,
        lake=Lake(
            spark, lake_uri or create_scratch_folder(spark, "lake"), object_store
        ),
        warehouse=Warehouse(spark, create_scratch_folder(spark, "warehouse")),
        masters=masters,
        finance_sheet=finance_sheet,
        report_period=DEFAULT_PERIOD,
        price_periods=DEFAULT_PRICE_PERIODS,
    )
    pipeline.run(stop_after="star")
    pipeline.run()
    return pipeline.summary()
