"""The end-to-end pipeline: landing files, lake, star schema, revenue reports and reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import filesystem
from salesmart.functions.calendar import Period
from salesmart.ingest.load import LoadAudit, load_landing
from salesmart.revenue import reconcile, reports
from salesmart.schema import MONEY
from salesmart.sources.finance import read_finance_sheet
from salesmart.sources.lake import Lake
from salesmart.sources.landing import LandingFolder
from salesmart.sources.masters import MasterDataSource
from salesmart.sources.warehouse import Warehouse
from salesmart.star.tables import STAR_TABLES, build_star_schema, read_facts_for_periods
from salesmart.workspace import scratch_scope

log = logging.getLogger(__name__)

HISTORICAL_PRICE_REPORT = "revenue_at_historical_price"
STORE_CATEGORY_REPORT = "revenue_by_store_category"
RECONCILIATION_REPORT = "monthly_reconciliation"


@dataclass(frozen=True)
class WarehouseRun:
    """A resumable pipeline run. Stages exchange data only through storage.

    Each stage overwrites its outputs and then writes a completion marker under the run's ``name``.
    Rerunning with the same name skips completed stages; a new name runs every stage again.
    """

    name: str
    landing: LandingFolder
    lake: Lake
    warehouse: Warehouse
    masters: MasterDataSource
    finance_sheet: str
    report_period: Period
    price_periods: Mapping[str, Period]
    strict: bool = False

    def stages(self) -> dict[str, Callable[[], None]]:
        return {
            "ingest": self._ingest,
            "star": self._build_star,
            "historical_price": self._value_at_list_price,
            "store_category": self._report_by_store_category,
            "reconcile": self._reconcile,
        }

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the pending stages in order and return their names. A failure aborts the run."""
        stages = self.stages()
        if stop_after is not None and stop_after not in stages:
            raise ValueError(
                f"no stage is called {stop_after}; there are {', '.join(stages)}"
            )
        spark = self.warehouse.spark
        executed = []
        for stage, run_stage in stages.items():
            marker_path = filesystem.join(
                self.warehouse.root, "_runs", self.name, stage
            )
            if filesystem.exists(spark, marker_path):
                log.info("run %s: %s is already done", self.name, stage)
            else:
                with scratch_scope(spark):
                    run_stage()
                filesystem.write_marker(spark, marker_path)
                executed.append(stage)
            if stage == stop_after:
                break
        return executed

    def summary(self) -> DataFrame:
        """Return the key metrics of the stored outputs as ``stage``, ``item`` and ``value``."""

        def unpivot_metrics(metrics: DataFrame) -> DataFrame:
            values = [F.col(name).cast(MONEY) for name in metrics.columns]
            return metrics.select(*values).unpivot([], None, "item", "value")

        load_audit = self._audit().runs().filter(F.col("run") == self.name)
        report_totals = self.warehouse.table(STORE_CATEGORY_REPORT).agg(
            F.count("*").alias("report_rows"), F.sum("revenue").alias("revenue")
        )
        metrics_by_stage = {
            "ingest": unpivot_metrics(
                load_audit.select("rows_before", "duplicates_removed", "rows_after")
            ),
            "star": self.warehouse.row_counts(STAR_TABLES),
            "historical_price": self.warehouse.table(HISTORICAL_PRICE_REPORT),
            "store_category": unpivot_metrics(report_totals),
            "reconcile": unpivot_metrics(
                reconcile.summarize_reconciliation(
                    self.warehouse.table(RECONCILIATION_REPORT)
                )
            ),
        }
        stage_summaries = [
            metrics.toDF("item", "value").select(
                F.lit(stage).alias("stage"), "item", F.col("value").cast(MONEY)
            )
            for stage, metrics in metrics_by_stage.items()
        ]
        return reduce(DataFrame.union, stage_summaries)

    def _audit(self) -> LoadAudit:
        return LoadAudit(
            self.warehouse.spark, filesystem.join(self.warehouse.root, "load_audit")
        )

    def _ingest(self) -> None:
        load_landing(
            self.landing,
            self.lake,
            strict=self.strict,
            audit=self._audit(),
            run=self.name,
        )

    def _build_star(self) -> None:
        build_star_schema(self.warehouse, self.lake.lines(), self.masters)

    def _value_at_list_price(self) -> None:
        facts = read_facts_for_periods(self.warehouse, self.price_periods.values())
        report = reports.revenue_at_historical_price(
            facts, self.masters, self.price_periods
        )
        self.warehouse.save(HISTORICAL_PRICE_REPORT, report)

    def _report_by_store_category(self) -> None:
        lines = self.lake.lines(self.report_period)
        report = reports.revenue_by_store_category(
            lines, self.masters, self.report_period
        )
        self.warehouse.save(STORE_CATEGORY_REPORT, report)

    def _reconcile(self) -> None:
        finance = read_finance_sheet(self.warehouse.spark, self.finance_sheet)
        report = reconcile.reconcile(
            reconcile.monthly_net_revenue(self.lake.lines()), finance
        )
        self.warehouse.save(RECONCILIATION_REPORT, report)
