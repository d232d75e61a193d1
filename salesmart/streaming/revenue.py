"""Incremental revenue aggregates over the line stream, with retractions for superseded lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.amounts import round_money, signed_amount, sum_where
from salesmart.functions.calendar import month_key, month_label
from salesmart.maintenance.changes import join_loaded_rows, is_new, late_lines
from salesmart.operators.dedup import (
    arrival_order,
    file_order,
    keep_first,
    keep_latest,
    build_key_pruning_filters,
    build_duplicate_candidate_filter,
)
from salesmart.operators.joins import prefilter_by_batch_keys
from salesmart.revenue.reconcile import reconcile
from salesmart.schema import (
    AMOUNT,
    BILL_KEY,
    DATE,
    INT,
    LINE_KEY,
    LONG,
    MONEY,
    TEXT,
    TOTAL,
    select_line_schema,
    build_schema,
)
from salesmart.streaming.base import StreamingJob
from salesmart.workspace import materialize

_VERSION_COLUMNS = (
    *LINE_KEY,
    "business_date",
    "source_file",
    "source_row",
    "received_at",
)
VERSION_SCHEMA = build_schema(select_line_schema(*_VERSION_COLUMNS), amount=AMOUNT)
STORE_DAY = ("store_id", "business_date")
# Already loaded lines are recorded under a batch ID that precedes all streaming batches.
INITIAL_BATCH_ID = -1


class LineVersionLog:
    """A log of each line's accepted versions. The one with the highest precedence is current."""

    def __init__(self, job: StreamingJob, latest_wins: bool) -> None:
        self.versions = job.store_log("ledger", VERSION_SCHEMA, ["bill_no", "line_no"])
        self.latest_wins = latest_wins

    def post(self, lines: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Record a batch of received lines. Retrying the batch returns the same results.

        Returns the previously current versions, covering at least the batch's bills, and a
        changelog in which ``sign`` is 1 for new versions and -1 for the versions they replace.
        """
        if self.latest_wins:
            deduplicate = keep_latest
            supersedes_loaded = F.struct(*arrival_order()) > F.struct(
                *arrival_order("loaded.")
            )
        else:
            deduplicate = keep_first
            supersedes_loaded = F.struct(*file_order()) < F.struct(
                *file_order("loaded.")
            )
        incoming = lines.select(*_VERSION_COLUMNS, signed_amount().alias("amount"))
        store_ids, bill_filter = build_key_pruning_filters(incoming)
        history = self.versions.before(batch_id, store_ids).filter(bill_filter)
        previous_versions = materialize(
            deduplicate(prefilter_by_batch_keys(history, incoming, BILL_KEY))
        )

        insertion = F.struct(*incoming.columns, F.lit(1).alias("sign"))
        retraction = F.col("loaded").withField("sign", F.lit(-1))
        changes = materialize(
            join_loaded_rows(deduplicate(incoming), previous_versions)
            .filter(is_new() | supersedes_loaded)
            .select(F.inline(F.array(insertion, retraction)))
            .dropna(subset="sign")
        )
        self.versions.add(changes.filter("sign = 1"), batch_id)
        return previous_versions, changes


class DailyRevenueStream(StreamingJob):
    """Maintains net revenue per store and day, using the latest received version of each line."""

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.ledger = LineVersionLog(self, latest_wins=True)
        self.days = self.running_totals(
            "daily_store_revenue",
            build_schema(month_key=INT, store_id=TEXT, business_date=DATE),
            build_schema(lines=LONG, bills=LONG, net_revenue=TOTAL),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.in_batches(stream, self.update)

    def update(self, lines: DataFrame, batch_id: int) -> None:
        """Apply the batch's changes. A bill is counted on each day where it has a current line."""
        previous_versions, changes = self.ledger.post(lines, batch_id)
        previous_count = F.count_if(F.isnull("sign"))
        count_delta = F.sum("sign")
        bill_deltas = (
            changes.unionByName(previous_versions, allowMissingColumns=True)
            .groupBy(*STORE_DAY, "bill_no")
            .agg(
                count_delta.alias("lines"),
                (
                    _to_indicator(previous_count + count_delta > 0)
                    - _to_indicator(previous_count > 0)
                ).alias("bills"),
                F.sum(F.col("amount") * F.col("sign")).alias("net_revenue"),
            )
            .dropna(subset="lines")
            .withColumn("bills", F.when(F.isnotnull("bill_no"), F.col("bills")))
        )
        self.days.add(bill_deltas.withColumn("month_key", month_key()), batch_id)

    def result(self) -> DataFrame:
        daily_totals = self.days.read().filter("lines > 0").drop("month_key")
        return daily_totals.withColumn("net_revenue", round_money("net_revenue"))


class ReconciliationStream(StreamingJob):
    """Maintains the monthly reconciliation of the ``loaded`` lines plus late-arriving lines.

    The loaded lines are aggregated only on the first start, so they must not change.
    """

    def __init__(
        self, spark: SparkSession, home: str, loaded: DataFrame, finance: DataFrame
    ) -> None:
        super().__init__(spark, home)
        self.loaded = loaded
        self.finance = finance
        self.ledger = LineVersionLog(self, latest_wins=False)
        self.months = self.running_totals(
            "months",
            build_schema(year=INT, month=TEXT),
            build_schema(net_revenue=TOTAL, priced_lines=LONG, late_lines=LONG),
        )
        schema = build_schema(
            month=TEXT,
            finance_revenue=MONEY,
            calculated_revenue=MONEY,
            difference=MONEY,
            status=TEXT,
            late_lines=LONG,
        )
        self.report = self.table("reconciliation", schema)
        self.months.table.recover()
        if self.months.read().isEmpty():
            initial_changes = loaded.withColumns(
                {"amount": signed_amount(), "sign": F.lit(1)}
            )
            self.months.add(
                _aggregate_changes_by_month(initial_changes).withColumn(
                    "late_lines", F.lit(0)
                ),
                INITIAL_BATCH_ID,
            )
        self.write_report()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.in_batches(stream, self.update)

    def update(self, lines: DataFrame, batch_id: int) -> None:
        late_arrivals = late_lines(
            self.loaded.filter(build_duplicate_candidate_filter(lines)), lines
        )
        _, changes = self.ledger.post(materialize(late_arrivals), batch_id)
        self.months.add(_aggregate_changes_by_month(changes), batch_id)
        self.write_report()

    def write_report(self) -> None:
        # If all of a month's amounts were retracted, its revenue is null rather than zero.
        revenue = F.when(F.col("priced_lines") > 0, F.col("net_revenue")).alias(
            "net_revenue"
        )
        monthly_totals = self.months.read().select("month", revenue, "late_lines")
        self.report.replace(
            reconcile(monthly_totals, self.finance).fillna({"late_lines": 0})
        )

    def result(self) -> DataFrame:
        return self.report.read()


def _to_indicator(condition: Column) -> Column:
    return condition.cast("int")


def _aggregate_changes_by_month(changes: DataFrame) -> DataFrame:
    sign, amount = F.col("sign"), F.col("amount")
    return (
        changes.groupBy(F.trunc("business_date", "month").alias("business_date"))
        .agg(
            F.sum(amount * sign).alias("net_revenue"),
            sum_where(amount.isNotNull(), sign).alias("priced_lines"),
            F.sum(sign).alias("late_lines"),
        )
        .withColumns({"year": F.year("business_date"), "month": month_label()})
    )
