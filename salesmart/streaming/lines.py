"""Streaming jobs that emit deduplicated new lines and price alerts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.amounts import SALE, has_line_type
from salesmart.maintenance.changes import late_lines
from salesmart.operators.dedup import build_key_pruning_filters
from salesmart.operators.intervals import SPAN_BOUNDS
from salesmart.operators.joins import anti_join_history, join_lookup
from salesmart.pricing.lookups import build_list_price_spans
from salesmart.schema import (
    LINE_KEY,
    NUMBERED_LINE_SCHEMA,
    PRICE,
    TEXT,
    select_line_schema,
    build_schema,
)
from salesmart.streaming.base import StreamingJob
from salesmart.workspace import materialize

ROW_KEY = ("source_file", "source_row")
ALERT_COLUMNS = (*ROW_KEY, *LINE_KEY, "business_date", "product_code", "unit_price")
ALERT_SCHEMA = build_schema(
    select_line_schema(*ALERT_COLUMNS), list_price=PRICE, direction=TEXT
)


class NewLineStream(StreamingJob):
    """Emits one row per line key missing from ``loaded``, in the batch where it first appears.

    The row is selected within that batch, so only keys are kept as state.
    """

    def __init__(self, spark: SparkSession, home: str, loaded: DataFrame) -> None:
        super().__init__(spark, home)
        self.loaded = loaded
        self.emitted = self.batch_log("lines", NUMBERED_LINE_SCHEMA)
        self.keys = self.store_log(
            "keys", select_line_schema(*LINE_KEY), ["bill_no", "line_no"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.in_batches(stream.select(*NUMBERED_LINE_SCHEMA.names), self.emit)

    def emit(self, lines: DataFrame, batch_id: int) -> None:
        store_ids, bill_filter = build_key_pruning_filters(lines)
        loaded_keys = self.loaded.filter(F.col("store_id").isin(store_ids)).select(
            *LINE_KEY
        )
        seen_keys = loaded_keys.union(self.keys.before(batch_id, store_ids)).filter(
            bill_filter
        )
        self.emitted.overwrite_partition((batch_id,), late_lines(seen_keys, lines))
        self.keys.add(self.emitted.read_where("batch", [batch_id]), batch_id)

    def result(self) -> DataFrame:
        return self.emitted.read().drop("batch")


class PriceAlertStream(StreamingJob):
    """Alerts on sales that deviate from the list price by more than the relative ``tolerance``.

    Master data is read once at startup. Only alerted rows are kept as state, for deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        products: DataFrame,
        revisions: DataFrame,
        tolerance: Decimal = Decimal("0.2"),
    ) -> None:
        super().__init__(spark, home)
        self.prices = materialize(
            build_list_price_spans(products, revisions).filter(F.col("list_price") > 0)
        )
        self.tolerance = tolerance
        self.alerts = self.batch_log("alerts", ALERT_SCHEMA)
        self.raised = self.store_log(
            "raised", select_line_schema("store_id", *ROW_KEY), ROW_KEY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.in_batches(
            stream.filter(has_line_type(SALE)).select(*ALERT_COLUMNS), self.check
        )

    def check(self, sales: DataFrame, batch_id: int) -> None:
        """Write new alerts. Prices are joined per batch so skewed keys can be found and salted."""
        price_diff = F.col("unit_price") - F.col("list_price")
        is_effective = SPAN_BOUNDS.cover(F.col("business_date"))
        alerts = materialize(
            join_lookup(sales, self.prices, ["product_code"], where=is_effective)
            .filter(F.abs(price_diff) > F.col("list_price") * self.tolerance)
            .withColumn("direction", F.when(price_diff < 0, "UNDER").otherwise("OVER"))
            .select(*ALERT_SCHEMA.names)
            .distinct()
        )
        source_file = F.col("source_file")
        store_ids, *file_bounds = alerts.agg(
            F.collect_set("store_id"), F.min(source_file), F.max(source_file)
        ).first()
        previous_alerts = self.raised.before(batch_id, store_ids).filter(
            source_file.between(*file_bounds)
        )
        self.alerts.overwrite_partition(
            (batch_id,), anti_join_history(alerts, previous_alerts, ROW_KEY)
        )
        self.raised.add(self.alerts.read_where("batch", [batch_id]), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")
