"""Sessionize each store's trading activity to help detect till outages.

Spark's session windows need a watermark to emit results and do not support distinct counts, so
sessions are maintained in a table. A late-arriving line may extend a session or merge two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.calendar import month_key, till_time
from salesmart.operators.joins import join_lookup
from salesmart.schema import INT, LONG, TEXT, TILL_TIME, build_schema
from salesmart.streaming.base import StreamingJob
from salesmart.workspace import materialize

EVENT_SCHEMA = build_schema(store_id=TEXT, ts=TILL_TIME, bill_no=TEXT, line_no=INT)
SESSION_SCHEMA = build_schema(
    store_id=TEXT,
    session_start=TILL_TIME,
    session_end=TILL_TIME,
    bills=LONG,
    lines=LONG,
    month_key=INT,
)
SESSION_KEY = ("store_id", "session_start")
_SESSION_COLUMNS = (*SESSION_KEY, "session_end")


class TradingSessionStream(StreamingJob):
    """Maintains per-store trading sessions, which end after more than ``gap`` of inactivity."""

    def __init__(
        self, spark: SparkSession, home: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, home)
        self.gap = gap
        self.events = self.store_log("events", EVENT_SCHEMA, ["ts"])
        self.sessions = self.table(
            "sessions", SESSION_SCHEMA, ["month_key"], SESSION_KEY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.in_batches(
            stream.dropna(subset="ts").select(*EVENT_SCHEMA.names), self.update
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Replace the sessions affected by the batch and recompute their bill and line counts."""
        self.sessions.recover()
        self.events.add(events, batch_id)
        spans = materialize(self._regroup(events))
        stale_keys = spans.filter(~F.col("is_new")).select(
            "store_id", F.col("first").alias("session_start")
        )
        updated_sessions = materialize(
            self._count(spans.select(*_SESSION_COLUMNS).distinct(), batch_id)
        )
        month = month_key(F.col("session_start").cast("date"))
        deletes_and_inserts = [
            df.withColumn("month_key", month) for df in (stale_keys, updated_sessions)
        ]
        self.sessions.exchange(*deletes_and_inserts, SESSION_KEY)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("month_key")

    def _regroup(self, events: DataFrame) -> DataFrame:
        """Return the new spans and affected existing sessions, with their merged session bounds.

        Events in the same tumbling window of length ``gap`` always share a session. Pre-aggregating
        them into spans bounds a store's window partition by time range rather than event volume.
        """
        tumbling_window = F.window("ts", f"{int(self.gap.total_seconds())} seconds")
        new_spans = events.groupBy("store_id", tumbling_window).agg(
            F.min("ts").alias("first"), F.max("ts").alias("last")
        )
        existing_sessions = self._sessions_near(events).select(
            *_SESSION_COLUMNS, F.lit(False)
        )
        store_window = Window.partitionBy("store_id").orderBy("first", "is_new")
        session_expiry = (
            F.max("last").over(store_window.rowsBetween(Window.unboundedPreceding, -1))
            + self.gap
        )
        session_window = Window.partitionBy("store_id", "session_no")
        return (
            new_spans.select("store_id", "first", "last", F.lit(True).alias("is_new"))
            .union(existing_sessions)
            .withColumn("opens", F.col("first") > session_expiry)
            .withColumn("session_no", F.count_if("opens").over(store_window))
            .withColumns(
                {
                    "session_start": F.min("first").over(session_window),
                    "session_end": F.max("last").over(session_window),
                    "reached": F.max("is_new").over(session_window),
                }
            )
            .filter("reached")
        )

    def _sessions_near(self, events: DataFrame) -> DataFrame:
        """Return existing sessions on any day within ``gap`` of an event from the same store."""
        lower_bound = F.col("ts") - self.gap
        upper_bound = F.col("ts") + self.gap
        batch_bounds = events.agg(
            F.collect_set("store_id"), F.min(lower_bound), F.max(upper_bound)
        )
        store_ids, min_ts, max_ts = batch_bounds.first()
        # These predicates let the scan skip files and row groups for other times and stores.
        candidate_sessions = self.sessions.read().filter(
            F.col("store_id").isin(store_ids)
            & (F.col("session_end") >= till_time(min_ts))
            & (F.col("session_start") <= till_time(max_ts))
        )
        affected_days = events.select(
            "store_id", _explode_date_range(lower_bound, upper_bound)
        ).distinct()
        sessions_by_day = candidate_sessions.select(
            *_SESSION_COLUMNS,
            _explode_date_range(F.col("session_start"), F.col("session_end")),
        )
        return (
            sessions_by_day.join(affected_days, ["store_id", "day"], "left_semi")
            .drop("day")
            .distinct()
        )

    def _count(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        start = F.col("session_start")
        end = F.col("session_end")
        store_ids, *time_bounds = sessions.agg(
            F.collect_set("store_id"), F.min(start), F.max(end)
        ).first()
        events = (
            self.events.before(batch_id + 1, store_ids)
            .filter(F.col("ts").between(*map(till_time, time_bounds)))
            .withColumn("day", F.col("ts").cast("date"))
        )
        return (
            join_lookup(
                events,
                sessions.select("*", _explode_date_range(start, end)),
                ["store_id", "day"],
                where=F.col("ts").between(start, end),
            )
            .select(*_SESSION_COLUMNS, "bill_no", "line_no")
            .distinct()
            .groupBy(*_SESSION_COLUMNS)
            .agg(
                F.count_distinct("bill_no").alias("bills"), F.count("*").alias("lines")
            )
        )


def _explode_date_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start.cast("date"), end.cast("date"))).alias("day")
