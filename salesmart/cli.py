"""Command-line interface. Run with ``python -m salesmart <command>`` or through spark-submit.

Locations come from the arguments and secrets from the environment: ``SALESMART_DB_USER`` and
``SALESMART_DB_PASSWORD`` for the master database, ``SALESMART_S3_ACCESS_KEY`` and
``SALESMART_S3_SECRET_KEY`` for an object store.
"""

from __future__ import annotations

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from salesmart.catalog import REPORTS, discover_snapshot_queries
from salesmart.functions.calendar import Period
from salesmart.ingest import file_reports, load, quarantine
from salesmart.ingest.normalize import read_landing_batch
from salesmart.ingest.profile import profile_csv_files
from salesmart.maintenance import footprint, updates, versions
from salesmart.maintenance.export import export_period
from salesmart.maintenance.releases import PublishedLake, ReleaseError
from salesmart.maintenance.withdrawals import withdraw_files
from salesmart.operators.fingerprint import fingerprint
from salesmart.plans.warehouse_run import WarehouseRun
from salesmart.pricing.history import apply_price_changes
from salesmart.pricing.price_lists import get_price_list_as_of
from salesmart.revenue import reconcile, reports
from salesmart.schema import (
    PRICE_CHANGE_SCHEMA,
    RECEIVED_LINE_SCHEMA,
    select_line_schema,
)
from salesmart.session import build_session, create_local_dataframe
from salesmart.sources.finance import read_finance_sheet
from salesmart.sources.lake import PARTITION_KEY, Lake, Partition
from salesmart.sources.landing import FileRules, LandingFolder
from salesmart.sources.masters import MasterDatabase, MasterDataSource
from salesmart.sources.object_store import ObjectStore
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.tables import UnfinishedWriteError
from salesmart.sources.warehouse import Warehouse
from salesmart.star import tables as star
from salesmart.streaming.base import read_line_stream
from salesmart.streaming.landing import LandingStream, watch_landing
from salesmart.streaming.lines import NewLineStream, PriceAlertStream
from salesmart.streaming.revenue import DailyRevenueStream, ReconciliationStream
from salesmart.streaming.sessions import TradingSessionStream

log = logging.getLogger(__name__)

# Errors with self-explanatory messages, reported without a stack trace.
EXPECTED_ERRORS = (
    load.LoadError,
    star.StarSchemaError,
    ReleaseError,
    UnfinishedWriteError,
    OSError,
)


def parse_period(text: str) -> Period:
    """Parse ``yyyy-MM`` or an end-exclusive ``yyyy-MM-dd..yyyy-MM-dd`` range."""
    if ".." in text:
        return Period(*map(date.fromisoformat, text.split("..")))
    return Period.month(*parse_month(text))


def parse_month(text: str) -> tuple[int, int]:
    month_start = date.fromisoformat(f"{text}-01")
    return month_start.year, month_start.month


def parse_labelled_period(text: str) -> tuple[str, Period]:
    label, _, period = text.rpartition("=")
    return label or period, parse_period(period)


class Inputs:
    """Opens the sources and sinks specified by the CLI arguments on demand."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark = spark
        self.args = args

    def location(self, option: str) -> str:
        location = getattr(self.args, option)
        if location is None:
            raise SystemExit(f"this job needs --{option}")
        object_store = ObjectStore(
            self.args.s3_endpoint,
            os.environ.get("SALESMART_S3_ACCESS_KEY"),
            os.environ.get("SALESMART_S3_SECRET_KEY"),
            use_tls=not self.args.s3_no_tls,
            path_style=self.args.s3_path_style,
        )
        return object_store.attach(self.spark, location)

    def landing(self) -> LandingFolder:
        rules = FileRules(
            time_formats=self.args.time_format,
            zone_offsets=self.args.zone_offsets,
            quoted_line_breaks=self.args.quoted_line_breaks,
        )
        return LandingFolder(self.spark, self.location("landing"), rules)

    def lake(self) -> Lake:
        return Lake(self.spark, self.location("lake"))

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.location("warehouse"), self.args.database)

    def masters(self) -> MasterDataSource:
        source = self.location("masters")
        if not source.startswith("jdbc:"):
            return Snapshot(self.spark, source)
        credentials = {
            "user": os.environ.get("SALESMART_DB_USER"),
            "password": os.environ.get("SALESMART_DB_PASSWORD"),
        }
        properties = {key: value for key, value in credentials.items() if value}
        return MasterDatabase(
            self.spark,
            source,
            properties,
            self.args.db_schema,
            self.args.db_connections,
        )

    def table(self, name: str) -> DataFrame:
        """Read the live data that corresponds to the snapshot table ``name``."""
        if name == "lake_lines":
            return self.lake().lines()
        if name == "incoming_lines":
            return self.spark.read.schema(RECEIVED_LINE_SCHEMA).parquet(
                self.location("incoming")
            )
        if name == "price_changes":
            return self.spark.read.schema(PRICE_CHANGE_SCHEMA).parquet(
                self.location("changes")
            )
        if name == "finance_monthly":
            return read_finance_sheet(self.spark, self.location("finance"))
        return self.masters().table(name)


Command = Callable[[Inputs, Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Command, Sequence[str], Sequence[str]]] = {}

LINE_STREAMS = {
    "new-lines": (NewLineStream, "lake_lines"),
    "daily-revenue": (DailyRevenueStream,),
    "price-alerts": (PriceAlertStream, "products", "price_revisions"),
    "reconciliation": (ReconciliationStream, "lake_lines", "finance_monthly"),
    "trading-sessions": (TradingSessionStream,),
}

OPTIONS = {
    "landing": {"help": "folder of till files"},
    "lake": {"help": "path or URI of the lake"},
    "other": {"help": "path or URI of a second lake"},
    "warehouse": {"help": "folder of the warehouse's tables"},
    "masters": {
        "help": "JDBC URL of the master database, or a folder of its tables as Parquet"
    },
    "finance": {"help": "finance's CSV sheet"},
    "incoming": {"help": "Parquet folder of received lines"},
    "changes": {"help": "Parquet folder of price changes"},
    "snapshot": {"help": "folder of archived tables"},
    "audit": {"help": "folder in which to record the load or withdrawal"},
    "home": {"help": "folder for the stream's checkpoint and tables"},
    "to": {"help": "folder to write"},
    "name": {"help": "one of the names that the list command shows"},
    "job": {"choices": list(LINE_STREAMS)},
    "files": {"nargs": "+", "help": "names of source files"},
    "release": {"type": int, "help": "number of a published release"},
    "at": {"type": datetime.fromisoformat, "help": "yyyy-MM-ddTHH:mm:ss"},
    "store": {"help": "store id"},
    "month": {"type": parse_month, "help": "yyyy-MM"},
    "day": {"type": date.fromisoformat, "help": "yyyy-MM-dd"},
    "period": {"type": parse_period, "help": "yyyy-MM, or FIRST_DAY..DAY_AFTER_LAST"},
    "price-periods": {
        "type": parse_labelled_period,
        "nargs": "+",
        "metavar": "[LABEL=]PERIOD",
    },
    "run": {"help": "name of this run"},
    "stop-after": {"help": "the last stage to run"},
    "every": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "strict": {
        "action": "store_true",
        "help": "fail at a bad file instead of setting it aside",
    },
    "resolve-aliases": {
        "action": "store_true",
        "help": "accept the semicolon files' column names",
    },
    "per-partition": {"action": "store_true"},
}
SHARED_OPTIONS = {
    "explain": {
        "action": "store_true",
        "help": "do the command's work, but show the result's plan instead of its rows",
    },
    "output": {"help": "write the whole result here as Parquet instead of showing it"},
    "show": {"type": int, "default": 50, "help": "how many rows to show"},
    "spark-master": {"help": "such as local[8]; leave it out under spark-submit"},
    "time-format": {
        "action": "append",
        "default": [],
        "help": "a further pattern for text times",
    },
    "zone-offsets": {
        "action": "store_true",
        "help": "accept text times that end in Z or +05:30",
    },
    "quoted-line-breaks": {
        "action": "store_true",
        "help": "let quoted CSV fields span lines",
    },
    "database": {"help": "catalog name of the warehouse"},
    "db-schema": {"help": "schema of the master tables"},
    "db-connections": {
        "type": int,
        "default": 1,
        "help": "parallel reads of a large master table",
    },
    "s3-endpoint": {},
    "s3-no-tls": {"action": "store_true"},
    "s3-path-style": {"action": "store_true"},
}


def command(
    name: str, *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, required, optional)
        return handler

    return register


@command("manifest", "landing")
def _manifest(inputs, args):
    """List the source files in load order."""
    return file_reports.source_manifest(inputs.landing()).orderBy("file_no")


@command("profile", "landing", optional=["resolve-aliases"])
def _profile(inputs, args):
    """Count the raw CSV files' rows and line types, and log the first errors."""
    profile = profile_csv_files(inputs.landing(), args.resolve_aliases)
    profile.log_first_errors()
    return profile.metrics().orderBy("metric", "line_type")


@command("headers", "landing")
def _headers(inputs, args):
    """Show the CSV layouts that each store has sent."""
    return file_reports.header_drift(inputs.landing()).orderBy("store_id", "first_date")


@command("dry-run", "landing")
def _dry_run(inputs, args):
    """Report whether each file would load successfully."""
    return file_reports.normalization_report(inputs.landing()).orderBy(
        "status", "source_file"
    )


@command("preview", "landing")
def _preview(inputs, args):
    """Show the first lines of every valid file."""
    return file_reports.file_preview(inputs.landing()).orderBy(
        "source_file", "source_row"
    )


@command("ingest", "landing", "lake", optional=["audit", "run", "strict"])
def _ingest(inputs, args):
    """Overwrite the lake with deduplicated lines from the landing folder."""
    audit = (
        load.LoadAudit(inputs.spark, inputs.location("audit")) if args.audit else None
    )
    run_name = args.run or f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
    report = load.load_landing(
        inputs.landing(), inputs.lake(), strict=args.strict, audit=audit, run=run_name
    )
    return report.to_frame(inputs.spark)


@command("quarantine", "landing", "warehouse")
def _quarantine(inputs, args):
    """Store the valid rows of all files, and quarantine the rest."""
    warehouse = inputs.warehouse()
    quarantine.quarantine_bad_rows(read_landing_batch(inputs.landing()), warehouse)
    return warehouse.row_counts(quarantine.TABLES)


@command("backfill", "landing", "lake", "month")
def _backfill(inputs, args):
    """Backfill one month of the lake from its source files, and show the rejected files."""
    partitions, bad_files = load.backfill_month(
        inputs.landing(), inputs.lake(), *args.month
    )
    log.info("replaced %d partitions", len(partitions))
    return bad_files


@command("reload", "incoming", "lake")
def _reload(inputs, args):
    """Overwrite the lake with the incoming lines."""
    updates.reload_lake(inputs.lake(), inputs.table("incoming_lines"))


@command("merge", "incoming", "lake")
def _merge(inputs, args):
    """Insert the incoming lines that are missing from the lake, and show them."""
    return updates.merge_late_lines(inputs.lake(), inputs.table("incoming_lines"))


@command("upsert", "incoming", "lake")
def _upsert(inputs, args):
    """Upsert the latest received version of each line, and show the changed keys."""
    return updates.upsert_corrected_lines(inputs.lake(), inputs.table("incoming_lines"))


@command("withdraw", "files", "incoming", "lake", "audit")
def _withdraw(inputs, args):
    """Remove the given files' lines from the lake, and show the lines restored in their place."""
    files = create_local_dataframe(
        inputs.spark, zip(args.files), select_line_schema("source_file")
    )
    return withdraw_files(
        inputs.lake(), files, inputs.table("incoming_lines"), inputs.location("audit")
    )


@command("known-at", "warehouse", "at")
def _known_at(inputs, args):
    """Show the lines as of a point in time, using the stored line_version_history."""
    return versions.known_at(inputs.warehouse().table(versions.TABLE), args.at)


@command("publish", "lake", "to")
def _publish(inputs, args):
    """Publish the lake's changed partitions to the target location as a new release."""
    target = PublishedLake(inputs.spark, inputs.location("to"))
    log.info("published release %d", target.publish(inputs.lake()))


@command("roll-back", "to", "release")
def _roll_back(inputs, args):
    """Roll back a published lake to an earlier release."""
    PublishedLake(inputs.spark, inputs.location("to")).roll_back(args.release)


@command("compact", "lake")
def _compact(inputs, args):
    """Compact the lake's small files, and show each partition's files before and after."""
    return updates.compact_and_report(inputs.lake()).orderBy(*PARTITION_KEY)


@command("checksum", "lake", optional=["per-partition"])
def _checksum(inputs, args):
    """Fingerprint the lake."""
    return fingerprint(
        inputs.lake().read(), PARTITION_KEY if args.per_partition else ()
    )


@command("compare", "lake", "other")
def _compare(inputs, args):
    """Show the partitions in which two lakes differ."""
    other_lake = Lake(inputs.spark, inputs.location("other"))
    return footprint.find_mismatched_partitions(inputs.lake(), other_lake).orderBy(
        *PARTITION_KEY
    )


@command("count", "lake", "month", "store")
def _count(inputs, args):
    """Count the rows in the lake and in one store-month partition."""
    return footprint.check_row_counts(inputs.lake(), Partition(*args.month, args.store))


@command("footprint", "lake")
def _footprint(inputs, args):
    """Show the row count, file count and size in bytes of every partition."""
    return footprint.compute_partition_stats(inputs.lake()).orderBy(*PARTITION_KEY)


@command("savings", "lake", "month", "store")
def _savings(inputs, args):
    """Show the bytes skipped by partition pruning when querying one store-month."""
    return footprint.compute_pruning_savings(
        inputs.lake(), Partition(*args.month, args.store)
    )


@command("export", "lake", "period", "to")
def _export(inputs, args):
    """Export a period's lines in a deterministic sort order."""
    export_period(inputs.lake(), args.period, inputs.location("to"))


@command("star", "lake", "masters", "warehouse")
def _star(inputs, args):
    """Build the star schema."""
    result = star.build_star_schema(
        inputs.warehouse(), inputs.lake().lines(), inputs.masters()
    )
    return result.row_counts


@command("refresh-star", "incoming", "warehouse")
def _refresh_star(inputs, args):
    """Add the incoming lines to the stored facts."""
    warehouse = inputs.warehouse()
    star.refresh_facts(
        warehouse, inputs.table("incoming_lines"), warehouse.table(star.DIM_PRODUCT)
    )
    return warehouse.row_counts(star.STAR_TABLES)


@command("price-list", "masters", "day")
def _price_list(inputs, args):
    """Show the products and prices as of a given date."""
    return get_price_list_as_of(inputs.masters(), args.day).orderBy("product_code")


@command("apply-prices", "changes", "masters", "warehouse")
def _apply_prices(inputs, args):
    """Merge price changes into the warehouse's price history."""
    return apply_price_changes(
        inputs.warehouse(),
        inputs.table("price_revisions"),
        inputs.table("price_changes"),
    )


@command("historical-price", "warehouse", "masters", "price-periods")
def _historical_price(inputs, args):
    """Report revenue from the stored facts at the list prices in effect on each date."""
    periods = dict(args.price_periods)
    facts = star.read_facts_for_periods(inputs.warehouse(), periods.values())
    return reports.revenue_at_historical_price(facts, inputs.masters(), periods)


@command("store-category", "lake", "masters", "period")
def _store_category(inputs, args):
    """Report billed revenue per store and category."""
    return reports.revenue_by_store_category(
        inputs.lake().lines(args.period), inputs.masters(), args.period
    )


@command("reconcile", "lake", "finance")
def _reconcile(inputs, args):
    """Reconcile monthly net revenue against the finance sheet."""
    return reconcile.reconcile_lines(
        inputs.table("lake_lines"), inputs.table("finance_monthly")
    )


@command(
    "run",
    "run",
    "landing",
    "lake",
    "warehouse",
    "masters",
    "finance",
    "period",
    "price-periods",
    optional=["strict", "stop-after"],
)
def _run(inputs, args):
    """Run the full pipeline. Reuse a run name to resume that run."""
    pipeline = WarehouseRun(
        args.run,
        inputs.landing(),
        inputs.lake(),
        inputs.warehouse(),
        inputs.masters(),
        inputs.location("finance"),
        args.period,
        dict(args.price_periods),
        args.strict,
    )
    pipeline.run(args.stop_after)
    return None if args.stop_after else pipeline.summary()


@command("watch", "landing", "lake", "home", optional=["every"])
def _watch(inputs, args):
    """Merge new landing files into the lake as they arrive, and show the quarantined files."""
    job = LandingStream(inputs.landing(), inputs.lake(), inputs.location("home"))
    job.start(watch_landing(job.folder), args.every).awaitTermination()
    return job.quarantined()


@command(
    "stream",
    "job",
    "incoming",
    "home",
    optional=["every", "lake", "masters", "finance"],
)
def _stream(inputs, args):
    """Run a streaming job over the incoming lines."""
    job_class, *tables = LINE_STREAMS[args.job]
    job = job_class(inputs.spark, inputs.location("home"), *map(inputs.table, tables))
    line_stream = read_line_stream(inputs.spark, inputs.location("incoming"))
    job.start(line_stream, args.every).awaitTermination()
    return job.result()


@command(
    "report", "name", optional=["lake", "incoming", "masters", "finance", "warehouse"]
)
def _report(inputs, args):
    """Run a report on the live lake and master data. With --warehouse, save it under its name."""
    if args.name not in REPORTS:
        raise SystemExit(f"there is no report called {args.name}")
    report, *tables = REPORTS[args.name]
    result = report(*map(inputs.table, tables))
    return inputs.warehouse().save(args.name, result) if args.warehouse else result


@command("query", "name", "snapshot")
def _query(inputs, args):
    """Run a report or dry-run a job against a snapshot."""
    queries = discover_snapshot_queries()
    if args.name not in queries:
        raise SystemExit(f"there is no query called {args.name}")
    return queries[args.name](inputs.spark, inputs.location("snapshot"))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="salesmart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser(
        "list", help="List the snapshot queries; those marked * are also live reports."
    )
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
        shared_group = subparser.add_argument_group("options of every command")
        for option, settings in SHARED_OPTIONS.items():
            shared_group.add_argument(f"--{option}", **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_snapshot_queries().items():
            summary = inspect.getdoc(query).splitlines()[0]
            print("*" if name in REPORTS else " ", name.ljust(30), summary)
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    inputs = Inputs(spark or build_session(args.spark_master), args)
    try:
        result = COMMANDS[args.command][0](inputs, args)
    except EXPECTED_ERRORS as error:
        print(f"salesmart: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(inputs.location("output"))
    elif result is not None and args.explain:
        result.explain("formatted")
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
