"""Run the jobs from a shell or a scheduler: ``python -m dealerlake COMMAND ...``."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealerlake.analytics.dealers import write_statements
from dealerlake.analytics.settlements import amounts_due
from dealerlake.history import compaction, dimensions
from dealerlake.history.revisions import curated_as_of
from dealerlake.history.upsert import merge_deliveries
from dealerlake.landing.offices import run_offices
from dealerlake.periods import DEFAULT_PERIOD, validate_period
from dealerlake.plans import jobs, origins, warehouse
from dealerlake.plans.gate import (
    MIN_KEY_OK_PERCENT,
    MIN_SIZE_PERCENT,
    publish_good_loads,
)
from dealerlake.plans.lake import ALL_TABLES, CURATED, CURRENT, HISTORY, SNAPSHOT, Lake
from dealerlake.plans.sync import backfill, curate_history, stored_deliveries
from dealerlake.quality.quarantine import split_snapshot
from dealerlake.reports import CROSS_SOURCE_REPORTS, REPORTS
from dealerlake.session import build_session, build_local_session
from dealerlake.sources import zone
from dealerlake.sources.deliveries import read_deliveries
from dealerlake.sources.inputs import read_input
from dealerlake.sources.tsv import DEFAULT_DIALECT, Dialect
from dealerlake.streaming import runner
from dealerlake.streaming.jobs import STREAMS

MAX_DISPLAY_ROWS = 100

_REPORTS = REPORTS | CROSS_SOURCE_REPORTS


def bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest a month's TSV into the Bronze history, snapshot and current tables."""
    jobs.ingest_file(
        spark, args.raw_path, args.bronze_base, args.period, _build_dialect(args)
    )


def silver(spark: SparkSession, args: Namespace) -> None:
    """Curate a period's Bronze rows."""
    table = HISTORY if args.from_history else CURRENT
    jobs.build_silver(spark, args.bronze_base, args.silver_base, args.period, table)


def gold(spark: SparkSession, args: Namespace) -> None:
    """Build a period's dimensions and facts."""
    jobs.build_gold(spark, args.silver_base, args.gold_base, args.period)


def month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a month's TSV through all three layers."""
    return jobs.run_month(
        spark, args.raw_path, args.base, args.period, _build_dialect(args)
    )


def months(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process every month of a source in a landing zone, using each month's own header."""
    selection = (args.source, args.first, args.last)
    return jobs.run_months(
        spark, args.raw_base, args.base, *selection, _build_dialect(args)
    )


def sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest missing deliveries to backfill, apply re-deliveries or resume an interrupted run."""
    return backfill(
        read_deliveries(spark, args.data_dir), args.base, args.first, args.last
    )


def gate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new deliveries like sync, but block empty, low-quality or truncated loads."""
    deliveries = read_deliveries(spark, args.data_dir)
    lake = Lake(spark, args.base)
    return publish_good_loads(deliveries, lake, args.min_key_ok, args.min_size)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a period's Silver and Gold tables from its latest stored load, batch or streamed."""
    lake = Lake(spark, args.base)
    curate_history(lake, [args.period])
    jobs.build_gold(spark, lake.silver, lake.gold, args.period)


def claims(spark: SparkSession, args: Namespace) -> None:
    """Ingest new batches of dealer claims and build their Silver table and star schema."""
    lake = Lake(spark, args.base)
    periods = origins.run_claims(read_input(spark, args.data_dir, "claim_rows"), lake)
    jobs.build_gold(spark, lake.silver, lake.gold, periods)


def sources(spark: SparkSession, args: Namespace) -> None:
    """Load the report, office and claim sources into one lake and consolidate them."""
    origins.run_sources(
        origins.read_sources(spark, args.data_dir), Lake(spark, args.base)
    )


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Build the shared star schema from the lakes BASE/report, BASE/offices and BASE/claims."""
    origins.consolidate_origins(Lake(spark, args.base))


def dues(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write amounts due per dealer and period, net of clawbacks and the data folder's payments."""
    lake = Lake(spark, args.base)
    payments = read_input(spark, args.data_dir, "dealer_payments")
    return jobs.store(
        amounts_due(lake.read(CURATED), payments), lake.gold, "amounts_due"
    )


def offices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate, ingest and curate the new files in the offices' landing zone."""
    listing = zone.list_landed_files(spark, args.raw_base)
    fetch_content = partial(zone.with_bytes, raw_base=args.raw_base)
    return (
        run_offices(listing, Lake(spark, args.base), fetch_content)
        .groupBy("verdict")
        .count()
    )


def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a period's snapshot into accepted and quarantined rows."""
    lake = Lake(spark, args.base)
    periods = [args.period]
    quarantined = split_snapshot(lake.read(SNAPSHOT, periods), lake.bronze, periods)
    return quarantined.groupBy("reasons").count()


def statements(spark: SparkSession, args: Namespace) -> None:
    """Write the dealer commission statements for a period."""
    lake = Lake(spark, args.base)
    periods = [args.period]
    write_statements(lake.read(CURATED, periods), lake.gold, periods)


def customers(spark: SparkSession, args: Namespace) -> None:
    """Merge a period into the customer dimension that spans all periods."""
    lake = Lake(spark, args.base)
    periods = [args.period]
    table = dimensions.get_customer_table(spark, f"{lake.gold}/customers")
    dimensions.merge_customers(table, lake.read(CURATED, periods), periods)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a synced lake's new loads into a table that soft-deletes withdrawn requests."""
    lake = Lake(spark, args.base)
    merge_deliveries(stored_deliveries(lake), f"{lake.silver}/merged")


def rewind(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconstruct a synced lake's Silver rows as of a timestamp, without modifying the lake."""
    return _write_if_requested(
        curated_as_of(stored_deliveries(Lake(spark, args.base)), args.moment), args
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Register Silver and the star schema in the catalog."""
    warehouse.publish(Lake(spark, args.base), args.database, args.source)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table's small files."""
    return compaction.compact(Lake(spark, args.base).table(args.table))


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on a stored lake."""
    return _write_if_requested(
        _REPORTS[args.report](Lake(spark, args.base), args.period), args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream over the files that have arrived in a data folder since its last run."""
    job = STREAMS[args.stream](args.data_dir, Lake(spark, args.base))
    streams = (
        runner.read_file_stream(spark, args.data_dir, name, args.batch_files)
        for name in job.tables
    )
    runner.drain(spark, job.writer(*streams), f"{args.base}/checkpoints/{args.stream}")


def _write_if_requested(result: DataFrame, args: Namespace) -> DataFrame:
    """Write the full result if ``--output`` is set, since only the first rows are displayed."""
    if not args.output:
        return result
    result.write.parquet(args.output)
    return result.sparkSession.read.parquet(args.output)


def _build_dialect(args: Namespace) -> Dialect:
    return Dialect(encoding=args.encoding, multiline=args.multiline)


def _period(text: str) -> str:
    try:
        return validate_period(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENTS = {
    "raw_path": {"help": "a TSV file, or a folder of its parts"},
    "raw_base": {"help": "a landing zone, laid out as SOURCE/YYYY/MM/SOURCE.tsv"},
    "data_dir": {"help": "a folder of raw tables, each stored as NAME.parquet"},
    "base": {"help": "a source's storage base, which holds bronze/, silver/ and gold/"},
    "period": {
        "nargs": "?",
        "default": DEFAULT_PERIOD,
        "type": _period,
        "help": "YYYY-MM",
    },
    "moment": {
        "type": _moment,
        "help": "such as 2025-04-10T12:00, in UTC unless it names a zone",
    },
    "report": {"choices": _REPORTS, "metavar": "report", "help": "one of: %(choices)s"},
    "stream": {"choices": STREAMS, "metavar": "stream", "help": "one of: %(choices)s"},
    "--encoding": {"default": DEFAULT_DIALECT.encoding},
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--from-history": {
        "action": "store_true",
        "help": "let all loads of the period compete",
    },
    "--source": {"default": zone.REPORT_SOURCE},
    "--first": {"type": _period, "help": "first period (default: the earliest)"},
    "--last": {"type": _period, "help": "last period (default: the latest)"},
    "--min-key-ok": {
        "type": float,
        "default": MIN_KEY_OK_PERCENT,
        "help": "percent of rows",
    },
    "--min-size": {
        "type": float,
        "default": MIN_SIZE_PERCENT,
        "help": "percent of the live load",
    },
    "--table": {"choices": ALL_TABLES, "default": HISTORY},
    "--output": {"help": "a new folder for the whole result, as Parquet"},
    "--batch-files": {
        "type": int,
        "help": "files per batch (default: all that have arrived)",
    },
}

_COMMANDS: dict[Callable, tuple[str, ...]] = {
    bronze: ("raw_path", "bronze_base", "period", "--encoding", "--multiline"),
    silver: ("bronze_base", "silver_base", "period", "--from-history"),
    gold: ("silver_base", "gold_base", "period"),
    month: ("raw_path", "base", "period", "--encoding", "--multiline"),
    months: (
        "raw_base",
        "base",
        "--source",
        "--first",
        "--last",
        "--encoding",
        "--multiline",
    ),
    sync: ("data_dir", "base", "--first", "--last"),
    gate: ("data_dir", "base", "--min-key-ok", "--min-size"),
    refresh: ("base", "period"),
    claims: ("data_dir", "base"),
    sources: ("data_dir", "base"),
    consolidate: ("base",),
    dues: ("data_dir", "base"),
    offices: ("raw_base", "base"),
    quarantine: ("base", "period"),
    statements: ("base", "period"),
    customers: ("base", "period"),
    upsert: ("base",),
    rewind: ("base", "moment", "--output"),
    publish: ("base", "database", "--source"),
    compact: ("base", "--table"),
    report: ("report", "base", "period", "--output"),
    stream: ("stream", "data_dir", "base", "--batch-files"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dealerlake", description="Jobs on dealer commission reports."
    )
    parser.add_argument(
        "--local", action="store_true", help="tune Spark for a short run here"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.run(build_local_session() if args.local else build_session(), args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
