"""Ingest, audit and analyse market prices and economic series."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from inspect import signature
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.errors import QuotelakeError, RunRefused, StorageError
from quotelake.jobs import history, imports, raw, upkeep, versions
from quotelake.jobs.audit import audit_lake
from quotelake.jobs.lake import Lake, require_ready
from quotelake.jobs.publish import (
    DEFAULT_BARS_PER_SYMBOL,
    publish_chosen_bars,
    run_publish,
)
from quotelake.jobs.snapshot import (
    SnapshotSources,
    build_outcome_report,
    run_backfill,
    run_snapshot,
    build_write_report,
)
from quotelake.jobs.warehouse import load_warehouse
from quotelake.operators.bars import get_latest_bars, normalize_bars, standardize_bars
from quotelake.operators.file_versions import INTACT
from quotelake.operators.manifests import SATURDAY, get_latest_manifests
from quotelake.operators.reconciliation import find_undelivered_bars
from quotelake.operators.selection import union_sources
from quotelake.plans.inputs import read_price_records, read_run_dates
from quotelake.schemas import DAILY, DEFAULT_TOPIC, FIVE_MINUTES
from quotelake.session import build_session
from quotelake.sources.files import read_bar_paths, read_document_paths, read_scope
from quotelake.sources.providers import fetch_bars, fetch_series
from quotelake.sources.tables import read_table
from quotelake.sources.topic import read_messages
from quotelake.streaming import monitors, prices
from quotelake.streaming.control import DEFAULT_TRIGGER, DRAIN
from quotelake.streaming.ingest import DEFAULT_WATERMARK_DELAY, run_ingest
from quotelake.streaming.outputs import StreamOutputs, inspect_outputs
from quotelake.streaming.views import HOURS
from quotelake.workspace import materialize

API_KEY_VARIABLE = "QUOTELAKE_SERIES_API_KEY"

INTERRUPTED = 130

VIEWS = {
    "hourly-bars": prices.hourly_bars_view,
    "latest-prices": prices.latest_prices_view,
    "sector-turnover": prices.sector_turnover_view,
    "price-jumps": prices.price_jumps_view,
    "rejection-rates": monitors.rejection_rates_view,
    "feed-sessions": monitors.feed_sessions_view,
    "recovered-messages": monitors.recovered_messages_view,
}

Options = argparse.Namespace


def snapshot(spark: SparkSession, options: Options) -> None:
    """Validate, land and seal one date's prices and observations."""
    if options.bar_client:
        api_key = os.environ.get(API_KEY_VARIABLE)
        if not (api_key and options.series_client):
            raise RunRefused(
                f"fetching also needs --series-client and {API_KEY_VARIABLE}"
            )
        symbols, series = _read_scope_file(spark, options)
        extras = dict(column.split("=", 1) for column in options.extra_column)
        replies = fetch_bars(
            symbols, options.bar_client, options.as_of, extra_columns=extras
        )
        documents = fetch_series(series, options.series_client, api_key, options.as_of)
        sources = SnapshotSources.from_fetched(replies, symbols, documents, series)
    else:
        sources = SnapshotSources.from_tables(spark, options.data_dir)
    outcome = run_snapshot(sources, options.output_root, options.as_of)
    build_write_report(spark, [outcome]).show(truncate=False)


def backfill(spark: SparkSession, options: Options) -> None:
    """Land every weekday of a range, and any other day of it that has replies."""
    answered = read_run_dates(spark, options.data_dir)
    days = (
        options.first + timedelta(n)
        for n in range((options.last - options.first).days + 1)
    )
    dates = [day for day in days if day.weekday() < SATURDAY or day in answered]
    sources = SnapshotSources.from_tables(spark, options.data_dir)
    outcomes = run_backfill(sources, options.output_root, dates)
    build_outcome_report(spark, outcomes).show(len(dates), truncate=False)
    if refused := sum(not outcome.writes for outcome in outcomes):
        raise RunRefused(f"{refused} of {len(dates)} date(s) were refused")


def verify(spark: SparkSession, options: Options) -> None:
    """Fail unless each date has a ready manifest."""
    if options.data_dir:
        manifests = get_latest_manifests(
            read_table(spark, options.data_dir, "audit_manifests")
        )
        verdicts = require_ready(manifests, options.bucket, options.dates)
    else:
        verdicts = Lake(spark, options.bucket).verify(options.dates)
    for ready in verdicts:
        counts = (
            f"{ready.market_prices} prices, {ready.economic_observations} observations"
        )
        print(f"{ready.as_of}: {ready.run_id} is ready ({counts})")


def audit(spark: SparkSession, options: Options) -> None:
    """Fail unless the curated files still hold what was sealed."""
    findings = audit_lake(Lake(spark, options.output_root), options.dates)
    findings.show(findings.count(), truncate=False)
    if damaged := findings.filter(findings["finding"] != INTACT).count():
        raise StorageError(f"{damaged} dataset(s) differ from what was sealed")


def audit_versions(spark: SparkSession, options: Options) -> None:
    """Fail unless every sealed snapshot of the versioned buckets still holds what was sealed."""
    lake = versions.VersionedLake(spark, options.data_dir, options.repairs)
    damaged = materialize(
        versions.audit_versions(lake).filter(col("verdict") != INTACT)
    )
    damaged.drop("sealed_fingerprint", "stored_fingerprint").show(truncate=False)
    if count := damaged.count():
        raise StorageError(f"{count} dataset(s) differ from what was sealed")


def restore(spark: SparkSession, options: Options) -> None:
    """Roll the versioned buckets' damaged snapshots back to their sealed content."""
    lake = versions.VersionedLake(spark, options.data_dir, options.repairs)
    versions.restore_snapshots(lake).show(truncate=False)


def warehouse(spark: SparkSession, options: Options) -> None:
    """Load the versioned buckets' new, complete snapshots into the warehouse tables."""
    lake = versions.VersionedLake(spark, options.data_dir, options.repairs)
    ledger = load_warehouse(lake, options.output_root).ledger.read()
    ledger.groupBy("status").count().orderBy("status").show(truncate=False)


def load_files(spark: SparkSession, options: Options) -> None:
    """Load saved CSV and JSON provider files into the raw and curated layers."""
    dated = [(path, date.fromisoformat(as_of)) for path, as_of in options.series]
    files = read_bar_paths(spark, options.bars), read_document_paths(spark, dated)
    statuses = imports.load_saved_files(*files, options.output_root)
    paths = union_sources(
        *(own.select(own[0].alias("source_id"), "path") for own in files)
    )
    statuses.join(paths, "source_id").show(statuses.count(), truncate=False)
    if failed := statuses.filter(col("status") != imports.LOADED).count():
        raise RunRefused(f"{failed} file(s) were empty or invalid")


def rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild curated datasets from the raw layer."""
    lake = Lake(spark, options.output_root)
    jobs = {"prices": raw.rebuild_prices, "observations": raw.rebuild_observations}
    for name, job in jobs.items():
        for day, write in sorted(job(lake, options.dates).items()):
            print(f"{day}: {write.row_count} {name} {write.status}")


def merge(spark: SparkSession, options: Options) -> None:
    """Merge daily replies and series documents into the long-lived histories."""
    replies, documents = (
        read_table(spark, options.data_dir, name).filter(col("as_of") >= options.since)
        for name in ("daily_bars", "series_documents")
    )
    prices_table = history.price_history_table(
        spark, f"{options.output_root}/history/prices"
    )
    series_table = history.series_history_table(
        spark, f"{options.output_root}/history/series"
    )
    history.load_daily_bars(
        prices_table, normalize_bars(standardize_bars(replies, DAILY))
    )
    history.load_series_documents(series_table, documents)
    for table in (prices_table, series_table):
        print(
            f"{table.path} holds {len(table.commit.labels)} date(s); these can expire:"
        )
        print(*table.expirable(), sep="\n")


def publish(spark: SparkSession, options: Options) -> None:
    """Send each configured symbol's latest five-minute bars to the topic."""
    if options.bar_client:
        scope, _ = _read_scope_file(spark, options)
        replies = fetch_bars(scope, options.bar_client, _today(), FIVE_MINUTES)
    else:
        scope = read_table(spark, options.data_dir, "symbol_scope")
        replies = read_table(spark, options.data_dir, "intraday_bars")
    sent = run_publish(
        replies, scope, options.destination, options.topic, options.bars_per_symbol
    )
    print(f"sent {sent.count()} messages to {options.topic}")


def republish(spark: SparkSession, options: Options) -> None:
    """Send the provider's five-minute bars that the accepted table lacks."""
    provided = get_latest_bars(
        read_price_records(spark, options.data_dir, FIVE_MINUTES)
    )
    missing = find_undelivered_bars(
        StreamOutputs(spark, options.output_root).accepted(), provided
    )
    sent = publish_chosen_bars(missing, options.destination, options.topic)
    print(f"sent {sent.count()} messages to {options.topic}")


def ingest(spark: SparkSession, options: Options) -> None:
    """Consume the topic into the accepted and quarantine tables."""
    late = run_ingest(
        _read_source_messages(spark, options),
        options.output_root,
        options.checkpoint_root,
        options.watermark_delay,
        options.trigger,
        check_stored_ids=options.check_stored_ids,
        run_label=options.run_label,
    )
    print(f"stopped; this run dropped {late} late messages")


def inspect(spark: SparkSession, options: Options) -> None:
    """Count the consumer's tables and list some of their rows."""
    found = inspect_outputs(spark, options.output_root)
    print(f"{found.accepted_rows} accepted")
    found.earliest_bars.show(truncate=False)
    print(f"{found.quarantined_rows} quarantined")
    found.some_rejections.show(truncate=False)


def progress(spark: SparkSession, options: Options) -> None:
    """Account for every message that the consumer has read, per run label and query."""
    runs = StreamOutputs(spark, options.output_root).progress_by_run()
    runs.orderBy("run_label", "query_name").show(runs.count(), truncate=False)


def replay(spark: SparkSession, options: Options) -> None:
    """Recover the quarantined bars that were only misspelled."""
    outcomes = upkeep.replay_quarantine(StreamOutputs(spark, options.output_root))
    outcomes.groupBy("outcome").count().orderBy("outcome").show(truncate=False)


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite the accepted table in few large files, and list those that are no longer read."""
    outputs = StreamOutputs(spark, options.output_root)
    done = upkeep.compact_accepted(outputs, options.target_file_bytes, options.dates)
    print(
        f"rewrote {len(done.rewritten)} of {len(done.files_before)} dates; these can expire:"
    )
    print(
        *outputs.small_files(compacted=True), *outputs.compacted().expirable(), sep="\n"
    )


def watch(spark: SparkSession, options: Options) -> None:
    """Keep a live view of the topic up to date."""
    view, settings = VIEWS[options.view], {}
    if "scope" in signature(view).parameters:
        settings["scope"], _ = _read_scope_file(spark, options)
    if "periods" in signature(view).parameters:
        settings["periods"] = HOURS
    view(_read_source_messages(spark, options), options.output_root, **settings).run(
        options.trigger
    ).show()


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query, and show its result or save it as Parquet."""
    result = options.name(spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _today() -> date:
    return datetime.now(UTC).date()


def _read_scope_file(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, DataFrame]:
    if not options.scope:
        raise RunRefused(
            "this needs --scope, the file that lists the symbols and series"
        )
    return read_scope(spark, options.scope)


def _read_source_messages(spark: SparkSession, options: Options) -> DataFrame:
    settings = dict(setting.split("=", 1) for setting in options.source_option)
    return read_messages(spark, options.source, options.topic, settings)


def _make_import_resolver(prefix: str = "") -> Callable[[str], Callable]:
    def resolve(name: str) -> Callable:
        try:
            return resolve_name(prefix + name)
        except (ImportError, AttributeError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return resolve


def build_parser() -> argparse.ArgumentParser:
    """The command line. Each command is named after the function that carries it out."""
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    client = {"type": _make_import_resolver(), "metavar": "MODULE:FUNCTION"}
    address = {
        "required": True,
        "help": "kafka://host:port, or a folder of message files",
    }

    def command(run: Callable, *shared: argparse.ArgumentParser) -> Callable:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        return own.add_argument

    tables, providers, stream, root = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    tables.add_argument("--data-dir", required=True, help="folder of input tables")
    either = providers.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--data-dir", help="take the providers' replies from these tables"
    )
    either.add_argument(
        "--bar-client", help="fetch bars through this function", **client
    )
    providers.add_argument(
        "--scope", help="YAML file of the symbols and series to fetch"
    )
    stream.add_argument("--source", **address)
    stream.add_argument("--topic", default=DEFAULT_TOPIC)
    stream.add_argument(
        "--source-option", action="append", default=[], metavar="NAME=VALUE"
    )
    stream.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help=f"an interval, or {DRAIN}"
    )
    root.add_argument("--output-root", required=True)

    option = command(snapshot, providers, root)
    option("--series-client", help="fetch series through this function", **client)
    option(
        "--extra-column",
        action="append",
        default=[],
        metavar="NAME=TYPE",
        help="keep it raw",
    )
    option("--as-of", default=_today(), help="default: today in UTC", **day)

    option = command(backfill, tables, root)
    option("--first", required=True, **day)
    option("--last", required=True, **day)

    option = command(verify)
    option(
        "--bucket",
        required=True,
        help="an output root, or with --data-dir a bucket name",
    )
    option("--dates", required=True, nargs="+", **day)
    option("--data-dir", help="judge this folder's table of manifests")

    option = command(audit, root)
    option("--dates", nargs="+", help="default: all", **day)

    repairs = {"help": "folder of the versions that restores add"}
    command(audit_versions, tables)("--repairs", **repairs)
    command(restore, tables)("--repairs", required=True, **repairs)
    command(warehouse, tables, root)("--repairs", **repairs)

    option = command(load_files, root)
    option(
        "--bars",
        action="append",
        default=[],
        nargs=3,
        metavar=("PATH", "SYMBOL", "INTERVAL"),
    )
    option("--series", action="append", default=[], nargs=2, metavar=("PATH", "AS_OF"))

    option = command(rebuild, root)
    option("--dates", required=True, nargs="+", **day)

    option = command(merge, tables, root)
    option(
        "--since", default=date.min, help="the first date to merge; default: all", **day
    )

    option = command(publish, providers)
    option("--destination", **address)
    option("--topic", default=DEFAULT_TOPIC)
    option("--bars-per-symbol", type=int, default=DEFAULT_BARS_PER_SYMBOL)

    option = command(republish, tables, root)
    option("--destination", **address)
    option("--topic", default=DEFAULT_TOPIC)

    option = command(ingest, stream, root)
    option("--checkpoint-root", help="default: <output root>/checkpoints")
    option("--watermark-delay", default=DEFAULT_WATERMARK_DELAY)
    option(
        "--run-label", default=str(_today()), help="groups the progress report's counts"
    )
    option(
        "--check-stored-ids",
        action="store_true",
        help="also refuse ids that are reused later",
    )

    command(inspect, root)
    command(progress, root)
    command(replay, root)

    option = command(compact, root)
    option("--target-file-bytes", type=int, default=upkeep.TARGET_FILE_BYTES)
    option("--dates", nargs="+", help="default: all", **day)

    option = command(watch, stream, root)
    option("view", choices=VIEWS)
    option("--scope", help="YAML file with the symbols' sectors, for sector-turnover")

    option = command(query, tables)
    option(
        "name",
        type=_make_import_resolver("quotelake.plans."),
        help="such as market.top_movers",
    )
    option("--output", help="a new folder for the result")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except QuotelakeError as failure:
        print(f"quotelake: {failure}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return INTERRUPTED
    return 0
