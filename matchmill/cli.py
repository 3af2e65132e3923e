"""The command line: one subcommand for each job that a scheduler would call."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchmill.functions.blob_names import RANKED
from matchmill.functions.clock import timestamp_literal
from matchmill.plans.ingest.backfill import backfill
from matchmill.plans.ingest.daily import OK, ingest
from matchmill.plans.ingest.quarantine import QUARANTINE
from matchmill.plans.ingest.retention import MAX_AGE, expire_blobs
from matchmill.plans.ingest.upkeep import register_raw_views
from matchmill.plans.marts.build import MARTS, build_marts
from matchmill.plans.marts.matches import MERGED_VERSIONS
from matchmill.plans.marts.players import latest_snapshot
from matchmill.plans.marts.upsert import merge_into_matches
from matchmill.reports import REPORTS, REPORTS_BY_SUBJECT, Report
from matchmill.session import build_session
from matchmill.sources import tables
from matchmill.sources.compaction import TARGET_FILE_BYTES, compact
from matchmill.sources.files import Bucket
from matchmill.sources.layout import Table
from matchmill.sources.service import GameService
from matchmill.sources.warehouse import Warehouse
from matchmill.streaming import champions, documents, ladder, marts, sessions
from matchmill.streaming.gathering import ingest_new_files
from matchmill.streaming.runner import read_parquet_stream, read_table_stream

API_KEY_VARIABLE = "MATCHMILL_API_KEY"

# Each streaming job with the tables whose new rows it follows.
_STREAMS = {
    "match-ingest": (documents.follow_match_blobs, tables.MATCH_BLOBS),
    "fetch-tracking": (
        documents.follow_fetches,
        tables.HISTORY_BLOBS,
        tables.MATCH_BLOBS,
    ),
    "matches": (marts.follow_matches, tables.RAW_MATCHES),
    "game-statistics": (marts.follow_game_statistics, tables.RAW_MATCHES),
    "champion-windows": (champions.follow_champion_windows, tables.RAW_MATCHES),
    "sessions": (sessions.follow_sessions, tables.RAW_MATCHES),
    "standings": (ladder.follow_ladders, tables.RAW_PLAYERS),
}
# The tables that can grow large, and so may need compacting and clearing out.
_TABLES = {
    table.name: table
    for table in (
        *tables.SOURCE_TABLES,
        *MARTS,
        MERGED_VERSIONS,
        QUARANTINE,
        documents.FETCH_TRACKING,
        marts.LIVE_MATCHES,
        marts.COUNTED_VERSIONS,
        champions.SEEN_PICKS,
        champions.LATE_GAMES,
        sessions.SESSIONS,
        sessions.SEEN_GAMES,
        ladder.STANDINGS,
        ladder.SEEN_SNAPSHOTS,
    )
}


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=False)


def _import(args: argparse.Namespace) -> None:
    """Fill a warehouse's lake and raw tables from a folder of Parquet exports."""
    wanted = (
        [_TABLES[name] for name in args.tables] if args.tables else tables.SOURCE_TABLES
    )
    tables.import_tables(_warehouse(args), args.exports, *wanted)


def _gather(args: argparse.Namespace) -> None:
    """Take a bucket's new JSON files into the lake."""
    ingest_new_files(_warehouse(args), Bucket(args.bucket, args.escaped))


def _publish(args: argparse.Namespace) -> None:
    """Show the raw tables by name in Spark's catalog, and keep them current there from now on."""
    register_raw_views(_warehouse(args), args.database)


def _service(args: argparse.Namespace) -> GameService | None:
    if not args.service:
        return None
    if API_KEY_VARIABLE not in os.environ:
        raise SystemExit(f"Set {API_KEY_VARIABLE} to the key for the game's service.")
    platform_url, regional_url, key_header = args.service
    headers = {key_header: os.environ[API_KEY_VARIABLE]}
    return GameService(
        platform_url,
        regional_url,
        headers,
        args.calls_per_second,
        page_size=args.page_size,
    )


def _ingest(args: argparse.Namespace) -> None:
    """Load one ladder and its players' matches into the raw tables."""
    options = {
        "run_time": args.at,
        "match_type": args.match_type,
        "service": _service(args),
    }
    log = ingest(
        _warehouse(args), args.league, args.queue, args.start, args.end, **options
    )
    _show(log)
    if log.first().status != OK:
        raise SystemExit("The run found no players and loaded nothing.")


def _backfill(args: argparse.Namespace) -> None:
    """Load the matches that are in the lake but not in the raw table."""
    warehouse = _warehouse(args)
    print(
        f"Appended {backfill(warehouse, warehouse.read(tables.MATCH_BLOBS)).count()} rows."
    )


def _build(args: argparse.Namespace) -> None:
    """Rebuild the three marts from the raw tables."""
    warehouse = _warehouse(args)
    snapshot = latest_snapshot(warehouse.spark, warehouse.root)
    _show(
        build_marts(
            warehouse, warehouse.read(tables.RAW_MATCHES), snapshot, args.database
        )
    )


def _merge(args: argparse.Namespace) -> None:
    """Merge recently loaded raw rows into the matches mart instead of rebuilding it."""
    warehouse = _warehouse(args)
    new_copies = warehouse.read(tables.RAW_MATCHES).filter(
        col("retrieve_time") >= timestamp_literal(args.since)
    )
    _show(merge_into_matches(warehouse, new_copies).groupBy("action").count())


def _expire(args: argparse.Namespace) -> None:
    """Take old blobs out of the lake."""
    report = expire_blobs(
        _warehouse(args), args.at or datetime.now(UTC), timedelta(days=args.days)
    )
    _show(report.groupBy("source").sum())


def _compact(args: argparse.Namespace) -> None:
    """Merge the small files of a table, or of some of its partitions."""
    compact(_warehouse(args), _TABLES[args.table], args.partitions, args.file_bytes)


def _unlisted(args: argparse.Namespace) -> None:
    """Name a table's folders that no longer count and may be deleted."""
    for folder in _warehouse(args).unlisted_folders(_TABLES[args.table]):
        print(folder)


def _follow(args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that have landed since it last ran."""
    follow, *followed = _STREAMS[args.job]
    # A table shows rows again when they are rewritten. All jobs but this one ignore repeats.
    if follow is documents.follow_match_blobs and not args.inbox:
        raise SystemExit(
            f"{args.job} needs --inbox. To load the lake's own documents, use backfill."
        )
    warehouse = _warehouse(args)

    def stream(table: Table) -> DataFrame:
        if args.inbox:
            return read_parquet_stream(
                warehouse.spark,
                f"{args.inbox}/{tables.get_export_name(table)}",
                table.schema,
            )
        return read_table_stream(warehouse, table)

    follow(warehouse, *map(stream, followed))


def _get_time_parameters(report: Report) -> dict[str, date]:
    """A report's parameters that are dates or times, with their defaults."""
    parameters = inspect.signature(report).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if isinstance(parameter.default, date)
    }


def _report(args: argparse.Namespace) -> None:
    """Run a report on a warehouse or a folder of exports, which it leaves unchanged."""
    report, given = REPORTS[args.name], dict(args.set)
    defaults = _get_time_parameters(report)
    if unknown := given.keys() - defaults.keys():
        raise SystemExit(
            f"{args.name} has no time called {', '.join(sorted(unknown))}."
        )
    times = {name: defaults[name].fromisoformat(text) for name, text in given.items()}
    rows = report(build_session(), args.data, **times)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def _list(args: argparse.Namespace) -> None:
    """List the reports."""
    for subject, reports in REPORTS_BY_SUBJECT.items():
        print(subject)
        for report in reports:
            print(f"  {report.__name__:<28}{report.__doc__}")
            for name, default in _get_time_parameters(report).items():
                print(f"{'':<30}--set {name} {default.isoformat()}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchmill", epilog="Times are ISO 8601, and UTC unless they name a zone."
    )
    commands = parser.add_subparsers(required=True)
    time = {"type": datetime.fromisoformat, "metavar": "TIME"}

    def command(
        run: Callable[[argparse.Namespace], None], on_warehouse: bool = True
    ) -> Callable[..., object]:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        if on_warehouse:
            subparser.add_argument("warehouse", help="the warehouse's root folder")
        return subparser.add_argument

    add = command(_import)
    add(
        "exports",
        help="a folder with raw_matches.parquet, match_blobs.parquet and so on",
    )
    add(
        "--tables",
        nargs="+",
        choices=[table.name for table in tables.SOURCE_TABLES],
        help="default: all",
    )

    add = command(_gather)
    add("bucket", help="a folder with players/, match-history/ and matches/")
    add(
        "--escaped",
        action="store_true",
        help="the names of its files are percent-encoded",
    )

    add = command(_publish)
    add("--database", default="raw", help="default: raw")

    add = command(_ingest)
    add("league")
    add("queue")
    add(
        "--start",
        **time,
        help="the start of the match window; default: 24 hours before the run",
    )
    add(
        "--end",
        **time,
        help="the end of the match window; default: the time of the run",
    )
    add(
        "--at",
        **time,
        help="the time of the run; give the same one again to finish a stopped run",
    )
    add(
        "--service",
        nargs=3,
        metavar=("PLATFORM_URL", "REGIONAL_URL", "KEY_HEADER"),
        help="fetch what the lake lacks",
    )
    add(
        "--calls-per-second",
        type=float,
        default=GameService.calls_per_second,
        help="the API key's quota",
    )
    add(
        "--match-type",
        default=RANKED,
        help=f"the kind of matches to load; default: {RANKED}",
    )
    add(
        "--page-size",
        type=int,
        default=GameService.page_size,
        help="the match ids to ask for at a time",
    )

    command(_backfill)

    add = command(_build)
    add(
        "--database",
        help="also publish the marts as views in this database of Spark's catalog",
    )

    add = command(_merge)
    add("--since", **time, required=True, help="the load time from which rows are new")

    add = command(_expire)
    add("--at", **time, help="the time of the run; default: now")
    add(
        "--days", type=int, default=MAX_AGE.days, help="the age at which a blob expires"
    )

    add = command(_compact)
    add("table", choices=_TABLES)
    add(
        "--partitions",
        nargs="+",
        metavar="LABEL",
        help="such as 2024-03-01T07; default: all",
    )
    add(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of file to aim for; default: 128 MiB",
    )

    add = command(_unlisted)
    add("table", choices=_TABLES)

    add = command(_follow)
    add("job", choices=_STREAMS)
    add(
        "--inbox",
        help="a folder with a subfolder per table, such as raw_matches/; default: the warehouse's tables",
    )

    add = command(_report, on_warehouse=False)
    add("name", choices=REPORTS, metavar="name", help="see the list command")
    add("data", help="a warehouse or a folder of exports")
    add(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TIME"),
        help="change one of its dates",
    )
    add(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )

    command(_list, on_warehouse=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matchmill").setLevel(logging.INFO)
    args.run(args)
