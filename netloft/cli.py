"""Run the library's jobs from the command line: ``python -m netloft <job> --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import time
import tomllib
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from netloft import queries
from netloft.functions.periods import Frequency, Span, parse_datetime
from netloft.operators.crawl import RETRY_LIMIT, Selection
from netloft.operators.documents import DocumentMapping
from netloft.operators.graphs import list_triangles
from netloft.operators.ordering import take_ordered
from netloft.operators.search import boolean_search
from netloft.operators.tokens import Lexicon
from netloft.plans import crawl
from netloft.plans.export import export_report
from netloft.plans.lookups import stored_dictionaries, stored_ip_tables
from netloft.plans.report_config import ConfiguredJob, load_report_job
from netloft.plans.reports import ReportJob
from netloft.plans.search_index import SearchIndex
from netloft.session import build_session
from netloft.sources.avro import resolve_format_name
from netloft.sources.database import Database
from netloft.sources.fetch_lists import ALL_SEGMENTS
from netloft.sources.segments import Segments
from netloft.sources.snapshots import SnapshotTable
from netloft.sources.tables import SCHEMAS
from netloft.sources.text import compact_lines, read_numbered_lines, write_json_lines
from netloft.streaming.ingest import FORMATS, EventStore
from netloft.streaming.ledgers import HourLedger
from netloft.streaming.replay import run_until_caught_up


def _load_configured_job(spark: SparkSession, args: Namespace) -> ConfiguredJob:
    logs, job = load_report_job(spark, args.config, dict(args.set))
    calendar = replace(job.calendar, anchor=args.anchor or job.calendar.anchor)
    return ConfiguredJob(logs, replace(job, calendar=calendar))


def _resolve_time_range(job: ReportJob, args: Namespace) -> Span:
    """From start to end; a start alone means its one period, and neither means all."""
    span = Span.of(args.start, args.end, job.calendar.zone)
    return (
        job.calendar.period_at(span.start, args.frequency)
        if args.start and not args.end
        else span
    )


def _read_word_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each text file in a folder as the list named like the file, without its extension."""
    lines = read_numbered_lines(spark, folder)
    return lines.select(
        "line_no", substring_index("file_name", ".", 1).alias("list_name"), "line"
    )


def _load_lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    return Lexicon.from_word_lists(
        _read_word_lists(spark, args.word_lists), ["main", "added"], ["disabled"]
    )


def _read(
    spark: SparkSession,
    paths: str | list[str],
    args: Namespace,
    schema: str | None = None,
) -> DataFrame:
    return spark.read.load(paths, resolve_format_name(args.format), schema)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["http_responses"]).parquet(args.responses)


def _report(spark: SparkSession, args: Namespace) -> dict:
    """Publish the reports of a configuration file."""
    logs, job = _load_configured_job(spark, args)
    job = job.only(args.reports) if args.reports else job
    return job.run(
        logs.read(spark),
        args.frequency,
        _resolve_time_range(job, args),
        args.force,
        args.children,
    )


def _export(spark: SparkSession, args: Namespace) -> dict:
    """Load a published report into a database table."""
    job = _load_configured_job(spark, args).job
    connection = tomllib.loads(Path(args.database).read_text(encoding="utf-8"))
    database = Database(spark, connection.pop("url"), connection)
    options = {"force": args.force, "table": args.table, "children": args.children}
    counts = export_report(
        job,
        args.report,
        args.frequency,
        database,
        _resolve_time_range(job, args),
        **options,
    )
    return {table: asdict(count) for table, count in counts.items()}


def _inject(spark: SparkSession, args: Namespace) -> None:
    """Merge files of start URLs into a crawl table."""
    crawl.inject(
        SnapshotTable(spark, args.table),
        read_numbered_lines(spark, *args.urls),
        args.now,
        args.force,
    )


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Select the URLs to fetch next into new segments."""
    selection = Selection(
        args.now,
        args.segment_size,
        args.lists,
        args.max_segments,
        args.types,
        args.due_only,
    )
    crawl.generate(
        SnapshotTable(spark, args.table),
        Segments(spark, args.segments),
        selection,
        args.force,
    )


def _fetch(spark: SparkSession, args: Namespace) -> list[str]:
    """Fetch the segments that are waiting, from captured responses."""
    numbers = (
        range(min(args.numbers), max(args.numbers) + 1)
        if args.numbers
        else ALL_SEGMENTS
    )
    return crawl.fetch_segments(
        Segments(spark, args.segments),
        _read_responses(spark, args),
        args.now,
        args.parse,
        numbers,
    )


def _parse(spark: SparkSession, args: Namespace) -> list[str]:
    """Parse the segments whose content is waiting."""
    return crawl.parse_segments(Segments(spark, args.segments))


def _update(spark: SparkSession, args: Namespace) -> list[str]:
    """Merge the outcomes and links of segments into a crawl table."""
    table = SnapshotTable(spark, args.table)
    segments = Segments(spark, args.segments)
    options = {
        "add_new": not args.no_additions,
        "retry_limit": args.retry_limit,
        "force": args.force,
    }
    return crawl.update_from_segments(table, segments, args.now, args.only, **options)


def _crawl(spark: SparkSession, args: Namespace) -> dict:
    """Crawl from files of start URLs until nothing is left, or go on with a stopped crawl."""
    table = SnapshotTable(spark, f"{args.folder}/table")
    segments = Segments(spark, f"{args.folder}/segments")
    inputs = read_numbered_lines(spark, *args.urls), _read_responses(spark, args)
    return {
        "rounds": crawl.crawl_until_complete(
            table, segments, *inputs, args.now, args.stop_after, args.force
        )
    }


def _index(spark: SparkSession, args: Namespace) -> dict:
    """Add records to a search index, creating it if need be."""
    mapping = DocumentMapping(
        **tomllib.loads(Path(args.mapping).read_text(encoding="utf-8"))
    )
    records = _read(spark, args.inputs, args)
    return asdict(
        SearchIndex(spark, args.index, mapping, args.shards).add(
            records, _load_lexicon(spark, args)
        )
    )


def _search(spark: SparkSession, args: Namespace) -> None:
    """Answer a table of boolean searches from a stored index."""
    index = SearchIndex(spark, args.index)
    clauses = _read(spark, args.clauses, args, SCHEMAS["search_clauses"])
    boolean_search(
        clauses, index.postings(), index.terms(), _load_lexicon(spark, args)
    ).write.parquet(args.output)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Land the event files that arrive in a folder by source, hour and host, and keep the ledger of hours."""
    events = spark.readStream.schema(SCHEMAS["log_events"]).parquet(args.inbox)
    jobs = [
        EventStore(args.output, format=args.format, codec=args.codec),
        HourLedger(spark, f"{args.output}/hours"),
    ]
    if args.every is None:
        run_until_caught_up(events, *(job.start for job in jobs))
        return
    for job in jobs:
        job.start(events, processingTime=args.every)
    spark.streams.awaitAnyTermination()


def _ip_tables(spark: SparkSession, args: Namespace) -> dict:
    """Build the range and area tables from an IP range file."""
    tables = stored_ip_tables(read_numbered_lines(spark, args.source), args.output)
    return {name: rows.count() for name, rows in tables._asdict().items()}


def _dictionaries(spark: SparkSession, args: Namespace) -> None:
    """Build a value-to-code dictionary from each text file in a folder."""
    stored_dictionaries(_read_word_lists(spark, args.source), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a tree of small text files as few files."""
    compact_lines(spark, args.source, args.output)


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Cut the first records of a dataset into a small one of the same format."""
    take_ordered(_read(spark, args.source, args), args.order, args.rows).write.save(
        args.output, resolve_format_name(args.format)
    )


def _to_json(spark: SparkSession, args: Namespace) -> None:
    """Export a dataset as JSON lines."""
    write_json_lines(_read(spark, args.source, args), args.output, args.keep_nulls)


def _triangles(spark: SparkSession, args: Namespace) -> None:
    """List the triangles of a table of undirected edges."""
    list_triangles(_read(spark, args.source, args), *args.ends).write.parquet(
        args.output
    )


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found = {}
    for _, area, _ in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{area}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "sf_dir"]:
                found[f"{area}.{name}"] = function
    return found


def _queries(spark: SparkSession, args: Namespace) -> dict:
    """List the ready-made queries and what each does."""
    return {name: query.__doc__ for name, query in _discover_queries().items()}


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, such as reports.daily_rollup, over a folder of the standard tables."""
    query = _discover_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"there is no query named {args.name}; the command 'queries' lists them"
        )
    result = query(spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _epoch_millis(text: str) -> int:
    return int(text) if text.isdigit() else int(parse_datetime(text).timestamp() * 1000)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="netloft", description="Log reporting, crawling and search jobs on Spark."
    )
    parser.add_argument(
        "--master", help="where to run; by default as Spark is configured"
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(
        run: Callable, *paths: str, shared: Sequence[argparse.ArgumentParser] = ()
    ) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        command = jobs.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path)
        return command.add_argument

    periods = argparse.ArgumentParser(add_help=False)
    option = periods.add_argument
    option(
        "--frequency", type=Frequency, choices=list(Frequency), default=Frequency.DAILY
    )
    option("--start", help="an ISO date or time; alone, it means its one period")
    option("--end", help="an ISO date or time, exclusive")
    option(
        "--anchor",
        type=date.fromisoformat,
        help="a date on which a long period starts; by default the file's",
    )
    option("--force", action="store_true", help="redo periods that are finished")
    option(
        "--children",
        action="store_true",
        help="also do the days and hours within the periods",
    )
    option(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        type=lambda text: text.split("=", 1),
    )

    clock = argparse.ArgumentParser(add_help=False)
    clock.add_argument(
        "--now",
        type=_epoch_millis,
        default=int(time.time() * 1000),
        help="ISO time or milliseconds",
    )
    locking = argparse.ArgumentParser(add_help=False)
    locking.add_argument(
        "--force",
        action="store_true",
        help="go on in spite of the lock of a run that has died",
    )

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument(
        "--format", default="parquet", help="of the input: parquet, avro, orc or json"
    )

    option = job(_report, "config", shared=[periods])
    option("--reports", nargs="+", help="by default all in the file")

    option = job(_export, "config", "report", shared=[periods])
    option(
        "--database",
        required=True,
        help="a TOML file with the JDBC url and any connection properties",
    )
    option("--table", help="by default the report's name followed by the frequency")

    option = job(_inject, "table", shared=[clock, locking])
    option("urls", nargs="+")

    option = job(_generate, "table", "segments", shared=[clock, locking])
    option("--lists", type=int, default=Selection.lists, help="fetch lists per segment")
    option("--segment-size", type=int, default=Selection.segment_size)
    option("--max-segments", type=int)
    option(
        "--types",
        nargs="+",
        help="select only URLs whose attribute type is one of these",
    )
    option("--due-only", action="store_true")

    option = job(_fetch, "segments", "responses", shared=[clock])
    option(
        "--parse",
        action="store_true",
        help="parse at once and follow frames in the same run",
    )
    option(
        "--numbers",
        nargs="+",
        type=int,
        metavar="N",
        help="only this segment, or those from a first to a last",
    )

    job(_parse, "segments")

    option = job(_update, "table", "segments", shared=[clock, locking])
    option(
        "--only",
        nargs="+",
        metavar="SEGMENT",
        help="by default all fetched segments not merged yet",
    )
    option("--no-additions", action="store_true", help="add no new URLs")
    option("--retry-limit", type=int, default=RETRY_LIMIT)

    option = job(_crawl, "folder", "responses", shared=[clock, locking])
    option("urls", nargs="+")
    option("--stop-after", type=int, metavar="ROUND")

    option = job(_index, "index", shared=[files])
    option("inputs", nargs="+")
    option(
        "--mapping",
        required=True,
        help="a TOML file with key, revision, [texts] and [exact]",
    )
    option(
        "--word-lists",
        required=True,
        help="a folder of main, added, disabled, units and stopwords files",
    )
    option("--shards", type=int, default=8)

    option = job(_search, "index", "clauses", "output", shared=[files])
    option("--word-lists", required=True)

    option = job(_ingest, "inbox", "output")
    option("--format", choices=list(FORMATS), default="parquet")
    option("--codec", help="by default the usual one of the format")
    option(
        "--every",
        metavar="INTERVAL",
        help="such as '30 seconds'; without it, stop when the inbox is drained",
    )

    for run in (_ip_tables, _dictionaries, _compact):
        job(run, "source", "output")

    option = job(_sample, "source", "output", shared=[files])
    option("--order", nargs="+", required=True, metavar="COLUMN")
    option("--rows", type=int, default=10)

    option = job(_to_json, "source", "output", shared=[files])
    option("--keep-nulls", action="store_true")

    option = job(_triangles, "source", "output", shared=[files])
    option("--ends", nargs=2, default=["src", "url"], metavar="COLUMN")

    job(_queries)
    option = job(_query, "name", "tables")
    option("--output", help="a new Parquet folder; by default the first rows are shown")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and print what it reports, if anything, as JSON."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("netloft").setLevel(logging.INFO)
    outcome = args.run(build_session(master=args.master), args)
    if outcome is not None:
        print(json.dumps(outcome, indent=2))
