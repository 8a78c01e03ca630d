"""Run the feeds, live tables, backfills and reports of an urban-mobility dashboard."""

import argparse
import inspect
import logging
import signal
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from streetpulse import plans, streaming
from streetpulse.feeds import DOCKS, FEEDS, INTENSITY, STATIONS, TRAFFIC, Feed
from streetpulse.plans.upkeep.backfill import DocumentHistory
from streetpulse.session import create_session
from streetpulse.sinks.console import ConsoleTap
from streetpulse.sinks.indexes import copy_index, search_index_sink
from streetpulse.sinks.transports import HttpTransport
from streetpulse.sources.subscriptions import Subscription, union_streams
from streetpulse.sources.tables import AREA_SCHEMA, SNAPSHOT_SCHEMA
from streetpulse.streaming.alerts import CongestionAlerts
from streetpulse.streaming.area_congestion import AreaCongestion
from streetpulse.streaming.coincidences import EmptyStationCongestionJoin
from streetpulse.streaming.deduplication import ReportDeduplicator
from streetpulse.streaming.feed_jobs import FeedJob
from streetpulse.streaming.ingestion import LiveMap, SnapshotSplitter
from streetpulse.streaming.job import StreamJob, run_concurrently
from streetpulse.streaming.sessions import EmptyStationSessions
from streetpulse.streaming.station_board import LiveGrid, StationBoard
from streetpulse.streaming.throughput import FeedThroughput
from streetpulse.streaming.windows import CounterWindows, SlidingAvailability

_JOBS = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}
_FEEDS = {feed.name: feed for feed in (*FEEDS, DOCKS)}
_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)

# Input feeds for each live-table job.
_LIVE_INPUTS = {
    StationBoard: [STATIONS],
    LiveGrid: [STATIONS],
    SlidingAvailability: [STATIONS],
    EmptyStationSessions: [STATIONS],
    ReportDeduplicator: [TRAFFIC],
    CongestionAlerts: [TRAFFIC],
    AreaCongestion: [TRAFFIC],
    CounterWindows: [INTENSITY],
    EmptyStationCongestionJoin: [STATIONS, TRAFFIC],
    FeedThroughput: FEEDS,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Streaming commands run until interrupted unless ``--drain`` is set."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if AreaCongestion.name in getattr(options, "tables", ()) and not options.areas:
        parser.error(f"{AreaCongestion.name} needs --areas")
    if options.command is None:
        for name, job in sorted(_JOBS.items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0].replace('``', '')}")
    else:
        logging.basicConfig()
        options.command(spark or create_session(), options)


def _run_batch_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _JOBS[options.job]
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, options.data, options.output).show()
    elif options.output:
        job(spark, options.data).write.parquet(options.output)
    else:
        job(spark, options.data).show()


def _run_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    feed = _FEEDS[options.feed]
    job = _build_feed_job(
        spark, replace(feed, index=options.index or feed.index), options
    )
    _run_streams({job: _build_subscription(options, job.feed).messages(spark)}, options)


def _run_feeds(spark: SparkSession, options: argparse.Namespace) -> None:
    index_overrides = dict(options.index)
    feeds = [
        replace(feed, index=index_overrides.get(feed.name, feed.index))
        for feed in FEEDS
    ]
    jobs = [_build_feed_job(spark, feed, options) for feed in feeds]
    _run_streams(
        {job: _build_subscription(options, job.feed).messages(spark) for job in jobs},
        options,
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    job = (LiveMap if options.live_map else SnapshotSplitter)(spark, options.output)
    landing = Subscription(options.landing, options.format, dict(options.option))
    _run_streams({job: landing.files(spark, SNAPSHOT_SCHEMA)}, options)


def _run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    streams = {}
    for job_cls, feeds in _LIVE_INPUTS.items():
        if job_cls.name not in options.tables:
            continue
        if job_cls is AreaCongestion:
            job = job_cls(
                spark,
                spark.read.schema(AREA_SCHEMA).parquet(options.areas),
                options.output,
            )
        else:
            job = job_cls(spark, options.output)
        inputs = {
            feed: _build_subscription(options, feed).messages(spark) for feed in feeds
        }
        streams[job] = union_streams(inputs)
    _run_streams(streams, options)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    history = DocumentHistory(spark, _FEEDS[options.feed], options.output)
    history.backfill(options.archive, options.first_day, options.last_day)


def _run_copy_index(spark: SparkSession, options: argparse.Namespace) -> None:
    copy_index(
        spark, options.output, _FEEDS[options.feed], options.source, options.target
    )


def _build_feed_job(
    spark: SparkSession, feed: Feed, options: argparse.Namespace
) -> FeedJob:
    taps = [ConsoleTap(shown=options.show)] if options.show else []
    if options.search_url:
        transport = HttpTransport(
            options.search_url, ids_from_content=options.ids_from_content
        )
        taps.append(search_index_sink(spark, options.output, feed, transport))
    return FeedJob(spark, feed, options.output, taps)


def _build_subscription(options: argparse.Namespace, feed: Feed) -> Subscription:
    location = options.subscription.replace("{feed}", feed.name)
    source_options = dict(options.option)
    columns = dict(options.column)
    return Subscription(
        location, options.format, source_options, columns, options.schema
    )


def _run_streams(
    streams: dict[StreamJob, DataFrame], options: argparse.Namespace
) -> None:
    """Run the streaming jobs, shutting down gracefully on SIGINT or SIGTERM."""
    stop = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop.set()) for signum in _STOP_SIGNALS
    }
    try:
        run_concurrently(
            streams, interval=options.interval, until_drained=options.drain, stop=stop
        )
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_feed_index(text: str) -> tuple[str, str]:
    feed, index = _parse_key_value(text)
    if feed not in _FEEDS:
        raise argparse.ArgumentTypeError(f"there is no feed {feed}")
    return feed, index


def _validate_location_template(location: str) -> str:
    if "{feed}" not in location:
        raise argparse.ArgumentTypeError(
            "it must hold {feed}, which stands for each feed's name"
        )
    return location


def _build_parser() -> argparse.ArgumentParser:
    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--output", required=True, help="the folder for tables and checkpoints"
    )
    stream_args.add_argument(
        "--format", default="parquet", help="any installed streaming source"
    )
    stream_args.add_argument(
        "--option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="an option of the Spark source; may be repeated",
    )
    stream_args.add_argument(
        "--interval", default="30 seconds", help="the time between batches"
    )
    stream_args.add_argument(
        "--drain", action="store_true", help="stop when the input is used up"
    )

    schema_args = argparse.ArgumentParser(add_help=False)
    schema_args.add_argument(
        "--column",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=SQL",
        help="how a message column follows from the source's own; may be repeated",
    )
    schema_args.add_argument(
        "--schema", help="the columns of files that have a layout of their own"
    )

    tap_args = argparse.ArgumentParser(add_help=False)
    tap_args.add_argument(
        "--show", type=int, default=5, help="documents to print from each batch"
    )
    tap_args.add_argument(
        "--search-url", help="also send the documents to this search cluster"
    )
    tap_args.add_argument(
        "--ids-from-content", action="store_true", help="store each there only once"
    )

    per_feed_args = argparse.ArgumentParser(add_help=False)
    per_feed_args.add_argument(
        "--subscription",
        required=True,
        type=_validate_location_template,
        help="a folder or topic, such as in/{feed}",
    )

    parser = argparse.ArgumentParser(prog="streetpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler, summary, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", None, "list the jobs that 'run' knows")

    run = add_command(
        "run", _run_batch_job, "run one job over the tables of a data folder"
    )
    run.add_argument("job", choices=sorted(_JOBS), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument("--output", help="where to store the result")

    feed = add_command(
        "feed", _run_feed, "index one feed", stream_args, schema_args, tap_args
    )
    feed.add_argument("feed", choices=_FEEDS)
    feed.add_argument(
        "--subscription", required=True, help="the folder or topic to read"
    )
    feed.add_argument(
        "--index", help="the index to append to, instead of the feed's usual one"
    )

    feeds = add_command(
        "feeds",
        _run_feeds,
        "index all five feeds",
        stream_args,
        schema_args,
        tap_args,
        per_feed_args,
    )
    feeds.add_argument(
        "--index",
        action="append",
        default=[],
        type=_parse_feed_index,
        metavar="FEED=INDEX",
        help="the index that a feed appends to, instead of its usual one; may be repeated",
    )

    copy = add_command(
        "copy-index", _run_copy_index, "carry a feed's documents over to another index"
    )
    copy.add_argument("feed", choices=_FEEDS)
    copy.add_argument("source")
    copy.add_argument("target")
    copy.add_argument(
        "--output", required=True, help="the folder that holds the indexes"
    )

    ingest = add_command(
        "ingest", _run_ingest, "split landed responses into messages", stream_args
    )
    ingest.add_argument(
        "--landing", required=True, help="the folder where responses land"
    )
    ingest.add_argument(
        "--live-map", action="store_true", help="go on to the indexes and the map"
    )

    live = add_command(
        "live",
        _run_live,
        "keep live tables up to date",
        stream_args,
        schema_args,
        per_feed_args,
    )
    tables = sorted(job_cls.name for job_cls in _LIVE_INPUTS)
    live.add_argument(
        "tables", nargs="+", choices=tables, metavar="TABLE", help=", ".join(tables)
    )
    live.add_argument("--areas", help="the table of areas drawn on the map")

    backfill = add_command(
        "backfill", _run_backfill, "rebuild days of a feed's history from its archive"
    )
    backfill.add_argument("feed", choices=[feed.name for feed in FEEDS])
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    backfill.add_argument(
        "--archive", required=True, help="the folder of archived messages"
    )
    backfill.add_argument("--output", required=True, help="the folder for the history")
    return parser
