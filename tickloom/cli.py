"""Command-line interface, with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.jobs.archive import QuoteArchive
from tickloom.jobs.backfill import BarBackfill
from tickloom.jobs.capture_replay import CaptureReplay
from tickloom.jobs.incremental import BarStore, CurveStore
from tickloom.jobs.log_replay import LogReplay
from tickloom.jobs.restatement import BarRestatement
from tickloom.jobs.retention import TickStore
from tickloom.market import STANDARD_DIALECT, Dialect
from tickloom.operators.quotes import valid_quotes
from tickloom.operators.staleness import drop_stale
from tickloom.plans import (
    dealing,
    intake,
    learning,
    publishing,
    quality,
    series,
    stored,
    streams,
)
from tickloom.session import get_session
from tickloom.sources.sockets import read_socket, wall_clock
from tickloom.sources.tables import read_lines
from tickloom.streaming.live import start_live_service
from tickloom.streaming.service import ServiceOptions, finish, start_service
from tickloom.streaming.timeliness import measure_replay_latency

Query = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    intake,
    publishing,
    streams,
    stored,
    quality,
    series,
    dealing,
    learning,
)
# Socket addresses of the two quote feeds, used when none are specified.
_DEFAULT_FEED_ADDRESSES = [("localhost", 9007), ("localhost", 9008)]


def get_named_queries() -> dict[str, Query]:
    """Return the predefined queries in `tickloom.plans`, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(
        args.separator,
        lenient_time=args.lenient_time,
        quote_per_line=args.no_merge,
        zone=args.zone,
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    options = ServiceOptions(
        args.every, _build_dialect(args), max_lag_seconds=args.max_lag
    )
    if args.finish:
        finish(spark, args.inboxes, args.output, options)
    else:
        start_service(spark, args.inboxes, args.output, options).awaitTermination()


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    feeds = [
        read_socket(spark, f"{host}:{port}", host, port) for host, port in args.feeds
    ]
    options = ServiceOptions("1 second", _build_dialect(args))
    start_live_service(feeds, wall_clock(spark), args.output, options)
    spark.streams.awaitAnyTermination()


def _replay_capture(spark: SparkSession, args: argparse.Namespace) -> None:
    CaptureReplay(spark, args.output, _build_dialect(args)).run(args.main, args.standby)


def _replay_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    LogReplay(spark, args.output, _build_dialect(args)).run(args.log_folder)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    QuoteArchive(spark, args.output, _build_dialect(args)).run(args.lines)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    job = BarBackfill(spark, args.output, _build_dialect(args))
    main_lines = read_lines(spark, args.main)
    job.build(main_lines)
    job.backfill(main_lines, read_lines(spark, args.standby))


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    job = BarRestatement(spark, args.output)
    job.build(
        drop_stale(valid_quotes(spark.read.schema(schemas.TICKS).parquet(args.ticks)))
    )
    job.apply(spark.read.schema(schemas.VERDICTS).parquet(args.reviews))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    bar_store = BarStore(spark, args.output)
    curve_store = CurveStore(spark, args.output)
    if args.warm_start:
        saved_bars = spark.read.schema(schemas.SAVED_BARS).parquet(args.warm_start[0])
        saved_curves = spark.read.schema(schemas.SAVED_CURVES).parquet(
            args.warm_start[1]
        )
        bar_store.start_from(saved_bars)
        curve_store.start_from(saved_curves, saved_bars)
    for path in args.ticks:
        ticks = spark.read.schema(schemas.TICKS).parquet(path)
        bar_store.load(ticks)
        curve_store.load(ticks)


def _retain(spark: SparkSession, args: argparse.Namespace) -> None:
    store = TickStore(spark, args.output)
    for path in args.accepted:
        store.load(spark.read.schema(schemas.QUOTES).parquet(path))
    store.expire(args.cut_off)
    for path in store.superseded():
        print(path)


def _rehearse(spark: SparkSession, args: argparse.Namespace) -> None:
    timings = measure_replay_latency(
        read_lines(spark, args.lines), args.output, args.speed, _build_dialect(args)
    )
    timings.write.parquet(f"{args.output}/timeliness")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    get_named_queries()[args.name](spark, args.data_dir).write.parquet(args.output)


def _address(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    if not host or not port.isdigit():
        raise argparse.ArgumentTypeError(f"{text!r} is not HOST:PORT")
    return host, int(port)


def _instant(text: str) -> int:
    timestamp = datetime.fromisoformat(text)
    since_epoch = timestamp.replace(
        tzinfo=timestamp.tzinfo or UTC
    ) - datetime.fromtimestamp(0, UTC)
    return since_epoch // timedelta(microseconds=1)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="FX quote processing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, uses_dialect: bool = True
    ):
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        sub.add_argument("--output", required=True, help="the folder to write to")
        sub.add_argument(
            "--conf",
            action="append",
            type=_setting,
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
        if uses_dialect:
            sub.add_argument(
                "--separator",
                default=STANDARD_DIALECT.separator,
                help="between two tags",
            )
            sub.add_argument(
                "--lenient-time", action="store_true", help="accept sloppy times"
            )
            sub.add_argument(
                "--zone",
                default=STANDARD_DIALECT.zone,
                help="in which times are written",
            )
            sub.add_argument(
                "--no-merge", action="store_true", help="take each line as a quote"
            )
        return sub

    sub = add_command("serve", _serve, "run the service on inbox folders of raw lines")
    sub.add_argument("inboxes", nargs="+", help="one folder per line stream")
    mode = sub.add_mutually_exclusive_group()
    mode.add_argument(
        "--every", help="keep running at this interval, such as '1 second'"
    )
    mode.add_argument(
        "--finish", action="store_true", help="end the session and publish the rest"
    )
    sub.add_argument(
        "--max-lag", type=int, help="seconds that one inbox may hold the others up"
    )

    sub = add_command(
        "live", _live, "run the service on text sockets and print each minute's reports"
    )
    sub.add_argument(
        "feeds",
        nargs="*",
        type=_address,
        default=_DEFAULT_FEED_ADDRESSES,
        metavar="HOST:PORT",
    )

    sub = add_command(
        "replay-capture", _replay_capture, "replay a recorded session in one batch"
    )
    sub.add_argument("main", help="the main recorder's lines")
    sub.add_argument("standby", nargs="?", help="the standby recorder's lines")

    sub = add_command(
        "replay-logs", _replay_logs, "turn shipped logs into the closing reports"
    )
    sub.add_argument("log_folder")

    sub = add_command("archive", _archive, "archive a capture as typed quotes, by date")
    sub.add_argument("lines")

    sub = add_command(
        "backfill", _backfill, "repair a bar history from the standby recorder"
    )
    sub.add_argument("main", help="the main recorder's lines")
    sub.add_argument("standby", help="the standby recorder's lines")

    sub = add_command(
        "restate", _restate, "correct a bar history by tick reviews", uses_dialect=False
    )
    sub.add_argument(
        "ticks", help="typed ticks, from which the first run builds the history"
    )
    sub.add_argument("reviews", help="the desk's verdicts")

    sub = add_command(
        "load", _load, "merge ticks into stored bars and curves", uses_dialect=False
    )
    sub.add_argument("ticks", nargs="+", help="loads of typed ticks, oldest first")
    sub.add_argument("--warm-start", nargs=2, metavar=("SAVED_BARS", "SAVED_CURVES"))

    sub = add_command(
        "retain",
        _retain,
        "fold old ticks into bars; list unused folders",
        uses_dialect=False,
    )
    sub.add_argument(
        "accepted", nargs="*", help="loads of accepted ticks to store first"
    )
    sub.add_argument(
        "--cut-off", required=True, type=_instant, help="an ISO time, by default UTC"
    )

    sub = add_command(
        "rehearse", _rehearse, "time the service on a recording, against the wall clock"
    )
    sub.add_argument("lines")
    sub.add_argument(
        "--speed", type=int, default=1, help="recorded seconds to play each second"
    )

    sub = add_command(
        "query", _query, "store the result of a ready-made query", uses_dialect=False
    )
    sub.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME", help="%(choices)s"
    )
    sub.add_argument("data_dir", help="the folder that holds the tables")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse `argv` (by default `sys.argv[1:]`) and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(spark or get_session(settings=dict(args.conf)), args)
