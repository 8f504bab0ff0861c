"""Rank hashtags by smiles: run a live job, or a report on a folder of tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from grinboard.catalog import REPORTS, REPORTS_BY_CATEGORY, get_docstring_summary
from grinboard.options import DEFAULT_TOP_N, HourlyOptions, WindowOptions
from grinboard.plans.records.compaction import compact_result_log
from grinboard.schemas import TABLE_SCHEMAS
from grinboard.sinks.files import SAVE_MODES, write_csv, write_json, write_table
from grinboard.sources.tables import stream_files
from grinboard.streaming.home import JobHome
from grinboard.streaming.hourly import start_hourly_job
from grinboard.streaming.sliding import start_sliding_job
from grinboard.streaming.wire import stream_decoded_statuses, start_decoding

_WRITERS = {"parquet": write_table, "json": write_json, "csv": write_csv}

_JOB_OPTION_HELP = {
    "top_n": "length of each ranking",
    "trigger_seconds": "time between two publications",
    "window_seconds": "length of a window; a multiple of the slide",
    "slide_seconds": "time between two windows; by default the trigger",
    "watermark_seconds": "how long to wait for deliveries that land out of order",
}

# Report-specific parameters, mapped to their argument type and help text.
_REPORT_PARAMETERS = {
    "folder": (str, "where the job keeps its files, and resumes from"),
    "day": (date.fromisoformat, "the one UTC day to rebuild or merge"),
    "clock": (
        datetime.fromisoformat,
        "when messages are ranked, with its offset; by default now",
    ),
    "cutoff": (
        datetime.fromisoformat,
        "when training ends, with its offset; by default yesterday",
    ),
    **{name: (int, _JOB_OPTION_HELP[name]) for name in ("top_n", "window_seconds")},
    "slide_seconds": (int, "time between two windows"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("grinboard").setLevel(logging.INFO)
    try:
        args.run(args)
    except ValueError as error:
        parser.error(str(error))


def _list_reports(args: argparse.Namespace) -> None:
    for category, reports in REPORTS_BY_CATEGORY.items():
        print(category)
        for report in reports:
            print(f"  {report.__name__:<32} {get_docstring_summary(report)}")


def _run_report(args: argparse.Namespace) -> None:
    report = REPORTS[args.name]
    kwargs = {
        name: value for name, value in vars(args).items() if name in _REPORT_PARAMETERS
    }
    supported_params = inspect.signature(report).parameters
    unsupported_flags = [
        _to_cli_flag(name) for name in kwargs if name not in supported_params
    ]
    if unsupported_flags:
        raise ValueError(f"{args.name} takes no {', '.join(unsupported_flags)}")
    if args.save_mode and "folder" in kwargs and "save_mode" in supported_params:
        kwargs["save_mode"] = args.save_mode
    now = datetime.now(timezone.utc)
    yesterday = datetime.combine(now.date() - timedelta(days=1), time(), timezone.utc)
    for name, default in {"clock": now, "cutoff": yesterday}.items():
        if name in supported_params:
            kwargs.setdefault(name, default)
    result_df = report(_get_spark_session(args.name), args.data, **kwargs)
    if args.output is None:
        result_df.show(truncate=60)
    else:
        _WRITERS[args.format](
            result_df, args.output, save_mode=args.save_mode or "error"
        )


def _run_job(args: argparse.Namespace) -> None:
    options = args.options(
        **{f.name: getattr(args, f.name) for f in fields(args.options)}
    )
    home = JobHome(_get_spark_session(args.command), args.folder, args.catch_up)
    schema = TABLE_SCHEMAS["feed_lines" if args.raw_feed else "statuses"]
    df = stream_files(
        home.spark, args.input, schema, args.format, args.max_files_per_trigger
    )
    queries = []
    if args.raw_feed:
        queries.append(start_decoding(df, home, options.poll_seconds))
        if args.catch_up:
            _await_queries(queries)
        df = stream_decoded_statuses(home)
    _await_queries([*queries, args.start(df, home, options)])


def _await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate; if one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _advance_clock(args: argparse.Namespace) -> None:
    home = JobHome(_get_spark_session(args.command), args.folder)
    if args.close:
        home.close_input()
    else:
        home.advance_clock(args.to)


def _compact(args: argparse.Namespace) -> None:
    compact_result_log(
        _get_spark_session(args.command), args.log, args.output, args.top_n
    )


def _get_spark_session(name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"grinboard {name}")
    return builder.config("spark.ui.enabled", "false").getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="grinboard", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    hourly = commands.add_parser(
        "hourly", help="rank each batch of statuses per creation hour"
    )
    hourly.set_defaults(run=_run_job, start=start_hourly_job)
    _add_job_arguments(hourly, HourlyOptions)

    sliding = commands.add_parser(
        "sliding", help="rank English statuses in a sliding window"
    )
    sliding.set_defaults(run=_run_job, start=start_sliding_job)
    _add_job_arguments(sliding, WindowOptions)

    tick = commands.add_parser(
        "tick", help="let a job publish while its input is silent"
    )
    tick.set_defaults(run=_advance_clock)
    tick.add_argument("--folder", required=True, help="the job's folder")
    tick_mode = tick.add_mutually_exclusive_group(required=True)
    tick_mode.add_argument(
        "--to", type=datetime.fromisoformat, help="all earlier input has landed"
    )
    tick_mode.add_argument(
        "--close", action="store_true", help="no more input will ever come"
    )

    compact = commands.add_parser(
        "compact", help="turn the hourly job's lines into one table"
    )
    compact.set_defaults(run=_compact)
    compact.add_argument("--log", required=True, help="the folder of lines")
    compact.add_argument("--output", required=True, help="the table to create")
    compact.add_argument(
        "--top-n", type=int, default=DEFAULT_TOP_N, help=_JOB_OPTION_HELP["top_n"]
    )

    commands.add_parser("list", help="list the reports").set_defaults(run=_list_reports)

    report = commands.add_parser("report", help="run a report on a folder of tables")
    report.set_defaults(run=_run_report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="as shown by 'list'"
    )
    report.add_argument("--data", required=True, help="the folder of tables")
    report.add_argument(
        "--output", help="where to write the result; else its first rows are shown"
    )
    report.add_argument("--format", choices=_WRITERS, default="parquet")
    report.add_argument(
        "--save-mode", choices=SAVE_MODES, help="for --output and --folder"
    )
    for name, (parse, help_text) in _REPORT_PARAMETERS.items():
        report.add_argument(
            _to_cli_flag(name), type=parse, default=argparse.SUPPRESS, help=help_text
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, options_cls: type) -> None:
    parser.set_defaults(options=options_cls)
    parser.add_argument(
        "--input", required=True, help="the folder in which input files land"
    )
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument(
        "--raw-feed", action="store_true", help="read feed lines, not statuses"
    )
    parser.add_argument(
        "--max-files-per-trigger", type=int, help="bound on a micro-batch's files"
    )
    parser.add_argument(
        "--folder", required=True, help="where the job keeps output and progress"
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="stop when all input is read"
    )
    for option in fields(options_cls):
        help_text = _JOB_OPTION_HELP[option.name]
        parser.add_argument(
            _to_cli_flag(option.name), type=int, default=option.default, help=help_text
        )


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
