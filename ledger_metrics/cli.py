"""Command-line interface with `load`, `compact`, and one subcommand per job."""

import argparse
import inspect
import json
import logging
import time
import typing
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.plans.loading import load_transactions
from ledger_metrics.plans.registry import discover_jobs
from ledger_metrics.schema import PROFILES
from ledger_metrics.session import build_session
from ledger_metrics.sources.csv_files import write_csv
from ledger_metrics.sources.fact_table import clustered, get_fact_table
from ledger_metrics.sources.warehouse import Warehouse
from ledger_metrics.warehousing.loading import JobOutcome, load_csv, get_load_outcome

log = logging.getLogger(__name__)

PREVIEW_ROWS = 50

# Exit code 2 is reserved for argparse usage errors.
EXIT_CODES = {JobOutcome.SUCCEEDED: 0, JobOutcome.FAILED: 1, JobOutcome.PARTIAL: 3}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run the requested subcommand and return its exit code."""
    args = (parser or _build_ledger_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledger_metrics").setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        outcome = args.run(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except Exception:
        log.exception("%s stopped with an error", args.command)
        outcome = JobOutcome.FAILED
    log.info("%s %s in %.1f s", args.command, outcome, time.monotonic() - start_time)
    return EXIT_CODES[outcome]


def build_job_parser(
    program: str, jobs_by_name: Mapping[str, Callable[..., DataFrame]]
) -> tuple[argparse.ArgumentParser, Callable[..., argparse.ArgumentParser]]:
    """Return a parser with one subcommand per job, and a function to register more subcommands."""
    parser = argparse.ArgumentParser(prog=program, fromfile_prefix_chars="@")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, job: Callable | None = None
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job or handler)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=handler)
        return subparser

    for name, job in jobs_by_name.items():
        subparser = add_command(name, partial(_run_job, job), job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("--output", help="write the result to this new folder")
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter)
    return parser, add_command


def _build_ledger_parser() -> argparse.ArgumentParser:
    parser, add_command = build_job_parser("ledger-metrics", discover_jobs())
    load_parser = add_command("load", _run_load)
    load_parser.add_argument("source", help="a CSV file or a folder of them")
    load_parser.add_argument("target", help="the warehouse folder")
    load_parser.add_argument(
        "--namespace", help="catalog namespace; by default the target's name"
    )
    load_parser.add_argument("--profile", choices=PROFILES, default="loader")
    load_parser.add_argument(
        "--strict", action="store_true", help="load nothing if any file is bad"
    )
    load_parser.add_argument(
        "--by-folder", action="store_true", help="a folder of parts is one export"
    )
    load_parser.add_argument(
        "--multiline", action="store_true", help="fields may hold line breaks"
    )

    add_command("compact", _run_compaction).add_argument(
        "target", help="the warehouse folder"
    )
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job's keyword-only parameter as a CLI option.

    For nullable parameters, an empty string is parsed as None.
    """
    value_type, *other_type_args = typing.get_args(parameter.annotation) or [
        parameter.annotation
    ]
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif ... in other_type_args:
        kwargs = {"type": value_type, "nargs": "+"}
    elif type(None) in other_type_args:
        kwargs = {"type": lambda text: value_type(text) if text else None}
    else:
        kwargs = {"type": value_type}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _run_job(
    job: Callable, spark: SparkSession, args: argparse.Namespace
) -> JobOutcome:
    result_df = job(
        spark,
        args.data_dir,
        **{p.name: getattr(args, p.name) for p in _get_job_options(job)}
    )
    if not args.output:
        result_df.show(PREVIEW_ROWS, truncate=40)
    elif args.format == "csv":
        write_csv(result_df, args.output)
    else:
        result_df.write.parquet(args.output)
    return (
        get_load_outcome(result_df)
        if job is load_transactions
        else JobOutcome.SUCCEEDED
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> JobOutcome:
    """Replace the fact table from CSV exports.

    The exit code is 0 if all files loaded, 3 for a partial load, and 1 if the table is unchanged.
    """
    report = load_csv(
        spark,
        args.source,
        Warehouse.in_catalog(spark, args.target, args.namespace),
        profile=PROFILES[args.profile],
        strict=args.strict,
        by_folder=args.by_folder,
        multiline=args.multiline,
    )
    report.files.orderBy("ok", "file_name").show(PREVIEW_ROWS, truncate=False)
    print(
        json.dumps(
            {name: value for name, value in vars(report).items() if name != "files"}
        )
    )
    return report.outcome


def _run_compaction(spark: SparkSession, args: argparse.Namespace) -> JobOutcome:
    """Compact and recluster the fact table after many appends, and list unused directories."""
    table = get_fact_table(Warehouse(spark, args.target))
    table.compact(clustered)
    print(*table.unused_folders(), sep="\n")
    return JobOutcome.SUCCEEDED
