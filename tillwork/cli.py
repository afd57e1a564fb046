"""CLI for listing and running jobs, processing new streaming input, and compacting tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from tillwork.jobs import JOBS, STREAMS
from tillwork.session import build_session
from tillwork.sources.formats import FORMATS, write_table
from tillwork.sources.stored import StoredTable

# Parsers for job options, keyed by the type of the option's default value.
_OPTION_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28}{_get_job_summary(job)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {name: getattr(arguments, name) for name in _get_job_options(job)}
    result = job(build_session(arguments.master), arguments.data, **options)
    if arguments.out:
        write_table(result, arguments.out, arguments.format)
    else:
        result.show(truncate=40)


def _run_stream(arguments: argparse.Namespace) -> None:
    job = STREAMS[arguments.job](
        build_session(arguments.master), arguments.store, arguments.data
    )
    job.catch_up(arguments.inbox)


def _compact_table(arguments: argparse.Namespace) -> None:
    table = StoredTable.open(build_session(arguments.master), arguments.table)
    table.compact()
    for folder in table.retired_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )

    parser = argparse.ArgumentParser(
        prog="tillwork", description="Shop analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job on a folder of tables")
    run_parser.set_defaults(command=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(
            name, parents=[common_parser], description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "--out", help="new folder for the result; without it, show the first rows"
        )
        job_parser.add_argument("--format", choices=FORMATS, default="parquet")
        for option, default in _get_job_options(job).items():
            is_list = isinstance(default, tuple)
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                type=_OPTION_PARSERS.get(type(default[0] if is_list else default), str),
                nargs="+" if is_list else None,
                default=default,
                help="default: %(default)s",
            )

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser], help="process an inbox's new files"
    )
    stream_parser.set_defaults(command=_run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder where the feed's Parquet files land"
    )
    stream_parser.add_argument(
        "--store", required=True, help="folder of the job's tables and checkpoints"
    )

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[session_parser],
        help="compact a stored table and list the folders it retired",
    )
    compact_parser.set_defaults(command=_compact_table)
    compact_parser.add_argument(
        "table", help="folder of the table; its job must not be running"
    )
    return parser


def _get_job_options(job: Callable) -> dict[str, object]:
    """Map each job parameter after `spark` and `data_dir` to its default value."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]
