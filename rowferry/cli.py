"""Replicate and verify tables, or run one of the ready-made jobs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from rowferry.config import ReplicationConfig
from rowferry.errors import ReplicationError
from rowferry.jobs import find_jobs
from rowferry.session import build_session
from rowferry.workspace import cached


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if verification fails, or 2 on a `ReplicationError`."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowferry").setLevel(logging.INFO)
    try:
        return options.command(options)
    except ReplicationError as error:
        notes = getattr(error, "__notes__", ())
        print(f"{type(error).__name__}: {error}", *notes, sep="\n", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowferry", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, command in (("replicate", _replicate), ("verify", _verify)):
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.add_argument(
            "file", help="a TOML file that describes the replication"
        )
        subparser.set_defaults(command=command)
    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )
    run_parser = subparsers.add_parser("run", help=_run_job.__doc__)
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="the folder that holds the tables as NAME.parquet"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    run_parser.set_defaults(command=_run_job)
    return parser


def _replicate(options: argparse.Namespace) -> int:
    """refresh a target from its source"""
    config = ReplicationConfig.from_file(build_session(options.master), options.file)
    config.run().show(len(config.tables), truncate=False)
    return 0


def _verify(options: argparse.Namespace) -> int:
    """compare a target with its source, row by row"""
    config = ReplicationConfig.from_file(build_session(options.master), options.file)
    with cached(config.verify()) as report:
        report.show(len(config.tables), truncate=False)
        return 0 if report.filter("NOT passed").isEmpty() else 1


def _list_jobs(options: argparse.Namespace) -> int:
    """list the ready-made jobs"""
    for name, job in find_jobs().items():
        print(f"{name:<28}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    """run a ready-made job and show or save its result"""
    result = find_jobs()[options.job](build_session(options.master), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0
