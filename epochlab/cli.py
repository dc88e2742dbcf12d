"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from epochlab.jobs import JOBS
from epochlab.session import build_session
from epochlab.sinks.tables import write_table
from epochlab.study import Folders


def _parse_folders(text: str) -> Folders:
    return Folders(**json.loads(text))


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is None:
            parser.add_argument(
                flag, help="default: a new folder below spark.checkpoint.dir"
            )
        elif isinstance(default, Folders):
            parser.add_argument(
                flag,
                type=_parse_folders,
                default=default,
                help="folders to move, as JSON",
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="*", default=default, help="default: %(default)s"
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epochlab")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of the tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result as a Parquet table"
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("epochlab").setLevel(logging.INFO)
    result_df = jobs[job_name](build_session(f"epochlab {job_name}"), **options)
    if output_path:
        result_df = write_table(result_df, output_path)
    result_df.show(truncate=60)
