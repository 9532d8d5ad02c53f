"""Command-line interface: ``python -m foldwise <job> ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from foldwise.jobs import get_all_jobs
from foldwise.session import build_session, tidy
from foldwise.sources.outputs import publish_table

_PATH_OPTIONS = {
    "data_dir": ("--data", "folder of the input tables"),
    "sf_dir": ("--data", "folder of the input tables"),
    "ratings_path": ("--ratings", "file or folder of user::movie::rating::time lines"),
    "movies_path": ("--movies", "file or folder of movie::title::genres lines"),
    "out_dir": ("--out", "folder for the job's outputs; name it again to resume"),
}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each path parameter."""
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _PATH_OPTIONS:
                flag, help_text = _PATH_OPTIONS[parameter.name]
                required = parameter.default is parameter.empty
                command.add_argument(
                    flag, dest=parameter.name, required=required, help=help_text
                )
        command.add_argument(
            "--result", help="write the result as Parquet to this unused path"
        )
        command.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
    return parser


@tidy
def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to ``get_all_jobs()``."""
    options = vars(build_parser(jobs).parse_args(arguments))
    job = options.pop("job")
    result_path = options.pop("result")
    result_df = job(build_session(options.pop("master")), **options)
    if result_path:
        result_df = publish_table(result_df, result_path)
    result_df.show(50, truncate=60)
