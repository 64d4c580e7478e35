"""Command-line interface. Each public function in a `jobs` module is a subcommand, with its keywords as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from ledgerline.plans.directory import jobs as directory
from ledgerline.plans.enrolment import jobs as enrolment
from ledgerline.plans.enrolment.networks import NetworkRule
from ledgerline.plans.estate import jobs as estate
from ledgerline.plans.estate.drift import RootRule
from ledgerline.plans.feed import jobs as feed
from ledgerline.plans.logs import jobs as logs
from ledgerline.session import build_session
from ledgerline.streaming import jobs as streaming

Jobs = dict[str, Callable[..., DataFrame]]

_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    NetworkRule: NetworkRule.parse,
    RootRule: RootRule.parse,
}


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = discover_jobs(enrolment, logs, feed, directory, estate, streaming)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="ledgerline")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        _, source_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("source", metavar=source_param.name)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for param in option_params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_argument_settings(param)
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("source")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerline").setLevel(logging.INFO)
    result_df = jobs[job_name](
        build_session(f"ledgerline {job_name}"), source, **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _argument_settings(param: inspect.Parameter) -> dict[str, Any]:
    if param.annotation is bool:
        return {"action": "store_true"}
    type_ = next(iter(get_args(param.annotation)), param.annotation)
    settings = {
        "type": _PARSERS.get(type_, type_),
        "nargs": "+" if get_origin(param.annotation) is Sequence else None,
    }
    if param.default is param.empty:
        return {**settings, "required": True}
    return {
        **settings,
        "default": param.default,
        "help": None if param.default is None else "default: %(default)s",
    }
