"""Command-line interface: `python -m meterlens JOB INPUT [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType

from meterlens.plans.catalog import PATH_JOBS, discover_jobs
from meterlens.session import build_session

_PREVIEW_ROWS = 20

# Help text is shared across jobs because a parameter name has the same meaning in all of them.
_PARAMETER_HELP = {
    "data_dir": "the folder of input tables",
    "folders": "the folders of delivered files",
    "path": "the file or folder to read",
    "readings_path": "a Parquet table of coded readings",
    "profiles_path": "a Parquet table of daily profiles",
    "forests_path": "a stored table of forests",
    "models_path": "a stored table of clustering models; if left out, saved_models among the input tables",
    "years": "the year folders to read",
    "hidden": "the number of units in each hidden layer",
    "layers": "the networks to compare, each as the sizes of all its layers, such as 28-60-10-2",
    "output": "the folder for the job's tables; if left out, a new one in spark.checkpoint.dir",
    "seed": "the seed of all random draws",
    "meter_id": "only this meter",
    "day": "the day to show",
    "attacks": "the attacks to show; 0 is the unchanged day",
    "after": "only days after this one; empty for no bound",
    "before": "only days before this one; empty for no bound",
    "valid": "true for valid days, false for the others, empty for both",
    "count": "the number of profiles",
    "meters_per_sheet": "the number of meter columns in one file",
    "share": "the share of rows that go to training",
    "first_test_day": "earlier days are for training",
    "first_new_day": "earlier days are the history",
    "max_k": "the largest number of clusters to try",
    "iterations": "the number of k-means iterations",
    "large_above": "a cluster with more days than this is large",
    "clustering": "only this clustering",
    "classification": "only this classifier",
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterlens").setLevel(logging.INFO)
    result_df = job(build_session(spark_conf), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(_PREVIEW_ROWS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterlens", description="Smart-meter load profiling and theft detection."
    )
    return add_job_subcommands(
        parser, [*PATH_JOBS, *discover_jobs().values()], _PARAMETER_HELP
    )


def add_job_subcommands(
    parser: argparse.ArgumentParser,
    jobs: Sequence[Callable],
    parameter_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Add one subcommand per job. Required parameters become positional arguments and the rest become options."""
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, parameter_help[parameter.name])
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table; else preview it",
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting",
        )
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, text: str
) -> None:
    name, default = parameter.name, parameter.default
    nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
    if default is parameter.empty:
        subparser.add_argument(
            name, nargs=nargs, type=_get_converter(parameter.annotation), help=text
        )
    else:
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            nargs=nargs,
            type=_get_converter(parameter.annotation),
            default=default,
            help=text if default is None else f"{text} (default: {default})",
        )


def _get_converter(annotation: type) -> Callable[[str], object]:
    """Return an argparse converter for a type annotation. For optional types, an empty string becomes None."""
    base_type, *other_types = typing.get_args(annotation) or [annotation]
    parse = {date: date.fromisoformat, bool: _boolean}.get(base_type, base_type)

    def convert(text: str) -> object:
        return None if not text and NoneType in other_types else parse(text)

    convert.__name__ = base_type.__name__
    return convert


def _boolean(text: str) -> bool:
    if text not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"expected true or false, not {text!r}")
    return text == "true"


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
