"""Command-line interface: `python -m intentcast <job> <data folder> [options]`.

A job's keyword-only arguments become CLI options. Settings dataclasses get one option per field.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from intentcast.plans import (
    activity,
    datasets,
    end_to_end,
    ensembles,
    estimates,
    evaluation,
    event_log,
    feature_studies,
    loading,
    model_studies,
    prediction,
    profiles,
    quality,
)
from intentcast.session import build_session
from intentcast.sources.outputs import FORMAT_OPTIONS, save
from intentcast.streaming import features, ingest, scoring

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loading,
    event_log,
    quality,
    profiles,
    activity,
    datasets,
    feature_studies,
    prediction,
    end_to_end,
    model_studies,
    ensembles,
    evaluation,
    estimates,
    ingest,
    features,
    scoring,
)


def get_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run one of the `offered` jobs, and write its result to `--output` or show its first rows."""
    offered = offered or get_jobs()
    args = vars(_build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("intentcast").setLevel(logging.INFO)

    job = offered[args["job"]]
    spark_conf = dict(setting.split("=", 1) for setting in args["conf"])
    spark = build_session(f"intentcast {args['job']}", spark_conf)
    result = job(spark, args["data_dir"], **_options_to_kwargs(job, args))
    if args["output"]:
        save(result, args["output"], args["format"])
    else:
        result.show(truncate=False, vertical=len(result.columns) > 12)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder that holds the input tables")
    common.add_argument("--output", help="a new folder for the whole result")
    common.add_argument("--format", choices=list(FORMAT_OPTIONS), default="parquet")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(prog="intentcast")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options = _get_option_defaults(job)
        name_counts = Counter(path.rpartition(".")[2] for path in options)
        for path, default in options.items():
            short_name = path.rpartition(".")[2]
            _add_option(
                subparser,
                short_name if name_counts[short_name] == 1 else path,
                path,
                default,
            )
    return parser


def _get_option_defaults(job: Job) -> dict[str, Any]:
    """Return a job's keyword-only defaults, flattening dataclasses into `keyword.field` entries."""
    options = {}
    for keyword, default in (job.__kwdefaults__ or {}).items():
        if is_dataclass(default):
            options |= {
                f"{keyword}.{field}": value for field, value in asdict(default).items()
            }
        else:
            options[keyword] = default
    return options


def _options_to_kwargs(job: Job, args: dict[str, Any]) -> dict[str, Any]:
    """Convert parsed options to job kwargs, reversing the flattening in `_get_option_defaults`."""
    return {
        keyword: (
            replace(
                default,
                **{field: args[f"{keyword}.{field}"] for field in asdict(default)},
            )
            if is_dataclass(default)
            else args[keyword]
        )
        for keyword, default in (job.__kwdefaults__ or {}).items()
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, path: str, default: Any
) -> None:
    flag = "--" + name.replace("_", "-").replace(".", "-")
    if isinstance(default, bool):
        parser.add_argument(flag, dest=path, default=default, action="store_true")
        return
    values = default if isinstance(default, tuple) else (default,)
    value_type = str if default is None else type(values[0])
    parser.add_argument(
        flag,
        dest=path,
        default=default,
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if isinstance(default, tuple) else None,
        metavar=value_type.__name__.upper(),
        help=None if default is None else f"default: {' '.join(map(str, values))}",
    )
