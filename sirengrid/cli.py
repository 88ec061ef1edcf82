"""The command line: list the jobs, explain one, or run one."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from typing import get_args, get_type_hints

from sirengrid.jobs import JOBS
from sirengrid.session import build_session
from sirengrid.sources.output import open_output
from sirengrid.sources.tables import PARQUET


def _build_parser(
    jobs: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    describe_parser = subparsers.add_parser(
        "describe", help="explain a job and its options"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder of the exports")
    run_parser.add_argument("--out", help="the folder for the job's tables and reports")
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="print N result rows"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        dest="options",
        metavar="NAME=VALUE",
        help="set an option of the job, as text or JSON; may be repeated",
    )
    return parser


def _get_default_options(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_setting(value: object, kind: object, default: object = None) -> object:
    """Deserialize JSON objects into the settings dataclasses allowed by the type hint `kind`."""
    candidate_types = get_args(kind) or (kind,)
    if isinstance(value, list):
        return tuple(_parse_setting(item, candidate_types[0]) for item in value)
    if not isinstance(value, dict):
        return value
    for settings_class in filter(is_dataclass, candidate_types):
        field_types = get_type_hints(settings_class)
        if value.keys() <= field_types.keys():
            fields = {
                name: _parse_setting(
                    item, field_types[name], getattr(default, name, None)
                )
                for name, item in value.items()
            }
            is_override = isinstance(default, settings_class)
            return (
                replace(default, **fields) if is_override else settings_class(**fields)
            )
    raise ValueError(f"{list(value)} are not fields of {kind}")


def parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse `NAME=VALUE` strings into job kwargs. A JSON object overrides a setting's fields."""
    defaults = _get_default_options(job)
    type_hints = get_type_hints(job)
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has {list(defaults)}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        options[name] = _parse_setting(value, type_hints[name], defaults[name])
    return options


def _run_job(
    job: Callable, args: argparse.Namespace, options: dict[str, object]
) -> None:
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("sirengrid").setLevel(logging.INFO)
    spark = build_session(f"sirengrid {job.__name__}")
    if "out_dir" in _get_default_options(job):
        result_df = job(spark, args.data_dir, **{"out_dir": args.out, **options})
    else:
        result_df = job(spark, args.data_dir, **options)
        if args.out is not None:
            out = open_output(spark, args.out, args.data_dir, fmt=PARQUET)
            result_df = out.store(job.__name__, result_df)
    if args.show:
        result_df.show(args.show)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "sirengrid",
) -> None:
    """Run a CLI command against a job registry; `argv` defaults to the command-line arguments."""
    parser = _build_parser(jobs, program)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:<29}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = jobs[args.job]
    if args.command == "describe":
        options = (
            f"  {name}={value!r}" for name, value in _get_default_options(job).items()
        )
        print(inspect.getdoc(job), "", "Options:", *options, sep="\n")
        return
    try:
        options = parse_job_options(job, args.options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    _run_job(job, args, options)
