"""Run a job from the command line: ``python -m milieu JOB SOURCE_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from milieu import jobs
from milieu.models.responses import Endpoints
from milieu.session import build_session
from milieu.sources.exports import write_result
from milieu.sources.transport import AccessKey, HttpTransport

# argparse settings by job parameter annotation; unlisted types are parsed as plain strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "*"},
    "Endpoints": {"nargs": 3, "metavar": tuple(map(str.upper, Endpoints._fields))},
}


def _add_http_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--live",
        type=float,
        metavar="REQUESTS_PER_SECOND",
        help="send real HTTP requests at this rate instead of replaying the stored answers",
    )
    subparser.add_argument(
        "--access-key",
        nargs=3,
        action="append",
        default=[],
        metavar=("HOST", "PARAMETER", "VARIABLE"),
        help="sign requests to HOST with the key in the executors' environment VARIABLE",
    )


def _add_job_subcommand(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        job.__name__, help=summary, description=description
    )
    subparser.add_argument("source_dir", help="the folder of input tables")
    subparser.add_argument(
        "--output", help="write the result to this new folder, not the screen"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "transport":
            _add_http_options(subparser)
        else:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )


def build_parser(catalogue: ModuleType = jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(prog="milieu", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in catalogue.__all__:
        _add_job_subcommand(subparsers, getattr(catalogue, name))
    return parser


def main(argv: Sequence[str] | None = None, catalogue: ModuleType = jobs) -> None:
    """Parse the command-line arguments and run the selected job from ``catalogue``."""
    options = vars(build_parser(catalogue).parse_args(argv))
    job = getattr(catalogue, options.pop("job"))
    output_dir = options.pop("output")
    api_keys = {
        host: AccessKey(*key_args) for host, *key_args in options.pop("access_key", [])
    }
    if rate_limit := options.pop("live", None):
        options["transport"] = HttpTransport(
            requests_per_second=rate_limit, access_keys=api_keys
        )
    if "endpoints" in options:
        options["endpoints"] = Endpoints(*options["endpoints"])

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("milieu").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_dir:
        write_result(result_df, output_dir)
    else:
        result_df.show()
