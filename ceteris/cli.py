"""Run any job from the command line: ``python -m ceteris JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

import ceteris
from ceteris.plans.catalog import all_jobs
from ceteris.session import build_session
from ceteris.sources.outputs import OutputFolder

log = logging.getLogger(__name__)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run the selected job and return the exit code. ``jobs`` defaults to the job catalog."""
    options = vars(_build_parser(jobs or all_jobs()).parse_args(argv))
    job_name, run, n_preview_rows, out_dir = (
        options.pop(key) for key in ("job", "run", "show", "out")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(ceteris.__name__).setLevel(logging.INFO)
    if "out_dir" in inspect.signature(run).parameters:
        options["out_dir"] = out_dir
    spark = build_session(f"ceteris {job_name}")
    try:
        result_df = run(spark, **options)
        if out_dir:
            result_df = OutputFolder(spark, out_dir).save(
                f"{job_name}_result", result_df
            )
        result_df.show(n_preview_rows, truncate=60)
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    return 0


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ceteris", description=ceteris.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, run in jobs.items():
        description = inspect.getdoc(run).replace("``", "")
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=run)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--out", help="folder for the result and for whatever else the job saves"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        _add_job_options(subparser, run)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, run: Callable) -> None:
    """Add a CLI option for each keyword-only job parameter, inferring its type from the default."""
    for name, default in (run.__kwdefaults__ or {}).items():
        flag = "--" + name.replace("_", "-")
        common_kwargs = {"default": default, "help": "default: %(default)s"}
        if isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif isinstance(default, tuple):
            parser.add_argument(flag, type=type(default[0]), nargs="+", **common_kwargs)
        elif isinstance(default, (int, float, str)):
            parser.add_argument(flag, type=type(default), **common_kwargs)
