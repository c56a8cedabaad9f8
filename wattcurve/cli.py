"""Run a job from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from wattcurve.jobs import JOBS
from wattcurve.plans.full_run import STAGES, run_all_stages
from wattcurve.plans.migration import migrate_cache_folder, migrate_run_folders
from wattcurve.session import build_session
from wattcurve.settings import Settings
from wattcurve.sources.workspace import Workspace


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    common.add_argument(
        "--output", help="folder for outputs; reuse it to resume or to chain jobs"
    )
    common.add_argument("--settings", help="TOML file with run settings")
    common.add_argument(
        "--master", help="Spark master, unless spark-submit provides one"
    )
    common.add_argument(
        "--result", help="new folder for the whole result, instead of a preview"
    )

    parser = argparse.ArgumentParser(prog="wattcurve", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        help_text = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, parents=[common], help=help_text)
        if job is run_all_stages:
            subparser.add_argument(
                "--stages", nargs="+", choices=STAGES, help="run only these"
            )
        if job in (migrate_cache_folder, migrate_run_folders):
            subparser.add_argument(
                "--folder", help="folder that holds the files to take over"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    options = {"settings": Settings.from_file(args.settings)} if args.settings else {}
    for name in ("stages", "folder"):
        if getattr(args, name, None):
            options[name] = getattr(args, name)

    spark = build_session(args.master)
    output_dir = Workspace(spark, args.output).root
    logging.getLogger(__name__).info("Any outputs go to %s", output_dir)
    result_df = JOBS[args.job](spark, args.data, output_dir=output_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
