"""Run a corpus job, or audit the replicas of WARC archives, from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wattcurve.llm import fixity, warc
from wattcurve.llm.queries import JOBS
from wattcurve.session import build_session

_AUDIT_COMMAND = "audit_archives"


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--result", required=True, help="new folder for the result")
    common.add_argument(
        "--master", help="Spark master, unless spark-submit provides one"
    )

    parser = argparse.ArgumentParser(prog="wattcurve.llm", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = commands.add_parser(name, parents=[common], help=job.__doc__)
        command.add_argument(
            "--data", required=True, help="folder that holds the corpus tables"
        )
    audit_help = "Every WARC record at which a replica departs from the others."
    audit = commands.add_parser(_AUDIT_COMMAND, parents=[common], help=audit_help)
    audit.add_argument(
        "--replicas", required=True, nargs="+", help="the folder of each replica"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    if args.job == _AUDIT_COMMAND:
        folders = {folder: folder for folder in args.replicas}
        result = fixity.audit_replicas(
            warc.read_records_from_folders(spark, folders), list(folders)
        )
    else:
        result = JOBS[args.job](spark, args.data)
    result.write.parquet(args.result)
