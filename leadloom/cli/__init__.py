"""Run a revenue-funnel job on Spark. Exits with code 1 if the job reports a failure."""

import argparse
from collections.abc import Sequence

from leadloom.cli import (
    cost_jobs,
    quality_jobs,
    reliability_jobs,
    report_jobs,
    stream_jobs,
    warehouse_jobs,
)
from leadloom.cli.options import add_job
from leadloom.session import build_session

JOB_MODULES = (
    warehouse_jobs,
    quality_jobs,
    report_jobs,
    cost_jobs,
    reliability_jobs,
    stream_jobs,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadloom", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for module in JOB_MODULES:
        for job in module.JOBS:
            add_job(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    outcome = job(build_session(), **options)
    if rows_to_show and outcome.rows is not None:
        outcome.rows.show(rows_to_show, truncate=60)
    print(f"{outcome.status}: {outcome.message}" if outcome.message else outcome.status)
    return 0 if outcome.ok else 1
