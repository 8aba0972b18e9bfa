"""Run the bank's data jobs, and load, maintain and query its warehouse tables."""

import argparse
import logging
from collections.abc import Sequence

from ledgerlake.cli import jobs, loads, reports, tables
from ledgerlake.session import build_session
from ledgerlake.steps import summarize_error

logger = logging.getLogger("ledgerlake")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (jobs, reports, loads, tables):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its reports and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        for report in options.run(build_session(), options):
            report.show(options.rows, truncate=False)
    except (RuntimeError, ValueError) as error:
        logger.error("%s", summarize_error(error))
        return 1
    return 0
