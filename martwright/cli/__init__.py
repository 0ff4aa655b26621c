"""Command-line interface for running jobs manually or from a scheduler."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from martwright.cli.arguments import build_parser
from martwright.errors import RunInProgress, WarehouseError
from martwright.session import build_session

log = logging.getLogger("martwright")

# Exit codes. 75 is EX_TEMPFAIL, the conventional code for "try again later".
EXIT_FAILURE = 1
EXIT_BUSY = 75


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its summary as JSON if it has one, and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(options.log_level)
    try:
        summary = options.command(
            build_session(options.master, dict(options.conf)), options
        )
    except WarehouseError as error:
        log.error("%s: %s", type(error).__name__, error)
        return EXIT_BUSY if isinstance(error, RunInProgress) else EXIT_FAILURE
    if summary is not None:
        print(json.dumps(summary, default=str))
    return 0
