"""Reporting of data quality failures, as distinct from program errors."""

import logging
from collections.abc import Mapping

log = logging.getLogger(__name__)


class ChecksFailed(Exception):
    """Raised when data fails a check that the job is configured to enforce."""


def report_check_failures(failure_counts: Mapping[str, int], *, insist: bool) -> None:
    """Report any failed checks: raise :class:`ChecksFailed` if ``insist`` is set, otherwise log a warning."""
    message = ", ".join(
        f"{check}: {count}" for check, count in failure_counts.items() if count
    )
    if message and insist:
        raise ChecksFailed(message)
    if message:
        log.warning("checks failed: %s", message)
