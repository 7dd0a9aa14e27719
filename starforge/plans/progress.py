"""Clocks and progress reporting for pipeline stages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from enum import StrEnum

LOG = logging.getLogger("starforge")


class ProgressEvent(StrEnum):
    """A completed step of a stage. The stage can be interrupted and restarted after any step."""

    SILVER_DIMENSIONS_WRITTEN = "silver dimensions written"
    SILVER_FACTS_WRITTEN = "silver facts written"
    GOLD_DIMENSIONS_WRITTEN = "gold dimensions written"
    GOLD_FACTS_WRITTEN = "gold facts written"
    GOLD_EXPORTED = "gold exported"


Clock = Callable[[], datetime]
ProgressListener = Callable[[ProgressEvent], None]


def log_step(step: ProgressEvent) -> None:
    LOG.info("%s", step)


def fixed_clock(timestamp: datetime) -> Clock:
    """Return a clock fixed at `timestamp`, for loads that need a specific load time, such as backfills."""
    return lambda: timestamp
