"""Business calendar helpers. All timestamps are stored as naive local times in the business time zone."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

BUSINESS_ZONE = ZoneInfo("Asia/Kolkata")

Clock = Callable[[], datetime]


def business_now() -> datetime:
    return datetime.now(BUSINESS_ZONE).replace(tzinfo=None)


def make_offset_clock(start: datetime) -> Clock:
    """Return a clock that begins at ``start`` and advances in real time."""
    monotonic_start = time.monotonic()
    return lambda: start + timedelta(seconds=time.monotonic() - monotonic_start)


def yesterday() -> date:
    """Return the last complete business day, the default processing date for the nightly job."""
    return business_now().date() - timedelta(days=1)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
