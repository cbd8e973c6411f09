"""Validated time-range bounds for the range queries."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOUND_TEXT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


class BoundError(ValueError):
    """A range bound that is not a valid 'yyyy-MM-dd HH:mm:ss' UTC time."""


def parse_bound(value) -> datetime:
    """Return a UTC-aware datetime for a bound given as text or datetime.

    Text must be exactly 'yyyy-MM-dd HH:mm:ss' and name a real calendar time; it is
    read as UTC.  A naive datetime is taken as UTC too.  Anything else raises
    BoundError before any data is read.
    """
    if isinstance(value, datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=timezone.utc)
        return value.astimezone(timezone.utc)
    if not isinstance(value, str) or not _BOUND_TEXT.fullmatch(value):
        raise BoundError(f"range bound must look like 'yyyy-MM-dd HH:mm:ss': {value!r}")
    try:
        parsed = datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except ValueError as exc:
        raise BoundError(f"range bound is not a real time: {value!r}") from exc
    return parsed.replace(tzinfo=timezone.utc)


def in_range(time: Column, range_start, range_end) -> Column:
    """Closed range test; a reversed range matches nothing."""
    start, end = parse_bound(range_start), parse_bound(range_end)
    return time.between(F.lit(start), F.lit(end))
