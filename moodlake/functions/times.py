"""Event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(iso_ts: Column | str) -> Column:
    """ISO-8601 text with an offset or ``Z`` as an instant; null when unparseable.

    ``try_to_timestamp`` keeps bad clock readings as nulls instead of failing
    the batch under ANSI mode.
    """
    c = F.col(iso_ts) if isinstance(iso_ts, str) else iso_ts
    return F.try_to_timestamp(c)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
