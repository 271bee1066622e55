"""Date and time arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_of(timestamp: str) -> str:
    """Return the date of a timestamp."""
    return f"CAST({timestamp} AS date)"


def week_of(timestamp: str) -> str:
    """Return the Monday on or before a timestamp."""
    return f"trunc({day_of(timestamp)}, 'week')"


def month_of(timestamp: str) -> str:
    """Return the first day of a timestamp's month."""
    return f"trunc({day_of(timestamp)}, 'month')"


def month_label(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM."""
    return f"substring_index(string({day_of(timestamp)}), '-', 2)"


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds from start to end, as a decimal."""
    return f"CAST({end} - {start} AS decimal(18,6))"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return the index of the fixed-width time bucket that contains a timestamp, for use as a grouping key."""
    return f"(({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL {seconds} SECONDS)"


def utc_time(instant: str) -> str:
    """Convert an instant (``timestamp``) to a UTC ``timestamp_ntz``."""
    return f"timestampadd(MICROSECOND, unix_micros({instant}), {EPOCH})"


def utc_instant(timestamp: str) -> str:
    """Convert a UTC ``timestamp_ntz`` to an instant (``timestamp``)."""
    return f"timestamp_seconds({seconds_between(EPOCH, timestamp)})"
