"""Run parameters shared by the jobs: run time, run date, user and run id."""

from __future__ import annotations

import datetime as dt


def to_run_date(value=None) -> dt.datetime:
    """A run date at 00:00. ``None`` or blank text means today."""
    if value is None or (isinstance(value, str) and not value.strip()):
        today = dt.date.today()
        return dt.datetime(today.year, today.month, today.day)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip())
    if isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    raise TypeError(f"not a run date: {value!r}")


def to_timestamp(value) -> dt.datetime:
    """A run time as a naive datetime."""
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value.strip())
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    raise TypeError(f"not a timestamp: {value!r}")
