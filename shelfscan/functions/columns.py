"""Scalar column helpers. Each returns a Column built from built-in functions,
so it stays inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The validity end of an open history version.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)

# Text of an optionally signed integer, blanks around it allowed.
SIGNED_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_lit(value) -> Column:
    """A timestamp_ntz literal that does not depend on any time zone: datetimes
    and dates are written as text and cast, so neither the session nor the
    Python process time zone can shift them."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def literal(value) -> Column:
    """A literal column; datetimes become zone-independent timestamp_ntz."""
    if isinstance(value, (dt.datetime, dt.date)):
        return ntz_lit(value) if isinstance(value, dt.datetime) else F.lit(value)
    return F.lit(value)


def code_prefix(c: Column | str, n: int = 7) -> Column:
    """First ``n`` characters of a code (a category code's manufacturer code)."""
    return F.substring(_col(c), 1, n)


def norm_code(c: Column | str) -> Column:
    """Codes compare ignoring case and trailing spaces."""
    return F.upper(F.rtrim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after trimming."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))


ISO_8601 = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?)?$"


def parse_iso(c: Column | str) -> Column:
    """ISO 8601 text (date, or date and time with 'T' or space) to timestamp_ntz.
    NULL for blank or unparseable text."""
    col = F.trim(_col(c))
    return F.when(col.rlike(ISO_8601), col.try_cast("timestamp_ntz"))


def require_iso(c: Column | str, name: str) -> Column:
    """As ``parse_iso``, but text that is neither blank nor a date fails the job and names the value."""
    col = _col(c)
    problem = F.concat(F.lit(f"{name} is not an ISO 8601 date-time: "), col)
    return F.when(~is_blank(col) & parse_iso(col).isNull(), F.raise_error(problem).cast("timestamp_ntz")).otherwise(parse_iso(col))


def to_int_or_zero(c: Column | str) -> Column:
    """Integer attribute text: NULL stays NULL, empty text reads as 0, an integer is
    cast to bigint, anything else, blanks too, is NULL (callers decide whether to fail)."""
    col = _col(c)
    return (F.when(col.isNull(), F.lit(None).cast("bigint"))
            .when(col == F.lit(""), F.lit(0).cast("bigint"))
            .when(col.rlike(SIGNED_INTEGER), F.trim(col).try_cast("bigint")))


def whole_second(c: Column | str) -> Column:
    """A timestamp without its fraction of a second."""
    col = _col(c)
    return col - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), col) % 1)


def shift_time(c: Column | str, days: int = 0, seconds: int = 0) -> Column:
    """Add whole days and seconds keeping the time of day."""
    return _col(c) + F.make_dt_interval(F.lit(days), F.lit(0), F.lit(0), F.lit(seconds))
