"""Validity intervals, calendar range joins and type-2 history maintenance.

Intervals are closed at both ends. Calendar periods end at 00:00 of their
last day, so a time later on that day is outside the period; the joins keep
that rule rather than comparing dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.columns import ntz_lit, shift_time


def valid_at(df: DataFrame, at, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Rows whose closed interval [start, end] holds the instant ``at``."""
    instant = at if isinstance(at, Column) else ntz_lit(at)
    return df.where(instant.between(F.col(start), F.col(end)))


def on_dates(df: DataFrame, dates: Sequence, start: str, end: str, name: str) -> DataFrame:
    """Each row once per instant of ``dates`` that its closed interval [start, end] holds, with
    the instant in column ``name``. ``dates`` is a short list, such as the weeks of a calendar."""
    instants = F.array(*[ntz_lit(d) for d in dates]).cast("array<timestamp_ntz>")
    return df.withColumn(name, F.explode(F.filter(instants, lambda d: d.between(F.col(start), F.col(end)))))


def period_days(periods: DataFrame, start: str = "start_at", end: str = "end_at") -> DataFrame:
    """One row per period and calendar day it touches (column ``__day``).

    Calendars are small and fixed in size, so the exploded table stays small
    (days covered times periods per day); it lets a range lookup run as an
    equi join on the day followed by the exact interval test."""
    return periods.where(F.col(start).isNotNull() & F.col(end).isNotNull()).withColumn(
        "__day", F.explode(F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end)))))


def period_join(df: DataFrame, periods: DataFrame, at: Column | str, how: str = "left",
                start: str = "start_at", end: str = "end_at") -> DataFrame:
    """Attach every period whose closed interval holds the instant ``at``.

    Runs as a hash join on the instant's day plus the exact ``between`` test,
    never as a nested loop over the large side. ``how='left'`` keeps rows in no
    period once, with NULL period columns."""
    instant = F.col(at) if isinstance(at, str) else at
    days = period_days(periods, start, end)
    probe = df.withColumn("__at", instant).withColumn("__at_day", F.to_date(F.col("__at")))
    cond = ((probe["__at_day"] == days["__day"])
            & probe["__at"].between(days[start], days[end]))
    return probe.join(days, cond, how).drop("__at", "__at_day", "__day")


def adjacent_period(periods: DataFrame, candidates: DataFrame, direction: str,
                    same_type: str = "period_type_id") -> DataFrame:
    """For each period, the candidate period of the same type holding the day
    before its start (``direction='prev'``) or the day after its end
    (``'next'``). Gaps give NULL instead of skipping to a farther period."""
    shift = -1 if direction == "prev" else 1
    base = F.col("start_at") if direction == "prev" else F.col("end_at")
    probe = periods.withColumn("__probe_at", shift_time(base, days=shift))
    cand = candidates.select(
        F.col(same_type).alias("__c_type"), F.col("code").alias(f"{direction}_code"),
        F.col("start_at").alias("__c_start"), F.col("end_at").alias("__c_end"))
    days = period_days(cand, "__c_start", "__c_end")
    cond = ((F.to_date(probe["__probe_at"]) == days["__day"])
            & probe["__probe_at"].between(days["__c_start"], days["__c_end"])
            & (probe[same_type] == days["__c_type"]))
    return (probe.join(days, cond, "left")
            .drop("__probe_at", "__day", "__c_type", "__c_start", "__c_end"))


def as_of_join(df: DataFrame, history: DataFrame, keys: Sequence[tuple[str, str]], at,
               start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Left join every history version valid at ``at`` with equal keys."""
    current = valid_at(history, at, start, end)
    cond = None
    for left, right in keys:
        c = df[left] == current[right]
        cond = c if cond is None else cond & c
    return df.join(current, cond, "left")


def scd2_apply(history: DataFrame, ends: DataFrame, changes: dict[str, Column],
               opens: DataFrame) -> DataFrame:
    """The whole new history, in one pass over the old one.

    Active versions whose ``row_id`` stands in ``ends`` (one row per row_id)
    take the values of ``changes``, which may use the other columns of
    ``ends``; all other versions pass unchanged and ``opens`` are appended.
    Nothing is deleted, so the result has the old row count plus the number of
    new versions."""
    joined = history.join(ends.withColumn("__ends", F.lit(True)), ["row_id"], "left")
    closes = F.col("__ends") & F.col("active")
    kept = joined.select(*[F.when(closes, changes[c]).otherwise(F.col(c)).alias(c) if c in changes
                           else F.col(c) for c in history.columns])
    return kept.unionByName(opens.select(*history.columns))


def overlap_pairs(df: DataFrame, keys: Sequence[str], id_col: str = "row_id",
                  start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Pairs of rows with equal, non-NULL ``keys`` whose closed intervals overlap.

    Two closed intervals overlap exactly when the later start lies inside the
    other interval, so this is a point-in-interval join: each row's start is
    a point, and each row's interval (clipped at the latest start of its key,
    beyond which no point exists) is spread over the months it covers. The
    join then runs on (keys, month), which never pairs up every row of a
    key. Output: ``a_*`` and ``b_*`` columns with ``a_id < b_id``."""
    base = df.where(reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys])
                    & F.col(start).isNotNull() & F.col(end).isNotNull())
    latest = base.groupBy(*keys).agg(F.max(start).alias("__latest"))
    spans = base.join(latest, list(keys), "inner")
    clip_end = F.least(F.col(end), F.col("__latest"))
    spans = spans.where(clip_end >= F.col(start)).withColumn("__month", F.explode(F.sequence(
        F.trunc(F.to_date(F.col(start)), "month"), F.trunc(F.to_date(clip_end), "month"),
        F.expr("INTERVAL 1 MONTH"))))
    a = spans.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__month",
                     F.col(id_col).alias("a_id"), F.col(start).alias("a_from"),
                     F.col(end).alias("a_to"), *[F.col(c).alias(f"a_{c}") for c in df.columns
                                                 if c not in (id_col, start, end, *keys)])
    points = base.withColumn("__month", F.trunc(F.to_date(F.col(start)), "month"))
    b = points.select(*[F.col(k).alias(k) for k in keys], F.col("__month").alias("__pmonth"),
                      F.col(id_col).alias("b_id"), F.col(start).alias("b_from"),
                      F.col(end).alias("b_to"), *[F.col(c).alias(f"b_{c}") for c in df.columns
                                                  if c not in (id_col, start, end, *keys)])
    cond = reduce(lambda x, y: x & y, [a[f"__k_{k}"] == b[k] for k in keys]) \
        & (a["__month"] == b["__pmonth"]) & (a["a_id"] != b["b_id"]) \
        & b["b_from"].between(a["a_from"], a["a_to"]) & (a["a_from"] <= b["b_to"])
    pairs = a.join(b, cond, "inner").drop(*[f"__k_{k}" for k in keys], "__month", "__pmonth")
    # The same pair is found from both sides when both starts are equal.
    swap = pairs["a_id"] > pairs["b_id"]
    cols = [c for c in pairs.columns if c.startswith("a_")]
    out = pairs.select(*keys, *[
        F.when(swap, F.col("b_" + c[2:])).otherwise(F.col(c)).alias(c) for c in cols], *[
        F.when(swap, F.col(c)).otherwise(F.col("b_" + c[2:])).alias("b_" + c[2:]) for c in cols])
    return out.distinct()
