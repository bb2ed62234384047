"""Sales-cycle calendar: months (period type MM) and quarters (QTR) held as
data, so fiscal periods need not match calendar months. Periods end at 00:00
of their last day and intervals are closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.columns import shift_time
from shelfscan.operators.relational import active_rows, filter_codes
from shelfscan.operators.temporal import adjacent_period, period_join, valid_at
from shelfscan.params import to_run_date


def period_types(types: DataFrame, code: str) -> DataFrame:
    """Active PERIOD type ids with the given code."""
    t = filter_codes(active_rows(types), "kind", ["PERIOD"])
    return filter_codes(t, "code", [code]).select("type_id")


def periods_of_type(calendar: DataFrame, types: DataFrame, code: str,
                    active_only: bool = True) -> DataFrame:
    """Calendar rows of an active period type with ``code``."""
    cal = active_rows(calendar) if active_only else calendar
    ids = period_types(types, code)
    return cal.join(ids, cal["period_type_id"] == ids["type_id"], "left_semi")


def sales_cycle(calendar: DataFrame, types: DataFrame, run_date) -> DataFrame:
    """Calendar context of a run date: its cycle (MM period), the quarter
    holding the cycle's end, the previous quarter (holding the quarter start
    minus one day) and the next cycle (holding the cycle end plus one day).
    One row per combination found; none when any part is missing."""
    r = to_run_date(run_date)
    mm = periods_of_type(calendar, types, "MM")
    cycle = valid_at(mm, r, "start_at", "end_at").select(
        F.col("period_type_id").alias("cycle_type"), F.col("code").alias("cycle_code"),
        F.col("start_at").alias("cycle_start"), F.col("end_at").alias("cycle_end"))
    qtr_all = periods_of_type(calendar, types, "QTR", active_only=False).select(
        F.col("period_type_id").alias("q_type"), F.col("start_at").alias("quarter_start"),
        F.col("end_at").alias("quarter_end"))
    ctx = cycle.join(qtr_all, F.col("cycle_end").between(F.col("quarter_start"),
                                                         F.col("quarter_end")), "inner")
    prev = active_rows(calendar).select(
        F.col("period_type_id").alias("pq_type"), F.col("start_at").alias("prev_quarter_start"),
        F.col("end_at").alias("prev_quarter_end"))
    ctx = ctx.join(prev, (F.col("pq_type") == F.col("q_type")) & shift_time(
        F.col("quarter_start"), days=-1).between(F.col("prev_quarter_start"),
                                                  F.col("prev_quarter_end")), "inner")
    nxt = active_rows(calendar).select(
        F.col("period_type_id").alias("nc_type"), F.col("start_at").alias("next_cycle_start"),
        F.col("end_at").alias("__nc_end"))
    ctx = ctx.join(nxt, (F.col("nc_type") == F.col("cycle_type")) & shift_time(
        F.col("cycle_end"), days=1).between(F.col("next_cycle_start"), F.col("__nc_end")), "inner")
    return ctx.select("cycle_code", "cycle_start", "cycle_end", "quarter_start",
                      "prev_quarter_start", "prev_quarter_end", "next_cycle_start")


def cycle_contexts(calendar: DataFrame, types: DataFrame, run_date) -> list:
    """The sales-cycle rows as Python values (the few calendar rows that hold
    one date), for use as literals in the status rules."""
    return sales_cycle(calendar, types, run_date).collect()


def adjacent_periods(calendar: DataFrame, types: DataFrame) -> DataFrame:
    """Every sales-cycle month with the previous and next month of the same
    type (by the day before its start and the day after its end); NULL at gaps."""
    mm = periods_of_type(calendar, types, "MM")
    with_prev = adjacent_period(mm, mm, "prev")
    both = adjacent_period(with_prev, mm, "next")
    return both.select("period_id", "code", "prev_code", "next_code")


def submission_period(matched: DataFrame, unmatched: DataFrame, calendar: DataFrame,
                      types: DataFrame) -> DataFrame:
    """Each distinct store submission of both feeds with the sales-cycle month
    holding its submission time (NULL when none; a month ends at 00:00 of
    its last day)."""
    key = ["submitter", "store_id", "week_end", "submitted_at"]
    subs = matched.select(*key).unionByName(unmatched.select(*key)).distinct()
    mm = periods_of_type(calendar, types, "MM").select(
        F.col("code").alias("period_code"), F.col("start_at").alias("period_start"),
        F.col("end_at").alias("__end"))
    out = period_join(subs, mm, "submitted_at", "left", "period_start", "__end")
    return out.select(*key, "period_code", "period_start")
